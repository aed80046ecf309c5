"""Test recommender options and extension points that the built-in jobs do not exercise."""

from __future__ import annotations

import numpy as np
import pytest
from reelrank.feature_store import FeatureStore
from reelrank.models.catalog_models import ItemBased, MatrixFactorization, Popularity
from reelrank.models.recommend import Recommender, build_audience
from reelrank.operators.ranking import explode_ranked_lists
from reelrank.runtime import create_literal_df
from reelrank.sources.datasets import Dataset
from tests.support import assert_rows_equal, table


def collect_movie_lists(lists) -> dict[tuple[str, int], list[int]]:
    rows = lists.select("model", "user_id", "items.movie_id").collect()
    return {(model, user_id): movie_ids for model, user_id, movie_ids in rows}


def make_audience(store: FeatureStore, *user_ids: int | None):
    return build_audience(
        store, create_literal_df(store.spark, zip(user_ids), "user_id bigint")
    )


@pytest.fixture(scope="module")
def recommender(odd_store):
    return Recommender(odd_store, {"popularity": Popularity(), "item_cf": ItemBased()})


def test_rejects_invalid_arguments(recommender):
    with pytest.raises(KeyError, match="Unknown models"):
        recommender.lists(names=["astrology"])
    with pytest.raises(ValueError, match="already registered"):
        recommender.register("item_cf", ItemBased(4.0))
    with pytest.raises(ValueError, match="cannot have -1"):
        recommender.lists(k=-1)


def test_svd_reconstructs_two_user_matrix_exactly(spark):
    ratings = table(
        spark, "ratings", [(1, 10, 3.0, 1), (1, 20, 1.5, 2), (2, 30, 2.0, 1)]
    )
    movies = table(
        spark, "movies", [(movie, movie, "Title", None) for movie in (10, 20, 30)]
    )
    recommender = Recommender(
        FeatureStore.prepare(Dataset.of(ratings, movies)),
        {"svd": MatrixFactorization()},
    )
    result = explode_ranked_lists(recommender.lists(exclude_seen=False)).select(
        "user_id", "rank", "movie_id", "score"
    )
    assert_rows_equal(
        result,
        [
            (1, 1, 10, 1),
            (1, 2, 20, 0.5),
            (1, 3, 30, 0),
            (2, 1, 30, 1),
            (2, 2, 10, 0),
            (2, 3, 20, 0),
        ],
    )
