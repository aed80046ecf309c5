"""Tests that per-task memory usage and table replication stay bounded as the input grows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank import runtime
from reelrank.feature_store import FeatureStore
from reelrank.functions import vectors
from reelrank.models.catalog_models import Hybrid, ItemBased, UserBased
from reelrank.models.recommend import Recommender
from reelrank.operators import (
    als,
    candidates,
    co_ratings,
    meetings,
    svd,
    top_candidates,
)
from reelrank.operators.candidates import NeighborRatings, Candidates
from reelrank.operators.ranking import explode_ranked_lists
from reelrank.operators.scores import Shard
from reelrank.operators.sparse import SparseRows, nest, to_dense_vectors
from reelrank.plans.recommendations import recommend_user_cf
from tests.support import (
    assert_rows_equal,
    session_with_config,
    get_shuffled_columns,
    count_shuffled_rows,
)


def measure_peak_memory(func) -> tuple[int, object]:
    tracemalloc.start()
    try:
        result = func()
        return tracemalloc.get_traced_memory()[1], result
    finally:
        tracemalloc.stop()


def test_bucket_scoring_peak_memory_is_bounded():
    ids = np.arange(60_000)
    is_member = ids % 2000 < 32
    taste_vectors = to_dense_vectors(np.random.default_rng(1).random((len(ids), 100)))
    bucket_cols = {
        "asks": nest(np.ones_like(ids), ids // 2000),
        "answers": nest(is_member, ids[is_member] // 2000),
    }
    partition = pa.table(
        {
            "user_id": -ids,
            "taste": taste_vectors,
            "floor": np.full(len(ids), 1e-9),
            **bucket_cols,
        }
    )
    peak, pairs = measure_peak_memory(lambda: meetings._score_buckets(30, partition))
    assert len(pairs) == 30 * len(ids) and peak < 2 * partition.nbytes


def test_rating_tile_is_much_smaller_than_shard(spark):
    history = vectors.indicator_vector(F.sequence(F.col("id"), F.col("id") + 999))
    users_df = spark.range(6000).select(
        F.col("id").alias("user_id"), history.alias("history")
    )

    def count_cells(tile):
        tile_id = (
            tile.users["user_id"][0].as_py() * 10_000 + tile.movie_ids[tile.own[:1]]
        )
        yield {
            "name": tile_id,
            "cells": to_dense_vectors(np.array([[len(tile.cells.keys)]], float)),
        }

    tiles_df = co_ratings.aggregate_over_tiles(
        users_df, users_df, count_cells, ["name"], "cells"
    )
    assert tiles_df.selectExpr("max(cells.weights[0])").first()[0] < 3_000_000


def test_similarity_stripe_peak_memory_is_bounded():
    matrix = np.random.default_rng(1).random((2500, 2500))
    ids = np.arange(1, 2501)
    stripe = pa.table(
        {"movie_id": ids, "listed": ids > 0, "similar": to_dense_vectors(matrix)}
    )
    peak, similarities = measure_peak_memory(Shard(stripe, "movie_id").similarities)
    np.testing.assert_allclose(
        similarities.multiply(SparseRows.of(to_dense_vectors(matrix[:3]))),
        matrix[:3] @ matrix,
    )
    assert peak < 2 * stripe.nbytes


def test_svd_iteration_does_not_copy_basis():
    rng = np.random.default_rng(1)
    ids = np.arange(1, 100_001)
    matrix = rng.random((len(ids), 120))
    scales = rng.random(len(ids))
    coeffs = rng.random((120, 60))
    basis = pa.table(
        {"movie_id": ids, "scale": scales, "numbers": svd._serialize_matrix(matrix)}
    )
    ratings = rng.random((2, len(ids)))
    users = pa.record_batch({"history": to_dense_vectors(ratings)})
    peak, products = measure_peak_memory(
        lambda: pa.Table.from_batches(svd._products([users], basis, coeffs))
    )
    assert products["movie_id"].to_pylist() == ids.tolist()
    np.testing.assert_allclose(
        svd._deserialize_matrix(products, 60),
        ratings.T @ (ratings * scales @ matrix @ coeffs),
    )
    assert peak < 1.5 * basis.nbytes


def test_stripe_replication_is_bounded_by_default_parallelism(
    spark, odd_dir, monkeypatch
):
    calls = []
    original_join = Candidates.joined_meeting

    def spy_join(self, df, row_key, num_blocks):
        calls.append((num_blocks, self.stripes))
        return original_join(self, df, row_key, num_blocks)

    monkeypatch.setattr(Candidates, "joined_meeting", spy_join)
    monkeypatch.setattr(top_candidates, "FEWEST_BLOCK_ROWS", 1)
    store = FeatureStore.read(
        session_with_config(spark, {runtime.SHARD_BYTES_KEY: 30_000}), odd_dir
    )
    Recommender(store, {"model": ItemBased()}).lists()
    [(num_blocks, num_stripes)] = calls
    assert (
        num_stripes > 1
        and (num_blocks - 1) * num_stripes < spark.sparkContext.defaultParallelism
    )


def test_neighbor_ratings_are_not_shuffled_once_per_user(odd_store):
    recommendations_df = Recommender(odd_store, {"model": UserBased()}).lists()
    assert not {"sums", "votes"} & get_shuffled_columns(
        recommendations_df
    ) and "neighbors" in get_shuffled_columns(recommendations_df)


def test_block_count_grows_until_neighbor_ratings_fit_size_limit(spark, monkeypatch):
    monkeypatch.setattr(candidates, "BLOCK_BYTES", 200_000)
    ratings = vectors.indicator_vector(F.sequence(F.col("id"), F.col("id") + 98)).alias(
        "similar"
    )
    neighbor_ratings = NeighborRatings(
        spark.range(1000).select(F.col("id").alias("movie_id"), ratings),
        F.col("neighbors.keys"),
    )

    def make_users_with_neighbor(neighbor_id):
        return spark.range(1000).select(
            vectors.indicator_vector(F.array(neighbor_id)).alias("neighbors")
        )

    assert neighbor_ratings.blocks(make_users_with_neighbor(F.col("id") % 100), 1) == 1
    assert 8 <= neighbor_ratings.blocks(make_users_with_neighbor(F.col("id")), 1) <= 12


@pytest.mark.parametrize("model", [ItemBased(), Hybrid()])
def test_extra_blocks_do_not_increase_shuffled_similarity_rows(
    spark, odd_dir, model, monkeypatch
):
    store = FeatureStore.read(
        session_with_config(spark, {runtime.SHARD_BYTES_KEY: 30_000}), odd_dir
    )
    recommender = Recommender(store, {"model": model})
    single_block_df = explode_ranked_lists(recommender.lists())
    original_join = Candidates.joined_meeting
    monkeypatch.setattr(
        Candidates,
        "joined_meeting",
        lambda self, df, row_key, _: original_join(self, df, row_key, 3),
    )
    multi_block_df = explode_ranked_lists(recommender.lists())
    assert (
        0
        < count_shuffled_rows(multi_block_df, "similar")
        <= count_shuffled_rows(single_block_df, "similar")
    )
    assert_rows_equal(multi_block_df, single_block_df)


def test_keyword_index_peak_memory_is_bounded():
    matrix = np.random.default_rng(1).random((2500, 2500))
    ids = np.arange(1, 2501)
    stripe = pa.table(
        {"movie_id": -ids, "listed": ids > 1, "mentions": to_dense_vectors(matrix)}
    )
    peak, index = measure_peak_memory(
        lambda: Shard(stripe, "movie_id").index("mentions", dense_share=2)
    )
    products = index.multiply(SparseRows.of(to_dense_vectors(matrix[:3])))
    np.testing.assert_allclose(products, matrix[:3] @ matrix[:0:-1].T)
    assert peak < 2.5 * stripe.nbytes


def test_als_solves_users_with_many_ratings_in_small_batches():
    rng = np.random.default_rng(1)
    objective = als.Objective(regularization=0.1)
    factors = rng.random((500, 20))
    ratings = rng.random((2000, 500))
    movies = pa.table(
        {"movie_id": np.arange(1, 501), "factors": to_dense_vectors(factors)}
    )
    users = pa.record_batch({"history": to_dense_vectors(ratings)})
    batches = als._solve_user_factors([users], movies, objective, np.zeros((20, 20)))
    peak, user_factors = measure_peak_memory(
        lambda: np.concatenate([batch for _, _, batch in batches])
    )
    np.testing.assert_allclose(
        user_factors,
        np.linalg.solve(factors.T @ factors + 50 * np.eye(20), factors.T @ ratings.T).T,
    )
    assert peak < 10 * users.nbytes
