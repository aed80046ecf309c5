"""Test physical plan structure and the automatic calibration of approximate searches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank import runtime
from reelrank.feature_store import FeatureStore
from reelrank.functions import vectors
from reelrank.models.catalog_models import ContentBased, Hybrid, ItemBased, Popularity
from reelrank.models.recommend import Recommender
from reelrank.operators import co_ratings, popularity, similarity
from reelrank.plans import exploration, preparation
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    session_with_config,
    table,
)


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("- Exchange ")


def test_holdout_split_partially_deduplicates_before_first_of_two_shuffles(
    spark, odd_dir
):
    split_df = preparation.holdout_split(spark, odd_dir)
    assert (
        count_shuffles(split_df) == 2
        and "partial_max" in get_physical_plan(split_df).rpartition("Exchange")[2]
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    assert "IsNotNull(user_id), IsNotNull(movie_id)" in get_physical_plan(
        preparation.clean_ratings(spark, odd_dir)
    )
    assert "ReadSchema: struct<tag:string>" in get_physical_plan(
        exploration.top_tags(spark, odd_dir)
    )


@pytest.mark.parametrize(
    ("model", "expected"), [(Popularity(), 0), (ContentBased(), 1)]
)
def test_scoring_shuffles_only_to_repartition_users(odd_store, model, expected):
    assert count_shuffles(Recommender(odd_store, {"model": model}).lists()) == expected


@pytest.mark.parametrize(
    ("model", "shard_bytes", "passes"),
    [(Hybrid(), 2**28, 1), (ItemBased(), 30_000, 1), (Hybrid(), 30_000, 2)],
)
def test_similarities_are_cogrouped_and_only_sharded_hybrid_is_scored_twice(
    spark, odd_dir, model, shard_bytes, passes
):
    store = FeatureStore.read(
        session_with_config(spark, {runtime.SHARD_BYTES_KEY: shard_bytes}), odd_dir
    )
    assert (
        get_physical_plan(Recommender(store, {"model": model}).lists()).count(
            "FlatMapCoGroupsInArrow"
        )
        == passes
    )


def make_histories_from_user_ranges(spark, n_users: int, user_ranges: dict) -> tuple:
    """Build histories and movie totals where each movie is rated by a range of users, given as fractions of n_users."""
    rated_movies = F.array(
        *(
            F.when(F.col("id").between(a * n_users, b * n_users), movie)
            for movie, (a, b) in user_ranges.items()
        )
    )
    history = vectors.indicator_vector(
        F.array_compact(rated_movies).cast("array<bigint>")
    )
    histories = runtime.materialize(
        spark.range(n_users).select(
            F.col("id").alias("user_id"), history.alias("history")
        )
    )
    ratings = histories.select(F.inline(vectors.entries("history"))).toDF(
        "movie_id", "rating"
    )
    return histories, runtime.materialize(popularity.movie_totals(ratings))


def test_norm_bound_prunes_products_without_dropping_pairs_above_threshold(spark):
    nested_ranges = {movie: (0, 0.75**movie) for movie in range(24)}
    narrow_ranges = {100 + movie: (movie / 60, (movie + 1) / 60) for movie in range(60)}
    histories, totals = make_histories_from_user_ranges(
        spark, 400, nested_ranges | narrow_ranges
    )
    exact = similarity.compute_movie_pair_cosines(histories, totals).drop(
        "common_users"
    )
    estimated = similarity.estimate_similar_movie_pairs(
        histories, totals, threshold=0.5
    )
    assert_rows_equal(
        estimated.where("similarity > 0.4999"), exact.where("similarity > 0.4999")
    )

    all_products = histories.selectExpr(
        "sum(size(history.keys) * size(history.keys))"
    ).first()[0]
    unbounded, bounded = (
        similarity.count_pair_products(
            similarity.normalize_ratings(histories, totals, t)
        )
        for t in (0, 0.5)
    )
    assert bounded < 0.8 * unbounded and unbounded < 0.75 * all_products


@pytest.mark.parametrize("shard_bytes", [2**28, 3000])
def test_single_pass_similarities_match_separate_fit_per_fold(
    spark, odd_dir, shard_bytes, monkeypatch
):
    def collect_nonzero_entries(movies):
        return (
            movies.select("movie_id", F.inline(vectors.entries("similar")))
            .where("abs(weight) > 1e-12")
            .collect()
        )

    calls = []
    original_fn = co_ratings.sums_without_each_fold
    monkeypatch.setattr(
        co_ratings,
        "sums_without_each_fold",
        lambda *args: calls.append(1) or original_fn(*args),
    )
    folds = (
        FeatureStore.read(
            session_with_config(spark, {runtime.SHARD_BYTES_KEY: shard_bytes}), odd_dir
        )
        .folds(4)
        .values()
    )

    def assert_matches_separate_fit(fold: FeatureStore) -> None:
        expected = similarity.compute_movie_similarity_vectors(
            fold.histories, fold.movie_totals
        )
        assert_rows_equal(
            collect_nonzero_entries(fold.similar_movies),
            collect_nonzero_entries(expected),
            tolerance=1e-12,
        )

    runtime.run_concurrently(
        spark, [lambda fold=fold: assert_matches_separate_fit(fold) for fold in folds]
    )
    assert len(folds) == 4 and len(calls) == 1


def test_sampled_similarities_stay_within_error_bounds_when_most_products_are_skipped(
    spark,
):
    user_ranges = {
        1: (0, 0.5),
        2: (0, 0.45),
        3: (0.44, 0.9),
        4: (0.89, 1),
        5: (0.2, 0.7),
    }
    histories, totals = make_histories_from_user_ranges(spark, 150_000, user_ranges)
    exact = {
        (a, b): cosine
        for a, b, _, cosine in similarity.compute_movie_pair_cosines(
            histories, totals
        ).collect()
    }
    sampled = {
        (a, b): cosine
        for a, b, cosine in similarity.estimate_similar_movie_pairs(
            histories, totals
        ).collect()
    }
    above_threshold = {pair: cosine for pair, cosine in exact.items() if cosine >= 0.1}
    assert (
        sampled == pytest.approx(above_threshold, rel=0.2)
        and sampled != pytest.approx(above_threshold, rel=1e-4)
        and above_threshold != exact
    )
