"""Jobs that clean, filter and split the input data and build the processed tables used by the models."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelrank.feature_store import FeatureStore, PreprocessingConfig
from reelrank.functions import vectors
from reelrank.operators import cleaning, content, scope, splits
from reelrank.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    create_literal_df,
)
from reelrank.saved_store import save_processed_tables
from reelrank.sources import sinks
from reelrank.sources.tables import read_table


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating for each user-movie pair."""
    return cleaning.latest_ratings(read_table(spark, data_dir, "ratings"))


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate movies and split the release year out of each title."""
    return cleaning.deduplicate_movies(read_table(spark, data_dir, "movies"))


def movie_tag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's tags into one normalized string."""
    return cleaning.aggregate_tag_text(
        cleaning.deduplicate_tags(read_table(spark, data_dir, "movie_tags"))
    )


def catalog_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned movies that have at least one rating."""
    return cleaning.filter_rated_movies(
        clean_movies(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def rated_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies eligible for recommendation, with their tag text."""
    tags = cleaning.deduplicate_tags(read_table(spark, data_dir, "movie_tags"))
    return cleaning.with_tag_text(catalog_movies(spark, data_dir), tags)


def filter_min_activity(
    spark: SparkSession, data_dir: str, min_per_user: int = 5, min_per_movie: int = 5
) -> DataFrame:
    """Filter the cleaned ratings by dropping users, and then movies, below the minimum rating count."""
    return scope.filter_by_min_ratings(
        clean_ratings(spark, data_dir), min_per_user, min_per_movie
    )


def activity_core(
    spark: SparkSession, data_dir: str, min_per_user: int = 5, min_per_movie: int = 5
) -> DataFrame:
    """Return the k-core: the largest subset of cleaned ratings where every user and movie meets its minimum count."""
    return scope.compute_k_core(
        clean_ratings(spark, data_dir), min_per_user, min_per_movie
    )


def limit_matrix_scope(
    spark: SparkSession, data_dir: str, max_cells: int = 5_000_000
) -> DataFrame:
    """Limit the cleaned ratings to the most active users and movies so the matrix has at most ``max_cells`` cells."""
    return scope.limit_to_cell_budget(clean_ratings(spark, data_dir), max_cells)


def keep_most_active(
    spark: SparkSession, data_dir: str, max_users: int = 1000, max_movies: int = 3000
) -> DataFrame:
    """Limit the cleaned ratings to the most active users and the movies those users rate most often."""
    return scope.limit_to_cell_budget(
        clean_ratings(spark, data_dir), None, max_users, max_movies
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned ratings, labeling each user's latest highly rated movie 'test' and the rest 'train'."""
    return splits.hold_out_latest(clean_ratings(spark, data_dir))


def train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the cleaned ratings."""
    return holdout_split(spark, data_dir).where("split = 'train'").drop("split")


def k_fold_by_time(spark: SparkSession, data_dir: str, num_folds: int = 5) -> DataFrame:
    """Assign each user's cleaned ratings to folds in chronological order."""
    return splits.assign_folds(clean_ratings(spark, data_dir), num_folds)


def k_fold_shuffled(
    spark: SparkSession, data_dir: str, num_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign each user's cleaned ratings to folds in a seeded random order."""
    return splits.assign_folds(clean_ratings(spark, data_dir), num_folds, seed)


def activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users into low, medium and high activity terciles."""
    counts = (
        train_ratings(spark, data_dir)
        .groupBy("user_id")
        .agg(F.count("*").alias("train_rating_count"))
    )
    return splits.assign_activity_segments(materialize(counts))


def build_store_profile(store: FeatureStore) -> DataFrame:
    """Return a one-row profile of the prepared data: sizes, sparsity, rating range and feature counts."""

    def count_features() -> Row:
        prefixes = (content.GENRE_PREFIX, content.TEXT_PREFIX, content.DECADE_PREFIX)
        feature_names = store.content_features.select("feature").distinct()
        return feature_names.agg(
            *[F.count_if(F.col("feature").startswith(prefix)) for prefix in prefixes]
        ).first()

    (num_genres, num_terms, num_decades), users = run_concurrently(
        store.spark, [count_features, lambda: store.users]
    )
    rating_values = F.concat("history.weights", "test.rating")
    user_stats = users.select(
        rating_values.alias("stars"),
        vectors.total(rating_values).alias("total"),
        F.size("test").alias("tests"),
    )
    # The feature total includes genre count, and recency if any movie has a year, even when all their values are 0.
    return user_stats.selectExpr(
        "zeroifnull(sum(size(stars))) as ratings_total",
        "zeroifnull(sum(size(stars) - tests)) as train_ratings",
        "zeroifnull(sum(tests)) as test_ratings",
        "count(*) as user_count",
        "count_if(tests > 0) as test_users",
        f"{store.catalog_size}L as movie_count",
        f"zeroifnull(round(1 - try_divide(sum(size(stars)), count(*) * {store.catalog_size}d), 6)) as sparsity",
        "zeroifnull(round(sum(total) / sum(size(stars)), 4)) as rating_mean",
        "zeroifnull(round(min(array_min(stars)), 4)) as rating_min",
        "zeroifnull(round(max(array_max(stars)), 4)) as rating_max",
        f"{num_genres}L as genre_feature_count",
        f"{num_terms}L as text_feature_count",
        f"{num_genres + num_terms + num_decades + 1 + (num_decades > 0)}L as content_feature_count",
    )


def save_profile(
    profile: DataFrame, output_dir: str, settings: Mapping[str, Any] | None = None
) -> DataFrame:
    """Write the one-row ``profile`` and the ``settings`` that produced it as ``metric, value`` rows."""
    metrics = {**profile.first().asDict(), **(settings or {})}
    rows = [
        (metric, None if value is None else str(value))
        for metric, value in metrics.items()
    ]
    report = create_literal_df(
        profile.sparkSession, rows, "metric string, value string"
    )
    return sinks.save_report(report, output_dir, "data_profile")


def data_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a one-row profile of an experiment's prepared data and save it as a report."""
    profile = sinks.materialize_report(
        build_store_profile(FeatureStore.read(spark, data_dir))
    )
    save_profile(profile, resolve_output_dir(spark, output_dir, "data_profile"))
    return profile


def prepare_feature_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: PreprocessingConfig = PreprocessingConfig(),
) -> DataFrame:
    """Write the processed tables and return a summary of them with one row per catalog movie."""
    output_path = resolve_output_dir(spark, output_dir, "feature_store")
    saved_tables = save_processed_tables(
        FeatureStore.read(spark, data_dir, config, output_path).require_ratings(),
        output_path,
    )
    agg_exprs_by_table = {
        "ratings_train": ["count(*) as train_count"],
        "ratings_test": ["count(*) as test_count"],
        "movie_popularity": ["max(weighted_rating) as weighted_rating"],
        "movie_content_features": [
            "count(*) as feature_count",
            "sum(value) as feature_sum",
        ],
    }
    summary = saved_tables["movies_clean"].select(
        "movie_id", "clean_title", "release_year", "tag_text"
    )
    for table_name, agg_exprs in agg_exprs_by_table.items():
        summary = summary.join(
            saved_tables[table_name].groupBy("movie_id").agg(*map(F.expr, agg_exprs)),
            "movie_id",
            "left",
        )
    return summary.fillna(
        0, ["train_count", "test_count", "feature_count", "feature_sum"]
    )
