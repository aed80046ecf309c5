"""Evaluation splits for cleaned ratings. Each split is a label column, so all its subsets stay in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.operators.ordering import with_row_number
from reelrank.runtime import materialize

# A movie rated at or above this threshold counts as a relevant recommendation for the user.
MIN_RELEVANT_RATING = 4.0

SEGMENTS = ("low_activity", "medium_activity", "high_activity")


def hold_out_latest(
    ratings: DataFrame,
    min_ratings: int = 3,
    min_relevant_rating: float = MIN_RELEVANT_RATING,
) -> DataFrame:
    """Add ``split``: 'test' for the latest relevant rating of each user with at least ``min_ratings``, else 'train'."""
    user_window = Window.partitionBy("user_id")
    recency = F.struct(F.col("rated_at").isNull(), F.zeroifnull("rated_at"), "movie_id")
    latest_relevant = F.max(
        F.when(F.col("rating") >= min_relevant_rating, recency)
    ).over(user_window)["movie_id"]
    is_held_out = (F.count("*").over(user_window) >= min_ratings) & (
        F.col("movie_id") == latest_relevant
    )
    return ratings.withColumn("split", F.when(is_held_out, "test").otherwise("train"))


def by_user(split_ratings: DataFrame) -> DataFrame:
    """Aggregate to one row per user: train ratings as a ``history`` vector, their ``times``, and the ``test`` ratings.

    Cleaned ratings are unique per user and movie, so row size is bounded by the number of movies.
    """
    agg_sql = "sort_array(collect_list(struct(movie_id, rating, rated_at)) filter (where split = '{0}')) as {0}"
    grouped = split_ratings.groupBy("user_id").agg(
        F.expr(agg_sql.format("train")), F.expr(agg_sql.format("test"))
    )
    history = vectors.vector(F.col("train.movie_id"), F.col("train.rating"))
    return grouped.select(
        "user_id",
        history.alias("history"),
        F.col("train.rated_at").alias("times"),
        "test",
    )


def build_rating_histories(ratings: DataFrame) -> DataFrame:
    """Aggregate each user's cleaned ratings into one ``history`` vector, with no holdout."""
    history = vectors.collect_vector(F.col("movie_id"), F.col("rating"))
    return materialize(ratings.groupBy("user_id").agg(history.alias("history")))


def validate_num_folds(num_folds: int) -> None:
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}.")


def assign_folds(
    ratings: DataFrame, num_folds: int = 5, seed: int | None = None
) -> DataFrame:
    """Add ``fold`` by assigning each user's ratings round-robin, in time order or in a random order set by ``seed``.

    The random order comes from a hash of the row, so it is independent of partitioning and stable across task retries.
    """
    validate_num_folds(num_folds)
    sort_key = (
        F.asc_nulls_last("rated_at")
        if seed is None
        else F.xxhash64(F.lit(seed), "user_id", "movie_id")
    )
    position = (
        F.row_number().over(Window.partitionBy("user_id").orderBy(sort_key, "movie_id"))
        - 1
    )
    return ratings.withColumn("fold", position % num_folds)


def assign_activity_segments(rating_counts: DataFrame) -> DataFrame:
    """Assign each user to one of three equal-sized ``activity_segment`` groups, ordered by ``train_rating_count``."""
    ranked = with_row_number(
        rating_counts, ["train_rating_count", "user_id"], "position"
    )
    tertile = F.expr(
        f"cast((position - 1) * {len(SEGMENTS)} div {max(rating_counts.count(), 1)} as int)"
    )
    return ranked.select(
        "user_id",
        F.lit(list(SEGMENTS))[tertile].alias("activity_segment"),
        "train_rating_count",
    )
