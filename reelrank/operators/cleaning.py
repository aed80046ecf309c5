"""Validate and deduplicate raw ratings, movies and tags to one row per key.

Every step uses partial aggregation before the shuffle, so a heavily duplicated key costs one row per
task. After deduplication, each user has at most one row per movie, which bounds the size of the
per-user windows and vectors in downstream steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import text
from reelrank.functions.numeric import is_finite

PAIR = ["user_id", "movie_id"]
RATING_COLUMNS = [*PAIR, "rating", "rated_at"]


def cast_ratings(ratings: DataFrame) -> DataFrame:
    """Cast ratings from any source to the expected schema. Values that cannot be cast become null.

    If there is no ``rated_at`` column, read order is used in place of a timestamp.
    """
    if "rated_at" not in ratings.columns:
        ratings = ratings.withColumn("rated_at", F.monotonically_increasing_id())
    return ratings.selectExpr(
        "try_cast(user_id as bigint) as user_id",
        "try_cast(movie_id as bigint) as movie_id",
        "try_cast(rating as double) as rating",
        "try_cast(rated_at as bigint) as rated_at",
    )


def is_valid_rating() -> Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & is_finite("rating")
    )


def is_valid_movie() -> Column:
    return F.col("movie_id").isNotNull() & F.col("title").isNotNull()


def is_valid_tag() -> Column:
    return F.col("movie_id").isNotNull() & F.col("tag").isNotNull()


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with non-null ids and a finite rating, keeping duplicates."""
    return ratings.where(is_valid_rating())


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows that fail validation, each with a rejection ``reason``."""
    reason = (
        F.when(F.col("user_id").isNull(), "missing user_id")
        .when(F.col("movie_id").isNull(), "missing movie_id")
        .otherwise("rating is not a finite number")
    )
    return ratings.where(~is_valid_rating()).withColumn("reason", reason)


def rating_precedence() -> Column:
    """Return the sort key for deduplication: latest timestamp (null counts as latest), then highest rating."""
    return F.struct(F.col("rated_at").isNull().alias("undated"), "rated_at", "rating")


def latest_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest rating per user and movie, plus any ``extra_aggs`` over the pair's valid rows."""
    latest = (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR)
        .agg(F.max(rating_precedence()).alias("winner"), *extra_aggs)
    )
    return latest.select(
        *PAIR, "winner.rating", "winner.rated_at", *latest.columns[len(PAIR) + 1 :]
    )


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Keep the first valid entry per movie, fill in missing genres and extract the year from the title."""
    grouped = movies.where(is_valid_movie()).groupBy("movie_id")
    first_entries = grouped.agg(
        F.min(F.struct("entry_id", "title", "genres")).alias("entry")
    )
    return first_entries.select(
        "movie_id",
        "entry.title",
        F.coalesce("entry.genres", F.lit(text.NO_GENRES)).alias("genres"),
        text.release_year("entry.title").alias("release_year"),
        text.strip_title_year("entry.title").alias("clean_title"),
    )


def filter_rated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the catalog: the ``movies`` with at least one valid rating."""
    return movies.join(
        filter_valid_ratings(ratings).select("movie_id").distinct(),
        "movie_id",
        "left_semi",
    )


def normalize_tags(tags: DataFrame) -> DataFrame:
    """Return the movie id and normalized tag of each valid row. Blank tags are kept as empty strings."""
    return tags.where(is_valid_tag()).select(
        "movie_id", text.normalize_tag("tag").alias("tag")
    )


def deduplicate_tags(tags: DataFrame) -> DataFrame:
    """Return one row per movie and normalized tag. Work for heavily tagged movies is spread across tasks."""
    return normalize_tags(tags).distinct()


def aggregate_tag_text(tags: DataFrame) -> DataFrame:
    """Concatenate each movie's distinct, non-empty normalized tags into ``tag_text``, in code point order."""
    aggregated = tags.groupBy("movie_id").agg(
        F.expr("sort_array(collect_set(nullif(tag, ''))) as tags")
    )
    return aggregated.selectExpr(
        "movie_id",
        "array_join(tags, ' ') as tag_text",
        "bigint(size(tags)) as tag_count",
    )


def with_tag_text(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tag_text`` from the output of ``deduplicate_tags``. Untagged movies get an empty string."""
    return movies.join(
        aggregate_tag_text(tags).drop("tag_count"), "movie_id", "left"
    ).fillna({"tag_text": ""})
