"""Exploratory analysis jobs that profile a raw dataset before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import epoch
from reelrank.operators import cleaning, exploration
from reelrank.operators.ordering import top_k_overall
from reelrank.plans.preparation import clean_movies
from reelrank.sources.tables import read_table


def _read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def explore_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of dataset size, sparsity, rating values, user activity, long tail, genres and tags."""
    movies = read_table(spark, data_dir, "movies")
    tags = read_table(spark, data_dir, "movie_tags")
    return exploration.summarize_dataset(
        _read_valid_ratings(spark, data_dir), movies, tags
    )


def rating_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of the user-movie matrix, averaging duplicate ratings."""
    return exploration.build_matrix_cells(_read_valid_ratings(spark, data_dir))


def rating_matrix_corner(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Return the top-left block of the rating matrix for a sparsity plot."""
    return exploration.build_matrix_corner(_read_valid_ratings(spark, data_dir), size)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each rating value."""
    return exploration.compute_rating_distribution(_read_valid_ratings(spark, data_dir))


def exploration_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of rating values, user activity and movie popularity."""
    return exploration.compute_histograms(_read_valid_ratings(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per genre, both overall and in the rated catalog that new users choose from."""
    return exploration.count_movies_per_genre(
        clean_movies(spark, data_dir), _read_valid_ratings(spark, data_dir)
    )


def movie_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by rating count to show how ratings concentrate on the most popular ones."""
    return exploration.compute_long_tail(_read_valid_ratings(spark, data_dir))


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per calendar month in UTC."""
    rating_date = epoch.utc_date("rated_at")
    monthly_counts = exploration.count_ratings_by_period(
        _read_valid_ratings(spark, data_dir),
        F.trunc(rating_date, "month").alias("first_day"),
    )
    return monthly_counts.selectExpr(
        "left(string(first_day), 7) as month", "rating_count"
    )


def ratings_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per hour of the day in UTC."""
    return exploration.count_ratings_by_period(
        _read_valid_ratings(spark, data_dir),
        epoch.utc_hour("rated_at").alias("hour_of_day"),
    )


def top_tags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most frequent tags, ignoring case and surrounding whitespace."""
    counts = exploration.count_tags(read_table(spark, data_dir, "movie_tags"))
    return top_k_overall(counts, [F.desc("tag_count"), "tag"], k)


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate user, movie and non-empty matrix cell counts and the approximate median rating per year."""
    return exploration.estimate_yearly_stats(_read_valid_ratings(spark, data_dir))


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, min_support: float = 0.005
) -> DataFrame:
    """Find tags with a relative frequency of at least ``min_support``, in fixed memory regardless of cardinality."""
    return exploration.find_frequent_tags(
        read_table(spark, data_dir, "movie_tags"), min_support
    )
