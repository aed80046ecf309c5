"""A persisted popularity table, updated incrementally from batches of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.incremental.ratings import RatingLedger
from reelrank.operators.popularity import compute_popularity_stats
from reelrank.sources import files, sinks


class PopularityTable:
    """Popularity statistics for cleaned ``movies`` with ratings, refreshed from totals without rescanning ratings."""

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        self.spark = spark
        self.folder = folder
        self._movies = movies
        self._ledger = RatingLedger(spark, folder)
        self._start = f"{folder}/starting_popularity.parquet"

    @property
    def is_started(self) -> bool:
        return files.is_committed(self.spark, self._start)

    def _figures_after(self, raw_ratings: DataFrame) -> DataFrame:
        self._ledger.apply(raw_ratings)
        totals = self._ledger.totals.read()
        return compute_popularity_stats(
            totals, self._movies.join(totals, "movie_id", "left_semi")
        )

    def start(self, raw_ratings: DataFrame) -> None:
        sinks.save_parquet(
            self._figures_after(raw_ratings), self.folder, "starting_popularity"
        )

    def apply(self, raw_ratings: DataFrame) -> DataFrame:
        """Apply a ratings batch, then save and return the statistics, with ``added_ratings`` since the initial load."""
        baseline_df = self.spark.read.parquet(self._start).selectExpr(
            "movie_id", "rating_count as first_count"
        )
        stats_df = self._figures_after(raw_ratings).join(
            baseline_df, "movie_id", "left"
        )
        stats_df = stats_df.withColumn(
            "added_ratings", F.expr("rating_count - zeroifnull(first_count)")
        )
        return sinks.save_parquet(
            stats_df.drop("first_count"), self.folder, "movie_popularity"
        )
