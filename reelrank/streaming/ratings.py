"""Streaming rating jobs: latest rating per user-movie pair, hourly volume, and per-movie statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.epoch import SECONDS_PER_DAY, SECONDS_PER_HOUR, to_epoch_seconds
from reelrank.incremental.ratings import RatingLedger
from reelrank.operators import cleaning
from reelrank.operators.cleaning import PAIR, RATING_COLUMNS
from reelrank.operators.splits import MIN_RELEVANT_RATING
from reelrank.runtime import run_concurrently, materialize, resolve_output_dir
from reelrank.sources.range_tables import TableFolder
from reelrank.sources.tables import RATINGS_SCHEMA
from reelrank.streaming.deliveries import append_batch, backfill

_HOURLY_TOTALS_SCHEMA = (
    "hour_start bigint, rating_count bigint, rating_sum double, high_count bigint"
)
# Number of user hash buckets per second. The resulting position still fits in 64 bits for any timestamp.
_POSITIONS_PER_SECOND = 2**19


class LatestRatingsJob:
    """Tracks each pair's latest rating and delivery count. Late rows are always accepted, so there is no watermark."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._tables = TableFolder(spark, folder)
        self.table = self._tables.table(
            "latest_ratings",
            f"{RATINGS_SCHEMA}, deliveries bigint, last_batch bigint",
            PAIR,
        )

    def _merge(self, valid_df: DataFrame, number: int) -> None:
        """Upsert ratings. Each row records the last batch applied to it, so a replay is not counted twice."""
        combined_df = valid_df.select(*RATING_COLUMNS).unionByName(
            self.table.read(valid_df), allowMissingColumns=True
        )
        increment_sql = (
            f"if(max(last_batch) >= {number}, 0, count_if(last_batch is null))"
        )
        delivery_count = F.expr(
            f"zeroifnull(max(deliveries)) + {increment_sql} as deliveries"
        )
        last_batch = F.expr(f"max(coalesce(last_batch, {number})) as last_batch")
        self._tables.overwrite(
            {
                self.table: cleaning.latest_ratings(
                    combined_df, delivery_count, last_batch
                )
            }
        )

    def __call__(self, batch_df: DataFrame, number: int) -> None:
        tasks = [
            lambda: self._merge(cleaning.filter_valid_ratings(batch_df), number),
            lambda: append_batch(
                cleaning.filter_invalid_ratings(batch_df),
                f"{self.folder}/quarantine",
                number,
            ),
        ]
        run_concurrently(batch_df.sparkSession, tasks)

    def read(self) -> DataFrame:
        return self.table.read().drop("last_batch")


class HourlyVolumeJob:
    """Aggregates deduplicated ratings into a count, mean and share of high ratings per UTC hour.

    Rows received more than ``tolerance`` seconds from their event time are quarantined. The rest are deduplicated
    against a stored table instead of using a watermark, so none is lost even if a whole delivery arrives out of order.
    A batch reads only its own key ranges and adds new rows to the hourly totals, so a busy hour is never recomputed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: int = SECONDS_PER_DAY
    ) -> None:
        self.folder = folder
        self.tolerance = tolerance
        self._tables = TableFolder(spark, folder)
        schema = f"{_HOURLY_TOTALS_SCHEMA}, rating_mean double, high_share double"
        self.table = self._tables.table("hourly_volume", schema, ["hour_start"])
        position = F.expr(
            f"rated_at * {_POSITIONS_PER_SECOND} + pmod(xxhash64(user_id), {_POSITIONS_PER_SECOND})"
        )
        self.counted = self._tables.table(
            "counted", RATINGS_SCHEMA, RATING_COLUMNS, position
        )

    def _count(self, on_time_df: DataFrame) -> None:
        """Add new ratings to the hourly totals. Both tables are committed together, so a replay finds no new rows."""
        new_df = materialize(
            on_time_df.distinct().join(
                self.counted.read(on_time_df), self.counted.key, "left_anti"
            )
        )
        increments_df = new_df.selectExpr(
            f"rated_at - pmod(rated_at, {SECONDS_PER_HOUR}) as hour_start",
            "1L as rating_count",
            "rating as rating_sum",
            f"bigint(rating >= {MIN_RELEVANT_RATING}) as high_count",
        )
        by_hour = increments_df.unionByName(
            self.table.read(increments_df).select(*increments_df.columns)
        ).groupBy("hour_start")
        stats_df = by_hour.agg(
            *(F.sum(name).alias(name) for name in increments_df.columns[1:])
        ).selectExpr(
            "*",
            "rating_sum / rating_count as rating_mean",
            "high_count / rating_count as high_share",
        )
        self._tables.overwrite(
            {
                self.counted: new_df.unionByName(self.counted.read(new_df)),
                self.table: stats_df,
            }
        )

    def __call__(self, batch_df: DataFrame, number: int) -> None:
        valid_df = cleaning.filter_valid_ratings(batch_df).dropna(subset="rated_at")
        received_at = to_epoch_seconds("received_at")
        is_on_time = F.col("rated_at").between(
            received_at - self.tolerance, received_at + self.tolerance
        )
        append_batch(valid_df.where(~is_on_time), f"{self.folder}/untimely", number)
        self._count(valid_df.where(is_on_time).select(*RATING_COLUMNS))

    def read(self) -> DataFrame:
        return self.table.read().drop("rating_sum", "high_count")


class MovieStatsJob:
    """Maintains the rating count and mean per movie, where a user's new rating replaces their previous one.

    Streaming aggregations do not support retractions, so each batch is applied to a ledger of stored ratings.
    A batch reads only the key ranges of its users, and rewrites only the ranges that change.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._ledger = RatingLedger(spark, folder)

    def __call__(self, ratings: DataFrame, number: int) -> None:
        self._ledger.apply(ratings)

    def read(self) -> DataFrame:
        totals_df = self._ledger.totals.read()
        return totals_df.selectExpr(
            "movie_id",
            "rating_count",
            "rating_sum / rating_count as rating_mean",
            "high_count",
        )


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the rating updates into a table of each user's latest rating per movie, and return that table."""
    job = LatestRatingsJob(
        spark, resolve_output_dir(spark, output_dir, "stream_latest_ratings")
    )
    backfill(spark, data_dir, "rating_updates", job, to_epoch_seconds("received_at"))
    return job.read()


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the rating updates into a table of hourly volume and rating statistics, and return that table."""
    job = HourlyVolumeJob(
        spark, resolve_output_dir(spark, output_dir, "stream_hourly_volume")
    )
    backfill(spark, data_dir, "rating_updates", job, to_epoch_seconds("received_at"))
    return job.read()


def stream_movie_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the ratings into a table of each movie's count, mean and high-rating count, and return that table."""
    job = MovieStatsJob(
        spark, resolve_output_dir(spark, output_dir, "stream_movie_stats")
    )
    backfill(spark, data_dir, "ratings", job)
    return job.read()
