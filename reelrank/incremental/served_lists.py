"""A persisted table of the recommendation lists served for requests and sign-ups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.feature_store import FeatureStore
from reelrank.models import serving
from reelrank.runtime import run_concurrently, materialize, union_all
from reelrank.sources.range_tables import TableFolder

_ORIGIN_KEY = ["source_id", "source"]
_LISTS_SCHEMA = (
    "source string, source_id bigint, rank int, batch_day date, model string, movie_id bigint, title string,"
    " genres string, score double, reason string"
)
_REJECTED_SCHEMA = "source string, source_id bigint, batch_day date, cause string"


class ServedLists:
    """Idempotent serving: each request and profile is served once, so a batch can be fully or partially replayed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = TableFolder(spark, folder)
        self.lists = self._tables.table("lists", _LISTS_SCHEMA, [*_ORIGIN_KEY, "rank"])
        self.rejected = self._tables.table("rejected", _REJECTED_SCHEMA, _ORIGIN_KEY)

    def serve(
        self,
        store: FeatureStore,
        requests: DataFrame,
        profiles: DataFrame,
        likes: DataFrame,
    ) -> None:
        """Upsert a batch's rejected rows with their cause, and recommendations for valid rows not yet served."""

        def recommend_cold_start(pending_df: DataFrame) -> DataFrame:
            return serving.welcome_profiles(store, pending_df, likes).withColumn(
                "model", F.lit("cold_start")
            )

        requests = serving.validate_requests(
            _with_origin(requests, "request", "requested_at")
        )
        profiles = serving.validate_profiles(
            _with_origin(profiles, "profile", "created_at")
        )
        updates = {self.rejected: union_all([requests.rejected, profiles.rejected])}
        tasks = [
            lambda: self._answers(
                requests.accepted,
                "request_id",
                lambda df: serving.answer_requests(store, df),
            ),
            lambda: self._answers(
                profiles.accepted, "profile_id", recommend_cold_start
            ),
        ]
        if recommendations := [
            result
            for result in run_concurrently(store.spark, tasks)
            if result is not None
        ]:
            updates[self.lists] = materialize(union_all(recommendations))
        self._tables.upsert(updates)

    def _answers(
        self,
        valid_df: DataFrame,
        join_key: str,
        recommend: Callable[[DataFrame], DataFrame],
    ) -> DataFrame | None:
        pending_df = materialize(
            valid_df.join(self.lists.read(valid_df), _ORIGIN_KEY, "left_anti")
        )
        return (
            None
            if pending_df.isEmpty()
            else recommend(pending_df).join(
                pending_df.select(join_key, *_ORIGIN_KEY, "batch_day"), join_key
            )
        )


def _with_origin(df: DataFrame, source: str, timestamp_col: str) -> DataFrame:
    origin_columns = {
        "source": F.lit(source),
        "source_id": F.col(f"{source}_id"),
        "batch_day": F.col(timestamp_col).cast("date"),
    }
    return df.withColumns(origin_columns)
