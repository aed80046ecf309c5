"""Streaming job that generates cold-start recommendations for new sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.feature_store import FeatureStore
from reelrank.models.cold_start import ColdStart
from reelrank.operators.ranking import explode_ranked_lists, with_titles
from reelrank.runtime import resolve_output_dir
from reelrank.sources import files
from reelrank.sources.tables import read_table
from reelrank.streaming.deliveries import append_batch, backfill

_OUTPUT_COLUMN_TYPES = {
    "profile_id": "bigint",
    "rank": "int",
    "movie_id": "bigint",
    "title": "string",
    "score": "double",
}


class ColdStartRecommendationsJob:
    """Scores each batch's profiles and appends the results. The catalog is prepared and broadcast only once."""

    def __init__(self, store: FeatureStore, likes_df: DataFrame, folder: str) -> None:
        self.folder = folder
        self._path = f"{folder}/first_lists"
        self._cold_start = ColdStart(store, likes_df)
        self._catalog = store.catalog
        files.make_folder(store.spark, self._path)

    def __call__(self, batch_df: DataFrame, number: int) -> None:
        recommendations_df = with_titles(
            explode_ranked_lists(self._cold_start.lists(batch_df)), self._catalog
        )
        append_batch(
            recommendations_df.select(*_OUTPUT_COLUMN_TYPES), self._path, number
        )

    def read(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _OUTPUT_COLUMN_TYPES.items()
        )
        return (
            self._catalog.sparkSession.read.schema(schema)
            .parquet(self._path)
            .select(*_OUTPUT_COLUMN_TYPES)
        )


def stream_cold_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the new profiles into a table of their top ten recommendations, and return that table."""
    folder = resolve_output_dir(spark, output_dir, "stream_cold_start")
    job = ColdStartRecommendationsJob(
        FeatureStore.read(spark, data_dir),
        read_table(spark, data_dir, "profile_likes"),
        folder,
    )
    backfill(spark, data_dir, "new_profiles", job)
    return job.read()
