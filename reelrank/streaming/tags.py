"""Streaming job that aggregates tags into each movie's tag text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import cleaning
from reelrank.runtime import materialize, resolve_output_dir
from reelrank.sources.range_tables import TableFolder
from reelrank.streaming.deliveries import backfill


class TagTextsJob:
    """Keeps one state row per movie and distinct tag, and recomputes the tag text only for movies with new tags."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._tables = TableFolder(spark, folder)
        schema = "movie_id bigint, tag_text string, tag_count bigint"
        self.table = self._tables.table("movie_tag_text", schema, ["movie_id"])
        self._tags = self._tables.table(
            "tags", "movie_id bigint, tag string", ["movie_id", "tag"]
        )

    def __call__(self, batch_df: DataFrame, number: int) -> None:
        tags_df = cleaning.normalize_tags(batch_df)
        new_df = materialize(
            tags_df.distinct().join(
                self._tags.read(tags_df), self._tags.key, "left_anti"
            )
        )
        merged_df = new_df.unionByName(self._tags.read(new_df))
        affected_df = merged_df.join(
            new_df.select("movie_id").distinct(), "movie_id", "left_semi"
        )
        tag_text_df = materialize(cleaning.aggregate_tag_text(affected_df))
        self._tables.overwrite(
            {self._tags: merged_df, self.table: self.table.with_rows(tag_text_df)}
        )


def stream_tag_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the tags into a table of each movie's normalized tag text, and return that table."""
    job = TagTextsJob(spark, resolve_output_dir(spark, output_dir, "stream_tag_text"))
    backfill(spark, data_dir, "movie_tags", job)
    return job.table.read()
