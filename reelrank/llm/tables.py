"""Schemas and reader for the corpus tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Files in this size range benefit from multiple tasks, but usually contain a single row group.
_SINGLE_ROW_GROUP_SIZE_RANGE = range(2**21, 2**27)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. A single small, unsplittable file is repartitioned, as text processing is CPU-intensive."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    file_size = files.get_file_size(spark, path)
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if file_size in _SINGLE_ROW_GROUP_SIZE_RANGE
        else df
    )
