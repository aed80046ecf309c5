"""Read and write bucketed Parquet, so that joins and aggregations on the bucket column avoid a shuffle.

Spark stores bucketing metadata in the catalog. The entry is only needed to write the files or plan the scan,
so it is created as an external table and dropped immediately. Any later session can read the data by path.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from reelrank.runtime import shuffle_cleanup_enabled
from reelrank.sources import files


@contextlib.contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelrank_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")


def write_bucketed(df: DataFrame, path: str, column: str, num_buckets: int) -> None:
    """Write one sorted file per bucket to the new directory ``path``."""
    writer = (
        df.repartition(num_buckets, column)
        .write.format("parquet")
        .bucketBy(num_buckets, column)
        .sortBy(column)
    )
    with shuffle_cleanup_enabled(df.sparkSession), _temporary_table_name(
        df.sparkSession
    ) as table_name:
        writer.option("path", files.absolute(df.sparkSession, path)).saveAsTable(
            table_name
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, column: str, num_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed``. ``column`` and ``num_buckets`` must match the write."""
    table_ddl = (
        f"({schema}) using parquet clustered by ({column}) into {num_buckets} buckets"
    )
    location = files.absolute(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(f"create table {table_name} {table_ddl} location '{location}'")
        return spark.table(table_name)
