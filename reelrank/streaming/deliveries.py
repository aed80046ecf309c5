"""Run streaming jobs over an inbox of Parquet files and backfill them from a stored table."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.runtime import BATCH_BYTES_KEY, limit, release_scratch
from reelrank.sources import files
from reelrank.sources.tables import SCHEMAS

DEFAULT_NUM_DELIVERIES = 3


class StreamJob(Protocol):
    """Applies numbered micro-batches to its tables in ``folder``. The last batch may be replayed after a restart."""

    folder: str

    def __call__(self, batch_df: DataFrame, number: int) -> None: ...


def append_batch(df: DataFrame, path: str, number: int) -> None:
    """Append ``df`` to a table as its own batch partition, so that a retry overwrites the previous attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch={number}")


def process_available_files(
    spark: SparkSession, inbox_dir: str, schema: StructType | str, job: StreamJob
) -> None:
    """Resume ``job`` from its checkpoint, process new files in ``inbox_dir`` in bounded micro-batches, and stop."""

    def process_batch(batch_df: DataFrame, number: int) -> None:
        job(batch_df, number)
        # Each micro-batch has its own session, so this does not affect tables that outlive the batch.
        release_scratch(batch_df.sparkSession)

    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", limit(spark, BATCH_BYTES_KEY)
    )
    writer = reader.parquet(
        inbox_dir, recursiveFileLookup=True
    ).writeStream.foreachBatch(process_batch)
    query = (
        writer.option("checkpointLocation", f"{job.folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _assign_delivery_number(
    df: DataFrame, arrival_time: Column | None, num_deliveries: int
) -> Column:
    if arrival_time is None:
        return F.pmod(F.xxhash64(*df.columns), F.lit(num_deliveries))
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = df.select(arrival_time.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    return sum(
        ((arrival_time > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


def _read_undelivered_rows(
    spark: SparkSession,
    schema: str,
    source_files: dict[str, str],
    seen_fingerprints: set[str],
    inbox_dir: str,
) -> DataFrame:
    """Return the rows of ``source_files`` (paths keyed by fingerprint) that are not yet in ``inbox_dir``.

    If files were only added, read just the new files. If any were rewritten, take the multiset difference with the
    inbox, so a row is delivered once for each additional copy in the source.
    """
    is_append_only = seen_fingerprints <= source_files.keys()
    paths = [
        files.to_literal_path(path)
        for fingerprint, path in source_files.items()
        if not (is_append_only and fingerprint in seen_fingerprints)
    ]
    df = spark.read.schema(schema).parquet(*paths)
    return (
        df
        if is_append_only
        else df.exceptAll(
            spark.read.schema(schema).parquet(inbox_dir, recursiveFileLookup=True)
        )
    )


def backfill(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    job: StreamJob,
    arrival_time: Column | None = None,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Run ``job`` on a table's unprocessed rows in several deliveries, ordered by ``arrival_time`` if given.

    Like a scheduled stream, the job stops after each delivery and restarts from its checkpoint for the next.
    Calling this again for the same folder completes any interrupted run, and then processes the rows added
    to the table since.
    """
    staging_dir = f"{job.folder}/waiting"
    inbox_dir = f"{job.folder}/inbox"
    schema = SCHEMAS[table_name]
    files.make_folder(spark, inbox_dir)

    def process_deliveries(run_id: str) -> None:
        for name in files.list_child_names(spark, f"{staging_dir}/{run_id}"):
            if name.startswith("delivery="):
                files.move(
                    spark,
                    f"{staging_dir}/{run_id}/{name}",
                    f"{inbox_dir}/{run_id}-{name.removeprefix('delivery=')}",
                )
                process_available_files(spark, inbox_dir, schema, job)

    # A staged run is committed once its _stamps file, which lists the source file fingerprints, exists.
    committed_runs = [
        name
        for name in files.list_child_names(spark, staging_dir)
        if files.exists(spark, f"{staging_dir}/{name}/_stamps")
    ]
    seen_fingerprints = set()
    if committed_runs:
        process_available_files(spark, inbox_dir, schema, job)
        process_deliveries(committed_runs[-1])
        seen_fingerprints = set(
            files.read_text(
                spark, f"{staging_dir}/{committed_runs[-1]}/_stamps"
            ).split()
        )

    source_files = {
        str(fingerprint): path
        for path, fingerprint in files.list_files(
            spark, f"{source_dir}/{table_name}.parquet"
        ).collect()
    }
    if source_files.keys() - seen_fingerprints:
        new_df = _read_undelivered_rows(
            spark, schema, source_files, seen_fingerprints, inbox_dir
        )
        run_id = f"{len(committed_runs):06d}"
        delivery_id = F.format_string(
            "%06d", _assign_delivery_number(new_df, arrival_time, num_deliveries)
        )
        writer = (
            new_df.withColumn("delivery", delivery_id)
            .write.partitionBy("delivery")
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{staging_dir}/{run_id}"
        )
        files.write_text(
            spark, f"{staging_dir}/{run_id}/_stamps.new", "\n".join(source_files)
        )
        files.move(
            spark,
            f"{staging_dir}/{run_id}/_stamps.new",
            f"{staging_dir}/{run_id}/_stamps",
        )
        process_deliveries(run_id)
