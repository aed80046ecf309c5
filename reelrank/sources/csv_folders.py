"""Read and write folders of CSV files as DataFrames with one row per line.

Files are stored as ``<folder>/<file name>``. A large file may also be a directory of part files, in the partitioned
layout ``folder=<folder>/file_name=<file name>/part-*`` that ``write_csv_folders`` produces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ordering import with_row_number
from reelrank.runtime import run_concurrently, materialize, union_all
from reelrank.sources import csv_records, files, sinks
from reelrank.sources.csv_records import FILE_KEY_COLUMNS, FILE_NAMES, CSV_FORMATS

# ``monotonically_increasing_id`` stores the row number within a partition in the lower 33 bits.
_LINE_ID_PARTITION_STRIDE = 2**33
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def with_file_columns(paths_df: DataFrame, root: str) -> DataFrame:
    """Add ``folder`` and ``file_name`` columns parsed from the URI in ``path``.

    ``folder`` is relative to ``root``. For files directly in ``root``, it is the base name of ``root``.
    """
    root_depth = files.depth(paths_df.sparkSession, root)
    relative_path = F.regexp_extract(
        "path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{root_depth}}}(/.*)\z", 1
    )
    partitioned_pattern = r"/folder=([^/]*)/file_name=([^/]*)/[^/]*\z"
    is_partitioned = F.col("path").rlike(partitioned_pattern)
    plain_pattern = r"/([^/]*)/([^/]*)\z"

    def extract_segment(group: int) -> Column:
        value = _percent_decode(
            _percent_decode(F.regexp_extract("path", partitioned_pattern, group))
        )
        value = F.when(value == _EMPTY_PARTITION_VALUE, "").otherwise(value)
        return F.when(is_partitioned, value).otherwise(
            _percent_decode(F.regexp_extract("path", plain_pattern, group))
        )

    def extract_prefix(suffix_pattern: str) -> Column:
        return _percent_decode(
            F.regexp_extract(
                relative_path, rf"\A/(.+/){suffix_pattern.removeprefix('/')}", 1
            )
        )

    folder = F.concat(
        F.when(is_partitioned, extract_prefix(partitioned_pattern)).otherwise(
            extract_prefix(plain_pattern)
        ),
        extract_segment(1),
    )
    return paths_df.withColumns({"folder": folder, "file_name": extract_segment(2)})


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], root: str | None = None
) -> DataFrame:
    """Read all lines of all files under ``paths``, assigning a ``line_id`` that increases in file order.

    Folder names are relative to ``root``, which is required only when reading multiple paths.
    File splits are read in parallel. Only the splits are globally sorted and numbered, never the lines.
    """
    raw_text = spark.read.option("recursiveFileLookup", True).text(paths)
    lines = materialize(
        raw_text.selectExpr(
            "_metadata.file_path as path",
            "_metadata.file_block_start as offset",
            f"monotonically_increasing_id() % {_LINE_ID_PARTITION_STRIDE} as row",
            "value as line_text",
        )
    )
    splits = with_file_columns(lines.select("path", "offset").distinct(), root or paths)
    # Sort by path length first, because part numbers can exceed their zero-padded width.
    splits = materialize(
        with_row_number(splits, [F.length("path"), "path", "offset"], "split")
    )
    lines_with_split = lines.join(splits, ["path", "offset"])
    return lines_with_split.selectExpr(
        f"split * {_LINE_ID_PARTITION_STRIDE} + row as line_id",
        *FILE_KEY_COLUMNS,
        "line_text",
    )


def write_lines(lines: DataFrame, root: str) -> None:
    """Write ``line_text`` as newline-terminated text under ``root``, partitioned by file and ordered by ``line_id``."""
    sorted_lines = lines.repartitionByRange(
        *FILE_KEY_COLUMNS, "line_id"
    ).sortWithinPartitions(*FILE_KEY_COLUMNS, "line_id")
    writer = sorted_lines.select(*FILE_KEY_COLUMNS, "line_text").write.partitionBy(
        *FILE_KEY_COLUMNS
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(root)


def write_csv_folders(lines: DataFrame, root: str) -> DataFrame:
    """Write ``lines`` as files under ``root`` and return quarantine rows for data lines containing line breaks.

    An embedded line break would split a line in two. In headers, line breaks are replaced with spaces; affected
    data lines are written as empty lines.
    """
    has_line_break = F.col("line_text").rlike(csv_records.LINE_BREAK_PATTERN)
    header_ids = materialize(
        lines.groupBy(*FILE_KEY_COLUMNS).agg(F.min("line_id").alias("first_id"))
    )
    flagged = lines.join(header_ids, FILE_KEY_COLUMNS).withColumn(
        "held_back", has_line_break & F.expr("line_id > first_id")
    )
    sanitized_text = F.when(F.col("held_back"), "").otherwise(
        F.regexp_replace("line_text", csv_records.LINE_BREAK_PATTERN, " ")
    )
    write_lines(flagged.withColumn("line_text", sanitized_text), root)
    quarantined = flagged.where("held_back").select(
        "line_id", *FILE_KEY_COLUMNS, "line_text"
    )
    return quarantined.withColumn("reason", F.lit(csv_records.LINE_BREAK_REASON))


def _check_required_files(lines: DataFrame) -> DataFrame:
    """Return a row per folder and required file, flagging if the file is ``present`` and the folder ``complete``."""
    found_files = F.collect_set(
        F.when(F.col("file_name").isin(FILE_NAMES), F.col("file_name"))
    ).alias("found")
    required_files = (
        lines.groupBy("folder")
        .agg(found_files)
        .select("*", F.explode(F.lit(FILE_NAMES)).alias("file_name"))
    )
    return required_files.selectExpr(
        *FILE_KEY_COLUMNS,
        "array_contains(found, file_name) as present",
        f"size(found) = {len(FILE_NAMES)} as complete",
    )


def load_csv_folders(
    spark: SparkSession,
    root: str,
    output_dir: str,
    rejected_lines: DataFrame | None = None,
) -> DataFrame:
    """Load the complete folders under ``root`` into typed tables and return a row count reconciliation.

    Overwrites the four tables, ``quarantine`` and ``missing_files`` in ``output_dir``. ``rejected_lines`` are data
    lines that were quarantined upstream, before being written to a file. The result counts data lines, loaded rows
    and quarantined rows per folder and required file; the last two are read back from the written tables.
    """
    lines = read_lines(spark, root)
    required_files, data_lines = run_concurrently(
        spark,
        [
            lambda: materialize(_check_required_files(lines)),
            lambda: csv_records.data_lines(lines),
        ],
    )
    loadable_files = required_files.where("complete").select(*FILE_KEY_COLUMNS)
    loadable_lines = data_lines.join(loadable_files, FILE_KEY_COLUMNS, "left_semi")

    def load_table(file_format: csv_records.CsvFormat) -> csv_records.ParsedRecords:
        records = csv_records.parse_records(loadable_lines, file_format)
        saved_table = sinks.save_parquet(
            records.accepted, output_dir, file_format.table
        )
        return csv_records.ParsedRecords(
            saved_table.withColumn("file_name", F.lit(file_format.file_name)),
            records.quarantined,
        )

    load_results = run_concurrently(
        spark, [lambda fmt=file_format: load_table(fmt) for file_format in CSV_FORMATS]
    )
    upstream_rejects = [] if rejected_lines is None else [rejected_lines]
    bad_lines = union_all(
        [*(records.quarantined for records in load_results), *upstream_rejects]
    ).join(loadable_files, FILE_KEY_COLUMNS, "left_semi")
    quarantine = sinks.save_parquet(bad_lines, output_dir, "quarantine")
    sinks.save_parquet(
        required_files.where("not present").select(*FILE_KEY_COLUMNS),
        output_dir,
        "missing_files",
    )

    dfs_by_metric = {
        "data_lines": [data_lines, *upstream_rejects],
        "loaded_rows": [records.accepted for records in load_results],
        "quarantined_rows": [quarantine],
    }
    indicators = union_all(
        df.select(*FILE_KEY_COLUMNS, F.lit(1).alias(metric))
        for metric in dfs_by_metric
        for df in dfs_by_metric[metric]
    )
    counts = indicators.groupBy(*FILE_KEY_COLUMNS).agg(
        *[F.count(metric).alias(metric) for metric in dfs_by_metric]
    )
    return (
        required_files.join(counts, FILE_KEY_COLUMNS, "left")
        .fillna(0, list(dfs_by_metric))
        .drop("present")
    )
