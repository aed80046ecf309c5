"""Jobs that ingest CSV exports into typed tables and check input data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.incremental.exports import PreparedExports
from reelrank.operators import quality
from reelrank.runtime import materialize, resolve_output_dir, union_all
from reelrank.sources import csv_folders, csv_records, sinks
from reelrank.sources.csv_records import CsvFormat
from reelrank.sources.tables import read_table


def _read_data_lines(
    spark: SparkSession, data_dir: str, *formats: CsvFormat
) -> DataFrame:
    lines = read_table(spark, data_dir, "csv_lines")
    return csv_records.data_lines(
        lines.where(F.col("file_name").isin([fmt.file_name for fmt in formats]))
    )


def _read_file(
    spark: SparkSession, data_dir: str, output_dir: str | None, file_format: CsvFormat
) -> DataFrame:
    records = csv_records.parse_records(
        _read_data_lines(spark, data_dir, file_format), file_format
    )
    output_path = resolve_output_dir(spark, output_dir, "read_csv")
    sinks.save_parquet(
        records.quarantined, output_path, f"{file_format.table}_quarantine"
    )
    return records.accepted


def read_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every ratings.csv into typed rows and quarantine invalid lines.

    If a file has no timestamp column, line order is used as time order.
    """
    return _read_file(spark, data_dir, output_dir, csv_records.RATINGS_FORMAT)


def read_movies_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every movies.csv into typed rows, unquoting titles, and quarantine invalid lines."""
    return _read_file(spark, data_dir, output_dir, csv_records.MOVIES_FORMAT)


def read_tags_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every tags.csv into typed rows, without normalizing tags, and quarantine invalid lines."""
    return _read_file(spark, data_dir, output_dir, csv_records.TAGS_FORMAT)


def read_links_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every links.csv into typed rows and quarantine invalid lines."""
    return _read_file(spark, data_dir, output_dir, csv_records.LINKS_FORMAT)


def read_capped_prefix(
    spark: SparkSession,
    data_dir: str,
    max_ratings: int | None = 50_000,
    max_tags: int | None = 5_000,
) -> DataFrame:
    """Return the valid rows among the first lines of each ratings and tags file, for a reproducible trial run."""
    formats = (csv_records.RATINGS_FORMAT, csv_records.TAGS_FORMAT)
    line_limits = {
        csv_records.RATINGS_FORMAT.file_name: max_ratings,
        csv_records.TAGS_FORMAT.file_name: max_tags,
    }
    lines = csv_records.limit_lines_per_file(
        _read_data_lines(spark, data_dir, *formats), line_limits
    )
    columns = ["line_id", "folder", "file_name", "line_number", "user_id", "movie_id"]
    validated_lines = union_all(
        csv_records.validate_lines(lines, fmt).select(*columns, "reason")
        for fmt in formats
    )
    # Materialize to block predicate pushdown, which would re-parse each line for every validation check.
    return materialize(validated_lines).where("reason is null").drop("reason")


def ingest_dataset_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the export directories from ``csv_lines``, load the complete exports, and account for every line."""
    output_path = resolve_output_dir(spark, output_dir, "ingest")
    rejected = csv_folders.write_csv_folders(
        read_table(spark, data_dir, "csv_lines"), f"{output_path}/exports"
    )
    return csv_folders.load_csv_folders(
        spark, f"{output_path}/exports", output_path, rejected
    )


def prepare_exports(
    spark: SparkSession, exports_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a catalog and train/test ratings from a CSV export or a directory of exports; quarantine invalid lines.

    Subsequent runs process only new, newly completed or modified exports. Returns one row per export.
    """
    exports = PreparedExports(spark, resolve_output_dir(spark, output_dir, "exports"))
    exports.take_up(exports_dir)
    return exports.folders.read().drop("missing_files", "stamp", "load")


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per input table, the rows that cleaning will drop and the rows that reference unknown movies."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("ratings", "movies", "movie_tags", "movie_links")
    ]
    return quality.count_input_issues(*tables)
