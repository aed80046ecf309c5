"""Writers for tables and reports. Each is saved by name, leaving the rest of the output directory unchanged."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from reelrank.runtime import shuffle_cleanup_enabled, create_literal_df
from reelrank.sources import files

# Reports have one row per model, configuration or model pair. Larger results are tables and stay distributed.
MAX_REPORT_ROWS = 10_000

_CSV_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
# Spark reads fields equal to ``nullValue`` (the empty string by default) as null. With a sentinel of Unicode
# noncharacters, which never occur in text, an empty field stays null and a quoted empty field stays ''.
_NULL_SENTINEL = "\uffff\ufffe"


def save_parquet(frame: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` and return a DataFrame backed by the written files."""
    path = f"{output_dir}/{name}.parquet"
    with shuffle_cleanup_enabled(frame.sparkSession):
        frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_csv(
    spark: SparkSession, output_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by ``save_csv``, failing on any header or value that does not match ``schema``."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Only string columns can contain line breaks. Without them, multiLine stays off so that files are splittable.
    has_string_cols = any(
        isinstance(field.dataType, StringType) for field in struct_type
    )
    reader = spark.read.schema(struct_type).options(
        **_CSV_DIALECT,
        multiLine=has_string_cols,
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(f"{output_dir}/{name}.csv")


def save_csv(frame: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write the table ``name`` as UTF-8 CSV with headers, preserving strings exactly, and read it back."""
    writer = frame.write.mode("overwrite").options(
        **_CSV_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(f"{output_dir}/{name}.csv")
    return read_csv(frame.sparkSession, output_dir, name, frame.schema)


def has_csv(spark: SparkSession, output_dir: str, name: str) -> bool:
    return files.is_committed(spark, f"{output_dir}/{name}.csv")


def collect_report_rows(report: DataFrame) -> list:
    rows = report.limit(MAX_REPORT_ROWS + 1).collect()
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(
            f"A report has at most {MAX_REPORT_ROWS} rows; write larger results as a table."
        )
    return rows


def materialize_report(report: DataFrame) -> DataFrame:
    """Collect a report once, so it can be written in multiple formats and summarized without recomputation."""
    return create_literal_df(
        report.sparkSession, collect_report_rows(report), report.schema
    )


def format_markdown_table(report: DataFrame) -> str:
    def format_cell(value: Any) -> str:
        text = (
            ""
            if value is None
            else f"{value:.6g}" if isinstance(value, float) else str(value)
        )
        return " ".join(text.replace("|", "\\|").splitlines())

    rows = [report.columns, ["---"] * len(report.columns), *collect_report_rows(report)]
    return "".join(f"| {' | '.join(map(format_cell, row))} |\n" for row in rows)


def save_report(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a report as full-precision CSV and as a Markdown table. Returns the materialized report."""
    report = materialize_report(report)
    save_csv(report.coalesce(1), output_dir, name)
    files.write_text(
        report.sparkSession, f"{output_dir}/{name}.md", format_markdown_table(report)
    )
    return report


def save_summary(
    spark: SparkSession, output_dir: str, name: str, sections: Mapping[str, DataFrame]
) -> None:
    """Write a Markdown document with a heading and a table per section."""
    body = "".join(
        f"\n## {heading}\n\n{format_markdown_table(report)}"
        for heading, report in sections.items()
    )
    files.write_text(
        spark,
        f"{output_dir}/{name}.md",
        f"# {name.replace('_', ' ').capitalize()}\n{body}",
    )


def save_json(
    spark: SparkSession, output_dir: str, name: str, document: Mapping[str, Any]
) -> None:
    files.write_text(
        spark, f"{output_dir}/{name}.json", json.dumps(document, indent=2) + "\n"
    )
