"""Parse raw CSV export lines into typed rows, recording a reason for every rejected line.

Spark's CSV reader tolerates stray quotes, drops extra fields and does not report why a line is malformed. To avoid
silently misparsing an export, each line is validated against RFC 4180 using built-in string functions.

Input rows have the columns ``line_id, folder, file_name, line_text``; ``line_id`` orders the lines within a file.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.ordering import with_row_number
from reelrank.runtime import materialize

FILE_KEY_COLUMNS = ["folder", "file_name"]
LINE_BREAK_PATTERN = r"[\r\n]"
LINE_BREAK_REASON = "line break"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NUMBER_PATTERNS = {
    "bigint": r"\A *+[+-]?[0-9]++ *+\z",
    "double": r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z",
}
_ID_RANGES_PER_FILE = 4096


@dataclass(frozen=True)
class CsvFormat:
    """Schema of one file in a CSV export: its ordered field names and types."""

    file_name: str
    table: str
    fields: Mapping[str, str]
    required: tuple[str, ...] = ()
    # Optional trailing field, present only if the header contains 'timestamp'.
    optional_time: str | None = None


RATINGS_FORMAT = CsvFormat(
    "ratings.csv",
    "ratings",
    {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "bigint",
    },
    required=("user_id", "movie_id", "rating"),
    optional_time="rated_at",
)
MOVIES_FORMAT = CsvFormat(
    "movies.csv",
    "movies",
    {"movie_id": "bigint", "title": "string", "genres": "string"},
    ("movie_id", "title"),
)
TAGS_FORMAT = CsvFormat(
    "tags.csv",
    "movie_tags",
    {"user_id": "bigint", "movie_id": "bigint", "tag": "string", "tagged_at": "bigint"},
    required=("movie_id", "tag"),
)
LINKS_FORMAT = CsvFormat(
    "links.csv",
    "movie_links",
    {"movie_id": "bigint", "imdb_id": "bigint", "tmdb_id": "bigint"},
)
CSV_FORMATS = (RATINGS_FORMAT, MOVIES_FORMAT, TAGS_FORMAT, LINKS_FORMAT)
FILE_NAMES = [file_format.file_name for file_format in CSV_FORMATS]


@dataclass(frozen=True)
class ParsedRecords:
    accepted: DataFrame
    quarantined: DataFrame


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and add each file's line ID range and ``has_time`` flag."""
    file_metadata = lines.groupBy(*FILE_KEY_COLUMNS).agg(
        F.min("line_id").alias("first_id"),
        F.max("line_id").alias("last_id"),
        F.min_by(F.col("line_text").contains("timestamp"), "line_id").alias("has_time"),
    )
    return lines.join(materialize(file_metadata), FILE_KEY_COLUMNS).where(
        "line_id > first_id and line_text != ''"
    )


def limit_lines_per_file(
    lines: DataFrame, limits: Mapping[str, int | None]
) -> DataFrame:
    """Return the first ``data_lines`` of each file, up to its limit, with their ``line_number``.

    ``limits`` is keyed by file name; 0 or None means no limit. Lines are first counted per ID range, so that only
    the ranges that start within the limit are sorted.
    """
    line_limit = F.lit(2**63 - 1)
    for file_name, max_lines in limits.items():
        if max_lines:
            line_limit = F.when(F.col("file_name") == file_name, max_lines).otherwise(
                line_limit
            )
    range_width = (
        f"(last_id div {_ID_RANGES_PER_FILE} - first_id div {_ID_RANGES_PER_FILE} + 1)"
    )
    lines = lines.withColumn("stretch", F.expr(f"line_id div {range_width}"))
    preceding_window = (
        Window.partitionBy(*FILE_KEY_COLUMNS)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_offsets = lines.groupBy(*FILE_KEY_COLUMNS, "stretch").agg(
        F.sum(F.count("*")).over(preceding_window).alias("lines_before")
    )
    selected_ranges = materialize(
        range_offsets.where(F.zeroifnull("lines_before") < line_limit)
    )
    numbered = with_row_number(
        lines.join(selected_ranges, [*FILE_KEY_COLUMNS, "stretch"], "left_semi"),
        ["line_id"],
        "line_number",
        FILE_KEY_COLUMNS,
    )
    return numbered.where(F.col("line_number") <= line_limit).drop("stretch")


def _split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Returns null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def _unquoted_field_sql(index: int) -> str:
    """Build a SQL expression that unquotes ``fields[index]``, yielding null if it is empty or missing."""
    field = f"get(fields, {index})"
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')"""


def _cast_field(text_col: Column, data_type: str) -> Column:
    if data_type == "string":
        return text_col
    number = F.when(
        text_col.rlike(_NUMBER_PATTERNS[data_type]),
        F.trim(text_col).try_cast(data_type),
    )
    return (
        F.when(F.abs(number) < float("inf"), number)
        if data_type == "double"
        else number
    )


def validate_lines(lines: DataFrame, file_format: CsvFormat) -> DataFrame:
    """Return the ``data_lines`` for ``file_format`` with typed fields and a rejection ``reason`` (null if valid)."""
    line = F.col("line_text")
    tokenized = lines.where(F.col("file_name") == file_format.file_name).withColumn(
        "fields", _split_fields(line)
    )
    text_cols = {
        name: F.col(f"text_{index}") for index, name in enumerate(file_format.fields)
    }
    tokenized = tokenized.selectExpr(
        "*",
        *[
            f"{_unquoted_field_sql(index)} as text_{index}"
            for index in range(len(text_cols))
        ],
    )
    typed = tokenized.withColumns(
        {
            name: _cast_field(text_cols[name], data_type)
            for name, data_type in file_format.fields.items()
        }
    )

    max_fields = F.lit(len(text_cols))
    if file_format.optional_time:
        max_fields = F.when(F.col("has_time"), max_fields).otherwise(max_fields - 1)
    reason = (
        F.when(line.rlike(LINE_BREAK_PATTERN), LINE_BREAK_REASON)
        .when(F.col("fields").isNull(), "broken quoting")
        .when(F.size("fields") > max_fields, "surplus fields")
    )
    for name, text_col in text_cols.items():
        reason = reason.when(
            text_col.isNotNull() & F.col(name).isNull(), f"malformed {name}"
        )
    for name in file_format.required:
        reason = reason.when(F.col(name).isNull(), f"missing {name}")
    return typed.select(
        *lines.drop("first_id", "last_id").columns,
        *file_format.fields,
        reason.alias("reason"),
    )


def parse_records(lines: DataFrame, file_format: CsvFormat) -> ParsedRecords:
    """Parse the ``data_lines`` for ``file_format`` once and split them into accepted rows and quarantined lines.

    If a file omits the optional timestamp, it defaults to the row's zero-based index among the file's accepted rows.
    """
    validated = validate_lines(lines, file_format)
    validated = materialize(
        validated.withColumn("line_text", F.expr("if(reason is null, null, line_text)"))
    )
    accepted = validated.where("reason is null").drop("reason", "line_text")
    if timestamp_col := file_format.optional_time:
        missing_timestamp = with_row_number(
            accepted.where("not has_time"), ["line_id"], "position", FILE_KEY_COLUMNS
        )
        missing_timestamp = missing_timestamp.withColumn(
            timestamp_col, F.col("position") - 1
        ).drop("position")
        accepted = accepted.where("has_time").unionByName(missing_timestamp)
    return ParsedRecords(
        accepted.select("line_id", "folder", *file_format.fields),
        validated.where("reason is not null").select(
            "line_id", *FILE_KEY_COLUMNS, "line_text", "reason"
        ),
    )
