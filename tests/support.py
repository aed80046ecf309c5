"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank import sql_definitions
from reelrank.runtime import create_literal_df
from reelrank.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, SCHEMAS[name])


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_csv_export(
    output_dir: Path,
    tags: Sequence[str] = ("1,10,calm,5", "2,20,loud,6"),
    without: str = "",
) -> str:
    """Write a small synthetic CSV export with CRLF line endings and one malformed line."""
    ratings = [
        "1,10,4,1",
        "broken",
        "1,20,3,2",
        "1,30,5,3",
        "2,10,5,1",
        "2,40,4,2",
        "2,30,1,3",
        "3,20,4,1",
        "3,30,2,2",
    ]
    files = {
        "ratings.csv": ["userId,movieId,rating,timestamp", *ratings, "4,10,2,1"],
        "movies.csv": [
            "movieId,title,genres",
            *(f'{n},"Lake, Part {n} (19{n})",Drama' for n in (10, 20, 30, 40)),
        ],
        "tags.csv": ["userId,movieId,tag,timestamp", *tags],
        "links.csv": ["movieId,imdbId,tmdbId"],
    }
    output_dir.mkdir(parents=True)
    for name in files.keys() - {without}:
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in files[name]), "utf-8-sig", newline="\r\n"
        )
    return str(output_dir)


def session_with_config(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns that are shuffled in the physical plan of ``df``."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    names = set()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += (
            [node.initialPlan()]
            if node.nodeName() == "AdaptiveSparkPlan"
            else to_list(node.children())
        )
        names |= (
            {column.name() for column in to_list(node.output())}
            if node.nodeName() == "Exchange"
            else set()
        )
    return names


def count_shuffled_rows(df: DataFrame, column: str | None = None) -> int:
    """Execute ``df`` and count shuffle records written. If ``column`` is set, count only shuffles that include it."""
    df.collect()
    rows_by_shuffle = {}
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in (
            None,
            *node.schema().fieldNames(),
        ):
            rows_by_shuffle[node.id()] = (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
    return sum(rows_by_shuffle.values())


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows sorted in an order that is robust to floating-point noise."""
    rows = [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in float_indices
        ]
        return non_float_key, [round(row[i] or 0, 6) for i in sorted(float_indices)]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 2e-9,
) -> None:
    """Assert that ``actual`` and ``expected`` contain the same rows, ignoring order."""
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not all(
            _values_match(*values, tolerance)
            for values in zip(actual_row, expected_row, strict=True)
        )
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, first (got, wanted): {mismatches[:3]}"
    assert len(actual) == len(expected)


class SqlResults:
    """Evaluate the SQL definitions in DuckDB over a directory of input tables, caching each result."""

    def __init__(self, data_dir: str | Path, **overrides: pd.DataFrame) -> None:
        self._data_dir, self._given = data_dir, overrides
        self._database = duckdb.connect()
        self._built = {*SCHEMAS, *overrides}
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, df in overrides.items():
            self._database.from_df(df).create(name)

    def given(self, **overrides: pd.DataFrame) -> SqlResults:
        """Return a new instance with the named results overridden by the supplied DataFrames."""
        return SqlResults(self._data_dir, **{**self._given, **overrides})

    def _relation(self, name: str) -> duckdb.DuckDBPyRelation:
        for step in (
            ()
            if name in self._built
            else (*sql_definitions.resolve_dependencies(name), name)
        ):
            if step not in self._built:
                self._database.execute(
                    f"CREATE TABLE {step} AS\n{sql_definitions.body(step)}"
                )
                self._built.add(step)
        return self._database.sql(f"SELECT * FROM {name}")

    def columns(self, name: str) -> list[str]:
        return list(self._relation(name).columns)

    def frame(self, name: str) -> pd.DataFrame:
        return self._relation(name).df()

    def __getitem__(self, name: str) -> list[tuple]:
        return self._relation(name).fetchall()
