"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def indexes_where(
    array: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indexes of the elements that satisfy ``predicate(element, index)``."""
    return F.array_compact(
        F.transform(
            array, lambda element, index: F.when(predicate(element, index), index)
        )
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer may inline a regular column's expression wherever it is used, which inside an array lambda means
    evaluating it once per element. Generator output is never inlined.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(fields)))
