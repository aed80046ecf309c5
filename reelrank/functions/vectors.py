"""Sparse vectors as columns of type ``struct<keys: array<bigint>, weights: array<double>>``.

Keys are the 64-bit ids themselves, so no table of dense positions has to be built or kept in step.
A null vector is the zero vector.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTOR_SCHEMA = "struct<keys: array<bigint>, weights: array<double>>"


def vector(keys: Column, weights: Column) -> Column:
    return F.struct(keys.alias("keys"), weights.alias("weights"))


def get_vector_columns(df: DataFrame) -> list[str]:
    """Return the names of the vector columns in ``df``."""
    return [
        name for name, dtype in df.dtypes if dtype == VECTOR_SCHEMA.replace(" ", "")
    ]


def indicator_vector(keys: Column) -> Column:
    """Build a vector with weight 1 for each of ``keys``. Duplicate keys count once per occurrence."""
    return vector(keys, F.array_repeat(F.lit(1.0), F.size(keys)))


def from_dense(values: Column) -> Column:
    """Convert a numeric array to a vector keyed by 1-based position."""
    keys = F.transform(values, lambda _, position: (position + 1).cast("bigint"))
    return vector(keys, values.cast("array<double>"))


def from_entries(pairs: Column) -> Column:
    """Convert an array of ``(key, weight)`` structs to a vector."""
    return vector(pairs["key"], pairs["weight"])


def entries(name: str) -> Column:
    """Convert the vector in column ``name`` to an array of ``(key, weight)`` structs."""
    return F.arrays_zip(
        F.col(f"{name}.keys").alias("key"), F.col(f"{name}.weights").alias("weight")
    )


def collect_vector(key: Column, weight: Column) -> Column:
    """Aggregate function: collect a group's rows into a vector, sorted by key so that sums are deterministic."""
    return from_entries(
        F.sort_array(F.collect_list(F.struct(key.alias("key"), weight.alias("weight"))))
    )


def total(numbers: Column | str) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def transform_with_value(
    numbers: Column | str, value: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine(number, value)`` to each of ``numbers``.

    Uses ``zip_with`` because referencing ``value`` inside a lambda would re-evaluate it for every element.
    """
    return F.zip_with(numbers, F.array_repeat(value, F.size(numbers)), combine)


def scale_vector(name: str, factor: Column) -> Column:
    """Multiply the vector in column ``name`` by ``factor``."""
    return vector(
        F.col(f"{name}.keys"),
        transform_with_value(
            f"{name}.weights", factor, lambda weight, scale: weight * scale
        ),
    )


def name_key(name: Column | str) -> Column:
    """Hash a feature name to a vector key."""
    return F.xxhash64(name)
