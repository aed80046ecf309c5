"""Finite checks, tie-safe rounding and min-max scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are compared at this precision, so that the order of a distributed sum never affects tie-breaking.
DECIMALS = 9
MIN_NONZERO = 0.5 * 10.0**-DECIMALS

# Relative tolerance below which a range is treated as floating-point noise around a constant.
NOISE_TOLERANCE = 1e-13


def is_finite(name: str) -> Column:
    """Return false for null, NaN and infinities. Spark orders NaN above infinity, so one comparison covers both."""
    return F.coalesce(F.abs(name) < float("inf"), F.lit(False))


def round_value(value: Column | str) -> Column:
    return F.round(value, DECIMALS)


def round_for_ranking(score: Column, decimals: Column | int = DECIMALS) -> Column:
    """Round ``score`` using floating-point arithmetic, to match the rounding in the ranking tasks exactly."""
    scale = F.pow(F.lit(10.0), F.lit(decimals))
    return F.floor(score * scale + 0.5) / scale


def min_max_scale(
    value: Column, low: Column | float | None, high: Column | float | None
) -> Column:
    """Scale ``value`` from ``low``..``high`` to 0..1, returning 0 if the range is empty."""
    low = F.lit(low).cast("double")
    high = F.lit(high).cast("double")
    span = high - low
    return F.when(span > NOISE_TOLERANCE * F.abs(high), (value - low) / span).otherwise(
        0.0
    )


def share(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows that satisfy ``condition``."""
    return F.avg(condition.cast("double"))
