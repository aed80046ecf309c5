"""UTC date and time arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
_END_OF_YEAR_9999 = 253_402_300_799


def is_valid_epoch(epoch_col: str) -> Column:
    """Check whether the epoch seconds fall within the years 1970 to 9999."""
    return F.col(epoch_col).between(0, _END_OF_YEAR_9999)


def utc_date(epoch_col: str) -> Column:
    return F.expr(
        f"date_from_unix_date(try_cast({epoch_col} div {SECONDS_PER_DAY} as int))"
    )


def utc_hour(epoch_col: str) -> Column:
    return F.expr(
        f"cast(pmod({epoch_col}, {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR} as int)"
    )


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timezone-naive timestamp, interpreted as UTC, to epoch seconds, rounding down."""
    days = F.unix_date(F.col(timestamp_col).cast("date")).cast("bigint")
    return (
        days * SECONDS_PER_DAY
        + F.hour(timestamp_col) * SECONDS_PER_HOUR
        + F.minute(timestamp_col) * 60
        + F.second(timestamp_col)
    )
