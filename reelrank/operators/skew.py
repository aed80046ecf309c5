"""Joins and windows for skewed data, where a hot key such as a very popular movie may hold a large share of rows.

Spark splits skewed keys automatically only when both sides of a join come directly from a shuffle, not when one side
is an aggregate or a bucketed table, and never in a window. Here, only the hot keys incur the cost of splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.ordering import Order, with_row_number
from reelrank.runtime import materialize

# A key with more rows than this is hot, and is split into salt buckets of about this size.
KEY_ROWS = 500_000
# If a table is large enough to have more hot keys than this, the bucket size grows instead. This bounds the broadcast.
MAX_HOT_KEYS = 200_000


def salted_join(rows: DataFrame, table: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner join ``rows`` and ``table`` on ``key``, salting hot keys. ``rows`` should be cheap to rescan.

    A hot key's rows are salted by the hash of ``salt_by``, and its rows in ``table`` are replicated for each salt
    value. All other keys are joined unsalted, so a ``table`` already partitioned by ``key`` is not reshuffled.
    """
    n_rows = rows.count()
    if n_rows <= KEY_ROWS:
        return rows.join(table, key)
    n_buckets = F.ceil(F.count("*") / max(KEY_ROWS, n_rows / MAX_HOT_KEYS)).alias(
        "_parts"
    )
    hot_keys = materialize(rows.groupBy(key).agg(n_buckets).where("_parts > 1"))
    if hot_keys.isEmpty():
        return rows.join(table, key)

    hot_keys = F.broadcast(hot_keys)
    salted = (
        rows.join(hot_keys, key)
        .withColumn("_part", F.pmod(F.xxhash64(salt_by), "_parts"))
        .drop("_parts")
    )
    replicated = (
        table.join(hot_keys, key)
        .withColumn("_part", F.expr("explode(sequence(0, _parts - 1))"))
        .drop("_parts")
    )
    hot_joined = salted.join(replicated, [key, "_part"]).drop("_part")
    return (
        rows.join(hot_keys, key, "left_anti").join(table, key).unionByName(hot_joined)
    )


def with_salted_row_number(
    rows: DataFrame, key: Sequence[str], order: Order, most_rows: int
) -> DataFrame:
    """Add a 1-based ``position`` within each ``key``. The ``length`` column must hold the key's row count.

    Hot keys are range-partitioned, which costs two shuffles and an intermediate table; other keys use one window.
    ``most_rows`` is an upper bound on ``length``, used to skip hot key detection when no key can be hot.
    """
    position = (
        F.row_number().over(Window.partitionBy(*key).orderBy(*order)).cast("bigint")
    )
    if most_rows <= KEY_ROWS:
        return rows.withColumn("position", position)
    rows = materialize(rows)
    is_hot = F.col("length") > KEY_ROWS
    hot_numbered = with_row_number(rows.where(is_hot), order, "position", key)
    return (
        rows.where(~is_hot).withColumn("position", position).unionByName(hot_numbered)
    )
