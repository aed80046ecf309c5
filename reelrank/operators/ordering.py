"""Row numbers and running totals that scale to groups of any size, plus top-k selection and sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.runtime import materialize

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    order: Order,
    value_cols: Mapping[str, Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total for each of ``value_cols`` within each ``partition_by`` group.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, each partition is
    summed independently, and only one subtotal per partition and group goes through the group-level window.
    ``order`` must define a total ordering within a group, and group keys must not be null.
    """
    group_cols = list(partition_by) or ["_everything"]
    partitioned = df.repartitionByRange(*partition_by, *order)
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": F.spark_partition_id(), "_everything": F.lit(True)}
        )
    )

    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*group_cols, "_range").agg(
        *[
            F.sum(F.sum(value)).over(offset_window).alias(f"_{name}")
            for name, value in value_cols.items()
        ]
    )
    local_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.sum(value).over(local_window) + F.zeroifnull(f"_{name}")).alias(name)
        for name, value in value_cols.items()
    ]
    return partitioned.join(offsets, [*group_cols, "_range"]).select(
        *df.columns, *totals
    )


def with_row_number(
    df: DataFrame, order: Order, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    return with_running_totals(df, order, {name: F.lit(1)}, partition_by)


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def top_k_overall(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the global top ``k`` rows with their ``rank``. The single-partition window sees only those rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample ``size`` rows by hashing their unique ``key``, deterministically across runs and retries.

    Hashes far too high to be sampled are filtered out first. Otherwise every task would send ``size`` rows to the
    final task.
    """
    key_hash = F.xxhash64(F.lit("sample"), key)
    fraction = (2 * size + 100) / max(df.count(), 1)
    prefiltered = (
        df.where(key_hash < int((2 * fraction - 1) * 2**63)) if fraction < 1 else df
    )
    return prefiltered.orderBy(key_hash, key).limit(size)
