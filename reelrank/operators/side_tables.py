"""Per-movie lookup tables that tasks read while processing user rows.

Each table's size is measured first. A table within the size limit is broadcast; otherwise each input row is joined
with the movies it references.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.functions import vectors
from reelrank.runtime import (
    SHARD_BYTES_KEY,
    limit,
    materialize,
    create_scratch_broadcast,
)

# Maps input batches and a full or partial side table to output batches.
Kernel = Callable[[Iterable[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]

# A task needs enough rows to amortize its startup cost, but few enough to be retried quickly on failure.
FEWEST_TASK_ROWS, MOST_TASK_ROWS = 200, 50_000


class TableSize(NamedTuple):
    rows: int
    bytes: int


def measure_table_size(table: DataFrame) -> TableSize:
    """Return the row count and uncompressed size of a table of numeric and vector columns."""
    n_entries = sum(
        F.zeroifnull(F.array_size(f"{name}.keys")).cast("bigint")
        for name in vectors.get_vector_columns(table)
    )
    return TableSize(
        *table.agg(
            F.count("*"),
            F.zeroifnull(F.sum(F.lit(8 * len(table.columns)) + 16 * n_entries)),
        ).first()
    )


def choose_num_partitions(
    frame: DataFrame,
    n_rows: int,
    most_rows: float = MOST_TASK_ROWS,
    min_rows: int = FEWEST_TASK_ROWS,
) -> int:
    """Choose a partition count for compute-heavy rows, where Spark's byte-based sizing would create too few."""
    parallelism = min(
        frame.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows)
    )
    return max(1, parallelism, math.ceil(n_rows / most_rows))


def spread(frame: DataFrame, key: str = "user_id") -> DataFrame:
    """Repartition ``frame`` evenly by its unique ``key`` before compute-heavy per-row work."""
    return frame.repartition(choose_num_partitions(frame, frame.count()), key)


def bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def _run_kernel_on_joined(
    batches: Iterable[pa.RecordBatch], kernel: Kernel, key: str
) -> Iterator[pa.RecordBatch]:
    """Run ``kernel`` on each batch, using its joined ``members``, deduplicated by ``key``, as the side table."""
    for batch in batches:
        side_rows = pa.Table.from_struct_array(batch["members"].flatten())
        _, unique_indices = np.unique(np.asarray(side_rows[key]), return_index=True)
        yield from kernel(
            [batch.drop_columns("members")], side_rows.take(unique_indices)
        )


class SideTable:
    """A lookup table with a unique ``key``. Pass ``size``, if known, to skip measuring the table."""

    def __init__(
        self,
        table: DataFrame,
        key: str,
        most_rows: float = math.inf,
        size: TableSize | None = None,
    ) -> None:
        self.table = table
        self.key = key
        self.size = size or measure_table_size(table)
        can_broadcast = (
            self.size.bytes <= limit(table.sparkSession, SHARD_BYTES_KEY)
            and self.size.rows <= most_rows
        )
        self.broadcast = (
            create_scratch_broadcast(table.sparkSession, table.toArrow())
            if can_broadcast
            else None
        )

    def fused(self, lookup_kernel: Kernel, kernel: Kernel) -> Kernel:
        """Return a kernel that runs ``lookup_kernel`` against this broadcast table, then ``kernel`` against another."""
        broadcast = self.broadcast
        return lambda batches, table: kernel(
            lookup_kernel(batches, broadcast.value), table
        )

    def look_up(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        lookup_keys: Column,
        kernel: Kernel,
        schema: StructType | str,
    ) -> DataFrame:
        """Pass each row of ``df`` through ``kernel`` once, with a side table covering at least its ``lookup_keys``."""
        if broadcast := self.broadcast:
            return df.mapInArrow(
                lambda batches: kernel(batches, broadcast.value), schema
            )

        df, key = materialize(df), self.key
        keys_df = df.select(*row_key, F.explode(lookup_keys).alias("wanted"))
        side_rows = self.table.select(
            F.col(key).alias("wanted"), F.struct("*").alias("member")
        )
        side_rows = (
            keys_df.join(side_rows, "wanted")
            .groupBy(*row_key)
            .agg(F.collect_list("member").alias("members"))
        )
        joined = df.join(side_rows.hint("merge"), list(row_key), "left").select(
            *df.columns, "members"
        )
        return joined.mapInArrow(
            lambda batches: _run_kernel_on_joined(batches, kernel, key), schema
        )


def extend_schema(frame: DataFrame, *columns: str) -> StructType:
    """Build a kernel's output schema: the columns of ``frame`` plus ``columns``, given as 'name type' DDL strings."""
    return StructType(
        [*frame.schema.toNullable(), *StructType.fromDDL(", ".join(columns))]
    )
