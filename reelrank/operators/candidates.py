"""Join strategies that co-locate query rows with their candidate movies for scoring.

Catalog-sized tables are broadcast if they fit. Item similarities are equi-joined, so a block of users receives only
the vectors of its liked movies, and missing pairs implicitly score zero. If the total exceeds the size limit, the
catalog is partitioned into stripes and Spark cogroups both sides by block and stripe. If one replica per block would
be too large, the blocks share a few replicas over multiple rounds. Neighbor ratings are joined like similarities,
once per block regardless of how many of its users reference them.

Striping replicates every row and returns per-stripe top candidates, so it is the last resort. Large similarity or
rating tables that fit in one task once packed skip the join: each block streams them from storage into a matrix and
ranks directly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.functions import vectors
from reelrank.operators.scores import Shard
from reelrank.operators.side_tables import (
    Kernel,
    SideTable,
    TableSize,
    measure_table_size,
)
from reelrank.operators.sparse import (
    DenseMatrix,
    SparseMatrix,
    SparseRows,
    split_batches,
    concat_sparse_rows,
)
from reelrank.operators.turns import RoundSchedule
from reelrank.runtime import SHARD_BYTES_KEY, limit, materialize, union_all

# Runs a kernel so that each row is processed once per candidate stripe. The last argument is the output schema.
KernelRunner = Callable[[DataFrame, Kernel, StructType], DataFrame]

# Approximate size limit for a block of rows with neighbor lists, and separately for those neighbors' ratings.
BLOCK_BYTES = 96 * 2**20
# Number of rows in a block to unpack and score at a time.
BATCH_ROWS = 10_000
# Similarity tables up to this size are cheap to join.
MAX_CHEAP_JOIN_BYTES = 32 * 2**20
# A joined stripe is held in raw, unpacked and unsigned form. Packed similarities get the same memory budget, in shards.
MAX_PACKED_SHARDS = 2.5

_Ids = TypeVar("_Ids", Column, np.ndarray)
# Modulus and multiplier of the Lehmer generator, used as a hash that is identical in SQL and NumPy.
_MODULUS, _MULTIPLIER = 2**31 - 1, 48_271


def assign_stripe(ids: _Ids, num_stripes: int) -> _Ids:
    return (ids % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % num_stripes


def mark_candidates(listed: DataFrame) -> DataFrame:
    """Flag rows as candidates. Additional tables only contribute vector columns to them."""
    return listed.withColumn("listed", F.lit(True))


def _is_dense(size: TableSize, width: int) -> bool:
    """Return whether vectors of this ``size`` fill at least a quarter of ``width`` columns."""
    return 8 * size.rows * width <= 2 * size.bytes


class ItemSimilarities:
    """Per-movie ``similar`` vectors, keyed by candidate. Each query row needs the vectors of its ``liked`` movies.

    The join also shuffles the query rows. Passing a ``SideTable`` broadcasts the vectors instead, if they fit.
    ``added_entries`` is the maximum number of liked ids that a step before scoring adds to each row.
    """

    # Sparse packed vectors are stored in both signed and unsigned form.
    sparse_copies = 2

    def __init__(
        self, table: DataFrame | SideTable, liked: Column, added_entries: int = 0
    ) -> None:
        self.liked = liked
        self.added_entries = added_entries
        if isinstance(table, SideTable):
            self.table = table.table
            self.size = table.size
            self.broadcast = table.broadcast
        else:
            self.table = table
            self.size = measure_table_size(table)
            self.broadcast = None

    @property
    def striped_bytes(self) -> int:
        """The bytes that count toward the size limit when choosing the number of stripes."""
        return self.size.bytes

    def packed_bytes(self, width: int) -> int:
        """Estimate the memory a task needs to hold all vectors for ``width`` candidates."""
        return (
            8 * self.size.rows * width
            if _is_dense(self.size, width)
            else self.sparse_copies * self.size.bytes
        )

    def narrowed(self, candidates: SideTable) -> ItemSimilarities:
        """Return a copy whose vectors contain only entries for ``candidates``."""

        def filter_entries(
            batches: Iterable[pa.RecordBatch], candidate_table: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "similar"):
                similar = SparseRows.of(batch["similar"])
                similar = similar.where(
                    np.isin(similar.keys, candidate_table["movie_id"])
                )
                yield batch.select(["movie_id"]).append_column(
                    "similar", similar.to_column()
                )

        rows = candidates.look_up(
            self.table,
            ["movie_id"],
            F.col("similar.keys"),
            filter_entries,
            self.table.schema,
        )
        return type(self)(materialize(rows), self.liked, self.added_entries)

    def segments(self, num_stripes: int) -> DataFrame:
        """Split the vectors into one row per movie and ``stripe`` that contains a similar candidate."""

        def split_by_stripe(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "similar"):
                similar = SparseRows.of(batch["similar"])
                stripe = assign_stripe(similar.keys, num_stripes)
                order = np.argsort(
                    stripe.astype(np.min_scalar_type(num_stripes)), kind="stable"
                )
                stripe = stripe[order]
                similar = similar.where(order)
                is_first = np.diff(stripe * len(batch) + similar.rows, prepend=-1) != 0
                segments = replace(
                    similar,
                    count=np.count_nonzero(is_first),
                    rows=np.cumsum(is_first) - 1,
                )
                movie_ids = batch["movie_id"].take(similar.rows[is_first])
                yield pa.record_batch(
                    {
                        "movie_id": movie_ids,
                        "similar": segments.to_column(),
                        "stripe": stripe[is_first],
                    }
                )

        single_stripe = self.table.withColumn("stripe", F.lit(0).cast("bigint"))
        return (
            single_stripe
            if num_stripes == 1
            else self.table.mapInArrow(
                split_by_stripe, single_stripe.schema.toNullable()
            )
        )


class NeighborRatings(ItemSimilarities):
    """User-based variant of ``ItemSimilarities``: each query row needs the ratings of the neighbors in ``liked``.

    This table grows with the number of users, but each row needs only a few vectors. Per-task memory is therefore
    bounded by using smaller blocks; adding stripes would replicate every row more times.
    """

    sparse_copies = 1

    @property
    def striped_bytes(self) -> int:
        return self.size.bytes if self.broadcast else 0

    def blocks(self, rows: DataFrame, min_blocks: int) -> int:
        """Choose a block count so that a block's ``rows`` and its expected vectors each fit in ``BLOCK_BYTES``."""
        min_blocks = max(
            min_blocks, math.ceil(measure_table_size(rows).bytes / BLOCK_BYTES)
        )
        if self.size.bytes <= BLOCK_BYTES:
            return min_blocks
        reference_counts = (
            rows.select(F.explode(self.liked).alias("movie_id"))
            .groupBy("movie_id")
            .count()
        )
        sizes = self.table.selectExpr(
            "movie_id", "16L * (size(similar.keys) + 1) as n_bytes"
        )
        block_counts = [math.ceil(min_blocks * 1.5**step) for step in range(20)]
        size_exprs = [
            F.sum(F.col("n_bytes") * (1 - F.pow(1 - 1 / n, "count")))
            for n in block_counts
        ]
        expected_bytes = (
            reference_counts.join(sizes, "movie_id")
            .agg(*map(F.zeroifnull, size_exprs))
            .first()
        )
        return next(
            (
                n
                for n, num_bytes in zip(block_counts, expected_bytes)
                if num_bytes <= BLOCK_BYTES
            ),
            block_counts[-1],
        )


def _build_similarity_matrix(
    batches: Iterable[pa.RecordBatch], size: TableSize, columns: pd.Index
) -> SparseMatrix | DenseMatrix:
    """Pack the ``similar`` vectors of a table of this ``size`` into one matrix without retaining the batches."""
    ids = [np.zeros(0, np.int64)]

    def iter_chunks() -> Iterator[SparseRows]:
        for batch in split_batches(batches, "similar"):
            ids.append(np.array(batch["movie_id"]))
            yield SparseRows.of(batch["similar"]).located(columns)

    if not _is_dense(size, len(columns)):
        rows = concat_sparse_rows(
            iter_chunks(), size.rows, len(columns), size.bytes // 16
        )
        return SparseMatrix(rows, len(columns), np.concatenate(ids))
    matrix = np.zeros((size.rows, len(columns)))
    row_offset = 0
    for chunk in iter_chunks():
        matrix[row_offset + chunk.rows, chunk.keys] = chunk.weights
        row_offset += chunk.count
    return DenseMatrix(matrix, pd.Index(np.concatenate(ids)))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union ``tables``, using empty vectors for missing ones since runs of null arrays transfer to Python very slowly."""
    empty = vectors.indicator_vector(F.array().cast("array<bigint>"))
    vector_columns = sorted(
        {name for table in tables for name in vectors.get_vector_columns(table)}
    )
    return union_all(
        df.withColumns(
            {name: empty for name in vector_columns if name not in df.columns}
        )
        for df in tables
    )


@dataclass(frozen=True)
class Candidates:
    """A table from ``mark_candidates``, additional ``tables`` with the same key, and optional ``similarities``."""

    tables: Sequence[SideTable]
    similarities: Sequence[ItemSimilarities] = ()

    @property
    def key(self) -> str:
        return self.tables[0].key

    @property
    def _sides(self) -> Sequence[SideTable | ItemSimilarities]:
        return *self.tables, *self.similarities

    @property
    def stripes(self) -> int:
        num_bytes = sum(table.size.bytes for table in self.tables) + sum(
            side.striped_bytes for side in self.similarities
        )
        return max(
            1,
            math.ceil(
                num_bytes / limit(self.tables[0].table.sparkSession, SHARD_BYTES_KEY)
            ),
        )

    @property
    def ballots(self) -> list[NeighborRatings]:
        return [side for side in self.similarities if isinstance(side, NeighborRatings)]

    @property
    def is_broadcast(self) -> bool:
        return self.stripes == 1 and all(side.broadcast for side in self._sides)

    @property
    def is_packed(self) -> bool:
        """Whether the similarities are expensive to join and fit in one task alongside the broadcast tables."""
        if len(self.similarities) != 1 or not all(
            table.broadcast for table in self.tables
        ):
            return False
        [similarities], max_bytes = self.similarities, MAX_PACKED_SHARDS * limit(
            self.tables[0].table.sparkSession, SHARD_BYTES_KEY
        )
        num_bytes = similarities.packed_bytes(self.tables[0].size.rows) + 2 * sum(
            table.size.bytes for table in self.tables
        )
        return (
            not self.is_broadcast
            and similarities.size.bytes > MAX_CHEAP_JOIN_BYTES
            and num_bytes <= max_bytes
        )

    def packed_meeting(self, row_key: str, num_blocks: int) -> KernelRunner:
        """Return a runner that uses one shuffle-free task per block and passes the kernel a prebuilt ``Shard``."""
        [similarities], broadcasts = self.similarities, [
            table.broadcast for table in self.tables
        ]
        key, size = self.key, similarities.size

        def run_kernel(
            rows: DataFrame, kernel: Kernel, schema: StructType
        ) -> DataFrame:
            names = rows.columns
            aliases = [f"row_{i}" for i in range(len(rows.columns))]

            def extract_query_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
                return (
                    batch.select(aliases).filter(batch["is_row"]).rename_columns(names)
                )

            def process_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                batches, buffered = iter(batches), []

                def iter_vector_batches() -> Iterator[pa.RecordBatch]:
                    # Spark does not guarantee order, so buffer query rows that arrive before the last vector.
                    remaining = size.rows
                    while remaining:
                        buffered.append(extract_query_rows(batch := next(batches)))
                        remaining -= len(batch) - len(buffered[-1])
                        yield batch.select(["movie_id", "similar"]).filter(
                            batch["is_row"].is_null()
                        )

                shard = Shard(
                    pa.concat_tables(
                        [bc.value for bc in broadcasts], promote_options="permissive"
                    ),
                    key,
                )
                shard.hold(
                    _build_similarity_matrix(iter_vector_batches(), size, shard.ids)
                )
                yield from kernel(
                    filter(
                        len, itertools.chain(buffered, map(extract_query_rows, batches))
                    ),
                    shard,
                )

            def score_block(block: DataFrame) -> DataFrame:
                combined = _union_tables(
                    [
                        similarities.table,
                        block.toDF(*aliases).withColumn("is_row", F.lit(True)),
                    ]
                )
                # Spark would merge union branches known to have one partition each into a single task.
                return (
                    combined.coalesce(1)
                    .mapInArrow(process_partition, schema)
                    .coalesce(2)
                )

            return union_all(
                map(
                    score_block,
                    (
                        RoundSchedule(num_blocks, 1).deal(rows, row_key)
                        if num_blocks > 1
                        else [materialize(rows)]
                    ),
                )
            )

        return run_kernel

    def broadcast_meeting(self) -> KernelRunner:
        broadcasts = [side.broadcast for side in self._sides]

        def concat_broadcasts() -> pa.Table:
            return pa.concat_tables(
                [bc.value for bc in broadcasts], promote_options="permissive"
            )

        return lambda rows, kernel, schema: rows.mapInArrow(
            lambda batches: kernel(batches, concat_broadcasts()), schema
        )

    def joined_meeting(
        self, rows: DataFrame, row_key: str, num_blocks: int
    ) -> KernelRunner:
        """Return a join-based runner for blocks of ``rows``. Runs within one query plan reuse the candidate shuffle."""
        # Each block needs its own neighbor ratings. All other data is largely the same across blocks.
        num_bytes = sum(side.size.bytes for side in self._sides)
        schedule = (
            RoundSchedule(1, num_blocks)
            if self.ballots
            else RoundSchedule.of(rows.sparkSession, num_blocks, num_bytes)
        )
        num_stripes = self.stripes
        num_replicas = schedule.copies
        replica_id = schedule.copy_for(row_key)

        def group_by_tile(df: DataFrame) -> GroupedData:
            tiles = df.withColumn(
                "tile", F.expr(f"int(copy * {num_stripes} + stripe)")
            ).drop("copy", "stripe")
            return tiles.repartitionById(num_replicas * num_stripes, "tile").groupBy(
                "tile"
            )

        catalog = _union_tables([side.table for side in self.tables])
        sides = [
            catalog.withColumn(
                "stripe", assign_stripe(F.col(self.key), num_stripes)
            ).withColumn("copy", _explode_range(num_replicas))
        ]
        for side in self.similarities:
            liked = rows.select(
                replica_id.alias("copy"), F.explode(side.liked).alias("movie_id")
            ).distinct()
            sides.append(
                liked.repartition(num_blocks * num_stripes, "movie_id").join(
                    side.segments(num_stripes), "movie_id"
                )
            )
        candidates = group_by_tile(_union_tables(sides))

        def run_kernel(
            rows: DataFrame, kernel: Kernel, schema: StructType
        ) -> DataFrame:
            def process_tile(query_rows: pa.Table, stripe: pa.Table) -> pa.Table:
                results = (
                    list(
                        kernel(
                            query_rows.drop_columns("tile").to_batches(BATCH_ROWS),
                            stripe,
                        )
                    )
                    if len(query_rows)
                    else []
                )
                return pa.Table.from_batches(results) if results else pa.table({})

            def run_round(round_rows: DataFrame) -> DataFrame:
                grouped = group_by_tile(
                    round_rows.withColumn("copy", replica_id).withColumn(
                        "stripe", _explode_range(num_stripes)
                    )
                )
                return grouped.cogroup(candidates).applyInArrow(process_tile, schema)

            return union_all(map(run_round, schedule.deal(rows, row_key)))

        return run_kernel
