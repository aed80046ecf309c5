"""Exact top-k candidate selection per row, without materializing the full score matrix.

Scores exist only as small dense blocks inside tasks. If the candidates span several stripes, each stripe emits a
shortlist per row (``finalists``): the candidates that could reach the top k, plus those with the minimum and maximum
raw score. Shortlists are merged by row key, scaled and ranked. A shortlisted candidate is shuffled once however many
scores selected it, and the blends of a grid are recomputed from their components. Only a blend needs the bounds of
its components in advance, which takes a separate aggregation.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.candidates import BLOCK_BYTES, Candidates, KernelRunner
from reelrank.operators.scores import (
    Batch,
    Block,
    ScoreBoundColumns,
    Score,
    Shard,
    flatten_scores,
)
from reelrank.operators.side_tables import (
    Kernel,
    extend_schema,
    measure_table_size,
    choose_num_partitions,
)
from reelrank.operators.sparse import block_ranges, nest
from reelrank.operators.vector_sums import WeightedSum
from reelrank.runtime import materialize

# Maximum number of rows and of output items in a block that is joined with the candidates.
BLOCK_ROWS, BLOCK_ITEMS = 200_000, 10_000_000
# Below this row count, transferring the candidates to a block takes longer than scoring it.
FEWEST_BLOCK_ROWS = 1000


def _positions_within_row(rows: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based position within its row. ``rows`` must be sorted."""
    sizes = np.bincount(rows)
    return np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]


def select_top_k_entries(
    rows: np.ndarray, scores: np.ndarray, k: int, decimals: int
) -> np.ndarray:
    """Return the indices of each row's top ``k`` entries, best first with stable ties. ``rows`` must be sorted."""
    return np.lexsort((-np.floor(scores * 10.0**decimals + 0.5), rows))[
        _positions_within_row(rows) < k
    ]


def select_non_dominated_entries(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the entries that could be in their row's top ``k`` under some rounding of the scores.

    Ties go to the earlier entry, so an entry is dominated once k earlier entries score at least as high. Entries are
    compared with the first k of their row, then with the first 2k, 4k and so on.
    """
    positions = _positions_within_row(rows)
    remaining = np.arange(len(rows) if k else 0)
    prefix_size = k
    while (positions[remaining] >= prefix_size).any():
        prefix = remaining[positions[remaining] < prefix_size]
        kth = prefix[np.lexsort((-scores[prefix], rows[prefix]))][
            _positions_within_row(rows[prefix]) == k - 1
        ]
        cutoffs = np.full(rows[-1] + 1, -np.inf)
        cutoffs[rows[kth]] = scores[kth]
        remaining = remaining[
            (positions[remaining] < prefix_size)
            | (scores[remaining] > cutoffs[rows[remaining]])
        ]
        prefix_size = 2 * prefix_size
    return remaining


def _prefilter_top_k(values: np.ndarray, k: int, tolerance: np.ndarray) -> np.ndarray:
    """Return sorted flat indices of the finite cells that could be in, or within ``tolerance`` of, a row's top ``k``.

    Each row is scanned once to find the maxima of small groups of cells. The k-th largest maximum is a lower bound
    for the top k, so only the groups that reach it are searched.
    """
    num_rows, width = values.shape
    num_groups = min(width, math.isqrt(2 * k * width) + 1)
    maxima = (
        values[:, : width - width % num_groups]
        .reshape(num_rows, -1, num_groups)
        .max(axis=1)
    )
    np.maximum(
        maxima[:, : width % num_groups],
        values[:, width - width % num_groups :],
        out=maxima[:, : width % num_groups],
    )
    kth = np.partition(maxima, -min(k, num_groups), axis=1)[:, -min(k, num_groups)]
    cutoffs = np.maximum(kth - tolerance, np.finfo(float).min)

    rows, group_starts = np.divmod(
        np.flatnonzero(maxima >= cutoffs[:, None]), num_groups
    )
    columns = group_starts[:, None] + np.arange(0, width, num_groups)
    cells = rows[:, None] * width + columns
    return np.sort(
        cells[
            (columns < width) & (values.take(cells, mode="clip") >= cutoffs[rows, None])
        ]
    )


def _prefilter_eligible_top_k(
    values: np.ndarray, excluded: tuple[np.ndarray, ...], k: int, tolerance: np.ndarray
) -> np.ndarray:
    """Apply ``_prefilter_top_k`` to the cells that are not ``excluded``."""
    saved_values, values[excluded] = values[excluded], -np.inf
    cells = _prefilter_top_k(values, k, tolerance)
    values[excluded] = saved_values
    return cells


class _FinalistBlock(Block):
    """A block of per-row shortlists. ``finalists`` is a record matrix in id order with the ``shuffled_scores``."""

    def __init__(
        self,
        batch: Batch,
        start: int,
        finalists: np.ndarray,
        shuffled_scores: Sequence[Score],
    ) -> None:
        super().__init__(batch, start, start + len(finalists))
        self.shape = finalists.shape
        self._ids = finalists["id"].ravel()
        self._is_open = finalists["is_open"]
        self._sent = {
            score: finalists["values"][..., i].copy()
            for i, score in enumerate(shuffled_scores)
        }

    def __getitem__(self, score: Score) -> np.ndarray:
        return self._sent[score]

    def raw(self, score: Score) -> np.ndarray:
        return self._sent[score] if score in self._sent else score.compute(self)

    def ids(self, cells: np.ndarray) -> np.ndarray:
        return self._ids[cells]

    def excluded(self) -> tuple[np.ndarray, ...]:
        return np.nonzero(~self._is_open)


@dataclass(frozen=True)
class _TopKKernels:
    """Kernels that select the top k per row and score, in one pass or in two (``finalists``, then ``merged``)."""

    key: str
    kept: Sequence[str]
    scores: Mapping[str, Score]
    details: Mapping[str, Score]
    k: int
    bounds: ScoreBoundColumns

    def __call__(
        self, batches: Iterable[pa.RecordBatch], table: pa.Table | Shard
    ) -> Iterator[pa.RecordBatch]:
        shard = table if isinstance(table, Shard) else Shard(table, self.key)
        for batch in batches:
            yield from self._listed(batch, Batch(batch, shard, self.bounds).blocks())

    @functools.cached_property
    def reused(self) -> list[Score]:
        """Scores whose final values are needed by another score or a detail field."""
        return flatten_scores(
            [
                *self.details.values(),
                *(part for score in self.scores.values() for part in score.parts),
            ]
        )

    @functools.cached_property
    def unfinished(self) -> list[Score]:
        """Scores whose scaling is deferred and applied only to potential top-k entries."""
        return [
            score
            for score in dict.fromkeys(self.scores.values())
            if score.is_scaled and score not in self.reused
        ]

    @functools.cached_property
    def sent(self) -> list[Score]:
        """Scores shuffled with each shortlisted candidate. Components replace their blends if that needs fewer."""
        required = list(dict.fromkeys([*self.scores.values(), *self.details.values()]))
        sources = (
            score.parts if score.is_blend and score in self.unfinished else [score]
            for score in required
        )
        return min(
            required,
            list(dict.fromkeys(part for source in sources for part in source)),
            key=len,
        )

    @property
    def _finalist(self) -> np.dtype:
        return np.dtype(
            [("id", "<i8"), ("is_open", "?"), ("values", "<f8", (len(self.sent),))]
        )

    def _listed(
        self, batch: pa.RecordBatch, blocks: Iterable[Block]
    ) -> Iterator[pa.RecordBatch]:
        field_names = [self.key, "score", *self.details]
        empty_chunk = [
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            *(np.zeros(0) for _ in field_names[1:]),
        ]
        chunks_by_score = {score: [empty_chunk] for score in self.scores.values()}
        for block in blocks:
            excluded = block.excluded()
            for score, chunks in chunks_by_score.items():
                chunks.append(self._best(block, score, excluded))
        for name, score in self.scores.items():
            rows, *fields = (
                np.concatenate(field) for field in zip(*chunks_by_score[score])
            )
            items = nest(
                np.bincount(rows, minlength=batch.num_rows),
                pa.StructArray.from_arrays(fields, field_names),
            )
            columns = [
                *batch.select(self.kept).columns,
                pa.repeat(name, batch.num_rows),
                items,
            ]
            yield pa.record_batch(columns, [*self.kept, "model", "items"])

    def _best(
        self, block: Block, score: Score, excluded: tuple[np.ndarray, ...]
    ) -> list[np.ndarray]:
        """Return the row indices, ids, scores and details of a block's top-k items as parallel arrays."""
        if score in self.unfinished:
            low, span = block.scale(score, values := block.raw(score))
        else:
            values = block[score]
            low = np.zeros(block.shape[0])
            span = np.ones(block.shape[0])
        cells = _prefilter_eligible_top_k(
            values, excluded, self.k, 2 * span * 10.0**-score.decimals
        )
        rows = cells // block.shape[1]
        scaled = (values.take(cells) - low[rows]) / span[rows]
        top_k = select_top_k_entries(rows, scaled, self.k, score.decimals)
        details = [block[detail].take(cells[top_k]) for detail in self.details.values()]
        return [
            block.start + rows[top_k],
            block.ids(cells[top_k]),
            scaled[top_k],
            *details,
        ]

    def finalists(
        self, batches: Iterable[pa.RecordBatch], table: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Emit each row once, with its shortlist for this stripe serialized in the ``finalists`` column."""
        shard = Shard(table, self.key)
        record_dtype = self._finalist
        for batch in batches:
            chunks = [(np.zeros(0, np.int64), np.zeros(0, record_dtype))]
            chunks += map(self._finalists_of, Batch(batch, shard, self.bounds).blocks())
            rows, records = map(np.concatenate, zip(*chunks))
            offsets = (
                np.searchsorted(rows, np.arange(len(batch) + 1)) * record_dtype.itemsize
            )
            buffers = [
                None,
                pa.py_buffer(offsets.astype(np.int32)),
                pa.py_buffer(records.view(np.uint8)),
            ]
            serialized = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
            yield batch.select(self.kept).append_column("finalists", serialized)

    def _finalists_of(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        (num_rows, width), excluded, raw_values = block.shape, block.excluded(), {}
        is_selected = np.zeros(block.shape, bool)
        is_eligible = np.ones(block.shape, bool)
        is_eligible[excluded] = False
        for score in dict.fromkeys(self.scores.values()):
            is_raw = score in self.unfinished
            values, span = (
                (block.raw(score), score.widest_span(block))
                if is_raw
                else (block[score], 1.0)
            )
            if is_raw:
                is_selected[
                    np.arange(num_rows), [values.argmin(axis=1), values.argmax(axis=1)]
                ] = True
            if is_raw and score in self.sent:
                raw_values[score] = values
            cells = _prefilter_eligible_top_k(
                values, excluded, self.k, 2 * span * 10.0**-score.decimals
            )
            needs_pruning = (
                np.bincount(cells // width, minlength=num_rows) > 2 * self.k
            )[cells // width]
            cells_to_rank = cells[needs_pruning]
            entries = cells_to_rank // width, values.take(cells_to_rank), self.k
            retained = (
                select_non_dominated_entries(*entries)
                if is_raw
                else select_top_k_entries(*entries, score.decimals)
            )
            is_selected.put(
                np.append(cells[~needs_pruning], cells_to_rank[retained]), True
            )

        cells = np.flatnonzero(is_selected)
        records = np.empty(len(cells), self._finalist)
        records["id"], records["is_open"] = block.ids(cells), is_eligible.take(cells)
        for i, score in enumerate(self.sent):
            records["values"][:, i] = (
                raw_values[score] if score in raw_values else block[score]
            ).take(cells)
        return block.start + cells // width, records

    def merged(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the ``finalists`` of all stripes into top-k lists. The input must be sorted by row key."""
        pending = []
        for batch in filter(len, batches):
            [batch] = (
                pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
            )
            run_ends = np.asarray(pc.run_end_encode(batch[self.kept[0]]).run_ends)
            if len(run_ends) > 1:
                yield from self._decided(batch[: run_ends[-2]], run_ends[:-1])
            pending = [batch[run_ends[-2] if len(run_ends) > 1 else 0 :]]
        for batch in pending:
            yield from self._decided(batch, np.array([len(batch)]))

    def _decided(
        self, batch: pa.RecordBatch, run_ends: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        records = np.frombuffer(
            b"".join(batch["finalists"].to_pylist()), self._finalist
        )
        stops = (
            np.cumsum(np.asarray(pc.binary_length(batch["finalists"])))[run_ends - 1]
            // records.itemsize
        )
        sizes = np.diff(stops, prepend=0)
        records = records[
            np.lexsort((records["id"], np.arange(len(sizes)).repeat(sizes)))
        ]
        # Group rows with similar shortlist sizes into blocks. Pad shorter rows with their last record, marked excluded.
        order = np.argsort(sizes, kind="stable")
        sorted_batch = Batch(
            batch.select(self.kept).take(run_ends[order] - 1), None, {}
        )

        def build_block(start: int, stop: int) -> _FinalistBlock:
            block_rows = order[start:stop, None]
            indices = (
                stops[block_rows]
                - sizes[block_rows]
                + np.arange(max(sizes[block_rows].max(), 1))
            )
            finalists = records[np.minimum(indices, stops[block_rows] - 1)]
            finalists["is_open"] &= indices < stops[block_rows]
            return _FinalistBlock(sorted_batch, start, finalists, self.sent)

        ranges = block_ranges(
            len(order) if len(records) else 0, sizes.max() * (len(self.sent) + 1)
        )
        return self._listed(
            sorted_batch.rows, (build_block(start, stop) for start, stop in ranges)
        )


def _compute_stripe_bounds(
    batches: Iterable[pa.RecordBatch],
    table: pa.Table,
    *,
    lists: _TopKKernels,
    wanted: ScoreBoundColumns,
) -> Iterator[pa.RecordBatch]:
    shard = Shard(table, lists.key)
    row_key = lists.kept[0]
    for batch in batches:
        for block in Batch(batch, shard, lists.bounds).blocks():
            columns = {row_key: block.rows[row_key]}
            for score, (min_col, max_col) in wanted.items():
                raw_values = score.compute(block)
                columns |= {
                    min_col: raw_values.min(axis=1),
                    max_col: raw_values.max(axis=1),
                }
            yield pa.record_batch(columns)


def _with_bounds(
    rows: DataFrame, lists: _TopKKernels, run_kernel: KernelRunner
) -> tuple[DataFrame, _TopKKernels]:
    """Add per-row min and max columns across all stripes for each reused scaled score, in dependency order."""
    row_key = lists.kept[0]
    bound_cols = {
        score: (f"low_{n}", f"high_{n}")
        for n, score in enumerate(lists.reused)
        if score.is_scaled
    }
    for level in sorted({score.scalings for score in bound_cols}):
        level_cols = {
            score: names
            for score, names in bound_cols.items()
            if score.scalings == level
        }
        aggs = {
            name: agg(name).alias(name)
            for names in level_cols.values()
            for name, agg in zip(names, (F.min, F.max))
        }
        schema = extend_schema(
            rows.select(row_key), *(f"{name} double" for name in aggs)
        )
        stripe_bounds = run_kernel(
            rows,
            functools.partial(_compute_stripe_bounds, lists=lists, wanted=level_cols),
            schema,
        )
        rows = rows.join(
            stripe_bounds.groupBy(row_key).agg(*aggs.values()).hint("merge"),
            row_key,
            "left",
        )
        lists = replace(lists, bounds={**lists.bounds, **level_cols})
    return rows, lists


def _fuse_weighted_sums(
    sums: Iterable[WeightedSum], run_kernel: KernelRunner
) -> KernelRunner:
    def fuse(kernel: Kernel) -> Kernel:
        return functools.reduce(
            lambda acc, sum_op: sum_op.movies.fused(sum_op.kernel, acc), sums, kernel
        )

    return lambda rows, kernel, schema: run_kernel(rows, fuse(kernel), schema)


def select_top_candidates(
    rows: DataFrame,
    row_key: str,
    candidates: Candidates,
    scores: Mapping[str, Score],
    k: int,
    details: Mapping[str, Score] | None = None,
    passthrough_cols: Sequence[str] = (),
    sums: Sequence[WeightedSum] = (),
    base_rows: DataFrame | None = None,
) -> DataFrame:
    """Select the top ``k`` ``candidates`` for each row and each of the named ``scores``.

    ``rows`` must contain a unique ``row_key``, the row's ``excluded`` candidate ids, and the columns that the
    scores read. The result contains ``row_key``, ``passthrough_cols``, ``model`` (the score's name) and ``items``:
    structs of the candidate's id, ``score`` and ``details``, in descending score order.

    ``sums`` are applied to the rows before scoring. They greatly increase row size, so they are deferred to the
    scoring task whenever their movie table is broadcast. ``base_rows`` is ``rows`` without the neighbors. It is used
    to size the blocks, which avoids materializing all neighbors again just to measure them.
    """
    kernels = _TopKKernels(
        candidates.key,
        [row_key, *passthrough_cols],
        dict(scores),
        dict(details or {}),
        k,
        {},
    )
    if candidates.is_broadcast:
        run_kernel = candidates.broadcast_meeting()
    elif candidates.is_packed:
        base_rows = rows if base_rows is None else base_rows
        num_blocks = choose_num_partitions(
            rows, num_rows := base_rows.count(), BLOCK_ROWS, FEWEST_BLOCK_ROWS
        )
        for ballot in candidates.ballots:
            num_blocks = max(
                num_blocks,
                math.ceil(
                    (
                        measure_table_size(base_rows).bytes
                        + 16 * ballot.added_entries * num_rows
                    )
                    / BLOCK_BYTES
                ),
            )
        run_kernel = candidates.packed_meeting(row_key, num_blocks)
    else:
        # Similar blends select mostly the same candidates, so shortlists grow roughly as the square root of grid size.
        is_grid = candidates.stripes > 1 and len(kernels.sent) < len(scores)
        items_per_row = k * (
            math.sqrt(len(scores)) * (len(kernels.sent) + 1) / 2
            if is_grid
            else len(scores)
        )
        max_rows = min(BLOCK_ROWS, math.ceil(BLOCK_ITEMS / max(items_per_row, 1)))
        rows = materialize(rows) if candidates.ballots else rows
        # Every block reads all the candidates and already runs one task per stripe.
        num_tasks = choose_num_partitions(
            rows, rows.count() * candidates.stripes, max_rows, FEWEST_BLOCK_ROWS
        )
        num_blocks = math.ceil(num_tasks / candidates.stripes)
        for ballot in candidates.ballots:
            num_blocks = ballot.blocks(rows, num_blocks)
        run_kernel = candidates.joined_meeting(rows, row_key, num_blocks)
    run_kernel = _fuse_weighted_sums(
        [sum_op for sum_op in sums if sum_op.movies.broadcast], run_kernel
    )
    for sum_op in sums:
        rows = (
            rows
            if sum_op.movies.broadcast
            else materialize(sum_op.apply(rows, row_key))
        )

    item_fields = ", ".join(
        [
            f"{candidates.key}: bigint",
            *(f"{name}: double" for name in ("score", *kernels.details)),
        ]
    )
    schema = extend_schema(
        rows.select(*kernels.kept),
        "model string",
        f"items array<struct<{item_fields}>>",
    )
    if candidates.stripes == 1 or candidates.is_packed:
        return run_kernel(rows, kernels, schema)
    rows, kernels = _with_bounds(rows, kernels, run_kernel)
    shortlists = run_kernel(
        rows,
        kernels.finalists,
        extend_schema(rows.select(*kernels.kept), "finalists binary"),
    )
    sorted_shortlists = shortlists.repartition(
        num_blocks * candidates.stripes, row_key
    ).sortWithinPartitions(row_key)
    return sorted_shortlists.mapInArrow(kernels.merged, schema)
