"""Exact top-k search by inner product, with columnar branch and bound.

Candidates are stored vertically, one row per dimension, so each query can scan the dimensions in descending order of
its own component magnitudes. Scores are accumulated one block of dimensions at a time. The contribution of the
remaining dimensions is bounded by the product of the two residual norms, so after each block the candidates that can
no longer reach the query's k-th best score are pruned (after de Vries et al., 2002). Fully scoring a few of the top
candidates gives an early lower bound on that score.
"""

from __future__ import annotations

import io
import logging
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ordering import top_k_per_group

BLOCK_CELLS = 2**21

_DIMENSION_BLOCKS = 8
_CANDIDATES_PER_MATCH = 4
# The inner product of two vectors with norms below this limit cannot overflow int64.
_MAX_SAFE_NORM = 3e9


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if the result is not finite or overflows int64."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when((scaled >= -(2.0**63)) & (scaled < 2.0**63), F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties go to the smaller
    id. Rows with a null id, vector or component are dropped; a warning reports the count for candidates. A pair whose
    score overflows int64 keeps its true rank and gets a null ``score``. Vectors may have any length, and shorter ones
    are treated as zero-padded. Rows are deduplicated by id, keeping the greatest vector. If either input is empty, so
    is the result. Other columns are ignored, so their names cannot conflict.

    Both sides are packed into blocks of about ``block_cells`` values. A task searches one block of candidates for
    one block of queries, so neither side has to fit in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    agg_exprs = (
        F.count("*"),
        F.greatest(F.max(F.size("vector")), F.lit(1)),
        F.count_if(_is_valid_vector()),
    )
    (n_queries, query_width, _), (n_candidates, candidate_width, n_valid) = (
        df.agg(*agg_exprs).first() for df in (queries, candidates)
    )
    if n_valid < n_candidates:
        logging.getLogger(__name__).warning(
            "%d vectors lack an id or a usable component.", n_candidates - n_valid
        )
    width = min(query_width, candidate_width)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    # Larger shards have higher pruning thresholds, so fill idle cores by splitting the queries, not the candidates.
    n_shards = max(math.ceil(n_candidates * width / block_cells), 1)
    n_blocks = max(
        math.ceil(n_queries * width / block_cells),
        math.ceil(2 * parallelism / n_shards),
    )

    def build_tiles(
        df: DataFrame,
        prefix: str,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        packed = _pack_blocks(df, n_buckets, width).toDF(
            bucket_col, f"{prefix}_ids", f"{prefix}_columns"
        )
        replicated = packed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.repartition(
            min(n_blocks * n_shards, 100 * parallelism), "block", "shard"
        )

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _search_block(
                    *_unpack_block(batch, row, "query"),
                    *_unpack_block(batch, row, "candidate"),
                    k,
                )

    tiles = build_tiles(queries, "query", "block", n_blocks, "shard", n_shards).join(
        build_tiles(candidates, "candidate", "shard", n_shards, "block", n_blocks).hint(
            "merge"
        ),
        ["block", "shard"],
    )
    matches = tiles.mapInArrow(
        search_tiles, "query_id long, vec_id long, score long, excess binary"
    )
    order_by = [
        F.desc("score"),
        F.coalesce("excess", F.lit(_to_sortable_bytes(0))).desc(),
        "vec_id",
    ]
    score = F.when(F.col("excess").isNull(), F.col("score")).alias("score")
    return top_k_per_group(matches, ["query_id"], order_by, k).select(
        "query_id", "rank", "vec_id", score
    )


def _is_valid_vector() -> Column:
    return F.col("vec_id").isNotNull() & ~F.exists(
        "vector", lambda value: value.isNull()
    )


def _pack_blocks(vectors: DataFrame, n_blocks: int, width: int) -> DataFrame:
    """Return one row per block: its index, sorted ids, and a dimensions-by-vectors array in the narrowest dtype."""
    valid_vectors = vectors.where(_is_valid_vector()).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    deduplicated = valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    padded = F.slice(
        F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width
    )
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        columns = (
            table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width).T
        )
        buffer = io.BytesIO()
        np.save(
            buffer,
            np.ascontiguousarray(
                columns, np.min_scalar_type(min(columns.min(), -1 - columns.max()))
            ),
        )
        ids = table["vec_id"].to_numpy()
        return pa.table(
            {"block": table["block"][:1], "ids": [ids], "columns": [buffer.getvalue()]}
        )

    blocks = deduplicated.select(
        block.alias("block"), "vec_id", padded.alias("vector")
    ).groupBy("block")
    return blocks.applyInArrow(pack_block, "block int, ids array<long>, columns binary")


def _unpack_block(
    batch: pa.RecordBatch, row: int, prefix: str
) -> tuple[np.ndarray, np.ndarray]:
    return batch[f"{prefix}_ids"][row].values.to_numpy(), np.load(
        io.BytesIO(batch[f"{prefix}_columns"][row].as_py())
    )


def _search_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches for each query from one block of candidates, which must be sorted by id.

    Candidates whose norms risk overflow are searched separately, so a query may get ``k`` matches from each subset.
    """
    is_large_query, is_large_candidate = (
        np.linalg.norm(matrix, axis=0) >= _MAX_SAFE_NORM
        for matrix in (queries, candidates)
    )
    searches = [
        (_search_bounded, ~is_large_query, ~is_large_candidate),
        (_search_overflow_safe, ~is_large_query, is_large_candidate),
        (_search_overflow_safe, is_large_query, np.ones_like(is_large_candidate)),
    ]
    for search, query_mask, candidate_mask in searches:
        if query_mask.any() and candidate_mask.any():
            query_subset = queries.compress(query_mask, axis=1)
            candidate_subset = candidates.compress(candidate_mask, axis=1)
            yield from search(
                query_ids[query_mask],
                query_subset,
                ids[candidate_mask],
                candidate_subset,
                k,
            )


def _to_sortable_bytes(value: int) -> bytes:
    """Encode an integer as order-preserving bytes, wide enough for any inner product of int64 vectors."""
    return (value + 2**159).to_bytes(20, "big")


def _build_match_batch(
    query_ids: Sequence[int],
    ids: Sequence[int],
    scores: Sequence[int],
    excess: pa.Array,
) -> pa.RecordBatch:
    """Build a record batch of matches. ``scores`` are already clamped to int64, and ``excess`` holds any overflow."""
    columns = [pa.array(column, pa.int64()) for column in (query_ids, ids, scores)]
    return pa.record_batch(
        [*columns, excess.cast(pa.binary())], ["query_id", "vec_id", "score", "excess"]
    )


def _search_overflow_safe(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Search pairs that may overflow: prune using float error bounds, then score with arbitrary-precision integers."""
    float_candidates = candidates.astype(np.float64)
    unit_errors = (
        np.linalg.norm(float_candidates, axis=0)
        * (len(float_candidates) + 4)
        * 2.0**-51
    )
    for query_id, query in zip(query_ids, queries.T):
        active_indices = np.flatnonzero(ids != query_id)
        if len(active_indices) > k:
            estimates = (query @ float_candidates)[active_indices]
            errors = np.linalg.norm(query) * unit_errors[active_indices]
            active_indices = active_indices[
                estimates + errors >= np.partition(estimates - errors, -k)[-k]
            ]
        exact_scores = query.astype(object) @ candidates[:, active_indices].astype(
            object
        )
        top_indices = np.argsort(-exact_scores, kind="stable")[:k]
        scores = [
            min(max(score, -(2**63)), 2**63 - 1) for score in exact_scores[top_indices]
        ]
        excess = [
            _to_sortable_bytes(exact - score) if exact != score else None
            for exact, score in zip(exact_scores[top_indices], scores)
        ]
        yield _build_match_batch(
            np.full(len(top_indices), query_id),
            ids[active_indices[top_indices]],
            scores,
            pa.array(excess),
        )


def _search_bounded(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Run a branch-and-bound search over vectors whose norms are below ``_MAX_SAFE_NORM``."""
    block, matches = VerticalBlock(candidates), []
    for query_id, query in zip(query_ids, queries.T):
        # Fetch k + 1 matches, since the query itself may be among the candidates.
        indices, scores = block.best(query, k + 1)
        non_self = np.flatnonzero(ids[indices] != query_id)[:k]
        matches.append(
            (np.full(len(non_self), query_id), ids[indices[non_self]], scores[non_self])
        )
    columns = [np.concatenate(column) for column in zip(*matches)]
    yield _build_match_batch(*columns, pa.nulls(len(columns[0])))


class VerticalBlock:
    """Candidates stored with one row of ``columns`` per dimension. ``n_products`` counts the components scored."""

    def __init__(self, columns: np.ndarray) -> None:
        self._columns, self.n_products = columns, 0
        self._masses = np.square(columns, dtype=np.int64).sum(axis=0)
        self._largest_mass = int(self._masses.max())

    def _values(
        self, dimensions: np.ndarray, indices: np.ndarray, dtype: type
    ) -> np.ndarray:
        self.n_products += len(dimensions) * len(indices)
        if 8 * len(indices) < len(self._masses):
            return self._columns[dimensions[:, None], indices].astype(dtype)
        rows = self._columns[dimensions]
        return (
            rows if len(indices) == len(self._masses) else rows.take(indices, axis=1)
        ).astype(dtype)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` inner products, highest first; ties go to the lower index."""
        squares = np.square(query, dtype=np.int64)
        dim_order = np.argsort(-squares, kind="stable")
        query_sq_norm = int(squares.sum())
        # Floats multiply much faster than integers, and are exact as long as every sum fits in the mantissa.
        max_sq_norm = max(query_sq_norm, self._largest_mass)
        dtype = (
            np.float32
            if max_sq_norm < 2**24
            else np.float64 if max_sq_norm < 2**53 else np.int64
        )
        query = query.astype(dtype)
        sq_norms = self._masses.astype(dtype)
        active_indices = np.arange(len(sq_norms))
        scores = np.zeros(len(sq_norms), dtype)
        threshold = -np.inf

        for dimensions in np.array_split(
            dim_order, min(_DIMENSION_BLOCKS, len(dim_order))
        ):
            values = self._values(dimensions, active_indices, dtype)
            scores += query[dimensions] @ values
            sq_norms -= np.einsum("dc,dc->c", values, values)
            query_sq_norm -= int(squares[dimensions].sum())
            if len(active_indices) > (shortlist_size := _CANDIDATES_PER_MATCH * k):
                shortlist = active_indices[
                    np.argpartition(scores, -shortlist_size)[-shortlist_size:]
                ]
                threshold = max(
                    threshold,
                    float(
                        np.sort(
                            query[dim_order] @ self._values(dim_order, shortlist, dtype)
                        )[-k]
                    ),
                )
                upper_bounds = scores + math.sqrt(query_sq_norm) * np.sqrt(
                    sq_norms, dtype=np.float64
                )
                if not (
                    keep_mask := upper_bounds >= threshold - max_sq_norm * 1e-12
                ).all():
                    active_indices = active_indices[keep_mask]
                    scores = scores[keep_mask]
                    sq_norms = sq_norms[keep_mask]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return active_indices[top_indices], scores[top_indices].astype(np.int64)
