"""The model scoring interface: score a small block of rows against a task's shard of candidates."""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.numeric import DECIMALS, NOISE_TOLERANCE
from reelrank.operators.sparse import (
    DENSITY_THRESHOLD,
    DenseMatrix,
    SparseMatrix,
    SparseRows,
    block_ranges,
    unpack_vectors,
)


class Score(ABC):
    """A scoring function over all (row, candidate) pairs. Subclasses are frozen dataclasses."""

    # Scores equal to this many decimals are tied, and ties are broken by lowest id.
    decimals = DECIMALS
    # Whether each row's scores are min-max scaled over all candidates, and the span below which they become 0.
    is_scaled = False
    min_span = 0.0
    # Whether the raw score is a purely element-wise function of the ``parts``.
    is_blend = False

    @property
    def parts(self) -> Sequence[Score]:
        """The component scores that ``compute`` reads from the block."""
        return ()

    @property
    def scalings(self) -> int:
        """The nesting depth of min-max scaling steps in this score."""
        return self.is_scaled + max((part.scalings for part in self.parts), default=0)

    def widest_span(self, block: Block) -> np.ndarray | float:
        """Return an upper bound on the span of each row's raw scores over the whole catalog.

        A tighter bound produces shorter partial lists.
        """
        return np.inf

    @abstractmethod
    def compute(self, block: Block) -> np.ndarray:
        """Return a newly allocated matrix of raw scores for every row and candidate of ``block``."""


ScoreBoundColumns = Mapping[Score, tuple[str, str]]


def flatten_scores(scores: Iterable[Score]) -> list[Score]:
    """Return ``scores`` and all their nested components, deduplicated."""
    return list(
        dict.fromkeys(
            node for score in scores for node in (*flatten_scores(score.parts), score)
        )
    )


class _CacheMixin:
    def __init__(self) -> None:
        self._built: dict[Hashable, Any] = {}

    def cached(self, name: Hashable, build: Callable[[], Any]) -> Any:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]


class Shard(_CacheMixin):
    """A task's candidates, sorted by id, with cached lookup structures.

    Rows of ``table`` flagged as ``listed`` define the candidates. The other rows supply additional vector columns.
    """

    def __init__(self, table: pa.Table, key: str) -> None:
        super().__init__()
        self._table = table
        self._listed = table.filter(table["listed"]).sort_by(key)
        self.ids = pd.Index(np.asarray(self._listed[key]))
        self._row_ids = np.asarray(table[key])

    def values(self, column: str) -> np.ndarray:
        return self.cached(column, lambda: np.asarray(self._listed[column]))

    def index(
        self, column: str, unit: bool = False, dense_share: float = DENSITY_THRESHOLD
    ) -> SparseMatrix:
        """Return an inverted index of the candidate vectors in ``column``, for dot products via ``multiply``."""

        def build() -> SparseMatrix:
            keys = pd.Index(
                np.asarray(
                    pc.unique(
                        pc.list_flatten(pc.struct_field(self._table[column], "keys"))
                    )
                )
            )
            candidate_indices = self.ids.get_indexer(self._row_ids).astype(
                np.min_scalar_type(-len(self.ids) - 1)
            )
            vectors = unpack_vectors(self._table, column, keys, unit)
            vectors = replace(
                vectors, count=len(self.ids), rows=candidate_indices[vectors.rows]
            )
            vectors = vectors.where(vectors.rows >= 0)
            vectors = vectors.transposed(len(keys))
            return SparseMatrix(vectors, len(self.ids), keys.values, dense_share)

        return self.cached((column, unit), build)

    def hold(self, similarities: SparseMatrix | DenseMatrix) -> None:
        """Cache ``similarities`` that were loaded separately from the table."""
        self._built["similarities"] = similarities

    def similarities(self) -> SparseMatrix | DenseMatrix:
        """Return the matrix of joined ``similar`` vectors. ``multiply`` yields their weighted sum per candidate."""

        def build() -> SparseMatrix:
            vectors = unpack_vectors(self._table, "similar", self.ids)
            nonempty_rows = np.flatnonzero(sizes := vectors.sizes())
            rows = np.arange(len(nonempty_rows), dtype=vectors.rows.dtype).repeat(
                sizes[nonempty_rows]
            )
            vectors = replace(vectors, count=len(nonempty_rows), rows=rows)
            return SparseMatrix(vectors, len(self.ids), self._row_ids[nonempty_rows])

        return self.cached("similarities", build)


class Batch(_CacheMixin):
    """An Arrow record batch from Spark. Each column is unpacked once and shared by all of the batch's blocks.

    With multiple shards, ``bounds`` maps each scaled score to the columns holding its global minimum and maximum.
    """

    def __init__(
        self, rows: pa.RecordBatch, shard: Shard | None, bounds: ScoreBoundColumns
    ) -> None:
        super().__init__()
        self.rows = rows
        self.shard = shard
        self.bounds = bounds

    def blocks(self) -> Iterator[Block]:
        ranges = block_ranges(
            self.rows.num_rows if len(self.shard.ids) else 0, len(self.shard.ids)
        )
        return (Block(self, start, stop) for start, stop in ranges)

    def vectors(self, column: str) -> SparseRows:
        return self.cached(column, lambda: SparseRows.of(self.rows[column]))

    def cells(self, column: str) -> SparseRows:
        return self.cached(
            column,
            lambda: SparseRows.of_keys(self.rows[column]).located(self.shard.ids),
        )


class Block(_CacheMixin):
    """A slice of a batch, scored against a shard.

    ``block[score]`` returns the final score matrix, which is cached and must not be mutated.
    """

    def __init__(self, batch: Batch, start: int, stop: int) -> None:
        super().__init__()
        self._batch = batch
        self.start = start
        self.stop = stop
        self.rows = batch.rows[start:stop]
        self.shard = batch.shard

    @functools.cached_property
    def shape(self) -> tuple[int, int]:
        return self.stop - self.start, len(self.shard.ids)

    def __getitem__(self, score: Score) -> np.ndarray:
        def compute_final_scores() -> np.ndarray:
            values = score.compute(self)
            if score.is_scaled:
                low, span = self.scale(score, values)
                values -= low[:, None]
                values /= span[:, None]
            return values

        return self.cached(score, compute_final_scores)

    def raw(self, score: Score) -> np.ndarray:
        return score.compute(self)

    def ids(self, flat_indices: np.ndarray) -> np.ndarray:
        """Return the candidate ids for ``flat_indices`` into the score matrix."""
        return self.shard.ids.values[flat_indices % self.shape[1]]

    def excluded(self) -> tuple[np.ndarray, ...]:
        return self.cells("excluded")

    def scale(
        self, score: Score, raw_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's minimum and span. A constant row gets an infinite span, which scales it to 0."""
        if score in self._batch.bounds:
            low, high = (
                np.asarray(self.rows[name]) for name in self._batch.bounds[score]
            )
        else:
            low = raw_scores.min(axis=1)
            high = raw_scores.max(axis=1)
        span = high - low
        return low, np.where(
            (span <= NOISE_TOLERANCE * np.abs(high)) | (span < score.min_span),
            np.inf,
            span,
        )

    def vectors(self, column: str) -> SparseRows:
        return self._batch.vectors(column).between(self.start, self.stop)

    def cells(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Convert a column of candidate id lists to row and column indices into the score matrix."""
        entries = self._batch.cells(column).between(self.start, self.stop)
        return entries.rows, entries.keys
