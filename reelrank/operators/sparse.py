"""NumPy routines that Spark tasks run on Arrow batches, mainly multiplying sparse rows by a sparse matrix."""

from __future__ import annotations

import copy
import functools
import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Cells per result block: enough to amortize NumPy call overhead while using only a few megabytes.
BLOCK_CELLS = 800_000
# Rows with at least this density are cheaper to multiply in dense form, up to a fixed memory budget.
DENSITY_THRESHOLD = 1 / 12
MAX_DENSE_CELLS = 8_000_000
ENTRIES_PER_CHUNK = 12_000
# Processing takes about 100 bytes per entry, so batches of long vectors are split into chunks of this many entries.
BATCH_ENTRIES = 500_000


def block_ranges(rows: int, width: int) -> Iterator[tuple[int, int]]:
    """Split ``rows`` into ``(start, stop)`` ranges of about ``BLOCK_CELLS`` cells each, given ``width`` columns."""
    step = max(1, BLOCK_CELLS // max(width, 1))
    return ((start, min(start + step, rows)) for start in range(0, rows, step))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into slices whose ``sizes`` sum to less than ``max_size``, excluding each slice's first row."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes) // max_size)) + 1
        if sizes.sum() >= max_size
        else ()
    )
    return itertools.starmap(slice, itertools.pairwise([0, *boundaries, len(sizes)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most roughly ``BATCH_ENTRIES`` vector entries in ``column``."""
    for batch in batches:
        sizes = np.asarray(
            pc.list_value_length(pc.struct_field(batch[column], "keys")).fill_null(0)
        )
        yield from filter(
            len, (batch[chunk] for chunk in slice_by_size(sizes, BATCH_ENTRIES))
        )


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start`` to ``start + length - 1`` of every span."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def unnest(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into its parent row indices and its elements."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists)


def nest(lengths: np.ndarray, elements: np.ndarray | pa.Array) -> pa.ListArray:
    """Group consecutive ``elements`` into lists of the given lengths, reversing ``unnest``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), elements
    )


def to_vectors(
    block: np.ndarray,
    keys: np.ndarray,
    mask: np.ndarray,
    is_null: pa.Array | None = None,
) -> pa.Array:
    """Convert the cells selected by ``mask`` to one vector per row; ``keys`` labels the columns of ``block``."""
    cells = np.flatnonzero(mask)
    rows, columns = np.divmod(cells, max(len(keys), 1))
    return SparseRows(len(block), rows, keys[columns], block.take(cells)).to_column(
        is_null
    )


def to_dense_vectors(block: np.ndarray) -> pa.StructArray:
    """Convert each row of ``block`` to a vector with 1-based keys, including zeros."""
    return to_vectors(
        block, np.arange(1, block.shape[1] + 1), np.ones(block.shape, bool)
    )


def scatter_add(
    shape: tuple[int, int],
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray | float,
) -> np.ndarray:
    """Build a dense matrix from coordinates, summing the ``values`` that map to the same cell."""
    matrix = np.zeros(shape)
    np.add.at(matrix.reshape(-1), rows * shape[1] + columns, values)
    return matrix


@dataclass(frozen=True)
class SparseRows:
    """``count`` sparse vectors in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> SparseRows:
        rows, keys = unnest(pc.struct_field(column, "keys"))
        weights = pc.list_flatten(pc.struct_field(column, "weights"))
        return cls(len(column), rows, np.asarray(keys), np.asarray(weights))

    @classmethod
    def of_keys(cls, lists: pa.Array | pa.ChunkedArray) -> SparseRows:
        """Build sparse rows from a column of id lists, with weight 1 for each id."""
        rows, keys = unnest(lists)
        return cls(len(lists), rows, np.asarray(keys), np.ones(len(keys)))

    def to_column(self, is_null: pa.Array | None = None) -> pa.Array:
        offsets = self.offsets.astype(np.int32)
        fields = [
            pa.ListArray.from_arrays(offsets, entries)
            for entries in (self.keys, self.weights)
        ]
        return pa.StructArray.from_arrays(fields, ["keys", "weights"], mask=is_null)

    def where(self, selector: np.ndarray) -> SparseRows:
        return SparseRows(
            self.count, self.rows[selector], self.keys[selector], self.weights[selector]
        )

    def between(self, start: int, stop: int) -> SparseRows:
        span = slice(*np.searchsorted(self.rows, [start, stop]))
        return SparseRows(
            stop - start, self.rows[span] - start, self.keys[span], self.weights[span]
        )

    def take(self, rows: np.ndarray) -> SparseRows:
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = spans(starts, sizes)
        return SparseRows(
            len(rows),
            np.arange(len(rows)).repeat(sizes),
            self.keys[indices],
            self.weights[indices],
        )

    def located(self, ids: pd.Index) -> SparseRows:
        """Replace each key with its position in ``ids``, dropping entries whose key is not found."""
        positions = ids.get_indexer(self.keys)
        return replace(self, keys=positions).where(positions >= 0)

    def transposed(self, num_columns: int) -> SparseRows:
        """Return the transpose: one vector per key from 0 to ``num_columns`` - 1, keyed by row index."""
        order = np.argsort(
            self.keys.astype(np.min_scalar_type(num_columns)), kind="stable"
        )
        return SparseRows(num_columns, self.keys, self.rows, self.weights).where(order)

    def ones(self) -> SparseRows:
        return replace(self, weights=np.ones(len(self.keys)))

    def lengths(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.rows, self.weights**2, self.count))

    def unit(self) -> SparseRows:
        norms = self.lengths()
        norms[norms == 0] = 1
        return replace(self, weights=self.weights / norms[self.rows])

    def sizes(self) -> np.ndarray:
        if self.rows.dtype == np.intp:
            return np.bincount(self.rows, minlength=self.count)
        # np.bincount upcasts narrow dtypes, so count in chunks to limit peak memory.
        return sum(
            np.bincount(chunk, minlength=self.count)
            for chunk in np.array_split(self.rows, 8)
        )

    @functools.cached_property
    def offsets(self) -> np.ndarray:
        """CSR row pointers: the start offset of each row, followed by the end offset of the last."""
        return np.concatenate([[0], np.cumsum(self.sizes())])


def unpack_vectors(
    table: pa.Table, column: str, ids: pd.Index, unit: bool = False
) -> SparseRows:
    """Load a large vector ``column`` in chunks, mapping keys to positions in ``ids`` using the smallest dtype."""
    nnz = pc.sum(
        pc.list_value_length(pc.struct_field(table[column], "keys")), min_count=0
    ).as_py()
    parts = (
        SparseRows.of(batch[column])
        for batch in split_batches(table.to_batches(), column)
    )
    return concat_sparse_rows(
        ((part.unit() if unit else part).located(ids) for part in parts),
        len(table),
        len(ids),
        nnz,
    )


def concat_sparse_rows(
    parts: Iterable[SparseRows], num_rows: int, width: int, max_entries: int
) -> SparseRows:
    """Concatenate ``parts`` totaling ``num_rows`` rows and at most ``max_entries``, with keys below ``width``."""
    rows, keys = (
        np.empty(max_entries, np.min_scalar_type(dim)) for dim in (num_rows, width)
    )
    weights = np.empty(max_entries)
    row_offset = 0
    end = 0
    for part in parts:
        start, end = end, end + len(part.keys)
        rows[start:end], keys[start:end], weights[start:end] = (
            row_offset + part.rows,
            part.keys,
            part.weights,
        )
        row_offset += part.count
    return SparseRows(num_rows, rows[:end], keys[:end], weights[:end])


class SparseMatrix:
    """A sparse matrix with columns 0 to ``width`` - 1. Its ``rows`` are indexed by ``ids`` if given, else by position.

    Rating data has a short head of very dense rows and a long tail. The head is also stored in dense form for BLAS.
    """

    def __init__(
        self,
        rows: SparseRows,
        width: int,
        ids: np.ndarray | None = None,
        dense_share: float = DENSITY_THRESHOLD,
    ) -> None:
        self._rows = rows
        self.width = width
        self.ids = None if ids is None else pd.Index(ids)
        self._sizes = np.diff(rows.offsets)
        dense_rows = np.flatnonzero(self._sizes >= max(width * dense_share, 1))
        dense_rows = dense_rows[
            np.argsort(-self._sizes[dense_rows], kind="stable")[
                : MAX_DENSE_CELLS // max(width, 1)
            ]
        ]
        self._slots = np.full(rows.count, -1)
        self._head = np.empty((len(dense_rows), width))
        self._slots[dense_rows] = np.arange(len(dense_rows))
        for chunk in slice_by_size(self._sizes[dense_rows], BATCH_ENTRIES):
            head = rows.take(dense_rows[chunk])
            self._head[chunk] = scatter_add(
                (head.count, width), head.rows, head.keys, head.weights
            )

    def mapped(self, func: Callable[[np.ndarray], np.ndarray]) -> SparseMatrix:
        """Return a copy with ``func`` applied element-wise. ``func`` must map zero to zero."""
        result = copy.copy(self)
        result._head, result._rows = func(self._head), replace(
            self._rows, weights=func(self._rows.weights)
        )
        return result

    def absolute(self) -> SparseMatrix:
        return self.mapped(np.abs) if self._rows.weights.min(initial=0) < 0 else self

    def multiply(self, left: SparseRows) -> np.ndarray:
        """Return the product of ``left`` and this matrix as a dense array."""
        left = left if self.ids is None else left.located(self.ids)
        slots = self._slots[left.keys]
        product = self._head_product(
            SparseRows(left.count, left.rows, slots, left.weights).where(slots >= 0)
        )
        if (in_tail := (slots < 0) & (self._sizes[left.keys] > 0)).any():
            self._add_tail(product, left.where(in_tail))
        return product

    def _head_product(self, left: SparseRows) -> np.ndarray:
        shape = (left.count, len(self._head))
        if (
            len(left.keys) >= DENSITY_THRESHOLD * shape[0] * shape[1]
            or self._head.size * left.count <= MAX_DENSE_CELLS
        ):
            return scatter_add(shape, left.rows, left.keys, left.weights) @ self._head
        product = np.empty((left.count, self.width))
        for row, (start, stop) in zip(
            product, itertools.pairwise(left.offsets.tolist())
        ):
            np.dot(
                left.weights[start:stop],
                self._head.take(left.keys[start:stop], axis=0),
                out=row,
            )
        return product

    def _add_tail(self, product: np.ndarray, left: SparseRows) -> None:
        """Accumulate ``product[row] += weight * matrix[key]`` in place, in chunks of bounded size."""
        sizes = self._sizes[left.keys]
        for chunk in slice_by_size(sizes, ENTRIES_PER_CHUNK):
            indices = spans(self._rows.offsets[left.keys[chunk]], sizes[chunk])
            cells = np.repeat(left.rows[chunk] * self.width, sizes[chunk])
            cells += self._rows.keys.take(indices)
            values = np.repeat(left.weights[chunk], sizes[chunk])
            values *= self._rows.weights.take(indices)
            np.add.at(product.reshape(-1), cells, values)


@dataclass(frozen=True)
class DenseMatrix:
    """An alternative to ``SparseMatrix`` for dense data. ``cells`` stores no keys and is never copied in full."""

    cells: np.ndarray
    ids: pd.Index
    drops_signs: bool = False

    def absolute(self) -> DenseMatrix:
        return replace(self, drops_signs=self.cells.min(initial=0) < 0)

    def multiply(self, left: SparseRows) -> np.ndarray:
        """Return the product of ``left`` and this matrix as a dense array."""
        left, product = left.located(self.ids), np.zeros(
            (left.count, self.cells.shape[1])
        )
        for row, (row_start, row_end) in zip(
            product, itertools.pairwise(left.offsets.tolist())
        ):
            for start, stop in block_ranges(row_end - row_start, len(row)):
                chunk = slice(row_start + start, row_start + stop)
                cells = self.cells.take(left.keys[chunk], axis=0)
                row += left.weights[chunk] @ (
                    np.abs(cells, out=cells) if self.drops_signs else cells
                )
        return product


def to_column_matrix(
    vectors: SparseRows, dense_share: float = DENSITY_THRESHOLD
) -> SparseMatrix:
    """Build a matrix with ``vectors`` as its columns, so that ``multiply`` computes dot products with them."""
    codes, ids = pd.factorize(vectors.keys)
    return SparseMatrix(
        replace(vectors, keys=codes).transposed(len(ids)),
        vectors.count,
        ids,
        dense_share,
    )
