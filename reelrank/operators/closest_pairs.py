"""Exact top-k neighbor search for the query vectors in one tile.

The cosine similarity of two preference vectors is at most the sum of their same-sign products. This upper bound is
computed first, with each product quantized upward to one byte, using a lookup table for common movies and posting
lists for rare ones. Exact cosines are computed only for the few pairs whose bound reaches the query's threshold.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from reelrank.functions.numeric import DECIMALS, MIN_NONZERO
from reelrank.operators.sparse import SparseRows, slice_by_size, spans

# Number of most-rated movies included in the product lookup table.
COMMON_MOVIES = 300
# Quantization levels for one side's weights in that table, and for all products. Both are rounded up.
WEIGHT_STEPS, PRODUCT_STEPS = 24, 160
# Number of vectors (columns) per lookup table, reduced if their movie index would exceed the cell limit.
COLUMNS, INDEX_CELLS = 512, 32_000_000
# Number of upper bounds that fit in the CPU cache.
BOUNDS_AT_ONCE = 200_000
PAIRS_AT_ONCE = 16_000

_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _posting_list_keys(tastes: SparseRows) -> np.ndarray:
    return 2 * tastes.keys + (tastes.weights > 0)


def _count_common_movies(tastes: SparseRows) -> np.ndarray:
    return np.bincount(tastes.rows[tastes.keys < COMMON_MOVIES], minlength=tastes.count)


def _shuffle_items(items: list) -> list:
    """Shuffle deterministically. Thresholds rise fastest when vectors of different lengths are interleaved."""
    return [items[i] for i in np.random.default_rng(0).permutation(len(items))]


def _find_true_indices(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a mostly false mask, scanning eight elements at a time."""
    words = np.flatnonzero(mask.view(np.uint64) != 0)
    offsets = np.flatnonzero(mask.view(np.uint64).take(words).view(bool))
    return 8 * words[offsets >> 3] + (offsets & 7)


class _RowGroup:
    """The ``rows`` of ``tastes`` that share a common-movie count, encoded for comparison with any ``_ColumnBlock``."""

    def __init__(self, tastes: SparseRows, rows: np.ndarray) -> None:
        self.rows, subset = rows, tastes.take(rows)
        is_common = subset.keys < COMMON_MOVIES
        posting_keys = _posting_list_keys(subset).astype(np.int32)
        weights = np.abs(subset.weights)
        steps = np.minimum(weights * WEIGHT_STEPS, WEIGHT_STEPS - 1).astype(np.int32)
        self.codes = (
            (posting_keys[is_common] * WEIGHT_STEPS + steps[is_common])
            .reshape(len(rows), -1)
            .T.copy()
        )
        self.rare = SparseRows(
            len(rows),
            subset.rows.astype(np.int32),
            posting_keys,
            weights * PRODUCT_STEPS,
        ).where(~is_common)
        squared_norms = np.bincount(
            subset.rows,
            np.where(is_common, (steps + 1) / WEIGHT_STEPS, weights) ** 2,
            len(rows),
        )
        self.sum_type = np.min_scalar_type(
            int(np.max(PRODUCT_STEPS * np.sqrt(squared_norms) + subset.sizes())) + 1
        )


class _ColumnBlock:
    """Up to ``width`` preference vectors, with their product lookup table, posting lists and movie index."""

    def __init__(self, tastes: SparseRows, num_movies: int, width: int) -> None:
        common = tastes.where(tastes.keys < COMMON_MOVIES)
        upper_edges = np.arange(1, WEIGHT_STEPS + 1) / WEIGHT_STEPS
        products = np.zeros((2 * COMMON_MOVIES, WEIGHT_STEPS, width), np.uint8)
        products[_posting_list_keys(common), :, common.rows] = (
            np.abs(common.weights)[:, None] * upper_edges * PRODUCT_STEPS + 1
        )
        self._products = products.reshape(-1, width)
        self._width = width
        self._postings = tastes.where(np.argsort(_posting_list_keys(tastes)))
        self._lengths = np.bincount(
            _posting_list_keys(tastes), minlength=2 * num_movies
        )
        self._stops, self._strengths = self._lengths.cumsum(), np.abs(
            self._postings.weights
        )
        self._entries = np.zeros((num_movies, width), np.int32)
        self._weights = np.append(0, tastes.weights)
        self._entries[tastes.keys, tastes.rows] = np.arange(1, len(self._weights))
        self._sums, self._terms = np.empty(
            (2, BOUNDS_AT_ONCE // width, width), np.uint8
        )

    def reached(
        self, group: _RowGroup, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column of each pair whose upper bound reaches ``thresholds``, in ``PRODUCT_STEPS`` units."""
        terms = self._terms[: len(group.rows)]
        rare = group.rare
        bounds = self._sums[: len(group.rows)].astype(group.sum_type, copy=False)
        bounds.fill(0)
        for codes in group.codes:
            bounds += self._products.take(codes, axis=0, out=terms, mode="clip")
        lengths = self._lengths.take(rare.keys)
        for chunk in slice_by_size(lengths, BOUNDS_AT_ONCE):
            entries = np.arange(chunk.stop - chunk.start).repeat(lengths[chunk])
            matches = (
                self._stops.take(rare.keys[chunk]) - lengths[chunk].cumsum()
            ).take(entries) + np.arange(len(entries))
            cells = (rare.rows[chunk] * self._width).take(
                entries
            ) + self._postings.rows.take(matches)
            products = (
                rare.weights[chunk].take(entries) * self._strengths.take(matches)
            ).astype(group.sum_type) + 1
            np.add.at(bounds.reshape(-1), cells, products)
        local_rows, columns = np.divmod(
            _find_true_indices(
                np.greater_equal(bounds, thresholds, out=terms.view(bool))
            ),
            self._width,
        )
        return group.rows[local_rows], columns

    def cosines(
        self, tastes: SparseRows, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute the exact cosine similarity of each (row, column) pair. All ``rows`` must be non-empty."""
        sizes = tastes.offsets[rows + 1] - tastes.offsets[rows]
        cosines = np.empty(len(rows))
        for chunk in slice_by_size(sizes, BOUNDS_AT_ONCE):
            entries = spans(tastes.offsets[rows[chunk]], sizes[chunk])
            cells = tastes.keys.take(entries) * self._width + columns[chunk].repeat(
                sizes[chunk]
            )
            products = tastes.weights.take(entries) * self._weights.take(
                self._entries.take(cells)
            )
            cosines[chunk] = np.add.reduceat(
                products, sizes[chunk].cumsum() - sizes[chunk]
            )
        return cosines


def _find_candidate_pairs(
    short: SparseRows,
    long: SparseRows,
    min_gap: int,
    get_thresholds: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[_Pairs]:
    """Yield both row indices and the cosine of each pair whose upper bound reaches its threshold.

    Computing a bound costs one addition per common movie in the ``short`` vector, so a pair is included only if
    the ``long`` vector has at least ``min_gap`` more common movies.
    """
    num_movies, short_counts, long_counts = 1 + max(
        short.keys.max(), long.keys.max()
    ), *map(_count_common_movies, (short, long))
    width = 8 * max(1, min(COLUMNS, INDEX_CELLS // num_movies, long.count + 7) // 8)
    step = BOUNDS_AT_ONCE // width
    rows_by_count = pd.Series(short_counts).groupby(short_counts).indices.values()
    groups = _shuffle_items(
        [
            _RowGroup(short, rows[i : i + step])
            for rows in rows_by_count
            for i in range(0, len(rows), step)
        ]
    )
    for long_rows in _shuffle_items(
        np.split(
            np.argsort(long_counts, kind="stable"), range(width, long.count, width)
        )
    ):
        block = _ColumnBlock(long.take(long_rows), num_movies, width)
        padded_rows = np.resize(long_rows, width)
        eligible = [
            group
            for group in groups
            if len(group.codes) + min_gap <= long_counts[long_rows[-1]]
        ]
        pending = []
        num_pending = 0
        for group in eligible:
            pending.append(
                block.reached(group, get_thresholds(group.rows, padded_rows))
            )
            if (
                num_pending := num_pending + len(pending[-1][0])
            ) > PAIRS_AT_ONCE or group is eligible[-1]:
                (rows, columns), pending, num_pending = (
                    map(np.concatenate, zip(*pending)),
                    [],
                    0,
                )
                has_min_gap = (
                    short_counts[rows] + min_gap <= long_counts[long_rows[columns]]
                )
                rows, columns = rows[has_min_gap], columns[has_min_gap]
                yield rows, long_rows[columns], block.cosines(short, rows, columns)


class _TopKAccumulator:
    """Tracks the running top ``k`` per query and the quantized upper bound ``needed`` to qualify for it.

    Each sort key in ``merits`` packs the rounded cosine and candidate row into one integer, so ties favor the lower row.
    """

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self.floors, self.needed = thresholds, self._steps(thresholds)
        self.merits = np.zeros((len(thresholds), k), np.int64)
        self.cosines = np.zeros((len(thresholds), k))
        self._offers, self._n_offers = [], 0

    @staticmethod
    def _steps(thresholds: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.ceil((thresholds - 4 * MIN_NONZERO) * PRODUCT_STEPS), 1
        ).astype(np.uint8)

    def offer(
        self, queries: np.ndarray, candidates: np.ndarray, cosines: np.ndarray
    ) -> None:
        sort_keys = (
            np.floor(cosines * 10.0**DECIMALS + 0.5).astype(np.int64) << 32
        ) - candidates
        (accepted,) = (
            (cosines >= self.floors[queries]) & (sort_keys > self.merits[queries, -1])
        ).nonzero()
        self._offers.append((queries[accepted], sort_keys[accepted], cosines[accepted]))
        self._n_offers += len(accepted) + len(queries) // 16
        if self._n_offers > PAIRS_AT_ONCE:
            self.settle()

    def settle(self) -> None:
        if not self._offers:
            return
        (queries, sort_keys, cosines), k = (
            map(np.concatenate, zip(*self._offers)),
            self.merits.shape[1],
        )
        (rows, queries), self._offers, self._n_offers = pd.factorize(queries), [], 0
        rows = np.append(rows, np.arange(len(queries)).repeat(k)).astype(
            np.min_scalar_type(len(queries))
        )
        sort_keys = np.append(sort_keys, self.merits[queries])
        cosines = np.append(cosines, self.cosines[queries])
        order = np.argsort(-sort_keys, kind="stable")
        counts = np.bincount(rows)
        top_k = order[
            np.argsort(rows[order], kind="stable")[
                (counts.cumsum() - counts)[:, None] + np.arange(k)
            ]
        ]
        self.merits[queries], self.cosines[queries] = sort_keys[top_k], cosines[top_k]
        self.needed[queries] = np.maximum(
            self.needed[queries], self._steps(self.cosines[queries, -1])
        )


def find_top_k_neighbors(
    queries: SparseRows,
    candidates: SparseRows,
    self_indices: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> SparseRows:
    """Return each query's top ``k`` cosines that reach its threshold, keyed by candidate row, highest first.

    Both inputs are unit vectors, or slices of them, over movies indexed from 0 by descending rating count.
    ``self_indices`` gives each query's own row in ``candidates``, or -1 if absent, to exclude self-matches.
    """
    top_k = _TopKAccumulator(thresholds, k)
    if k and len(queries.keys) and len(candidates.keys):
        forward_pairs = _find_candidate_pairs(
            queries, candidates, 1, lambda rows, _: top_k.needed[rows, None]
        )
        reverse_pairs = _find_candidate_pairs(
            candidates, queries, 0, lambda _, rows: top_k.needed[rows]
        )
        for rows, matches, cosines in itertools.chain(
            forward_pairs,
            ((rows, matches, scores) for matches, rows, scores in reverse_pairs),
        ):
            top_k.offer(
                rows, matches, np.where(self_indices[rows] == matches, 0, cosines)
            )
        top_k.settle()
    is_filled = top_k.merits > 0
    rows = np.arange(queries.count).repeat(is_filled.sum(axis=1))
    return SparseRows(
        queries.count, rows, -top_k.merits[is_filled] % 2**32, top_k.cosines[is_filled]
    )
