"""Vector sums, either grouped by key or over the movies in each row, as used for user profiles and factors."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.side_tables import Kernel, SideTable, extend_schema
from reelrank.operators.sparse import (
    SparseMatrix,
    SparseRows,
    block_ranges,
    split_batches,
    scatter_add,
    to_vectors,
)


def _sum_consecutive_rows(
    table: pa.Table, key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the vectors of consecutive rows with equal ``key_cols``, producing one row per group."""
    keys = np.array([table[name] for name in key_cols])
    is_group_start = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
    vectors = {
        name: SparseRows.of(table[name]) for name in table.column_names[len(key_cols) :]
    }
    entries = next(iter(vectors.values()))
    group_starts = np.flatnonzero(is_group_start)
    group_ids, (col_indices, vector_keys) = (np.cumsum(is_group_start) - 1)[
        entries.rows
    ], pd.factorize(entries.keys, sort=True)
    for start, stop in block_ranges(len(group_starts), len(vector_keys)):
        block = slice(*np.searchsorted(group_ids, [start, stop]))
        scatter_args = (
            (stop - start, len(vector_keys)),
            group_ids[block] - start,
            col_indices[block],
        )
        present = np.zeros(scatter_args[0], bool)
        present[scatter_args[1:]] = True
        sums = [
            to_vectors(
                scatter_add(*scatter_args, vec.weights[block]), vector_keys, present
            )
            for vec in vectors.values()
        ]
        yield pa.record_batch(
            [*keys[:, group_starts[start:stop]], *sums], table.column_names
        )


def sum_vectors_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group by the bigint ``key_cols`` and sum every other column as a sparse vector.

    All vectors within a row must have the same keys. Vectors are shuffled in packed form, which is much cheaper
    than exploding them to one row per entry, and are summed batch by batch.
    """
    vector_cols = df.drop(*key_cols).columns

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in split_batches(batches, vector_cols[0]):
            tables = [pa.Table.from_batches([chunk]) for chunk in (*carryover, batch)]
            *completed, last_batch = _sum_consecutive_rows(
                pa.concat_tables(tables, promote_options="permissive"), key_cols
            )
            yield from (*completed, last_batch[:-1])
            carryover = [last_batch[-1:]]
        yield from carryover

    sorted_df = (
        df.select(*key_cols, *vector_cols)
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols)
    )
    return sorted_df.mapInArrow(sum_partition, sorted_df.schema.toNullable())


def _build_movie_matrix(
    movies: pa.Table, movie_vectors: SparseRows
) -> tuple[SparseMatrix, np.ndarray]:
    """Return the vectors as a sparse matrix indexed by movie ID, and the vector key of each matrix column."""
    keys, col_indices = np.unique(movie_vectors.keys, return_inverse=True)
    return (
        SparseMatrix(
            replace(movie_vectors, keys=col_indices),
            len(keys),
            np.asarray(movies["movie_id"]),
        ),
        keys,
    )


def _compute_weighted_sums(
    batches: Iterable[pa.RecordBatch], movies: pa.Table, column: str, name: str
) -> Iterator[pa.RecordBatch]:
    matrix, keys = _build_movie_matrix(movies, SparseRows.of(movies[column]))
    for batch in batches:
        for start, stop in block_ranges(batch.num_rows, matrix.width):
            block = batch[start:stop]
            sums = matrix.multiply(SparseRows.of(block[name]))
            sum_vectors = to_vectors(
                sums, keys, sums != 0, is_null=block[name].is_null()
            )
            yield block.set_column(block.column_names.index(name), name, sum_vectors)


class WeightedSum:
    """Replaces the movie weights in column ``name`` with the weighted sum of those movies' ``column`` vectors.

    A null vector stays null.
    """

    def __init__(self, name: str, movies: SideTable, column: str) -> None:
        self.name, self.movies = name, movies
        self.kernel: Kernel = functools.partial(
            _compute_weighted_sums, column=column, name=name
        )

    def apply(self, df: DataFrame, key_col: str) -> DataFrame:
        return self.movies.look_up(
            df,
            [key_col],
            F.col(f"{self.name}.keys"),
            self.kernel,
            df.schema.toNullable(),
        )


def with_cosine_sum(
    lists: DataFrame, key_cols: Sequence[str], movies: SideTable, column: str
) -> DataFrame:
    """Add ``cosine_sum``, the sum of pairwise cosine similarities among each list's distinct ``movie_ids``.

    Pairs are never enumerated: for n unit vectors, the result is (squared norm of their sum - n) / 2.
    ``key_cols`` must uniquely identify the rows of ``lists``, and ``movies`` must not contain zero vectors.
    """

    def compute_cosine_sums(
        batches: Iterable[pa.RecordBatch], table: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        matrix, _ = _build_movie_matrix(table, SparseRows.of(table[column]).unit())
        for batch in batches:
            list_items = SparseRows.of_keys(batch["movie_ids"])
            list_items = list_items.where(matrix.ids.get_indexer(list_items.keys) >= 0)
            squared_norms = np.empty(batch.num_rows)
            for start, stop in block_ranges(batch.num_rows, matrix.width):
                sums = matrix.multiply(list_items.between(start, stop))
                squared_norms[start:stop] = np.vecdot(sums, sums)
            yield batch.append_column(
                "cosine_sum", pa.array((squared_norms - list_items.sizes()) / 2)
            )

    return movies.look_up(
        lists,
        key_cols,
        F.col("movie_ids"),
        compute_cosine_sums,
        extend_schema(lists, "cosine_sum double"),
    )
