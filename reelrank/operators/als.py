"""Alternating least squares for explicit ratings and implicit feedback (Hu, Koren and Volinsky, 2008).

``pyspark.ml``'s ALS supports only 32-bit ids and collects all raters of a movie in one task. Here, each task solves
for its own users and accumulates their terms into each movie's normal equations, so even a movie rated by every user
costs one small matrix per task. Only these partial sums are shuffled; user factors are never stored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.operators.factor_tables import (
    to_factor_matrix,
    compute_gram_matrix,
    random_factors,
)
from reelrank.operators.side_tables import (
    SideTable,
    bucket,
    extend_schema,
    choose_num_partitions,
)
from reelrank.operators.sparse import SparseRows, slice_by_size, nest, to_dense_vectors
from reelrank.runtime import materialize

# A task stores the normal equations of every movie in its shard, which take far more memory than the factors.
MOVIES_PER_SHARD = 100_000
# Users are solved in chunks whose equations and terms total roughly this many elements.
MAX_BATCH_ELEMENTS = 2_000_000


@dataclass(frozen=True)
class Objective:
    """Squared error with L2 ``regularization``, scaled by the number of observations for each factor vector.

    Without ``confidence`` (explicit feedback), the history weights are the targets and missing entries are
    ignored. With it (implicit feedback), the target is 1 for observed entries and 0 for missing ones, and an
    observed entry is weighted by ``1 + confidence * weight`` relative to a missing one.
    """

    regularization: float
    confidence: float | None = None
    factors: int = 20
    iterations: int = 6
    seed: int = 42

    def equations(
        self,
        row_indices: np.ndarray,
        num_rows: int,
        fixed_factors: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Build the normal equations ``[A | b]`` for ``num_rows`` users or movies from each entry's fixed factors."""
        if self.confidence is None:
            terms = np.column_stack([fixed_factors, weights])
        else:
            terms = np.column_stack(
                [
                    fixed_factors * (self.confidence * weights)[:, None],
                    1 + self.confidence * weights,
                ]
            )
        order = np.argsort(row_indices, kind="stable")
        sizes = np.bincount(row_indices, minlength=num_rows)
        starts = np.cumsum(sizes) - sizes
        result = sizes[:, None, None] * (
            self.regularization * np.eye(self.factors, self.factors + 1)
        )
        for size in np.unique(sizes[sizes > 0]):
            same_size_rows = np.flatnonzero(sizes == size)
            entries = order[starts[same_size_rows, None] + np.arange(size)]
            result[same_size_rows] += (
                fixed_factors[entries].transpose(0, 2, 1) @ terms[entries]
            )
        return result


def _solve_normal_equations(equations: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """Solve each system after adding ``unseen``, the shared term for missing entries. Empty rows get zero factors."""
    matrices = equations[:, :, :-1] + (unseen + 1e-12 * np.eye(len(unseen)))
    return np.linalg.solve(matrices, equations[:, :, -1:])[:, :, 0]


def _solve_user_factors(
    batches: Iterable[pa.RecordBatch],
    movies: pa.Table,
    objective: Objective,
    unseen: np.ndarray,
) -> Iterator[tuple[pa.RecordBatch, SparseRows, np.ndarray]]:
    movie_ids = pd.Index(np.asarray(movies["movie_id"]))
    movie_factors = to_factor_matrix(movies, objective.factors)
    for batch in batches:
        ratings = SparseRows.of(batch["history"]).located(movie_ids)
        # Each rating needs one row of terms, and each user needs a full matrix.
        num_elements = (ratings.sizes() + objective.factors) * (objective.factors + 1)
        for row_slice in slice_by_size(num_elements, MAX_BATCH_ELEMENTS):
            chunk = ratings.between(row_slice.start, row_slice.stop)
            equations = objective.equations(
                chunk.rows, chunk.count, movie_factors[chunk.keys], chunk.weights
            )
            yield batch[row_slice], chunk, _solve_normal_equations(equations, unseen)


def _build_movie_equations(
    batches: Iterable[pa.RecordBatch],
    movies: pa.Table,
    objective: Objective,
    unseen: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield this task's partial sums of each movie's equations. A null id marks the term shared by all movies."""
    totals = np.zeros((movies.num_rows + 1, objective.factors, objective.factors + 1))
    for _, ratings, user_factors in _solve_user_factors(
        batches, movies, objective, unseen
    ):
        codes, movie_rows = pd.factorize(ratings.keys)
        totals[movie_rows] += objective.equations(
            codes, len(movie_rows), user_factors[ratings.rows], ratings.weights
        )
        if objective.confidence is not None:
            totals[-1, :, :-1] += user_factors.T @ user_factors
    nonzero = np.flatnonzero(totals[:, 0, 0])
    ids = pa.concat_arrays(
        [movies["movie_id"].combine_chunks(), pa.nulls(1, pa.int64())]
    ).take(nonzero)
    yield pa.record_batch(
        {
            "movie_id": ids,
            "sums": nest(
                np.full(len(nonzero), totals[0].size), totals[nonzero].ravel()
            ),
        }
    )


def _solve_movie_factors(
    batches: Iterable[pa.RecordBatch], rank: int
) -> pa.RecordBatch:
    totals: dict[int | None, np.ndarray] = {None: np.zeros((rank, rank + 1))}
    for batch in batches:
        partial_sums = np.asarray(batch["sums"].flatten()).reshape(-1, rank, rank + 1)
        for movie_id, partial_sum in zip(batch["movie_id"].to_pylist(), partial_sums):
            totals[movie_id] = totals.get(movie_id, 0.0) + partial_sum
    gram_matrix = totals.pop(None)[:, :-1]
    factors = _solve_normal_equations(
        np.reshape(list(totals.values()), (-1, rank, rank + 1)), gram_matrix
    )
    return pa.record_batch(
        {
            "movie_id": pa.array(list(totals), pa.int64()),
            "factors": to_dense_vectors(factors),
        }
    )


class FactorModel:
    """ALS model that stores the ``factors`` of ``movies`` and derives user factors on demand."""

    def __init__(self, movies: SideTable, objective: Objective) -> None:
        self.movies, self.objective = movies, objective
        self._unseen = np.zeros((objective.factors, objective.factors))
        if objective.confidence is not None:
            self._unseen = compute_gram_matrix(movies.table, objective.factors)

    @classmethod
    def fit(
        cls, histories: DataFrame, movie_ids: DataFrame, objective: Objective
    ) -> FactorModel:
        """Fit the model from random initial factors, with one pass over ``histories`` per iteration."""
        initial_factors = movie_ids.select(
            "movie_id", random_factors("movie_id", objective.factors, objective.seed)
        )
        model = cls(
            SideTable(initial_factors, "movie_id", most_rows=MOVIES_PER_SHARD),
            objective,
        )
        for _ in range(objective.iterations):
            model = model._improved(histories.select("user_id", "history"))
        return model

    def _improved(self, histories: DataFrame) -> FactorModel:
        kernel = functools.partial(
            _build_movie_equations, objective=self.objective, unseen=self._unseen
        )
        schema = "movie_id bigint, sums array<double>"
        partial_sums = self.movies.look_up(
            histories, ["user_id"], F.col("history.keys"), kernel, schema
        )

        rank = self.objective.factors
        num_buckets = choose_num_partitions(histories, self.movies.size.rows)
        all_buckets = F.sequence(F.lit(0), F.lit(num_buckets - 1))
        movie_bucket = F.array(bucket("movie_id", num_buckets))
        bucketed = partial_sums.withColumn(
            "bucket",
            F.explode(
                F.when(F.col("movie_id").isNull(), all_buckets).otherwise(movie_bucket)
            ),
        )

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _solve_movie_factors(batches, rank)

        grouped = bucketed.repartitionById(num_buckets, "bucket").groupBy("bucket")
        factors = materialize(
            grouped.applyInArrow(
                solve, f"movie_id bigint, factors {vectors.VECTOR_SCHEMA}"
            )
        )
        return FactorModel(
            SideTable(
                factors, "movie_id", most_rows=MOVIES_PER_SHARD, size=self.movies.size
            ),
            self.objective,
        )

    def with_user_factors(self, histories: DataFrame) -> DataFrame:
        """Add the ``factors`` that best fit each user's ``history``."""
        objective = self.objective
        gram_matrix = self._unseen

        def kernel(
            batches: Iterable[pa.RecordBatch], movies: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            for batch, _, user_factors in _solve_user_factors(
                batches, movies, objective, gram_matrix
            ):
                yield batch.append_column("factors", to_dense_vectors(user_factors))

        schema = extend_schema(histories, f"factors {vectors.VECTOR_SCHEMA}")
        return self.movies.look_up(
            histories, ["user_id"], F.col("history.keys"), kernel, schema
        )
