"""Truncated singular value decomposition of the rating matrix, treating missing ratings as zeros.

Uses subspace iteration with a tall-skinny QR (Demmel et al., 2012). The basis is a table with one row per movie.
Each iteration multiplies it by the matrix and its transpose in one scan of the user rows, without shuffling them, and
sums the products by movie. Only a small R factor is collected to the driver, where it determines the next basis.
With oversampling and Chebyshev shifts this takes about ten scans, whereas ``RowMatrix.computeSVD`` takes one per
vector, over a hundred in total.
"""

from __future__ import annotations

import functools
import itertools
import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.operators.side_tables import (
    SideTable,
    TableSize,
    bucket,
    choose_num_partitions,
)
from reelrank.operators.sparse import SparseRows, block_ranges, to_dense_vectors
from reelrank.operators.vector_sums import WeightedSum
from reelrank.runtime import run_concurrently, materialize, create_literal_df, union_all

log = logging.getLogger(__name__)

DEFAULT_NUM_COMPONENTS = 20

TOLERANCE = 1e-9
# Extra basis vectors beyond twice the rank, for fast convergence even when singular values are clustered.
NUM_OVERSAMPLES = 100
MAX_PASSES = 300
# Roots of the degree-4 Chebyshev polynomial, mapped to [0, 1]. As shifts they damp all unwanted eigenvalues evenly.
_SHIFTS = (1 + np.cos(np.pi * np.array([5, 3, 7, 1]) / 8)) / 2
# Maximum number of tasks that each compute a local R factor from their partition of the basis.
_QR_TASKS = 32
# Each task streams its users and shuffles a basis-sized product in every iteration, so use a few large tasks.
PRODUCT_USERS = 1_000_000

# One basis row per movie, serialized as packed doubles.
_BASIS_SCHEMA = "movie_id bigint, scale double, numbers binary"


@dataclass(frozen=True)
class Decomposition:
    """An SVD result. ``movies`` holds each rated movie's ``factors``, keyed by 1-based component, largest first."""

    movies: DataFrame
    singular_values: list[float]
    # A matrix with at most two users or movies is too small to truncate, so all its components are kept.
    is_truncated: bool

    def truncated_movies(self) -> DataFrame:
        """Return the movie factors, or an empty DataFrame if the matrix was too small to truncate."""
        return self.movies.where(F.lit(self.is_truncated))


def _serialize_matrix(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _deserialize_matrix(rows: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(np.asarray(rows["numbers"]))).reshape(
        len(rows), width
    )


def _random_basis(movies: DataFrame, width: int) -> DataFrame:
    """Generate a random basis with values in [-1, 1], seeded only by movie id so task retries are deterministic."""

    def generate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = pd.util.hash_array(np.asarray(batch["movie_id"]))[
                :, None
            ] + np.arange(width, dtype=np.uint64)
            values = (
                pd.util.hash_array(seeds.ravel()).reshape(seeds.shape) / 2.0**63 - 1
            )
            yield batch.append_column("numbers", _serialize_matrix(values))

    return movies.select("movie_id", "scale").mapInArrow(generate_rows, _BASIS_SCHEMA)


def _products(
    batches: Iterable[pa.RecordBatch], basis: pa.Table, mixture: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute one task's partial sum of A'A X, where A is the matrix of all histories and X is ``basis @ mixture``."""
    ids = pd.Index(np.asarray(basis["movie_id"]))
    columns, totals = np.zeros((2, mixture.shape[1], len(basis)))
    for start, stop in block_ranges(len(basis), len(mixture)):
        rows = basis[start:stop]
        columns[:, start:stop] = (
            mixture.T
            @ _deserialize_matrix(rows, len(mixture)).T
            * np.asarray(rows["scale"])
        )
    for batch in batches:
        ratings = SparseRows.of(batch["history"]).located(ids)
        for column, total in zip(columns, totals):
            user_products = np.bincount(
                ratings.rows, ratings.weights * column.take(ratings.keys), ratings.count
            )
            np.add.at(
                total, ratings.keys, ratings.weights * user_products.take(ratings.rows)
            )
    nonzero_indices = np.flatnonzero(totals.any(axis=0))
    for start, stop in block_ranges(len(nonzero_indices), len(totals)):
        indices = nonzero_indices[start:stop]
        yield pa.record_batch(
            {
                "movie_id": ids.values[indices],
                "numbers": _serialize_matrix(totals.T[indices]),
            }
        )


def _multiply_by_gram(
    histories: DataFrame, basis: SideTable, mixture: np.ndarray, num_tasks: int
) -> DataFrame:
    """Return the table [X, A'A X] with one row per movie, where X is ``basis @ mixture``."""
    width = mixture.shape[1]

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        basis_batches = []
        zeros = np.zeros(width)
        for batch in batches:
            basis_batches.append(batch.filter(batch["scale"].is_valid()))
            partials = batch.filter(batch["scale"].is_null())
            for movie_id, partial in zip(
                np.asarray(partials["movie_id"]).tolist(),
                _deserialize_matrix(partials, width),
            ):
                sums[movie_id] = sums.get(movie_id, zeros) + partial
        for rows in filter(len, basis_batches):
            products = np.array(
                [
                    sums.get(movie_id, zeros)
                    for movie_id in np.asarray(rows["movie_id"]).tolist()
                ]
            )
            stacked = np.hstack(
                [
                    _deserialize_matrix(rows, len(mixture)) @ mixture,
                    products * np.asarray(rows["scale"])[:, None],
                ]
            )
            yield rows.select(["movie_id", "scale"]).append_column(
                "numbers", _serialize_matrix(stacked)
            )

    kernel = functools.partial(_products, mixture=mixture)
    partials = basis.look_up(
        histories,
        ["user_id"],
        F.col("history.keys"),
        kernel,
        "movie_id bigint, numbers binary",
    )
    rows = union_all([basis.table, partials]).withColumn(
        "part", bucket("movie_id", num_tasks)
    )
    return materialize(
        rows.repartitionById(num_tasks, "part")
        .groupBy("part")
        .applyInArrow(sum_partials, _BASIS_SCHEMA)
    )


def _compute_qr_r_factor(basis: DataFrame, width: int) -> np.ndarray:
    """Compute the R factor of the basis with a ones column appended: QR per task, then QR of the stacked results."""

    def compute_local_r(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((0, width + 1))
        for batch in batches:
            rows = np.column_stack(
                [_deserialize_matrix(batch, width), np.ones(len(batch))]
            )
            r_factor = np.linalg.qr(np.vstack([r_factor, rows]), "r")
        yield pa.record_batch({"numbers": _serialize_matrix(r_factor)})

    r_factors = (
        basis.select("numbers")
        .coalesce(_QR_TASKS)
        .mapInArrow(compute_local_r, "numbers binary")
        .toArrow()
    )
    return np.linalg.qr(_deserialize_matrix(r_factors, width + 1), "r")


def compute_top_eigenvalues(
    update_basis: Callable[[np.ndarray], np.ndarray],
    width: int,
    count: int,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues and the coefficients of their eigenvectors in the final basis.

    The basis starts as ``width`` random vectors. ``update_basis`` replaces it with [X, A'A X], where X is the given
    linear combination of its columns, and returns the R factor from ``_compute_qr_r_factor``. Each eigenvector's
    sign is chosen so that its sum is positive.
    """
    mixture, damping_bound = np.eye(width), 0.0
    for iteration, root in zip(range(1, MAX_PASSES), itertools.cycle(_SHIFTS)):
        r_factor = update_basis(mixture)
        r_inverse = np.linalg.inv(r_factor[:width, :width])
        basis = np.eye(len(r_factor), width)
        products = r_factor[:, width:-1] @ r_inverse
        eigvals, eigvecs = np.linalg.eigh((products[:width] + products[:width].T) / 2)
        damping_bound = max(damping_bound, eigvals[0])
        eigvals = eigvals[::-1][:count]
        top_vecs = eigvecs[:, ::-1][:, :count]

        residuals = np.linalg.norm(
            products @ top_vecs - basis @ top_vecs * eigvals, axis=0
        )
        if np.all(residuals <= tolerance * eigvals + 1e-13 * eigvals[0]):
            log.info("The decomposition took %d passes.", iteration)
            top_vecs = top_vecs * np.where(r_factor[:width, -1] @ top_vecs < 0, -1, 1)
            return eigvals, np.vstack([r_inverse @ top_vecs, np.zeros(top_vecs.shape)])

        # The small negative term keeps the basis at full rank when the matrix is rank-deficient.
        shift = root * damping_bound - 1e-12 * eigvals[0]
        _, singular_values, vt = np.linalg.svd(
            products - shift * basis, full_matrices=False
        )
        whitening = r_inverse @ vt.T / singular_values
        mixture = np.vstack([-shift * whitening, whitening])
    raise ArithmeticError("The singular value decomposition did not converge.")


def truncated_svd(
    histories: DataFrame,
    movies: DataFrame,
    components: int = DEFAULT_NUM_COMPONENTS,
    tolerance: float = TOLERANCE,
) -> Decomposition:
    """Factorize the matrix whose rows are ``histories``, multiplying each column by its ``scale`` in ``movies``.

    The rank is ``components``, capped below the smaller matrix dimension, unless the matrix is too small to truncate.
    """
    spark, schema = (
        histories.sparkSession,
        f"movie_id bigint, factors {vectors.VECTOR_SCHEMA}",
    )
    user_count, movie_count = run_concurrently(spark, [histories.count, movies.count])
    min_dim = min(user_count, movie_count)
    is_truncated = min_dim > 2
    rank = min(components, min_dim - 1) if is_truncated else min_dim
    if not rank:
        return Decomposition(create_literal_df(spark, [], schema), [], is_truncated)

    width, num_tasks = min(
        movie_count, 2 * rank + NUM_OVERSAMPLES
    ), choose_num_partitions(histories, user_count, PRODUCT_USERS)
    users, size = histories.select("user_id", "history").coalesce(num_tasks), TableSize(
        movie_count, 16 * width * movie_count
    )
    basis = SideTable(_random_basis(movies, width), "movie_id", size=size)

    def update_basis(mixture: np.ndarray) -> np.ndarray:
        nonlocal basis
        table = _multiply_by_gram(users, basis, mixture, min(num_tasks, movie_count))
        jobs = [
            lambda: SideTable(table, "movie_id", size=size),
            lambda: _compute_qr_r_factor(table, 2 * width),
        ]
        basis, r_factor = run_concurrently(spark, jobs)
        return r_factor

    eigvals, coefficients = compute_top_eigenvalues(
        update_basis, width, rank, tolerance
    )

    def to_factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = to_dense_vectors(
                _deserialize_matrix(batch, 2 * width) @ coefficients
            )
            yield batch.select(["movie_id"]).append_column("factors", factors)

    singular_values = np.sqrt(
        np.where(eigvals > 1e-12 * eigvals[0], eigvals, 0.0)
    ).tolist()
    return Decomposition(
        materialize(basis.table.mapInArrow(to_factors, schema)),
        singular_values,
        is_truncated,
    )


def build_factor_rows(decomposition: Decomposition, histories: DataFrame) -> DataFrame:
    """Flatten a truncated decomposition to one row per side ('user' or 'movie'), entity and component.

    User factors are the product of the user's ratings and the movie factors.
    """
    singular_values = (
        decomposition.singular_values if decomposition.is_truncated else []
    )
    projection = WeightedSum(
        "factors", SideTable(decomposition.movies, "movie_id"), "factors"
    )
    user_factors = projection.apply(
        histories.withColumnRenamed("history", "factors"), "user_id"
    )
    entities = user_factors.selectExpr(
        "'user' as side", "user_id as entity_id", "factors"
    ).unionByName(
        decomposition.movies.selectExpr(
            "'movie' as side", "movie_id as entity_id", "factors"
        )
    )
    components = F.posexplode(F.lit(singular_values).cast("array<double>")).alias(
        "position", "singular_value"
    )
    factor_map = F.expr(
        "map_from_arrays(factors.keys, factors.weights) as by_component"
    )
    return (
        entities.select("side", "entity_id", factor_map)
        .select("*", components)
        .selectExpr(
            "side",
            "entity_id",
            "position + 1 as component",
            "singular_value",
            "coalesce(try_element_at(by_component, position + 1L), 0d) as factor",
        )
    )
