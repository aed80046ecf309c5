"""Co-rating sums for every movie pair, computed without exploding each user's history into pairs.

The rating matrix is split into bounded tiles. Each task multiplies one tile, and only its partial sums are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.operators.candidates import assign_stripe
from reelrank.operators.side_tables import (
    SideTable,
    bucket,
    measure_table_size,
    choose_num_partitions,
)
from reelrank.operators.sparse import (
    SparseMatrix,
    SparseRows,
    block_ranges,
    to_vectors,
    unnest,
)
from reelrank.operators.vector_sums import sum_vectors_by_key
from reelrank.runtime import SHARD_BYTES_KEY, run_concurrently, limit, materialize

# A single user's movie pairs are split across tasks once they exceed this many products.
PRODUCTS_PER_TASK = 100_000_000
# Multiplying a tile needs about ten times its size in memory, so tiles are kept well below the shard size.
TILE_BYTES = 40 * 2**20
# Approximate number of partial vectors summed per movie in one task; more require extra tree aggregation levels.
FAN_IN = 32


@dataclass(frozen=True)
class Tile:
    """A block of ``users`` with ``cells`` keyed by index into ``movie_ids``. Computes sums for the ``own`` indices."""

    users: pa.Table
    cells: SparseRows
    movie_ids: np.ndarray
    own: np.ndarray
    has_all_users: bool

    def by_cell(self, name: str) -> np.ndarray:
        """Flatten a list column that holds one value per rating."""
        return np.asarray(unnest(self.users[name])[1])

    def by_movie(self, name: str) -> np.ndarray:
        """Return one value per movie from a per-rating list column whose values depend only on the movie."""
        values = np.zeros(len(self.movie_ids), np.int64)
        values[self.cells.keys] = self.by_cell(name)
        return values


def aggregate_over_tiles(
    users: DataFrame,
    sizing_df: DataFrame,
    multiply_tile: Callable[[Tile], Iterator[dict]],
    key: Sequence[str],
    *sums: str,
) -> DataFrame:
    """Apply ``multiply_tile`` to each tile of the ``history`` vectors and sum the vector columns ``sums`` by ``key``.

    To mitigate skew, users are hashed into bounded blocks, which distributes popular movies, and movies are hashed
    into stripes, which distributes very active users. A user is sent only to stripes containing a movie they rated.
    Block and stripe counts are derived from ``sizing_df``, a materialized table whose histories are at least as long.
    """
    max_length_df = sizing_df.selectExpr("zeroifnull(max(size(history.keys)))")
    size, (max_length,) = run_concurrently(
        users.sparkSession, [lambda: measure_table_size(sizing_df), max_length_df.first]
    )
    num_blocks = max(
        1,
        math.ceil(
            size.bytes / min(TILE_BYTES, limit(users.sparkSession, SHARD_BYTES_KEY))
        ),
    )
    num_stripes = max(
        1 + max_length**2 // PRODUCTS_PER_TASK,
        math.ceil(choose_num_partitions(users, size.rows, math.inf) / num_blocks),
    )
    user_stripes = F.explode(
        F.array_distinct(
            F.transform(
                "history.keys", lambda movie_id: assign_stripe(movie_id, num_stripes)
            )
        )
    )
    tile_id = (bucket("user_id", num_blocks) * num_stripes + F.col("tile")).cast("int")
    tiles = (
        users.withColumn("tile", user_stripes)
        .withColumn("tile", tile_id)
        .repartitionById(num_blocks * num_stripes, "tile")
    )

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)).sort_by("user_id")
        (block, stripe), cells = divmod(
            rows["tile"][0].as_py(), num_stripes
        ), SparseRows.of(rows["history"])
        movie_indices, movie_ids = pd.factorize(cells.keys, sort=True)
        owned_indices = np.flatnonzero(assign_stripe(movie_ids, num_stripes) == stripe)
        for columns in multiply_tile(
            Tile(
                rows,
                replace(cells, keys=movie_indices),
                movie_ids,
                owned_indices,
                num_blocks == 1,
            )
        ):
            yield pa.record_batch(
                {**columns, "block": np.full(len(columns[key[0]]), block)}
            )

    fields = [
        *(f"{name} bigint" for name in key),
        *(f"{name} {vectors.VECTOR_SCHEMA}" for name in sums),
        "block bigint",
    ]
    partial_sums = tiles.groupBy("tile").applyInArrow(process_tile, ", ".join(fields))
    num_partials = num_blocks
    while num_partials > 1:
        num_partials = math.ceil(num_partials / FAN_IN)
        partial_sums = sum_vectors_by_key(
            partial_sums.withColumn(
                "block", bucket("block", num_partials).cast("bigint")
            ),
            [*key, "block"],
        )
    return partial_sums.drop("block")


def sums_without_each_fold(dealt: DataFrame, folds: int) -> DataFrame:
    """Return the out-of-fold co-rating ``sums`` against all movies for each ``movie_id`` and ``fold``.

    Each product of two ratings belongs to exactly one pair of folds, so it is computed once, in a single pass for
    all folds. A fold's result is the sum over the fold pairs that exclude it. Summing these, instead of subtracting
    the fold's contribution from a total, keeps movie pairs with no common raters at exactly zero.
    """
    ratings = F.expr(
        "sort_array(collect_list(struct(movie_id, rating, fold))) as rated"
    )
    users = dealt.where("rating != 0").groupBy("user_id").agg(ratings)
    history = vectors.vector(F.col("rated.movie_id"), F.col("rated.rating")).alias(
        "history"
    )
    users = materialize(
        users.select("user_id", history, F.col("rated.fold").alias("folds"))
    )
    out_of_fold_mask = 1 - np.eye(folds)

    def multiply_tile(tile: Tile) -> Iterator[dict]:
        fold_ids = tile.by_cell("folds").astype(np.int64)
        num_movies = len(tile.movie_ids)
        columns = SparseMatrix(
            replace(tile.cells, keys=fold_ids * num_movies + tile.cells.keys),
            folds * num_movies,
        )
        rows = replace(tile.cells, keys=tile.cells.keys * folds + fold_ids).transposed(
            folds * num_movies
        )
        for start, stop in block_ranges(len(tile.own), folds * folds * num_movies):
            movie_indices = tile.own[start:stop]
            fold_pair_sums = columns.multiply(
                rows.take((movie_indices[:, None] * folds + np.arange(folds)).ravel())
            )
            sums = np.einsum(
                "fg,mgfw->mfw",
                out_of_fold_mask,
                out_of_fold_mask
                @ fold_pair_sums.reshape(len(movie_indices), folds, folds, num_movies),
            )
            sums = sums.reshape(-1, num_movies)
            yield {
                "movie_id": tile.movie_ids[movie_indices].repeat(folds),
                "fold": np.tile(np.arange(folds), len(movie_indices)),
                "sums": to_vectors(sums, tile.movie_ids, sums != 0),
            }

    return aggregate_over_tiles(
        users, users, multiply_tile, ["movie_id", "fold"], "sums"
    )


def compute_movie_norms(totals: DataFrame) -> DataFrame:
    """Add the L2 ``norm`` of each movie's rating vector to ``totals``, dropping movies whose norm is zero."""
    return totals.where("rating_squares > 0").withColumn(
        "norm", F.sqrt("rating_squares")
    )


def sums_to_cosines(sums: DataFrame, totals: DataFrame) -> DataFrame:
    """Normalize each movie's co-rating ``sums`` to the cosine vector ``similar``, using the same ratings' ``totals``."""

    def normalize(
        batches: Iterable[pa.RecordBatch], movies: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        movie_ids = pd.Index(np.asarray(movies["movie_id"]))
        norms = np.asarray(movies["norm"])
        for batch in batches:
            products = SparseRows.of(batch["sums"]).located(movie_ids)
            movie_indices = movie_ids.get_indexer(np.asarray(batch["movie_id"]))
            products = products.where(movie_indices[products.rows] >= 0)
            cosines = (
                products.weights
                / norms[products.keys]
                / norms[movie_indices[products.rows]]
            )
            similarities = replace(
                products, keys=movie_ids.values[products.keys], weights=cosines
            )
            yield batch.select(["movie_id"]).append_column(
                "similar", similarities.to_column()
            )

    norms = compute_movie_norms(totals).select("movie_id", "norm")
    schema = f"movie_id bigint, similar {vectors.VECTOR_SCHEMA}"
    nonempty_sums = sums.where("size(sums.keys) > 0").select("movie_id", "sums")
    return SideTable(norms, "movie_id").look_up(
        nonempty_sums, ["movie_id"], F.col("sums.keys"), normalize, schema
    )
