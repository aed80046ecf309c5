"""Cosine similarity between movies, based on ratings or content.

For pairwise similarity, movies are grouped into bands by rater count, and each movie is compared only with its own
band and lower ones. Its cosine with a movie that has n raters is at most its largest normalized rating times sqrt(n),
so a similarity threshold prunes the lowest bands before any product is computed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.functions.numeric import MIN_NONZERO
from reelrank.operators.candidates import Candidates, mark_candidates
from reelrank.operators.co_ratings import (
    Tile,
    compute_movie_norms,
    aggregate_over_tiles,
)
from reelrank.operators.scores import Block, Score
from reelrank.operators.side_tables import SideTable, spread
from reelrank.operators.sparse import (
    DENSITY_THRESHOLD,
    SparseMatrix,
    SparseRows,
    block_ranges,
    nest,
    to_vectors,
)
from reelrank.operators.top_candidates import select_top_candidates

# Maximum ratio between the rater counts of two movies in the same band.
BAND_RATIO = 2


def mean_center_ratings(train: DataFrame) -> DataFrame:
    """Subtract the user's mean from each rating. A rating of 0 is treated as missing."""
    user_window = Window.partitionBy("user_id")
    # If all of a user's ratings are equal, the computed mean could be off by a floating-point error.
    is_constant = F.min("rating").over(user_window) == F.max("rating").over(user_window)
    mean = F.when(is_constant, F.col("rating")).otherwise(
        F.avg("rating").over(user_window)
    )
    ratings = train.where("rating != 0").withColumn("user_mean", mean)
    return ratings.selectExpr(
        "user_id", "movie_id", "user_mean", "rating - user_mean as centered"
    )


@dataclass(frozen=True)
class CosineSimilarity(Score):
    """Cosine similarity between the row and candidate vectors in ``column``; 0 for a zero vector."""

    column: str
    dense_share: float = DENSITY_THRESHOLD

    def compute(self, block: Block) -> np.ndarray:
        index = block.shard.index(self.column, unit=True, dense_share=self.dense_share)
        return index.multiply(block.vectors(self.column).unit())


def find_nearest_movies(content: DataFrame, k: int) -> DataFrame:
    """Return each movie's ``k`` nearest neighbors by ``content`` as ``items``, keeping only positive cosines."""
    neighbors = SideTable(
        mark_candidates(content.withColumnRenamed("movie_id", "neighbor_id")),
        "neighbor_id",
    )
    queries = spread(content, "movie_id").withColumn("excluded", F.array("movie_id"))
    top_k = select_top_candidates(
        queries,
        "movie_id",
        Candidates([neighbors]),
        {"cosine": CosineSimilarity("content")},
        k,
    )
    return top_k.select(
        "movie_id",
        F.filter("items", lambda item: item.score >= MIN_NONZERO).alias("items"),
    )


def _normalize_rating_batches(
    batches: Iterable[pa.RecordBatch], movies: pa.Table, floor: float, seed: int
) -> Iterator[pa.RecordBatch]:
    ids = pd.Index(np.asarray(movies["movie_id"]))
    norms = np.asarray(movies["norm"])
    for batch in batches:
        ratings = SparseRows.of(batch["history"]).located(ids)
        normalized = ratings.weights / norms[ratings.keys]
        user_hashes = pd.util.hash_array(np.asarray(batch["user_id"]) + seed)
        draws = (
            pd.util.hash_array(
                user_hashes[ratings.rows] + ids.values[ratings.keys].view(np.uint64)
            )
            / 2.0**64
        )
        clamped = np.copysign(np.maximum(np.abs(normalized), floor), normalized)
        sampled = replace(ratings, weights=clamped).where(
            draws * floor < np.abs(normalized)
        )
        bands = {
            name: nest(sampled.sizes(), np.asarray(movies[name])[sampled.keys])
            for name in ("band", "lowest_band")
        }
        history = replace(sampled, keys=ids.values[sampled.keys]).to_column()
        yield pa.record_batch(
            {"user_id": batch["user_id"], "history": history, **bands}
        )


def normalize_ratings(
    histories: DataFrame,
    totals: DataFrame,
    threshold: float = 0.0,
    floor: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Divide each non-zero rating in ``histories`` by its movie's L2 norm.

    Each rating is tagged with its movie's ``band`` and the ``lowest_band`` in which that movie can reach a cosine of
    ``threshold``. A value with magnitude below ``floor`` is either raised to that magnitude or dropped, using seeded
    sampling that preserves its expected value.
    """
    min_raters = F.greatest(
        F.pow(threshold * F.col("norm") / F.col("rating_peak"), 2) * (1 - 1e-9),
        F.lit(1.0),
    )
    counts = {"band": F.col("rating_count"), "lowest_band": min_raters}
    bands = [
        F.floor(F.log(float(BAND_RATIO), count)).cast("tinyint").alias(name)
        for name, count in counts.items()
    ]
    movies = SideTable(
        compute_movie_norms(totals).select("movie_id", "norm", *bands), "movie_id"
    )
    schema = f"user_id bigint, history {vectors.VECTOR_SCHEMA}, band array<tinyint>, lowest_band array<tinyint>"
    kernel = functools.partial(_normalize_rating_batches, floor=floor, seed=seed)
    return movies.look_up(histories, ["user_id"], F.col("history.keys"), kernel, schema)


def compute_movie_similarity_vectors(
    histories: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute each movie's ``similar`` vector: its cosine with every co-rated movie, including itself."""

    def compute_cosines(tile: Tile) -> Iterator[dict]:
        ids = tile.movie_ids
        by_user = SparseMatrix(tile.cells, len(ids))
        by_movie = tile.cells.transposed(len(ids))
        for start, stop in block_ranges(len(tile.own), len(ids)):
            cosines = by_user.multiply(by_movie.take(tile.own[start:stop]))
            yield {
                "movie_id": ids[tile.own[start:stop]],
                "similar": to_vectors(cosines, ids, cosines != 0),
            }

    return aggregate_over_tiles(
        normalize_ratings(histories, totals),
        histories,
        compute_cosines,
        ["movie_id"],
        "similar",
    )


def _compute_pair_sums(tile: Tile, least: float | None) -> Iterator[dict]:
    """Yield the tile's dot products, once for each movie pair that survives band pruning.

    If ``least`` is None, include the count of ``common`` raters. Otherwise keep only pairs whose cosine may reach it.
    """
    ids = tile.movie_ids
    by_movie = tile.cells.transposed(len(tile.movie_ids))
    bands = tile.by_movie("band")
    min_bands = tile.by_movie("lowest_band")
    for band in np.unique(bands):
        candidates, queries = (
            np.flatnonzero(bands == band),
            tile.own[(min_bands[tile.own] <= band) & (band <= bands[tile.own])],
        )
        by_user = SparseMatrix(
            tile.cells.located(pd.Index(candidates)), len(candidates)
        )
        indicator_matrix = (
            by_user.mapped(lambda weight: (weight != 0).astype(float))
            if least is None
            else None
        )
        for start, stop in block_ranges(len(queries), len(candidates)):
            query_idx = queries[start:stop]
            query_vectors = by_movie.take(queries[start:stop])
            sums = {"similar": by_user.multiply(query_vectors)}
            if indicator_matrix:
                sums["common"] = indicator_matrix.multiply(query_vectors.ones())
                mask = sums["common"] > 0
            else:
                mask = (
                    sums["similar"] >= least
                    if tile.has_all_users
                    else sums["similar"] != 0
                )
            mask &= (ids[candidates] > ids[query_idx, None]) | (
                bands[query_idx, None] > band
            )
            yield {
                "movie_id": ids[query_idx],
                **{
                    name: to_vectors(sums[name], ids[candidates], mask) for name in sums
                },
            }


def _explode_pairs(sums: DataFrame, **extra_cols: Column) -> DataFrame:
    entries = F.inline(
        F.arrays_zip("similar.keys", *extra_cols.values(), "similar.weights")
    )
    return sums.select(
        "movie_id", entries.alias("other_id", *extra_cols, "cosine")
    ).selectExpr(
        "least(movie_id, other_id) as movie_a",
        "greatest(movie_id, other_id) as movie_b",
        *extra_cols,
        "greatest(-1d, least(1d, cosine)) as similarity",
    )


def compute_movie_pair_cosines(histories: DataFrame, totals: DataFrame) -> DataFrame:
    """Return one row per co-rated movie pair, with its ``common_users`` count and cosine ``similarity``."""
    normalized = normalize_ratings(histories, totals)
    compute_sums = functools.partial(_compute_pair_sums, least=None)
    sums = aggregate_over_tiles(
        normalized, histories, compute_sums, ["movie_id"], "similar", "common"
    )
    return _explode_pairs(
        sums, common_users=F.col("common.weights").cast("array<bigint>")
    )


def estimate_similar_movie_pairs(
    histories: DataFrame, totals: DataFrame, threshold: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate the cosines of movie pairs that reach ``threshold``, using far fewer products as the user count grows.

    Band pruning losslessly skips pairs of a popular and a rarely rated movie. Pairs of popular movies use
    dimension-independent sampling (DIMSUM; Zadeh and Carlsson, 2013). A rating with a small weight in its movie's
    unit vector is sampled with probability proportional to that weight and upweighted if kept, so estimates are
    unbiased. Near the threshold, the standard error is about ``threshold / 20``, so the cutoff at
    ``0.75 * threshold`` is five standard errors from both ``threshold`` and ``threshold / 2``.
    """
    normalized = normalize_ratings(histories, totals, threshold, threshold / 10, seed)
    cutoff = 0.75 * threshold
    sums = aggregate_over_tiles(
        normalized,
        histories,
        functools.partial(_compute_pair_sums, least=cutoff),
        ["movie_id"],
        "similar",
    )
    return _explode_pairs(sums).where(F.col("similarity") >= cutoff)


def count_pair_products(normalized: DataFrame) -> int:
    """Count the rating products needed for pairwise similarity, given the output of ``normalize_ratings``."""
    counts_expr = "zip_with(lowest_band, band, (low, high) -> size(filter(band, other -> other between low and high)))"
    return normalized.selectExpr(
        f"zeroifnull(sum(aggregate({counts_expr}, 0L, (total, n) -> total + n)))"
    ).first()[0]
