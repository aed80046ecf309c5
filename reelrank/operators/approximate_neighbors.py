"""Approximate nearest neighbor search that minimizes comparisons for a target recall.

For close neighbors, a single movie almost always contributes a large fraction of the cosine similarity. This module
therefore runs the exact search's join with more aggressive pruning: two users are compared only if a single movie can
contribute the query user's similarity threshold times a scale factor. The scale is tuned on a sample of probe users,
as the largest value that retrieves enough of their true neighbors.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.functions.numeric import MIN_NONZERO
from reelrank.operators import meetings
from reelrank.operators.exact_neighbors import (
    find_nearest_neighbor_lists,
    find_nearest_users,
)
from reelrank.operators.neighbors import (
    BLOCK_KEY,
    POSTING_LIST_KEY,
    NeighborSearch,
    build_preference_vectors,
)
from reelrank.operators.ordering import sample_by_hash
from reelrank.operators.sparse import SparseRows, to_column_matrix
from reelrank.runtime import run_concurrently, materialize, create_scratch_broadcast

log = logging.getLogger(__name__)

# The probe sample is broadcast. It has at most this many vectors, each with at most one entry per movie.
NUM_PROBE_USERS = 400

# Most true neighbors score above the threshold, so the scale may exceed 1. At this value, only the initial
# comparisons run.
_MAX_THRESHOLD_SCALE = 1 / MIN_NONZERO


def brute_force_neighbors(
    probe: DataFrame, preferences: DataFrame, k: int
) -> DataFrame:
    """Return ranked neighbors for a small set of users, by brute force in one pass over ``preferences``."""
    probe_broadcast = create_scratch_broadcast(
        preferences.sparkSession, probe.toArrow()
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = np.asarray(probe_broadcast.value["user_id"])
        queries = SparseRows.of(probe_broadcast.value["taste"]).unit()
        for batch in batches:
            batch = batch.sort_by("user_id")
            candidate_ids = np.asarray(batch["user_id"])
            candidates = SparseRows.of(batch["taste"]).unit()
            cosines = np.where(
                query_ids[:, None] == candidate_ids,
                0,
                to_column_matrix(candidates).multiply(queries),
            )
            rows, columns, scores = meetings.select_top_cells(
                cosines, np.full(len(query_ids), MIN_NONZERO), k
            )
            yield pa.record_batch(
                {
                    "user_id": query_ids[rows],
                    "neighbor_id": candidate_ids[columns],
                    "score": scores,
                }
            )

    return meetings.rank_top_pairs(
        preferences.mapInArrow(score_batches, meetings.PAIR_SCHEMA), k
    )


def tune_threshold_scale(
    search: NeighborSearch, ground_truth: DataFrame, recall: float
) -> float:
    """Return the largest threshold scale at which ``search`` reaches ``recall`` on the ``ground_truth`` pairs.

    At scale 0, all users who agree on any movie are compared, so any recall is achievable. The result is also 0
    if the probe sample has no neighbors, since it then gives no evidence that pruning is safe.
    """
    pair_key = ["user_id", "neighbor_id"]
    neighbors = search.postings.selectExpr(*BLOCK_KEY, "user_id as neighbor_id").join(
        ground_truth.select(*pair_key), "neighbor_id"
    )
    queries = search.postings.drop("block").join(
        F.broadcast(ground_truth.select("user_id").distinct()), "user_id", "left_semi"
    )
    matches = neighbors.join(queries, [*POSTING_LIST_KEY, "user_id"]).join(
        search.blocks, BLOCK_KEY
    )
    scale = F.try_divide(
        F.col("strength") * F.col("top_strength") - 2 * MIN_NONZERO, F.col("level")
    )
    scale = F.when(F.expr("is_opening and block = 0"), _MAX_THRESHOLD_SCALE).otherwise(
        F.least(scale, F.lit(_MAX_THRESHOLD_SCALE))
    )
    max_scales = (
        matches.join(search.to_beat, "user_id", "left")
        .groupBy(*pair_key)
        .agg(F.max(scale).alias("share"))
    )
    quantile = F.expr(f"percentile_disc({1 - recall}d) within group (order by share)")
    return max_scales.agg(F.greatest(quantile, F.lit(0.0))).first()[0]


def find_approximate_neighbors(
    preferences: DataFrame, k: int, recall: float, audience: DataFrame | None = None
) -> DataFrame:
    """Approximate ``find_nearest_users`` at a target ``recall``. No query user is skipped, and scores are exact."""
    if not 0 <= recall <= 1:
        raise ValueError(f"A recall lies between 0 and 1, unlike {recall}.")
    queries = (
        preferences
        if audience is None
        else preferences.join(audience, "user_id", "left_semi")
    )
    steps = [
        lambda: NeighborSearch(preferences, k, audience, strength="weight"),
        lambda: materialize(
            brute_force_neighbors(
                sample_by_hash(queries, "user_id", NUM_PROBE_USERS), preferences, k
            )
        ),
    ]
    search, ground_truth = run_concurrently(preferences.sparkSession, steps)
    scale = tune_threshold_scale(search, ground_truth, recall)
    log.info("Users meet where one movie can give them %.3f of the floor.", scale)
    return search.neighbors(search.further_seats(scale))


def user_neighbors(
    histories: DataFrame,
    k: int,
    recall: float | None = None,
    audience: DataFrame | None = None,
) -> DataFrame:
    """Find neighbors in ``histories`` for all users or an ``audience``. The search is exact unless ``recall`` is set."""
    preferences = materialize(build_preference_vectors(histories))
    query_ids = None if audience is None else audience.select("user_id")
    return (
        find_nearest_users(preferences, k, query_ids)
        if recall is None
        else find_approximate_neighbors(preferences, k, recall, query_ids)
    )


def to_neighbor_vectors(ranked: DataFrame) -> DataFrame:
    """Aggregate ranked pairs into a per-user ``neighbors`` vector of similarities keyed by user id, nearest first."""
    entries = F.expr(
        "sort_array(collect_list(struct(rank, neighbor_id as key, score as weight)))"
    )
    return (
        materialize(ranked)
        .groupBy("user_id")
        .agg(vectors.from_entries(entries).alias("neighbors"))
    )


def build_user_neighbor_vectors(
    histories: DataFrame, k: int, recall: float | None, audience: DataFrame
) -> DataFrame:
    """Return ``user_neighbors`` as vectors. The exact search produces lists directly, avoiding one row per pair."""
    if recall is not None:
        return to_neighbor_vectors(user_neighbors(histories, k, recall, audience))
    neighbor_lists = find_nearest_neighbor_lists(
        materialize(build_preference_vectors(histories)), k, audience.select("user_id")
    )
    return neighbor_lists.select(
        "user_id", vectors.from_entries(F.col("nearest")).alias("neighbors")
    )
