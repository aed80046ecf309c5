"""Exact cosine similarities for the candidate user pairs produced by a similarity join.

A bucket (the ``meeting`` column) pairs a bounded group of query users with a bounded group of candidate neighbors.
The join assigns users to buckets using ids only. Preference vectors are shuffled afterwards, once per user and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numeric import DECIMALS, MIN_NONZERO, round_for_ranking
from reelrank.operators.ordering import top_k_per_group
from reelrank.operators.side_tables import bucket, choose_num_partitions
from reelrank.operators.sparse import (
    BATCH_ENTRIES,
    SparseMatrix,
    block_ranges,
    unnest,
    unpack_vectors,
)
from reelrank.operators.top_candidates import select_top_k_entries

PAIR_SCHEMA = "user_id bigint, neighbor_id bigint, score double"
# Target number of bucket assignments per task, which also bounds the number of vectors per task.
TASK_SEATS = 200_000


def select_top_cells(
    cosines: np.ndarray, thresholds: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (rows, columns, values) for a small superset of each row's top ``count`` cells that meet its threshold."""
    max_cells = 2 * count * len(cosines)
    mask = cosines >= thresholds[:, None]
    if np.count_nonzero(mask) > max_cells:
        thresholds = np.maximum(
            thresholds,
            np.partition(cosines, -count, axis=1)[:, -count] - 4 * MIN_NONZERO,
        )
        mask = cosines >= thresholds[:, None]
    flat_indices = np.flatnonzero(mask)
    if len(flat_indices) > max_cells:
        flat_indices = flat_indices[
            select_top_k_entries(
                flat_indices // cosines.shape[1],
                cosines.take(flat_indices),
                count,
                DECIMALS,
            )
        ]
    return *np.divmod(flat_indices, cosines.shape[1]), cosines.take(flat_indices)


def _group_rows_by_bucket(bucket_lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """Map each bucket id in a list column to the ascending indices of the rows that contain it."""
    rows, bucket_ids = map(np.asarray, unnest(bucket_lists))
    order = np.argsort(bucket_ids, kind="stable")
    unique_ids, starts = np.unique(bucket_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(rows[order], starts[1:])))


def _select_top_pairs(
    pairs: np.ndarray, cosines: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate encoded row index ``pairs``, drop self-pairs and yield each query's top ``k``, in bounded batches."""
    num_batches = 1 + len(pairs) // BATCH_ENTRIES
    batch_ids = (pairs // len(ids) % num_batches).astype(
        np.min_scalar_type(num_batches)
    )
    for batch_indices in (
        np.flatnonzero(batch_ids == batch_id) for batch_id in range(num_batches)
    ):
        unique_pairs, first_indices = np.unique(pairs[batch_indices], return_index=True)
        rows, columns = np.divmod(unique_pairs, len(ids))
        rows, columns, scores = (
            array[rows != columns]
            for array in (rows, columns, cosines[batch_indices[first_indices]])
        )
        top_k = select_top_k_entries(rows, scores, k, DECIMALS)
        yield pa.record_batch(
            {
                "user_id": ids[rows[top_k]],
                "neighbor_id": ids[columns[top_k]],
                "score": scores[top_k],
            }
        )


def _score_buckets(k: int, partition: pa.Table) -> pa.Table:
    movie_ids = pd.Index(
        np.asarray(
            pc.unique(
                pc.list_flatten(pc.struct_field(partition["taste"], "keys"))
            ).sort()
        )
    )
    preferences = unpack_vectors(partition, "taste", movie_ids, unit=True)
    order = np.argsort(partition["user_id"])
    users = partition.drop_columns("taste").take(order)
    user_ids = np.asarray(users["user_id"])
    thresholds = np.asarray(users["floor"])
    candidates_by_bucket = _group_rows_by_bucket(users["answers"])

    pairs, scores = [], []
    for bucket_id, query_rows in _group_rows_by_bucket(users["asks"]).items():
        candidate_rows = candidates_by_bucket[bucket_id]
        matrix = SparseMatrix(
            preferences.take(order[candidate_rows]).transposed(len(movie_ids)),
            len(candidate_rows),
        )
        for start, stop in block_ranges(len(query_rows), len(candidate_rows)):
            query_block = query_rows[start:stop]
            # Select k + 1, since a query user may also be one of the candidates.
            rows, columns, cosines = select_top_cells(
                matrix.multiply(preferences.take(order[query_block])),
                thresholds[query_block],
                k + 1,
            )
            pairs.append(query_block[rows] * len(user_ids) + candidate_rows[columns])
            scores.append(cosines)

    del preferences
    pairs = np.concatenate(pairs)
    scores = np.concatenate(scores)
    return pa.Table.from_batches(_select_top_pairs(pairs, scores, user_ids, k))


def compare_within_buckets(
    seats: DataFrame, preferences: DataFrame, k: int
) -> DataFrame:
    """Return ``PAIR_SCHEMA`` rows that include each query's top ``k`` within its buckets. May contain duplicates.

    ``seats`` assigns each ``user_id`` to a bucket (``meeting``). Only query rows have a ``floor``, the minimum cosine
    to keep. Buckets with the same ``party`` key are processed in the same task.
    """
    num_partitions = choose_num_partitions(seats, seats.count(), TASK_SEATS)
    users = (
        seats.select(
            "meeting", "user_id", "floor", bucket("party", num_partitions).alias("room")
        )
        .repartition(num_partitions, "user_id")
        .groupBy("user_id", "room")
        .agg(
            F.expr("collect_list(meeting) filter (where floor is not null) as asks"),
            F.expr("collect_list(meeting) filter (where floor is null) as answers"),
            F.min("floor").alias("floor"),
        )
    )
    partitions = (
        users.join(preferences.hint("merge"), "user_id")
        .repartitionById(num_partitions, "room")
        .groupBy("room")
    )
    return partitions.applyInArrow(
        lambda partition: _score_buckets(k, partition), PAIR_SCHEMA
    )


def rank_top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Deduplicate ``PAIR_SCHEMA`` rows and return each user's top ``k`` with their ``rank``."""
    unique_pairs = (
        pairs.repartition("user_id")
        .groupBy("user_id", "neighbor_id")
        .agg(F.max("score").alias("score"))
    )
    return top_k_per_group(
        unique_pairs,
        ["user_id"],
        [round_for_ranking(F.col("score")).desc(), "neighbor_id"],
        k,
    )


def comparison_count(seats: DataFrame) -> int:
    """Count the query-candidate comparisons required by the bucket assignments in ``seats``."""
    pair_counts = seats.groupBy("meeting").agg(
        F.expr("count(floor) * count_if(floor is null) as n_pairs")
    )
    return pair_counts.agg(F.zeroifnull(F.sum("n_pairs"))).first()[0]
