"""Exact nearest neighbor search over tiles, each pairing a bounded query block with a bounded candidate shard.

An exact search must evaluate a fixed fraction of all pairs individually, so shuffling those pairs, or a vector per
posting, is too expensive. Instead, each query vector is sent once per shard, query blocks reuse the same shard
replicas over successive rounds, and pairs are pruned within the tile.

Preference vectors with few entries have the largest weights, so they are most users' neighbors. They form the first
shard, which gives a lower bound on each user's k-th best score. Other shards return only the few pairs that meet it.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.functions.numeric import DECIMALS, MIN_NONZERO, round_for_ranking
from reelrank.operators.closest_pairs import find_top_k_neighbors
from reelrank.operators.ordering import top_k_per_group
from reelrank.operators.side_tables import (
    TableSize,
    bucket,
    measure_table_size,
    choose_num_partitions,
)
from reelrank.operators.sparse import SparseRows
from reelrank.operators.turns import RoundSchedule
from reelrank.runtime import SHARD_BYTES_KEY, limit, materialize, union_all

# Approximate limits on the bytes in each side of a tile and on the number of neighbors a tile returns.
TILE_BYTES, TILE_NEIGHBORS = 64 * 2**20, 6_000_000

_SEARCH_RESULT_SCHEMA = f"user_id bigint, found {vectors.VECTOR_SCHEMA}"


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each matched query's top ``k`` candidates as ``found``, a vector of descending cosines keyed by id."""
    if not len(queries) or not len(candidates):
        return pa.table({})
    order = np.argsort(np.asarray(candidates["user_id"]))
    candidate_ids = pd.Index(np.asarray(candidates["user_id"])[order])
    candidate_vectors = SparseRows.of(candidates["taste"]).take(order)
    movie_ids = pd.Series(candidate_vectors.keys).value_counts().index
    candidate_vectors = candidate_vectors.unit().located(movie_ids)
    query_vectors = SparseRows.of(queries["taste"]).unit().located(movie_ids)
    top_k = find_top_k_neighbors(
        query_vectors,
        candidate_vectors,
        candidate_ids.get_indexer(np.asarray(queries["user_id"])),
        np.asarray(queries["floor"]),
        k,
    )
    neighbors = replace(top_k, keys=candidate_ids.values[top_k.keys]).to_column()
    return pa.table({"user_id": queries["user_id"], "found": neighbors}).filter(
        top_k.sizes() > 0
    )


def _max_tile_bytes(df: DataFrame) -> int:
    return min(TILE_BYTES, limit(df.sparkSession, SHARD_BYTES_KEY))


def _search_shards(
    queries: DataFrame,
    size: TableSize,
    candidates: DataFrame,
    candidate_bytes: int,
    k: int,
) -> DataFrame:
    """Return top matches scoring at least ``floor``, one row per query and shard. ``size`` describes ``queries``."""
    num_shards = max(1, math.ceil(candidate_bytes / _max_tile_bytes(queries)))
    min_blocks = max(
        size.bytes / _max_tile_bytes(queries), size.rows * k / TILE_NEIGHBORS, 1
    )
    parallelism = choose_num_partitions(queries, size.rows, math.inf)
    num_blocks = math.ceil(
        math.ceil(min_blocks * num_shards / parallelism) * parallelism / num_shards
    )
    schedule = RoundSchedule.of(queries.sparkSession, num_blocks, candidate_bytes)

    def group_by_tile(users: DataFrame, replica: Column, shard: Column) -> GroupedData:
        tiles = users.withColumn("copy", replica).withColumn("shard", shard)
        tiles = tiles.select(
            *users.columns, F.expr(f"copy * {num_shards} + shard as tile")
        )
        return tiles.repartitionById(schedule.copies * num_shards, "tile").groupBy(
            "tile"
        )

    all_replicas, all_shards = (
        F.expr(f"explode(sequence(0, {count - 1}))")
        for count in (schedule.copies, num_shards)
    )
    query_rounds = [
        group_by_tile(round_queries, schedule.copy_for("user_id"), all_shards)
        for round_queries in schedule.deal(queries, "user_id")
    ]
    grouped_candidates = group_by_tile(
        candidates, all_replicas, bucket("user_id", num_shards)
    )
    tiles = (
        grouped_queries.cogroup(grouped_candidates) for grouped_queries in query_rounds
    )
    return union_all(
        cogrouped.applyInArrow(
            lambda query_block, shard: _search_tile(query_block, shard, k),
            _SEARCH_RESULT_SCHEMA,
        )
        for cogrouped in tiles
    )


def _is_among_shortest(candidates: DataFrame, byte_budget: float) -> Column:
    """Build a predicate selecting the shortest vectors, up to about ``byte_budget``, from a histogram of their sizes."""
    length = F.size("taste.keys")
    for num_entries, count in sorted(candidates.groupBy(length).count().collect()):
        num_bytes = 16 * (num_entries + 1) * count
        if num_bytes > byte_budget:
            sample_hash = F.pmod(
                F.xxhash64(F.lit("shortest"), "user_id"), F.lit(num_bytes)
            )
            return (length < num_entries) | (
                (length == num_entries) & (sample_hash < byte_budget)
            )
        byte_budget -= num_bytes
    return F.lit(True)


def find_nearest_neighbor_lists(
    preferences: DataFrame, k: int, audience: DataFrame | None = None
) -> DataFrame:
    """Find the ``k`` nearest neighbors of every user, or only of those in ``audience``. Ties go to the lower id.

    Each ``user_id`` with neighbors gets a ``nearest`` array, with ids as ``key`` and cosine similarities as ``weight``.
    """
    queries = (
        preferences
        if audience is None
        else materialize(preferences.join(audience, "user_id", "left_semi"))
    )
    # Among users with identical vectors, only the k + 1 lowest ids can be selected as neighbors.
    candidates = materialize(
        top_k_per_group(preferences, ["taste"], ["user_id"], k + 1).drop("rank")
    )
    query_size = measure_table_size(queries)
    candidate_bytes = measure_table_size(candidates).bytes
    first_shard_bytes = min(candidate_bytes, _max_tile_bytes(preferences))
    in_first_shard = (
        _is_among_shortest(candidates, first_shard_bytes)
        if candidate_bytes > first_shard_bytes
        else F.lit(True)
    )

    matches = _search_shards(
        queries.withColumn("floor", F.lit(MIN_NONZERO)),
        query_size,
        candidates.where(in_first_shard),
        first_shard_bytes,
        k,
    )
    top_k = vectors.entries("found")
    if candidate_bytes > first_shard_bytes:
        matches = materialize(matches)
        kth_scores = matches.select(
            "user_id", F.get("found.weights", k - 1).alias("floor")
        )
        threshold = F.greatest(F.col("floor") - 4 * MIN_NONZERO, F.lit(MIN_NONZERO))
        queries = queries.join(kth_scores, "user_id", "left").withColumn(
            "floor", threshold
        )
        matches = matches.unionByName(
            _search_shards(
                queries,
                query_size,
                candidates.where(~in_first_shard),
                candidate_bytes - first_shard_bytes,
                k,
            )
        )
        matches = (
            matches.repartition("user_id")
            .groupBy("user_id")
            .agg(F.flatten(F.collect_list(top_k)).alias("pooled"))
        )
        sortable_entries = F.transform(
            "pooled",
            lambda entry: F.struct(
                -round_for_ranking(entry.weight), entry.alias("entry")
            ),
        )
        top_k = F.slice(F.sort_array(sortable_entries), 1, k)["entry"]
    return matches.select("user_id", top_k.alias("nearest"))


def find_nearest_users(
    preferences: DataFrame, k: int, audience: DataFrame | None = None
) -> DataFrame:
    """Explode ``find_nearest_neighbor_lists`` into ``user_id``, ``rank``, ``neighbor_id`` and a positive cosine ``score``."""
    ranked = find_nearest_neighbor_lists(preferences, k, audience).select(
        "user_id", F.posexplode("nearest").alias("place", "entry")
    )
    return ranked.selectExpr(
        "user_id",
        "place + 1 as rank",
        "entry.key as neighbor_id",
        "entry.weight as score",
    )
