"""Test the user similarity join against dense cosine similarity, and check how many comparisons it prunes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators import closest_pairs, exact_neighbors, meetings, neighbors, skew
from reelrank.operators.approximate_neighbors import (
    find_approximate_neighbors,
    user_neighbors,
)
from reelrank.operators.sparse import SparseRows, to_vectors
from reelrank.runtime import SHARD_BYTES_KEY, materialize
from tests.brute_force import top_k_indices, unit
from tests.support import get_physical_plan, session_with_config, count_shuffled_rows


def make_taste_vectors_df(spark, matrix: np.ndarray):
    vectors = to_vectors(matrix, np.arange(matrix.shape[1]), matrix != 0)
    return materialize(
        spark.createDataFrame(
            pa.table({"user_id": np.arange(len(matrix)), "taste": vectors})
        )
    )


def nearest(matrix: np.ndarray, k: int) -> set[tuple[int, int, int]]:
    ids = np.arange(len(matrix))
    return {
        (user, rank, neighbor)
        for user, cosines in enumerate(unit(matrix) @ unit(matrix).T)
        for rank, neighbor in enumerate(
            top_k_indices(cosines, (cosines.round(9) <= 0) | (ids == user), k).tolist(),
            1,
        )
    }


def found(result) -> set[tuple[int, int, int]]:
    return set(
        zip(
            *result.select("user_id", "rank", "neighbor_id")
            .toArrow()
            .to_pydict()
            .values()
        )
    )


def make_ratings_with_hot_movie(n_users: int, other_movies: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    ids = np.arange(n_users)
    ratings = np.full((len(ids), 1500), np.nan)
    other_movie_ids = rng.integers(1, 1500, (len(ids), other_movies))
    ratings[ids[:, None], other_movie_ids] = rng.integers(1, 6, other_movie_ids.shape)
    ratings[:, 0] = rng.integers(1, 5, len(ids)) + 0.5
    return np.nan_to_num(ratings - np.nanmean(ratings, axis=1, keepdims=True))


@pytest.mark.parametrize("other_movies", [1, 4])
def test_hot_movie_does_not_cause_all_pairs_comparison(
    spark, other_movies, monkeypatch
):
    monkeypatch.setattr(neighbors, "SALTED_ASKERS", 500)
    matrix = make_ratings_with_hot_movie(4000, other_movies)
    search = neighbors.NeighborSearch(make_taste_vectors_df(spark, matrix), 30)
    bucket_assignments = search.opening_seats, search.further_seats()
    assert found(search.neighbors(bucket_assignments[1])) == nearest(matrix, 30)
    assert (
        sum(map(meetings.comparison_count, bucket_assignments)) / len(matrix)
        < {1: 300, 4: 400}[other_movies]
    )
    assert (
        max(
            size
            for df in bucket_assignments
            for _, size in df.groupBy("meeting").count().collect()
        )
        < len(matrix) / 2
    )


def test_search_prunes_most_blocks_of_long_posting_list(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "LONGEST_BLOCK", 32)
    monkeypatch.setattr(skew, "KEY_ROWS", 500)
    matrix = make_ratings_with_hot_movie(4000, 3)
    search = neighbors.NeighborSearch(make_taste_vectors_df(spark, matrix), 10)
    assert found(search.neighbors(search.further_seats())) == nearest(matrix, 10)
    assert (
        search.blocks_in_reach().count()
        < search.postings.join(search.blocks, neighbors.POSTING_LIST_KEY).count() / 10
    )


def test_vectors_are_shuffled_once_for_posting_list_with_few_queries(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "LONGEST_BLOCK", 32)
    monkeypatch.setattr(neighbors, "SALTED_ASKERS", 100)
    monkeypatch.setattr(meetings, "TASK_SEATS", 200)
    matrix = np.column_stack([np.ones(600), np.diag(np.linspace(1, 2, 600))])
    search = neighbors.NeighborSearch(
        make_taste_vectors_df(spark, matrix), 400, spark.range(50).toDF("user_id")
    )
    bucket_assignments = search.further_seats()
    assert (
        count_shuffled_rows(
            meetings.compare_within_buckets(bucket_assignments, search.tastes, 400),
            "asks",
        )
        < len(matrix) + 2 * 50
    )
    assert found(search.neighbors(bucket_assignments)) == {
        row for row in nearest(matrix, 400) if row[0] < 50
    }


@pytest.fixture(scope="module")
def random_tastes() -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(size=(3000, 120)) * (rng.random((3000, 120)) < 0.2)


@pytest.mark.parametrize(
    ("recall", "least", "most"),
    [(0.5, 0.45, 0.95), (0.85, 0.8, 0.9), (0.95, 0.9, 0.999)],
)
def test_approximate_search_recall_is_near_target(
    spark, random_tastes, recall, least, most, monkeypatch
):
    # With so few users, three initial posting lists would already give 95% recall and leave the filter untested.
    monkeypatch.setattr(neighbors, "OPENING_LISTS", 1)
    exact = {(user, neighbor) for user, _, neighbor in nearest(random_tastes, 10)}
    result = found(
        find_approximate_neighbors(
            make_taste_vectors_df(spark, random_tastes), 10, recall
        )
    )
    assert (
        least
        <= len(exact & {(user, neighbor) for user, _, neighbor in result}) / len(exact)
        < most
    )


def test_full_recall_is_exact_when_calibration_sample_covers_audience(
    spark, random_tastes
):
    audience = spark.range(100).toDF("user_id")
    result = find_approximate_neighbors(
        make_taste_vectors_df(spark, random_tastes), 5, 1.0, audience
    )
    assert found(result) == {row for row in nearest(random_tastes, 5) if row[0] < 100}


@pytest.fixture(scope="module")
def uneven_tastes() -> np.ndarray:
    """Return vectors of two to hundreds of ratings, with duplicates of a sparse one and near-duplicates of the densest."""
    rng = np.random.default_rng(2)
    is_rated = rng.random((1200, 900)) < rng.lognormal(1, 1.5, (1200, 1)) / np.arange(
        1, 901
    )
    is_rated[:, 0] = is_rated[np.arange(1200), rng.integers(1, 900, 1200)] = is_rated[
        0
    ] = True
    matrix = rng.choice([-2.0, -1.0, -0.5, 0.5, 1.0, 2.0], is_rated.shape) * is_rated
    matrix[5::40] = matrix[is_rated.sum(axis=1).argmin()]
    matrix[7::100] = matrix[0] + rng.normal(0, 0.1, (12, 900))
    return matrix


@pytest.mark.parametrize("tile_bytes", [2**26, 200_000])
def test_exact_search_matches_brute_force_for_any_tile_size(
    spark, uneven_tastes, tile_bytes, monkeypatch
):
    monkeypatch.setattr(exact_neighbors, "TILE_BYTES", tile_bytes)
    vectors_df = make_taste_vectors_df(spark, uneven_tastes)
    expected = nearest(uneven_tastes, 10)
    assert found(exact_neighbors.find_nearest_users(vectors_df, 10)) == expected
    subset_result = exact_neighbors.find_nearest_users(
        vectors_df, 10, spark.range(-5, 50).toDF("user_id")
    )
    assert found(subset_result) == {row for row in expected if row[0] < 50}


@pytest.mark.parametrize("common_movies", [1, 20, 1000])
def test_rounded_bounds_do_not_prune_true_neighbors(
    uneven_tastes, common_movies, monkeypatch
):
    overrides = {
        "COMMON_MOVIES": common_movies,
        "COLUMNS": 128,
        "BOUNDS_AT_ONCE": 5000,
        "PAIRS_AT_ONCE": 500,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(closest_pairs, name, value)
    unit_vectors = SparseRows.of(
        to_vectors(uneven_tastes, np.arange(900), uneven_tastes != 0)
    ).unit()
    top_k = closest_pairs.find_top_k_neighbors(
        unit_vectors, unit_vectors, np.arange(1200), np.full(1200, 5e-10), 10
    )
    ranks = np.arange(len(top_k.rows)) - top_k.offsets[top_k.rows] + 1
    assert set(
        zip(top_k.rows.tolist(), ranks.tolist(), top_k.keys.tolist())
    ) == nearest(uneven_tastes, 10)


def test_exact_search_does_not_shuffle_user_pairs(spark, random_tastes):
    plan = get_physical_plan(
        user_neighbors(
            make_taste_vectors_df(spark, random_tastes).toDF("user_id", "history"), 10
        )
    )
    assert plan.count("- Exchange ") == 2 and "HashAggregate" not in plan


def test_query_blocks_share_one_copy_of_candidate_vectors(
    spark, random_tastes, monkeypatch
):
    monkeypatch.setattr(exact_neighbors, "TILE_NEIGHBORS", 4000)
    matrix = random_tastes[:1600]
    result = exact_neighbors.find_nearest_users(
        make_taste_vectors_df(
            session_with_config(spark, {SHARD_BYTES_KEY: 700_000}), matrix
        ),
        10,
    )
    assert count_shuffled_rows(result) <= 3 * len(matrix)
    assert found(result) == nearest(matrix, 10)
