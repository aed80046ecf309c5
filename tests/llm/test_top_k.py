from __future__ import annotations

import math

import numpy as np
import pytest

from reelrank.llm import jobs
from reelrank.llm.top_k import VerticalBlock, top_k
from reelrank.runtime import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns, write_table
from tests.support import assert_rows_equal


def vectors(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, vector array<long>")
    )


@pytest.mark.parametrize(
    ("dimensions", "largest", "k", "block_cells"),
    [(24, 100, 5, 2**21), (3, 1, 7, 200), (8, 10**9, 2, 2**21)],
)
def test_top_k_matches_brute_force_with_ties_and_large_scores(
    spark, dimensions, largest, k, block_cells
):
    matrix = np.random.default_rng(1).integers(
        -largest, largest + 1, (3000, dimensions)
    )
    matrix[::3] = matrix[0]
    candidates = dict(zip(range(-1500, 1500), matrix.tolist()))
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 40 == 0
    }
    result_df = top_k(
        vectors(spark, queries.items()),
        vectors(spark, candidates.items()),
        k,
        block_cells,
    )
    assert_rows_equal(result_df, brute_force.top_k(queries, candidates, k))


@pytest.mark.parametrize(("spread", "most_scored"), [(0.2, 0.3), (100, 0.65)])
def test_pruning_reduces_multiplications_on_clustered_and_random_vectors(
    spread, most_scored
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 64))[rng.integers(0, 40, 8000)] + spread * rng.normal(
        size=(8000, 64)
    )
    matrix = np.floor(
        256 * points / np.linalg.norm(points, axis=1, keepdims=True)
    ).astype(np.int64)
    block = VerticalBlock(matrix.T.astype(np.int16, order="C"))
    for query in matrix[:50]:
        expected = np.argsort(-matrix @ query, kind="stable")[:6]
        np.testing.assert_array_equal(
            block.best(query, 6), [expected, matrix[expected] @ query]
        )
    assert block.n_products < most_scored * 50 * matrix.size


def test_invalid_vectors_are_dropped_and_short_vectors_are_padded(
    spark, tmp_path, caplog
):
    valid_vectors = {
        0: [0.5, -0.001, 1.0],
        50: [],
        -100: [-0.25],
        1: [1.0, 1.0, 1.0, 9.0],
        2: [0.0, 0.0, 0.0],
    }
    invalid_rows = [
        (100, None),
        (150, [1.0, None]),
        (200, [math.nan]),
        (3, [math.inf]),
        (4, [1e30]),
        (None, [1.0]),
    ]
    data_dir = write_table(
        spark,
        tmp_path,
        "embeddings",
        [*valid_vectors.items(), *valid_vectors.items(), *invalid_rows],
    )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    expected = brute_force.top_k(
        {vec_id: quantized[vec_id] for vec_id in (0, 50, -100)}, quantized, 5
    )
    assert_rows_equal(jobs.nearest_vectors(spark, data_dir), expected)
    assert f"{len(invalid_rows)} vectors lack" in caplog.text


def test_large_finite_embeddings_are_valid_queries_and_candidates(spark, tmp_path):
    rows = {
        0: [0.5, 1.0],
        1: [2.0**24, 0.0],
        2: [1.0, -1.0],
        3: [1.5e7, 1.0],
        50: [0.0, -(2.0**40)],
    }
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows.items()
    }
    expected = brute_force.top_k(
        {vec_id: quantized[vec_id] for vec_id in (0, 50)}, quantized, 5
    )
    assert_rows_equal(
        jobs.nearest_vectors(
            spark, write_table(spark, tmp_path, "embeddings", [*rows.items()])
        ),
        expected,
    )


@pytest.mark.parametrize("k", [3, 200])
def test_ranks_are_correct_when_scores_overflow(spark, k):
    extreme_vectors = [
        [2**62, 2**62],
        [2**62, 1 - 2**62],
        [2**62, 2**62 + 1],
        [-(2**63), 0],
        [2**63 - 1, 0],
        [1, 0],
        [0, 0],
    ]
    rows = dict(
        enumerate(
            extreme_vectors
            + np.random.default_rng(1).integers(-3, 4, (120, 2)).tolist()
        )
    )
    expected = []
    for query_id, (x, y) in rows.items():
        ranked = sorted(
            (-(x * a + y * b), vec_id)
            for vec_id, (a, b) in rows.items()
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
            expected.append(
                (
                    query_id,
                    rank,
                    vec_id,
                    -neg_score if -(2**63) < neg_score <= 2**63 else None,
                )
            )
    vectors_df = vectors(spark, rows.items())
    assert sorted(map(tuple, top_k(vectors_df, vectors_df, k).collect())) == expected


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_k(single_row_df, empty_df, 3).collect()
        == top_k(empty_df, single_row_df, 3).collect()
        == top_k(single_row_df, single_row_df, 3).collect()
        == []
    )
