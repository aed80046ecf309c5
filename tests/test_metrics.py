"""Check ranking metrics and significance tests against manual calculations and statistical tables."""

from __future__ import annotations

import math
import random

import pytest

from reelrank.evaluation import metrics
from reelrank.functions.vectors import VECTOR_SCHEMA
from reelrank.operators.side_tables import SideTable
from reelrank.runtime import create_literal_df
from tests import brute_force
from tests.support import assert_rows_equal


def compute_accuracy(spark, cases: list[tuple[list[int], list[int]]], k: int):
    rows = [(case_id, *case) for case_id, case in enumerate(cases)]
    lists_df = create_literal_df(
        spark, rows, "number int, movie_ids array<bigint>, relevant array<bigint>"
    )
    return metrics.with_accuracy_metrics(lists_df, k).select(
        "number", *metrics.ACCURACY_METRICS.values()
    )


def test_accuracy_metrics_match_manual_calculations(spark):
    cases = [
        ([1, 2, 3], [1, 2, 3]),
        ([4, 1, 5, 2], [1, 2]),
        ([1], [1, 7, 8, 9]),
        ([1, 2], []),
        ([], [1]),
    ]
    rank_2_discount = 1 / math.log2(3)
    rank_3_discount = 1 / 2
    expected = [
        (0, 1, 1, 1, 1, 1, 1),
        (1, 1 / 3, 1 / 2, rank_2_discount / (1 + rank_2_discount), 1, 1 / 4, 1 / 2),
        (2, 1 / 3, 1 / 4, 1 / (1 + rank_2_discount + rank_3_discount), 1, 1 / 3, 1),
        (3, 0, 0, 0, 0, 0, 0),
        (4, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(compute_accuracy(spark, cases, 3), expected)


@pytest.mark.parametrize("k", [0, 1, 10, 50])
def test_accuracy_metrics_match_brute_force_on_random_lists(spark, k):
    rng = random.Random(k)
    cases = [
        tuple(rng.sample(range(25), rng.randrange(16)) for _ in range(2))
        for _ in range(200)
    ]
    assert_rows_equal(
        compute_accuracy(spark, cases, k),
        [
            (n, *brute_force.compute_accuracy_metrics(*case, k))
            for n, case in enumerate(cases)
        ],
    )


def test_diversity_uses_zero_similarity_for_movie_without_content(spark):
    content_rows = [(1, ([1], [2.0])), (2, ([1], [5.0])), (3, ([1, 2], [3.0, 4.0]))]
    content = SideTable(
        create_literal_df(
            spark, content_rows, f"movie_id bigint, content {VECTOR_SCHEMA}"
        ),
        "movie_id",
    )
    cases = [
        ([1, 2], 0),
        ([1, 3], 0.4),
        ([1, 2, 3], 1 - 2.2 / 3),
        ([1, 2, 9], 2 / 3),
        ([3], 0),
        ([], 0),
    ]
    lists_df = create_literal_df(
        spark,
        enumerate(movies for movies, _ in cases),
        "number int, movie_ids array<bigint>",
    )
    assert_rows_equal(
        metrics.with_diversity(lists_df, ["number"], content).drop("number"), cases
    )


def run_significance_test(
    spark, test_fn, samples: dict[str, list[float]], **options
) -> dict:
    """Run a significance test on each sample of differences, treated as model scores against an all-zero baseline."""
    rows = [
        (name, user, value)
        for name, values in samples.items()
        for user, value in enumerate(values)
    ]
    rows += [("zero", user, 0.0) for user in range(99)]
    scores = create_literal_df(
        spark, rows, "model string, user_id bigint, ndcg_at_k double"
    )
    model_pairs = create_literal_df(
        spark, [(name, "zero") for name in samples], "model_a string, model_b string"
    )
    return {
        row.model_a: row for row in test_fn(scores, model_pairs, **options).collect()
    }


DIFFERENCE_SAMPLES = {
    "none": [],
    "one": [0.5],
    "few": [0.1, 0.2, 0.3, 0.4],
    "no difference": [0.0] * 6,
    "constant": [0.25] * 6,
    "exact": [0.1, -0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8],
    "with a zero": [0.0, 0.1, -0.2, 0.3, 0.4, 0.5],
    "tied": [0.1, -0.1, 0.1, 0.3, 0.3, 0.5, 0.1 + 1e-12],
    "largest exact": [(-1) ** (n % 3 == 0) * n / 64 for n in range(1, 51)],
    "beyond exact": [(-1) ** (n % 3 == 0) * n / 64 for n in range(1, 52)],
}
