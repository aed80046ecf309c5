from __future__ import annotations

import math
import random

import numpy as np
import pytest

from reelrank.llm.quality_rules import (
    ABSTAIN,
    GOOD,
    POOR,
    fit_label_model,
    judge,
    filter_by_quality,
)
from reelrank.runtime import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, spoiled
from tests.support import assert_rows_equal

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_base_signals_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "a\n", "\n", "# ", "A "], k=rng.randint(1, 90))
        )
        for _ in range(200)
    ]
    boundary_text = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts += [
        *EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text[:-3],
        "a " * 6,
        prose(1, 60_000) * 2,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    quality_df = judge(documents(spark, rows))
    assert_rows_equal(
        quality_df.select("doc_id", *BASE_SIGNAL_COLUMNS),
        [(doc_id, *brute_force.compute_base_signals(text)) for doc_id, text in rows],
    )
    assert quality_df.where("base_failed and kept").isEmpty()


def test_filter_drops_low_quality_texts_but_tolerates_one_negative_vote(spark):
    good_rows = [(seed, prose(seed, 12 + seed)) for seed in range(120)]
    good_rows += [
        (500, prose(7, 35).rstrip(".")),
        (501, f"{'ABCDE' * 5} {prose(9, 10)}"),
        (None, prose(8, 50)),
        good_rows[0],
    ]
    poor_rows = [(1000 + seed, spoiled(seed, 30 + seed)) for seed in range(24)]
    docs_df = documents(
        spark,
        [
            *good_rows,
            *poor_rows,
            (None, spoiled(1, 50)),
            (0, spoiled(2, 50)),
            (600, None),
            (601, ""),
        ],
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), good_rows)
    assert POOR in judge(docs_df).where("doc_id = 500").first().votes


def test_filter_leaves_clean_and_empty_corpora_unchanged(spark):
    assert (
        filter_by_quality(
            documents(spark, [(seed, prose(seed, 10 + seed)) for seed in range(200)])
        ).count()
        == 200
    )
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(1)
    good_accuracies = np.array([0.99, 0.9, 0.8, 0.95, 0.7])
    poor_accuracies = np.array([0.5, 0.9, 0.7, 0.8, 0.6])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, good_accuracies, poor_accuracies
    )
    votes = np.where(is_correct == is_good, GOOD, POOR) * (
        rng.random((20_000, 5)) < 0.8
    )
    model = fit_label_model(
        create_literal_df(spark, zip(votes.tolist()), "votes array<tinyint>"), 5
    )
    estimates = [model.good_share, *model.accuracies[GOOD], *model.accuracies[POOR]]
    assert estimates == pytest.approx(
        [0.7, *good_accuracies, *poor_accuracies], abs=0.03
    )


def test_fit_on_aggregated_vote_patterns_matches_per_document_em(spark):
    rng = random.Random(3)
    vote_distributions = [
        (8, 1, 2) if rng.random() < 0.7 else (3, 5, 2) for _ in range(400)
    ]
    vote_matrix = [
        rng.choices([GOOD, POOR, ABSTAIN], distribution, k=4)
        for distribution in vote_distributions
    ]

    def estimate_accuracy(
        rule: int, label: int, weights: list[float], prior: float, prior_count: int
    ) -> float:
        weighted_votes = [
            (votes[rule], weight)
            for votes, weight in zip(vote_matrix, weights)
            if votes[rule] != ABSTAIN
        ]
        correct_weight = sum(weight for vote, weight in weighted_votes if vote == label)
        return (correct_weight + prior * prior_count) / (
            sum(weight for _, weight in weighted_votes) + prior_count
        )

    def compute_likelihood(
        votes: list[int], label: int, accuracies: list[float]
    ) -> float:
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(votes, accuracies)
            if vote
        )

    good_share, good_accuracies, poor_accuracies = 0.8, [0.99] * 4, [0.3] * 4
    for _ in range(25):
        good_joint = [
            good_share * compute_likelihood(votes, GOOD, good_accuracies)
            for votes in vote_matrix
        ]
        poor_joint = [
            (1 - good_share) * compute_likelihood(votes, POOR, poor_accuracies)
            for votes in vote_matrix
        ]
        good_posteriors, poor_posteriors = (
            [p / (a + b) for p, a, b in zip(joint, good_joint, poor_joint)]
            for joint in (good_joint, poor_joint)
        )
        good_share = (sum(good_posteriors) + 0.8 * 5) / (len(vote_matrix) + 5)
        good_accuracies = [
            estimate_accuracy(rule, GOOD, good_posteriors, 0.99, 50)
            for rule in range(4)
        ]
        poor_accuracies = [
            max(
                estimate_accuracy(rule, POOR, poor_posteriors, 0.3, 5),
                1 - good_accuracies[rule],
            )
            for rule in range(4)
        ]

    model = fit_label_model(
        create_literal_df(spark, zip(vote_matrix), "votes array<tinyint>"),
        4,
        max_rounds=25,
        tolerance=0,
    )
    estimates = [model.good_share, *model.accuracies[GOOD], *model.accuracies[POOR]]
    assert estimates == pytest.approx(
        [good_share, *good_accuracies, *poor_accuracies], abs=1e-9
    )
