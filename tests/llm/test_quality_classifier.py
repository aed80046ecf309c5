from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm.quality_classifier import (
    N_FEATURES,
    FtrlParams,
    _extract_sparse_features,
    fit_classifier,
)
from reelrank.runtime import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    spoiled,
    with_conflicting_columns,
)


def is_high_quality(seed: int) -> bool:
    return seed % 5 > 0


def make_corpus_df(spark, seeds):
    return documents(
        spark,
        [
            (seed, (prose if is_high_quality(seed) else spoiled)(seed, 20 + seed % 90))
            for seed in seeds
        ],
    )


def labels(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, label int")
    )


@pytest.fixture(scope="module")
def training(spark):
    label_rows = [(seed, int(is_high_quality(seed))) for seed in range(300)]
    return make_corpus_df(spark, [*range(300), 1, 2]), labels(
        spark, [*label_rows, *label_rows[:9], (1, None), (None, 1), (9999, 0)]
    )


@pytest.fixture(scope="module")
def classifier(training):
    return fit_classifier(*training, max_examples=250)


def test_model_is_sparse_and_accurate_on_held_out_texts(spark, classifier):
    scored = classifier.score(make_corpus_df(spark, range(1000, 1300))).collect()
    assert (
        sum(row.predicted == is_high_quality(row.doc_id) for row in scored)
        >= 0.98 * 300
    )
    assert 0 < len(classifier.features) < N_FEATURES / 20


def test_model_is_independent_of_partitioning(training, classifier):
    refitted = fit_classifier(*(df.repartition(3) for df in training), max_examples=250)
    np.testing.assert_array_equal(refitted.weights, classifier.weights)


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, classifier):
    text_with_bad_suffix = prose(1, 2000) + spoiled(1, 200_000)
    scored = classifier.score(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, text_with_bad_suffix)] * 2]
        )
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (0, 1, 2)}) == 1
    assert [row.predicted for row in scored if row.doc_id is None] == [0, 0]


def test_score_defaults_to_half_without_training_labels(spark):
    untrained = fit_classifier(documents(spark, []), labels(spark, []), rounds=1)
    assert untrained.score(documents(spark, [])).collect() == []
    assert tuple(untrained.score(documents(spark, [(1, "text")])).first()) == (
        1,
        0.5,
        1,
    )


def test_ftrl_update_matches_hand_computed_values():
    ftrl = FtrlParams(alpha=1, beta=1, l1=0.1, l2=0)
    z = np.zeros(3)
    n = np.zeros(3)
    ftrl.update(z, n, np.array([0, 2]), np.array([1.0, 0.1]), label=1)
    np.testing.assert_allclose([z, n], [[-0.5, 0, -0.05], [0.25, 0, 0.0025]])
    np.testing.assert_allclose(ftrl.weights(z, n), [0.4 / 1.5, 0, 0])


def test_training_and_scoring_match_reference_implementation(spark):
    corpus_df = make_corpus_df(spark, range(60))
    hashed_rows = corpus_df.selectExpr(
        "xxhash64('order', doc_id)", "doc_id", "text"
    ).collect()
    vectors = {
        doc_id: dict(zip(*_extract_sparse_features(pa.array([text]))[1:]))
        for _, doc_id, text in sorted(hashed_rows)
    }
    z, n, (alpha, beta, l1, l2) = (
        defaultdict(float),
        defaultdict(float),
        vars(FtrlParams()).values(),
    )

    def compute_weight(feature: int) -> float:
        if abs(z[feature]) <= l1:
            return 0.0
        return (math.copysign(l1, z[feature]) - z[feature]) / (
            (beta + math.sqrt(n[feature])) / alpha + l2
        )

    def predict_probability(vector: dict) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(feature) * value for feature, value in vector.items()
                )
            )
        )

    for doc_id, vector in [*vectors.items()] * 4:
        error = predict_probability(vector) - is_high_quality(doc_id)
        for feature, value in vector.items():
            gradient, prev_n = error * value, n[feature]
            z[feature] += gradient - (
                math.sqrt(prev_n + gradient**2) - math.sqrt(prev_n)
            ) / alpha * compute_weight(feature)
            n[feature] += gradient**2

    labels_df = labels(
        spark, [(seed, int(is_high_quality(seed))) for seed in range(60)]
    )
    scores = dict(
        fit_classifier(corpus_df, labels_df, rounds=2, passes=2)
        .score(corpus_df)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {doc_id: predict_probability(vector) for doc_id, vector in vectors.items()},
        abs=1e-6,
    )
