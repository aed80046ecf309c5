from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import language_id
from reelrank.llm.language_id import fit_identifier
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, prose
from tests.support import assert_rows_equal

LANGUAGES = list(SYLLABLES)


def make_labeled_rows(seeds, n_words):
    return [
        (seed, prose(seed, n_words, LANGUAGES[seed % 3]), LANGUAGES[seed % 3])
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    edge_cases = [
        (None, None, "aa"),
        (1, "", "bb"),
        (2, "unlabelled text", None),
        (3, "123", "digits only"),
    ]
    return fit_identifier(
        documents(spark, [*make_labeled_rows(range(900), 40), *edge_cases]),
        false_rejections=0.02,
    )


def test_identifies_held_out_texts_with_low_rejection_rate(spark, identifier):
    predictions = identifier.identify(
        documents(spark, make_labeled_rows(range(1000, 1300), 40))
    ).collect()
    assert all(
        row.lang_pred == LANGUAGES[row.doc_id % 3] and 0.9 < row.score <= 1
        for row in predictions
    )
    assert sum(row.rejected for row in predictions) < 0.15 * len(predictions)


def test_handles_edge_case_texts(spark, identifier):
    long_text = prose(1, 10, "aa") + prose(2, 1000, "cc") * 400
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "совсем другой язык"),
        (None, long_text),
        (None, long_text),
    ]
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if row.doc_id in (0, 1, 2, 6):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        else:
            assert row.lang_pred in LANGUAGES and 1 / 3 <= row.score <= 1
    assert [row.rejected for row in predictions if row.doc_id == 20] == [True]
    assert [row.lang_pred for row in predictions if row.doc_id is None] == ["cc", "cc"]


def test_cross_entropy_follows_the_interpolated_kneser_ney_formula(spark):
    def extract_trigrams(text):
        return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]

    counts = {3: Counter(extract_trigrams("abra cadabra barbara"))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram):
        if not ngram:
            return 2.0**-20
        ngram_counts = counts[len(ngram)]
        lower_order_prob = compute_probability(ngram[1:])
        count_of_counts = Counter(ngram_counts.values())
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        discount = (count_of_counts[1] + 3) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 4
        )
        mass = (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * lower_order_prob
        )
        return mass / sum(successor_counts) if successor_counts else lower_order_prob

    tied_identifier = fit_identifier(
        documents(
            spark,
            [(1, "Abra cadabra-BARBARA", "yy"), (2, "abra cadabra barbara", "xx")],
        ),
        3,
    )
    row = tied_identifier.identify(documents(spark, [(1, "Bra,zebra")])).first()
    bits = [
        -math.log2(compute_probability(ngram))
        for ngram in extract_trigrams("bra zebra")
    ]
    assert (row.lang_pred, row.score) == ("xx", 0.5)
    assert row.cross_entropy == pytest.approx(sum(bits) / len(bits), rel=1e-5)


def test_models_respect_max_ngrams_and_log_pruning(spark, caplog):
    pruned = fit_identifier(
        documents(spark, make_labeled_rows(range(90), 40)), max_ngrams=300
    )
    assert (
        250 < sum(len(model.levels[-1].keys) for model in pruned.models.values()) <= 300
    )
    assert "4-grams to 300" in caplog.text


def test_pruning_preserves_estimates_unigrams_and_probability_mass(spark):
    train_df = documents(
        spark, [*make_labeled_rows(range(0, 90, 3), 40), (90, "ж", LANGUAGES[0])]
    )
    full, pruned = (
        fit_identifier(train_df, max_ngrams=limit).models[LANGUAGES[0]]
        for limit in (None, 30)
    )
    assert len(pruned.levels[-1].keys) <= 30 < len(full.levels[-1].keys)
    np.testing.assert_array_equal(pruned.levels[0].keys, full.levels[0].keys)
    for pruned_level, full_level in zip(pruned.levels, full.levels):
        np.testing.assert_array_equal(
            pruned_level.probabilities,
            full_level.probabilities[np.isin(full_level.keys, pruned_level.keys)],
        )
    for context in pruned.levels[-1].contexts:
        assert pruned.probabilities(
            (context << 15) + np.arange(2**15)
        ).sum() == pytest.approx(1, abs=1e-5)


def test_max_ngrams_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_BLOCK_BYTES", 2000)
    train_df = documents(spark, [*make_labeled_rows(range(90), 40), (90, "ж", "stray")])
    test_df = documents(
        spark,
        [
            *make_labeled_rows(range(100, 160), 15),
            *enumerate(EDGE_CASE_TEXTS),
            (None, "ka"),
            (None, "ka"),
        ],
    )
    full, pruned = (fit_identifier(train_df, max_ngrams=limit) for limit in (None, 30))
    assert_rows_equal(pruned.identify(test_df), full.identify(test_df), tolerance=1e-12)
    assert (pruned.typical_entropies, pruned.max_surprise) == (
        full.typical_entropies,
        full.max_surprise,
    )
    assert pruned.identify(documents(spark, [])).collect() == []


def test_unused_ngram_budget_is_reallocated_to_larger_languages(spark):
    rare_language_rows = [(100 + i, "x", f"stray {i}") for i in range(50)]
    train_df = documents(
        spark, [(1, "abcdefghijklmnopqrstuvwxyz", "large"), *rare_language_rows]
    )
    models = fit_identifier(
        train_df, max_ngrams=27 + 2 * len(rare_language_rows)
    ).models
    assert sorted(len(model.levels[-1].keys) for model in models.values()) == [2] * len(
        rare_language_rows
    ) + [27]


def test_predicts_undetermined_without_training_data(spark):
    untrained = fit_identifier(documents(spark, []))
    assert untrained.identify(documents(spark, [])).collect() == []
    assert (
        untrained.identify(documents(spark, [(1, "text")])).first().lang_pred == "und"
    )
