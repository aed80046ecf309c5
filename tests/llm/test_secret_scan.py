"""All credentials in this module are synthetic test data and grant no access."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest

from reelrank.llm.secret_examples import build_seed_findings
from reelrank.llm.secret_network import (
    AFTER,
    BEFORE,
    INSIDE,
    CharacterNetwork,
    encode_frames,
)
from reelrank.llm.secret_scan import (
    FINDINGS_SCHEMA,
    RULE_PATTERNS,
    ScannerTrainingError,
    find_candidates,
    fit_scanner,
)
from reelrank.runtime import materialize, create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal

NON_SECRET_TEXTS = [
    "see https://docs.example.org/guide/chapter12/install",
    "request 123e4567-e89b-42d3-a456-426614174000 failed",
    "call getUserAccountBalanceById first",
    "unpack release-notes-2.14.1-final.tar.gz there",
    "write to firstname.lastname1987@example.com or +1-202-555-0147",
    "pwd = ${DATABASE_PASSWORD}",
    "the key: patience and more patience",
]


@pytest.fixture(scope="module")
def scanner(spark):
    corpus = [
        (seed, f'{prose(seed, 30)} token = "{seed:040x}" {prose(seed, 9)}')
        for seed in range(50)
    ]
    return fit_scanner(
        build_seed_findings(documents(spark, [*corpus, *enumerate(EDGE_CASE_TEXTS)]))
    )


def test_rule_spans_match_brute_force(spark, scanner):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "X9" * 4,
        "c0de" * 3,
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a" * 23,
        "a" * 24,
        "token=token=abcdef",
        "f" * 200_000,
        prose(1, 100_000) + " secret:abcdef",
    ]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    scanned = scanner.scan(documents(spark, rows)).collect()
    rule_spans = [
        (doc_id, [span[:3] for span in spans if span.kind in RULE_PATTERNS])
        for doc_id, spans in scanned
    ]
    assert_rows_equal(
        rule_spans,
        [(doc_id, brute_force.find_secret_spans(text)) for doc_id, text in rows],
    )
    assert {kind for _, spans in rule_spans for kind, _, _ in spans} == set(
        RULE_PATTERNS
    )


def test_network_redacts_unseen_secrets_without_false_positives(spark, scanner):
    rng, secrets = random.Random(2), []
    templates = [
        ("", 32, ""),
        ("tok_", 28, ""),
        ("pwd=", 14, ""),
        ("Bearer ", 40, ""),
        ("ftp://bob:", 12, "@host"),
    ]
    for i in range(200):
        prefix, length, suffix = templates[i % len(templates)]
        value = "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        secrets.append(
            (f"{prose(i, 9, 'bb')} {prefix}{value}{suffix} {prose(i, 4, 'cc')}", value)
        )
    clean_texts = [*NON_SECRET_TEXTS, *(prose(seed, 300, "bb") for seed in range(50))]
    texts = [text for text, _ in secrets] + clean_texts
    redacted = [
        row.text
        for row in sorted(scanner.redact(documents(spark, enumerate(texts))).collect())
    ]
    assert sum(
        value not in text for text, (_, value) in zip(redacted, secrets)
    ) >= 0.95 * len(secrets)
    assert redacted[len(secrets) :] == clean_texts


def test_redaction_merges_overlaps_and_keeps_all_rows_and_columns(spark, scanner):
    docs_df = documents(
        spark,
        [
            (1, f'😀 token = "{"ab" * 20}.x" and passwd:hunter22 end'),
            (2, None),
            (None, ""),
        ],
    )
    redacted_df = scanner.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected_text = '😀 token = "[SECRET]" and passwd:[SECRET] end'
    assert_rows_equal(
        scanner.redact(redacted_df).select("doc_id", "text"),
        [(1, expected_text), (2, None), (None, "")],
    )
    assert scanner.scan(documents(spark, [])).collect() == []


def test_thresholds_are_lowered_to_meet_target_recall(spark):
    rng = random.Random(3)
    findings = [
        ("setting", "", f"{rng.getrandbits(60):b}", None, rng.random() < 0.2)
        for _ in range(1200)
    ]
    with pytest.raises(ScannerTrainingError):
        fit_scanner(
            create_literal_df(spark, findings, FINDINGS_SCHEMA), recall=0.9, epochs=1
        )
    random_label_scanner = fit_scanner(
        create_literal_df(spark, findings, FINDINGS_SCHEMA),
        recall=0.9,
        max_false_alarms=1,
        epochs=1,
    )
    probabilities = random_label_scanner.probabilities(
        [("", f"{rng.getrandbits(60):b}", "") for _ in range(500)]
    )
    assert probabilities.mean() == pytest.approx(0.2, abs=0.07)
    assert (
        np.mean(probabilities >= random_label_scanner.thresholds["setting"]) > 0.8
        and random_label_scanner.thresholds["url"] == 0.5
    )


@pytest.mark.parametrize("lang", ["aa", "bb", "cc"])
def test_training_succeeds_without_retries_across_seeds(spark, lang, caplog):
    corpus = [
        (seed, f'{prose(seed, 30, lang)} token = "{seed:040x}" {prose(seed, 9, lang)}')
        for seed in range(50)
    ]
    findings_df = materialize(build_seed_findings(documents(spark, corpus)))
    for seed in range(10):
        fit_scanner(findings_df, max_findings=2_000, seed=seed)
    assert "discarded" not in caplog.text


def test_training_retries_on_constant_output_and_raises_after_max_attempts(
    spark, monkeypatch, caplog
):
    findings_df = materialize(
        build_seed_findings(documents(spark, [(1, prose(1, 200))]))
    )
    original_fit = CharacterNetwork.fit

    def flaky_fit(excerpts, labels, epochs, seed):
        network = original_fit(excerpts, labels, epochs if seed == 2 else 0, seed)
        network.parameters["output"] *= seed == 2
        return network

    monkeypatch.setattr(CharacterNetwork, "fit", flaky_fit)
    assert (
        fit_scanner(findings_df, max_findings=2_000).network.parameters["output"].any()
    )
    assert caplog.text.count("flags 100.0 %") == 2
    with pytest.raises(ScannerTrainingError):
        fit_scanner(findings_df, max_findings=2_000, seed=1)


def test_url_credentials_of_any_length_are_candidates(spark):
    candidates_df = find_candidates(
        documents(spark, [(1, f"ftp://{'u' * 500}:{'p!' * 500}@host")])
    )
    assert_rows_equal(
        candidates_df.where("kind = 'url'").select("start", "value"),
        [(507, "p!" * 500)],
    )


def test_candidates_are_listed_for_labelling_and_training_requires_both_classes(spark):
    candidates_df = find_candidates(
        documents(spark, [(1, "token=abcdef pwd=ghijkl"), (2, None)])
    )
    assert_rows_equal(
        candidates_df.select("start", "value", "is_secret"),
        [(6, "abcdef", True), (17, "ghijkl", None)],
    )
    with pytest.raises(ValueError, match="both"):
        fit_scanner(candidates_df)


def test_gradients_match_finite_differences():
    initial_params = CharacterNetwork.untrained(np.random.default_rng(1)).parameters
    network = CharacterNetwork(
        {name: values.astype(float) + 0.01 for name, values in initial_params.items()}
    )
    codes = encode_frames([("key=", "Ab3é" * 4, " x"), ("", "plain", "")])[0]
    labels = np.array([1.0, 0.0])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = CharacterNetwork(
            network.parameters | {name: network.parameters[name] + delta}
        )
        logits = perturbed.activations(codes)[-1][:, 0]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(codes, labels).items():
        step = np.random.default_rng(2).normal(0, 1e-7, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx(np.sum(gradient * step), rel=1e-3)


def test_forward_pass_matches_reference_implementation():
    weights = CharacterNetwork.untrained(np.random.default_rng(3)).parameters
    text = (
        "key=".rjust(BEFORE, "\0")
        + "Ab3-xy".ljust(INSIDE, "\0")
        + " x".ljust(AFTER, "\0")
    )

    def apply_layer(
        name: str, inputs: list[float], negative_slope: float = 0.1
    ) -> list[float]:
        pre_activations = [
            sum(x * w for x, w in zip(inputs, unit)) for unit in weights[name].T
        ]
        return [z if z > 0 else negative_slope * z for z in pre_activations]

    windows = [text[start : start + 5] for start in range(len(text) - 4)]
    conv_outputs = [
        apply_layer(
            "filter", [x for char in window for x in weights["embedding"][ord(char)]]
        )
        for window in windows
    ]
    segments = (
        conv_outputs[: BEFORE - 2],
        conv_outputs[BEFORE - 2 : BEFORE + INSIDE - 2],
        conv_outputs[BEFORE + INSIDE - 2 :],
    )
    pooled = [
        pool(values)
        for segment in segments
        for pool in (max, np.mean)
        for values in zip(*segment)
    ]
    expected = apply_layer("output", apply_layer("hidden", pooled), negative_slope=1)
    assert CharacterNetwork(weights).margins(
        [("key=", "Ab3-xy", " x")]
    ) == pytest.approx(expected, abs=1e-4)
