from __future__ import annotations

import math
import random
import re

import pytest

from reelrank.llm import jobs
from reelrank.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from reelrank.llm.licenses import find_licenses
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, write_table
from tests.support import assert_rows_equal, get_physical_plan


def test_license_mentions_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "GNU general",
        "public",
        "License",
        "licensé",
        "apache",
        "cc",
        "BY",
        "mit",
        "MİT",
        "é",
        "x1",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([*" \n-_.\0", "", "\xa0"])
            for _ in range(rng.randint(1, 80))
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "license mit",
        "by",
        "GNU General Public License",
        "cc by " * 20_000,
    ]
    rows = [
        *enumerate([*texts, prose(1, 100_000) + " MIT license"]),
        (None, "cc-by"),
        (None, "cc-by"),
    ]
    actual = jobs.scan_licenses(
        spark, write_table(spark, tmp_path, "documents", rows)
    ).collect()
    assert_rows_equal(
        [row[:6] for row in actual],
        [(doc_id, *brute_force.find_license_mentions(text)) for doc_id, text in rows],
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(
            row.labels.split(",")
        ) and row.score == (row.n_base > 0)


def test_finds_every_notice_at_correct_offset(spark):
    rows = [
        (n, f"{prose(n, 25)}\n * {notice.text.upper()}\n{prose(n, 9)}")
        for n, notice in enumerate(NOTICE_TEMPLATES)
    ]
    for row in find_licenses(documents(spark, rows)).collect():
        assert (25, NOTICE_TEMPLATES[row.doc_id].label, 1.0) in [
            (m.start, m.label, m.score) for m in row.matches
        ]


def test_spdx_tags_map_to_license_labels(spark):
    cases = {
        "// SPDX-License-Identifier: GPL-2.0-only\nint main;": ["spdx:gpl-2.0"],
        "# spdx-license-identifier: MIT": ["spdx:mit"],
        "/* SPDX-License-Identifier: LGPL-3.0-or-later */": ["spdx:lgpl-3.0"],
        "An SPDX license identifier is a short name, such as MIT.": [],
    }
    actual = sorted(find_licenses(documents(spark, enumerate(cases))).collect())
    assert [[match.label for match in row.matches] for row in actual] == list(
        cases.values()
    )


def test_wording_may_vary_but_key_phrases_are_mandatory(spark):
    templates = [
        LicenseTemplate(
            "zebra",
            "you may [copy this zebra] freely for any use under [stripe terms] as stated",
        )
    ]
    texts = {
        "exact": "You may copy this zebra freely, for any use, under stripe terms as stated.",
        "varied": "Copy this zebra quite freely and for any use under the stripe terms as stated.",
        "phrase missing": "You may copy this zebra freely for any use under spot terms as stated.",
        "phrase too far": f"You may copy this zebra freely for any use under {'very ' * 9} stripe terms as stated.",
        "little else": "Copy this zebra a b c d e stripe terms.",
    }
    actual = dict(
        zip(
            texts,
            sorted(
                find_licenses(
                    documents(spark, enumerate(texts.values())), templates
                ).collect()
            ),
        )
    )
    assert [tuple(match) for match in actual["exact"].matches] == [
        (0, 14, "zebra", 1.0)
    ]
    assert 0.5 < actual["varied"].matches[0].score < 1
    assert not any(
        actual[name].matches
        for name in ("phrase missing", "phrase too far", "little else")
    )


def find_notices_brute_force(
    texts: list[str], template: LicenseTemplate, slack: int = 4
) -> list[tuple[int, int, float]]:
    """Scan every offset and return (text index, start, score) for each match of the template's single key phrase."""

    def tokenize(text: str) -> list[str]:
        return re.findall("[a-z0-9]+", text.lower())

    docs, (prefix, phrase, suffix) = list(map(tokenize, texts)), map(
        tokenize, re.split(r"[\[\]]", template.text)
    )
    template_words = prefix + phrase + suffix
    idf = {
        word: 1 + math.log((1 + len(docs)) / (1 + sum(word in doc for doc in docs)))
        for word in template_words
    }
    matches = []
    for doc_id, doc in enumerate(docs):
        for start in (
            i - len(prefix)
            for i in range(len(doc))
            if doc[i : i + len(phrase)] == phrase
        ):
            window = doc[max(start - slack, 0) : start + len(template_words) + slack]
            score = sum(weight for word, weight in idf.items() if word in window) / sum(
                idf.values()
            )
            matches.append((doc_id, max(start, 0), round(score, 6)))
    return matches


def test_scores_match_brute_force_with_corpus_wide_idf(spark):
    template = LicenseTemplate("zebra", "you may [copy this zebra] freely for any use")
    rng = random.Random(2)
    fragments = [
        "you may",
        "copy this",
        "zebra",
        "copy this zebra",
        "copy this other zebra",
        "freely",
        "for any use",
        "x",
    ]
    texts = [
        " ".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(200)
    ] + ["for any use"] * 300
    matches_df = find_licenses(
        documents(spark, enumerate(texts)), [template], min_score=0
    )
    actual = [
        (row.doc_id, match.start, match.score)
        for row in matches_df.collect()
        for match in row.matches
    ]
    assert len(actual) > 100
    assert_rows_equal(actual, find_notices_brute_force(texts, template))


def test_matching_does_not_retokenize_texts(spark, tmp_path):
    report = jobs.scan_licenses(
        spark, write_table(spark, tmp_path, "documents", [(1, "MIT License")])
    )
    assert "regexp_extract_all" not in get_physical_plan(report)


def test_empty_input_returns_no_rows_and_template_without_key_phrase_raises(spark):
    assert find_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        find_licenses(documents(spark, []), [LicenseTemplate("vague", "some words")])
