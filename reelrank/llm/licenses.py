"""Finding licence texts through a positional index of rare words, in built-in functions alone.

The index lists, for the rarest words of each template's key phrases, the template and the word's offset in it. Each
such word in a file votes for the place where its template would begin. Where all of a template's postings agree,
its key phrases are verified, and the rest of its wording is scored. The texts are read and split into words once, and
only their licence words are stored for counting and matching. Nothing but the counts of those words is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import (
    indexes_where,
    sanitized_text,
    with_columns_evaluated_once,
)
from reelrank.llm.license_templates import (
    MENTION_TEMPLATES,
    NOTICE_TEMPLATES,
    SPDX_TEMPLATES,
    LicenseTemplate,
)
from reelrank.runtime import materialize

# A word is made of digits, lower-case letters and all that is not ASCII. The separators are listed one by one, since
# Java then looks characters up in a table, which is over twice as fast as testing them against ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}"
    for code in range(128)
    if not (chr(code).isdigit() or chr(code).islower())
)
LICENSE_WORD_PATTERN = f"[^{_SEPARATORS}]+"

_POSTINGS_PER_TEMPLATE = 2
_SLACK = 4  # words by which a notice may drift from its template
_OOV_TOKEN = "-"  # holds the place of a word that no template has
_INDEX_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_PATTERNS_SCHEMA = """array<struct<
    label: string, length: int, n_postings: int,
    phrases: array<struct<words: string, first: int, length: int>>,
    terms: array<struct<word: string, weight: double>>
>>"""


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = (
        *MENTION_TEMPLATES,
        *NOTICE_TEMPLATES,
        *SPDX_TEMPLATES,
    ),
    min_score: float = 0.5,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, and the ``matches`` by place.

    A match has its first word ``start`` (from 0), its exclusive ``end``, the template's ``label``, and as ``score``
    the share of the template's words that were found, weighted by their rarity in ``documents``. Matches below
    ``min_score`` are left out; matches that overlap or tie are all given. A null text has no words and no matches.
    Every row gets its own result from its whole text, also a repeated one or one without an id; no rows give no rows.
    Other columns are not read, whatever their names.
    """
    wordings = [_parse_template(template) for template in templates]
    vocabulary = sorted({word for words, _ in wordings for word in words})
    mandatory = sorted({_longest_mandatory_word(*wording) for wording in wordings})
    files = materialize(_extract_license_words(documents, vocabulary, mandatory))
    rarity = _compute_idf(files, vocabulary)

    index, patterns = defaultdict(list), []
    for number, (template, (words, phrases)) in enumerate(zip(templates, wordings)):
        pattern, offsets = _compile_template(template.label, words, phrases, rarity)
        patterns.append(pattern)
        for offset in offsets:
            index[words[offset]].append({"template": number, "offset": offset})
    patterns = _nested_literal(patterns, _PATTERNS_SCHEMA)

    files = with_columns_evaluated_once(files, votes=_candidate_starts(index))
    votes = F.col("votes")

    def is_unanimous(vote: Column, at: Column) -> Column:
        return F.get(votes, at + patterns[vote["template"]]["n_postings"] - 1) == vote

    agreed = F.filter(votes, is_unanimous)
    matches = F.transform(
        agreed, lambda vote: _verify_match(patterns[vote["template"]], vote["start"])
    )
    matches = F.filter(matches, lambda match: match["score"] >= min_score)
    return files.select("doc_id", "n_words", matches.alias("matches"))


def _tokenize(text: Column) -> Column:
    # The Kelvin sign is the one character beyond A-Z whose lower case is an ASCII letter.
    lowered = F.lower(
        F.replace(text, F.lit("\N{KELVIN SIGN}"), F.lit("\N{REPLACEMENT CHARACTER}"))
    )
    return F.regexp_extract_all(lowered, F.lit(LICENSE_WORD_PATTERN), 0)


def _parse_template(template: LicenseTemplate) -> tuple[list[str], list[range]]:
    """A template's words, and the positions of each key phrase among them."""
    words, phrases = [], []
    for number, part in enumerate(re.split(r"[\[\]]", template.text.lower())):
        first = len(words)
        words += re.findall(LICENSE_WORD_PATTERN, part)
        if number % 2 and len(words) > first:
            phrases.append(range(first, len(words)))
    if not phrases:
        raise ValueError(f"The template for {template.label} has no key phrase.")
    return words, phrases


def _longest_mandatory_word(words: list[str], phrases: list[range]) -> str:
    return max((words[at] for phrase in phrases for at in phrase), key=len)


def _extract_license_words(
    documents: DataFrame, vocabulary: list[str], mandatory: list[str]
) -> DataFrame:
    """Per file: ``n_words``, those of the ``vocabulary`` that are ``present``, and its ``words`` with all others blank.

    A file without any of the ``mandatory`` words can match no template, so none of its places are kept.
    """
    files = with_columns_evaluated_once(
        documents.select("doc_id", sanitized_text()), words=_tokenize(F.col("text"))
    )
    files = files.withColumn(
        "present",
        F.array_intersect("words", _nested_literal(vocabulary, "array<string>")),
    )
    blanked = F.transform(
        "words",
        lambda word: F.when(F.array_contains("present", word), word).otherwise(
            _OOV_TOKEN
        ),
    )
    kept = F.when(
        F.arrays_overlap("present", _nested_literal(mandatory, "array<string>")),
        blanked,
    ).otherwise(F.array())
    return files.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "present",
        kept.alias("words"),
    )


def _compute_idf(files: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """How rare each licence word is over all files. The null word stands for any file, and so counts them."""
    present = F.array_append("present", F.lit(None))
    n_files = defaultdict(
        int,
        files.select(F.explode(present).alias("word"))
        .groupBy("word")
        .count()
        .collect(),
    )
    return {
        word: 1 + math.log((1 + n_files[None]) / (1 + n_files[word]))
        for word in vocabulary
    }


def _compile_template(
    label: str, words: list[str], phrases: list[range], rarity: Mapping[str, float]
) -> tuple[dict, list[int]]:
    """What is verified for a template, and the offsets of its words in the index.

    Those are the rarest words of one key phrase. Every match has them at just that distance, so none is missed.
    """
    lead = max(phrases, key=lambda phrase: max(rarity[words[at]] for at in phrase))
    offsets = sorted(lead, key=lambda at: -rarity[words[at]])[:_POSTINGS_PER_TEMPLATE]

    def expected(phrase: range) -> dict:
        slack = 0 if phrase is lead else _SLACK
        spelled = " ".join(words[at] for at in phrase)
        return {
            "words": f" {spelled} ",
            "first": phrase.start - slack,
            "length": len(phrase) + 2 * slack,
        }

    terms = sorted(set(words))
    total = sum(rarity[word] for word in terms)
    pattern = {
        "label": label,
        "length": len(words),
        "n_postings": len(offsets),
        "phrases": [expected(phrase) for phrase in phrases],
        "terms": [{"word": word, "weight": rarity[word] / total} for word in terms],
    }
    return pattern, offsets


def _nested_literal(value: object, kind: str) -> Column:
    """A nested literal. The optimizer parses it once."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _candidate_starts(index: Mapping[str, list[dict]]) -> Column:
    """For each posting of each indexed word of the file, where its template would ``start``; equal votes adjacent."""
    words = F.col("words")
    postings = _nested_literal(index, _INDEX_SCHEMA)

    def cast_at(place: Column) -> Column:
        return F.transform(
            postings[words[place]],
            lambda posting: F.struct(
                (place - posting["offset"]).alias("start"),
                posting["template"].alias("template"),
            ),
        )

    return F.sort_array(
        F.flatten(
            F.transform(
                indexes_where(words, lambda word, _: word.isin(list(index))), cast_at
            )
        )
    )


def _slice_words(first: Column, length: Column) -> Column:
    """Those of the ``length`` words from ``first`` on that the file has."""
    zero = F.lit(0)
    return F.slice(
        "words",
        F.greatest(first, zero) + 1,
        F.greatest(length + F.least(first, zero), zero),
    )


def _verify_match(pattern: Column, start: Column) -> Column:
    """The match of a template at ``start``, or null if one of its key phrases is missing."""

    def is_present(phrase: Column) -> Column:
        spaced = F.concat_ws(
            " ",
            F.lit(""),
            _slice_words(start + phrase["first"], phrase["length"]),
            F.lit(""),
        )
        return F.contains(spaced, phrase["words"])

    def with_term(total: Column, term: Column) -> Column:
        is_found = F.array_contains(
            _slice_words(start - _SLACK, pattern["length"] + 2 * _SLACK), term["word"]
        )
        return total + F.when(is_found, term["weight"]).otherwise(0.0)

    match = F.struct(
        F.greatest(start, F.lit(0)).cast("long").alias("start"),
        F.least(start + pattern["length"], F.size("words")).cast("long").alias("end"),
        pattern["label"].alias("label"),
        F.round(F.aggregate(pattern["terms"], F.lit(0.0), with_term), 6).alias("score"),
    )
    return F.when(F.forall(pattern["phrases"], is_present), match)
