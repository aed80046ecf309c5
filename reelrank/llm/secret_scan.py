"""Secret detection and redaction.

Three strict rules report definite secrets. Looser patterns then generate candidates, which a character-level network
classifies using their surrounding context. Its output is calibrated on a holdout set of findings, and its thresholds
are tuned to a target recall. A network whose false positive rate is too high at that recall is rejected. Offsets are
in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelrank.llm.batches import SLICE_BYTES, iter_bounded_ranges, slice_text_batches
from reelrank.llm.columns import sanitized_text
from reelrank.llm.secret_network import (
    AFTER,
    BEFORE,
    CharacterNetwork,
    Excerpt,
    sigmoid,
)
from reelrank.operators.ordering import sample_by_hash

log = logging.getLogger(__name__)

FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, probability: double, match_start: long>>"
_CALIBRATION_FOLDS = 4
_MAX_TRAINING_ATTEMPTS = 3


class ScannerTrainingError(ValueError):
    """Raised when no trained network reaches the target recall within the allowed false positive rate."""


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose only group captures the value. Values that are too short or don't match ``needs`` are dropped."""

    expression: str
    min_length: int
    needs: str = ""


RULE_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": SecretPattern(r"(AKIA[A-Z0-9]+)", 20),
    "hex": SecretPattern(r"([0-9a-f]{24,})", 24),
}
CANDIDATE_PATTERNS = {
    "setting": SecretPattern(
        r"""(?i:(?:pass(?:word|wd|phrase)?|pwd|secret|token|credentials?|auth|key)["']? *[:=] *["']?|bearer )"""
        r"""([!#-&(-+\--:<-~]+)""",
        6,
    ),
    "url": SecretPattern(r"://[A-Za-z0-9_.-]+:([!#-&(-.0-9;-?A-~]+)@", 4),
    "opaque": SecretPattern(
        r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{18,}[A-Za-z0-9+/_-]={0,2})",
        20,
        needs=r"[0-9]|[a-z][A-Z]",
    ),
}
_PATTERNS = RULE_PATTERNS | CANDIDATE_PATTERNS


class _Match(NamedTuple):
    row: int
    kind: str
    start: int
    end: int
    match_start: int  # start of the full regex match, e.g. the name in an assignment
    excerpt: Excerpt
    is_confirmed: bool  # whether it is contained in a rule's span


@dataclass(frozen=True)
class SecretScanner:
    """A trained network with its Platt scaling coefficients and a probability threshold for each candidate kind."""

    network: CharacterNetwork
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probabilities(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        return sigmoid(self.slope * self.network.margins(excerpts) + self.intercept)

    def spans(self, text: Column) -> Column:
        """Return the secret spans in a non-null text column, sorted by ``start`` and then by pattern order.

        Matches of ``RULE_PATTERNS`` have probability 1. Matches of ``CANDIDATE_PATTERNS`` are included if they reach
        their kind's threshold and are not contained in an earlier span or a rule's span. ``start`` is the offset of
        the secret value, and ``match_start`` is the offset of the full match, which includes an assignment's name.
        """
        arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))

        @F.arrow_udf(_SPANS_SCHEMA)
        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(list(self._find_all(texts)), arrow_type)

        return find_spans(text)

    def _find_all(self, texts: pa.Array) -> Iterator[list[tuple]]:
        for start, stop in iter_bounded_ranges(
            pc.binary_length(texts).to_numpy(), SLICE_BYTES
        ):
            yield from self._find(texts[start:stop])

    def _find(self, texts: pa.Array) -> list[list[tuple]]:
        matches = _find_matches(texts)
        scores = iter(
            self.probabilities(
                [match.excerpt for match in matches if match.kind in CANDIDATE_PATTERNS]
            )
        )
        spans = [[] for _ in texts]
        covered_ends = [0] * len(texts)
        for row, kind, start, end, match_start, _, is_confirmed in matches:
            probability = 1.0 if kind in RULE_PATTERNS else next(scores)
            if kind in RULE_PATTERNS or (
                probability >= self.thresholds[kind]
                and not is_confirmed
                and end > covered_ends[row]
            ):
                spans[row].append((kind, start, end, probability, match_start))
                covered_ends[row] = max(covered_ends[row], end)
        return spans

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the secret ``spans`` for each document. A null or empty text has no spans.

        There is exactly one output row per input row, including duplicates and rows with a null id. Texts are
        scanned in full regardless of length. Other columns are ignored, so their names cannot conflict.
        """
        return documents.select("doc_id", self.spans(sanitized_text()).alias("spans"))

    def redact(self, documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each run of overlapping spans with ``mask``, keeping all rows and columns. Null text stays null."""

        def mask_spans(text: str, spans: list[tuple]) -> str:
            parts, position = [], 0
            for _, start, end, *_ in spans:
                if start >= position:
                    parts += [text[position:start], mask]
                position = max(position, end)
            return "".join([*parts, text[position:]])

        @F.arrow_udf("string")
        def redact_or_null(texts: pa.Array) -> pa.Array:
            text_spans = zip(texts, self._find_all(texts))
            return pa.array(
                [
                    mask_spans(text.as_py(), spans) if spans else None
                    for text, spans in text_spans
                ],
                pa.string(),
            )

        return documents.withColumn(
            "text", F.coalesce(redact_or_null(sanitized_text()), "text")
        )


def find_candidates(documents: DataFrame) -> DataFrame:
    """Return one row per candidate for labelling, with ``doc_id``, ``start`` and the ``FINDINGS_SCHEMA`` columns.

    ``is_secret`` is true where a rule confirms the candidate, and null otherwise.
    """

    def extract_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            if matches := [
                match
                for match in _find_matches(batch["text"])
                if match.kind in CANDIDATE_PATTERNS
            ]:
                rows, kinds, starts, _, _, excerpts, is_confirmed = zip(*matches)
                columns = [
                    batch["doc_id"].take(list(rows)),
                    starts,
                    kinds,
                    *zip(*excerpts),
                    is_confirmed,
                ]
                yield pa.record_batch(
                    columns,
                    [
                        "doc_id",
                        "start",
                        "kind",
                        "before",
                        "value",
                        "after",
                        "is_secret",
                    ],
                )

    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    candidates = texts.mapInArrow(
        extract_candidates, f"doc_id long, start long, {FINDINGS_SCHEMA}"
    )
    return candidates.withColumn("is_secret", F.nullif("is_secret", F.lit(False)))


def fit_scanner(
    findings: DataFrame,
    recall: float = 0.98,
    max_false_alarms: float = 0.05,
    max_findings: int = 6_000,
    epochs: int = 5,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on up to ``max_findings`` distinct labelled ``FINDINGS_SCHEMA`` rows, sampled by hash.

    A quarter of the sample is held out to calibrate the probabilities. Each kind's threshold is 0.5, lowered as
    needed to reach ``recall`` on its holdout secrets. Both classes must be present.

    If the false positive rate on the holdout set exceeds ``max_false_alarms``, training is retried with a new seed.
    After three failed attempts a ``ScannerTrainingError`` is raised, so a poor scanner is never used for redaction.
    """
    excerpt = F.array(
        F.right("before", F.lit(BEFORE)), "value", F.left("after", F.lit(AFTER))
    )
    labelled = findings.where(
        F.col("is_secret").isNotNull() & F.col("value").isNotNull()
    )
    labelled = labelled.select(
        F.struct("kind", excerpt.alias("excerpt"), "is_secret").alias("finding")
    ).distinct()
    sample = [
        row.finding
        for row in sample_by_hash(labelled, "finding", max_findings).collect()
    ]
    if len({finding.is_secret for finding in sample}) < 2:
        raise ValueError("The findings must hold both secrets and harmless candidates.")

    def to_examples(subset: list) -> tuple[list[Excerpt], np.ndarray]:
        excerpts = [tuple(part or "" for part in finding.excerpt) for finding in subset]
        return excerpts, np.array([finding.is_secret for finding in subset], bool)

    holdout = sample[::_CALIBRATION_FOLDS]
    del sample[::_CALIBRATION_FOLDS]
    kinds = np.array([finding.kind for finding in holdout])
    for attempt in range(_MAX_TRAINING_ATTEMPTS):
        network = CharacterNetwork.fit(
            *to_examples(sample), epochs, seed * _MAX_TRAINING_ATTEMPTS + attempt
        )
        scanner, false_positive_rate = _calibrate_scanner(
            network, *to_examples(holdout), kinds, recall
        )
        if false_positive_rate <= max_false_alarms:
            return scanner
        log.warning(
            "A trained network flags %.1f %% of the harmless findings, and is discarded.",
            100 * false_positive_rate,
        )
    raise ScannerTrainingError(
        f"At recall {recall}, over {max_false_alarms:.0%} of the harmless findings are flagged."
    )


def _calibrate_scanner(
    network: CharacterNetwork,
    excerpts: Sequence[Excerpt],
    labels: np.ndarray,
    kinds: np.ndarray,
    recall: float,
) -> tuple[SecretScanner, float]:
    """Calibrate a scanner on holdout findings and return it with its false positive rate on them."""
    margins = network.margins(excerpts)
    slope, intercept = _fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind in CANDIDATE_PATTERNS:
        positive_scores = np.sort(probabilities[labels & (kinds == kind)])
        # An unseen secret scores below the r-th lowest of n holdout secrets with probability r / (n + 1).
        rank = max(math.floor((1 - recall) * (len(positive_scores) + 1)), 1)
        thresholds[kind] = float(positive_scores[rank - 1 :].min(initial=0.5))
    is_below_threshold = probabilities < [thresholds.get(kind, 0.5) for kind in kinds]
    return SecretScanner(network, slope, intercept, thresholds), (
        ~is_below_threshold & ~labels
    ).sum() / max((~labels).sum(), 1)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit. Label smoothing keeps them finite on separable data."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        predictions = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predictions * (1 - predictions)) @ inputs + 0.1 * np.eye(
            2
        )
        coefficients -= np.linalg.solve(hessian, inputs.T @ (predictions - targets))
    return float(coefficients[0]), float(coefficients[1])


def _find_matches(texts: pa.Array) -> list[_Match]:
    """Return all rule and candidate matches, sorted by row, start offset and pattern order."""
    raw_matches = []
    for pattern_index, (kind, pattern) in enumerate(_PATTERNS.items()):
        # Prefilter with Arrow's regex engine, which skips the many non-matching texts much faster than Python's.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.expression)
        ).to_pylist():
            text = texts[row].as_py()
            for match in re.finditer(pattern.expression, text, re.ASCII):
                (start, end), value = match.span(1), match[1]
                if len(value) >= pattern.min_length and re.search(pattern.needs, value):
                    excerpt = (
                        text[max(start - BEFORE, 0) : start],
                        value,
                        text[end : end + AFTER],
                    )
                    raw_matches.append(
                        (row, start, pattern_index, kind, end, match.start(), excerpt)
                    )
    matches, rule_ends = [], [0] * len(texts)
    for row, start, _, kind, end, match_start, excerpt in sorted(raw_matches):
        if kind in RULE_PATTERNS:
            rule_ends[row] = max(rule_ends[row], end)
        matches.append(
            _Match(row, kind, start, end, match_start, excerpt, end <= rule_ends[row])
        )
    return matches
