"""Quality filtering with weak supervision, using only built-in Spark functions.

Each rule is a labelling function that votes good or poor, or abstains. Expectation-maximisation (EM) estimates each
rule's accuracy on good and on poor texts from vote agreement, without labels (Dawid and Skene, 1979). Texts are then
filtered on their posterior probability of being good, so one vote from an unreliable rule does not reject a text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import (
    WORD_PATTERN,
    sanitized_text,
    with_columns_evaluated_once,
)
from reelrank.runtime import materialize

GOOD, POOR, ABSTAIN = 1, -1, 0

# Hard limits on word count and on the percentage of words in repeated windows, applied regardless of the votes.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Signals computed as regex match counts.
_SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_shouted_words": r"\p{Lu}(?<!\S.)\p{Lu}",
    "n_marks": r"\p{Punct}",
    "n_mark_runs": r"[!?#*$%&|<>]{2,}",
    "n_mark_words": r"\p{Punct}(?<!\S.)\p{Punct}*+(?!\S)",
}
_SENTENCE_END_CHARS = list(".!?:\"')”’»。！？")


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates over the output of ``compute_text_signals``. The rule abstains if neither matches."""

    name: str
    good: str
    poor: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.poor), POOR)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "separators", "n_mark_words <= 0.04 * n_words", "n_mark_words > 0.12 * n_words"
    ),
    Rule("punctuation", "n_marks <= 0.08 * word_chars", "n_marks > 0.2 * word_chars"),
    Rule(
        "capitals",
        "n_shouted_words <= 0.1 * n_words",
        "n_shouted_words > 0.25 * n_words",
    ),
    Rule("mark_runs", "n_mark_runs <= 0.01 * n_words", "n_mark_runs > 0.1 * n_words"),
    Rule("stutter", "n_stutters <= 0.05 * n_words", "n_stutters > 0.3 * n_words"),
    Rule(
        "repeated_phrases",
        "n_repeat_words <= 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    Rule(
        "vocabulary",
        "n_distinct_words >= pow(n_words, 0.8)",
        "n_distinct_words < pow(n_words, 0.6)",
    ),
    Rule(
        "word_length",
        "word_chars / n_words BETWEEN 3 AND 7",
        "word_chars / n_words NOT BETWEEN 2 AND 14",
    ),
    Rule(
        "finished_lines",
        "n_finished_lines >= 0.8 * n_lines",
        "n_finished_lines < 0.2 * n_lines",
    ),
)

# Priors as (mean, pseudo-count). Rules rarely flag a good text, and each detects only some kinds of poor text.
# The priors keep EM from splitting a small or entirely clean corpus into two classes.
_GOOD_SHARE_PRIOR = (0.8, 5)
_ACCURACY_PRIORS = {GOOD: (0.99, 50), POOR: (0.3, 5)}


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good texts and each rule's accuracy on the ``GOOD`` and ``POOR`` classes."""

    good_share: float
    accuracies: Mapping[int, Sequence[float]]

    @property
    def prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good vs. poor) of each possible vote, per rule."""
        return [
            {
                GOOD: math.log(good_acc / (1 - poor_acc)),
                POOR: math.log((1 - good_acc) / poor_acc),
                ABSTAIN: 0.0,
            }
            for good_acc, poor_acc in zip(self.accuracies[GOOD], self.accuracies[POOR])
        ]

    def posterior(self, votes: Column) -> Column:
        log_odds = F.lit(self.prior)
        for i, weights in enumerate(self.evidence()):
            weight = F.when(votes[i] == GOOD, weights[GOOD]).when(
                votes[i] == POOR, weights[POOR]
            )
            log_odds += weight.otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the signal counts for each input row. Null text is treated as empty."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    hashes = F.col("hashes")
    df = with_columns_evaluated_once(
        documents.select("doc_id", sanitized_text()),
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
    )
    df = with_columns_evaluated_once(
        df,
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        hashes=F.transform(words, lambda word: F.xxhash64(word)),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_distinct_words": F.size(F.array_distinct(hashes)),
        "n_stutters": F.size(
            F.filter(hashes, lambda word_hash, i: word_hash == F.get(hashes, i - 1))
        ),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_finished_lines": F.size(
            F.filter(
                lines,
                lambda line: F.substring(F.rtrim(line, F.lit(" \t\r")), -1, 1).isin(
                    _SENTENCE_END_CHARS
                ),
            )
        ),
        **{
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in _SIGNAL_PATTERNS.items()
        },
    }
    signals = [count.cast("long").alias(name) for name, count in counts.items()]
    return _with_repeated_word_count(df).select(
        "doc_id", F.xxhash64(text).alias("text_hash"), *signals
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by duplicate windows. Sorting keeps long texts fast."""
    hashes = F.col("hashes")
    windows = F.col("windows")
    ordered = F.col("ordered")
    starts = F.col("starts")
    first_words = F.slice(
        hashes, 1, F.greatest(F.size(hashes) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    df = with_columns_evaluated_once(
        df,
        windows=F.transform(
            first_words, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, REPEAT_WINDOW))
        ),
    )
    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    df = with_columns_evaluated_once(
        df, ordered=F.when(has_repeats, F.sort_array(indexed_windows))
    )

    def is_duplicate_window(entry: Column, i: Column) -> Column:
        return (entry.window == F.get(ordered, i - 1).window) | (
            entry.window == F.get(ordered, i + 1).window
        )

    df = with_columns_evaluated_once(
        df, starts=F.sort_array(F.filter(ordered, is_duplicate_window).start)
    )
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return df.withColumn(
        "n_repeat_words",
        F.zeroifnull(F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)),
    )


def with_votes(signals: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``votes`` array with one element per rule. All rules abstain on texts with no words."""
    votes = [
        F.when(F.col("n_words") > 0, rule.vote()).otherwise(ABSTAIN) for rule in rules
    ]
    return signals.withColumn("votes", F.array(*votes).cast("array<tinyint>"))


def fit_label_model(
    votes_df: DataFrame, n_rules: int, max_rounds: int = 200, tolerance: float = 1e-7
) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column with EM.

    Texts with identical votes have the same posterior, so Spark counts the vote patterns once and EM iterates over
    those counts on the driver. There are at most 3 ** n_rules patterns, regardless of corpus size.
    """
    patterns = sorted(
        (tuple(votes), count)
        for votes, count in votes_df.groupBy("votes").count().collect()
    )
    model = _maximization_step([], [], n_rules)
    posteriors = [0.0] * len(patterns)
    for _ in range(max_rounds):
        evidence = model.evidence()
        log_odds = [
            model.prior + sum(weights[vote] for weights, vote in zip(evidence, votes))
            for votes, _ in patterns
        ]
        prev_posteriors, posteriors = posteriors, [
            (1 + math.tanh(value / 2)) / 2 for value in log_odds
        ]
        model = _maximization_step(patterns, posteriors, n_rules)
        if all(
            abs(current - previous) < tolerance
            for current, previous in zip(posteriors, prev_posteriors)
        ):
            break
    return model


def _maximization_step(
    patterns: Sequence[tuple[tuple, int]], posteriors: Sequence[float], n_rules: int
) -> LabelModel:
    """Re-estimate the model from each vote pattern's posterior probability of being good (the M-step)."""
    tallies = {
        label: [dict.fromkeys((GOOD, POOR, ABSTAIN), 0.0) for _ in range(n_rules)]
        for label in (GOOD, POOR)
    }
    class_counts = {GOOD: 0.0, POOR: 0.0}
    for (votes, count), posterior in zip(patterns, posteriors):
        for label, expected_count in (
            (GOOD, count * posterior),
            (POOR, count * (1 - posterior)),
        ):
            class_counts[label] += expected_count
            for tally, vote in zip(tallies[label], votes):
                tally[vote] += expected_count

    def estimate_rate(
        tally: Mapping[int, float], label: int, prior_mean: float, pseudo_count: float
    ) -> float:
        return (tally[label] + prior_mean * pseudo_count) / (
            tally[GOOD] + tally[POOR] + pseudo_count
        )

    good_accs, poor_accs = (
        [
            estimate_rate(tally, label, *_ACCURACY_PRIORS[label])
            for tally in tallies[label]
        ]
        for label in tallies
    )
    # Clamp each rule to no worse than chance, so a POOR vote never raises the probability that a text is good.
    poor_accs = [
        max(poor_acc, 1 - good_acc) for good_acc, poor_acc in zip(good_accs, poor_accs)
    ]
    return LabelModel(
        estimate_rate(class_counts, GOOD, *_GOOD_SHARE_PRIOR),
        {GOOD: good_accs, POOR: poor_accs},
    )


def judge(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's signals, ``votes``, ``base_failed``, ``quality_probability`` and ``kept`` flag.

    Null and empty texts have no words, so they fail the minimum word count. Every row is scored, including duplicates
    and rows with a null id, and ``min_probability`` is inclusive. Empty input gives empty output. Signals are computed
    on the full text, without truncation or a shuffle. Other columns are ignored, so their names cannot conflict.
    """
    votes_df = materialize(with_votes(compute_text_signals(documents), rules))
    model = fit_label_model(votes_df, len(rules))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = votes_df.withColumns(
        {
            "base_failed": base_failed,
            "quality_probability": model.posterior(F.col("votes")),
        }
    )
    return scored.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def filter_by_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``judge`` marks as ``kept``, preserving all input columns regardless of their names."""
    rejected = (
        judge(documents, rules, min_probability)
        .where(~F.col("kept"))
        .select("doc_id", "text_hash")
    )
    hashed_docs = documents.select(
        F.struct("*").alias("row"), F.xxhash64(sanitized_text()).alias("row_hash")
    )
    is_rejected = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("row_hash") == F.col("text_hash")
    )
    return hashed_docs.join(rejected, is_rejected, "left_anti").select("row.*")
