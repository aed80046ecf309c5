"""Language identification with one interpolated Kneser-Ney character model per language.

A text is assigned the language whose model has the lowest cross-entropy (bits per character) on it. Letters are
lower-cased and hashed to a few bits each, all other characters are separators, and an n-gram's key concatenates those
hashes. Contexts and lower-order n-grams are derived from a key by bit shifts, so a model is a few sorted key arrays.
N-grams pruned from the in-memory models stay in a residual table, which is joined to each block of texts by key.
"""

from __future__ import annotations

import logging
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.llm.batches import to_list_array, look_up, find_run_starts
from reelrank.llm.columns import sanitized_text
from reelrank.operators.side_tables import bucket
from reelrank.runtime import materialize, create_literal_df, union_all

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_NGRAMS = 2_000_000

_WINDOW_CHARS = 2**21
_BLOCK_BYTES = 2**23
_CALIBRATION_FOLDS = 10
_REFERENCE_LENGTH = 500  # length in characters beyond which entropy varies more by topic than by sampling noise
_SHARPNESS_GRID = [2.0 ** (step / 2) for step in range(-8, 7)]


@dataclass(frozen=True)
class _NgramLevel:
    """The discounted probabilities of the n-grams of one length, and the back-off weights of their contexts."""

    keys: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @staticmethod
    def from_counts(ngram_counts: pa.Table, discount: float, bits: int) -> _NgramLevel:
        """Build a level from each n-gram's ``key``, ``count`` and context ``total``, which includes pruned n-grams."""
        ngram_counts = ngram_counts.sort_by("key")
        keys, counts, totals = (
            ngram_counts[name].to_numpy() for name in ("key", "count", "total")
        )
        starts = find_run_starts(keys >> bits)
        pruned_counts = totals[starts] - np.add.reduceat(counts, starts)
        backoffs = (
            discount * np.diff(starts, append=len(keys)) + pruned_counts
        ) / totals[starts]
        probabilities = (counts - discount) / totals
        return _NgramLevel(
            keys,
            probabilities.astype(np.float32),
            keys[starts] >> bits,
            backoffs.astype(np.float32),
        )

    def completed(self, rest: pa.Table) -> _NgramLevel:
        """Return this level merged with rows from ``_compute_residuals``, whose back-offs override the pruned ones."""

        def merge_residuals(
            is_context: bool, keys: np.ndarray, values: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            rows = rest.filter(pc.equal(rest["is_context"], is_context))
            keys, first_indices = np.unique(
                np.append(rows["key"].to_numpy(), keys), return_index=True
            )
            return keys, np.append(rows["value"].to_numpy(), values)[first_indices]

        return _NgramLevel(
            *merge_residuals(False, self.keys, self.probabilities),
            *merge_residuals(True, self.contexts, self.backoffs),
        )


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated Kneser-Ney model, with one level per n-gram length starting at unigrams."""

    levels: Sequence[_NgramLevel]

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Return the probability of each full-length n-gram's last character given its context."""
        bits = _bits_per_symbol(len(self.levels))
        result = np.full(len(keys), 2.0**-bits)
        for length, level in enumerate(self.levels, 1):
            suffixes = keys % 2 ** (bits * length)
            result *= look_up(level.contexts, level.backoffs, suffixes >> bits, 1)
            result += look_up(level.keys, level.probabilities, suffixes, 0)
        return result

    def completed(self, rest: pa.Table) -> CharacterModel:
        level_residuals = (
            rest.filter(pc.equal(rest["length"], length))
            for length in range(1, len(self.levels) + 1)
        )
        return CharacterModel(
            list(map(_NgramLevel.completed, self.levels, level_residuals))
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with their calibrated softmax sharpness and rejection threshold.

    ``rest`` is the residual table of n-grams pruned from the in-memory models, if there are any.
    """

    order: int
    models: Mapping[str, CharacterModel]
    sharpness: float
    typical_entropies: Mapping[str, float]
    max_surprise: float
    rest: DataFrame | None = None

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its probability ``score``, ``cross_entropy`` and ``rejected`` per row.

        A text is ``rejected`` if it fits its best language worse than nearly all texts in that language do;
        ``lang_pred`` still names that language. Null texts, texts without letters, and all texts when there are no
        models are labelled ``und`` with score 0 and rejected. Ties are broken by language name. Each row is scored
        independently on its full text, including duplicates and rows without an id; empty input gives empty output.
        Other columns are ignored, regardless of their names.
        """
        entropy = F.array_min("entropies")
        best_index = (F.array_position("entropies", entropy) - 1).cast("int")
        language = F.get(F.lit(list(self.models)).cast("array<string>"), best_index)
        is_outlier = (
            _outlier_score(entropy, language, self.typical_entropies)
            > self.max_surprise
        )
        return _with_entropies(
            documents.select("doc_id", sanitized_text()),
            self.models,
            self.rest,
            self.order,
        ).select(
            "doc_id",
            F.coalesce(language, F.lit(UNDETERMINED)).alias("lang_pred"),
            F.zeroifnull(_softmax_probability(entropy, self.sharpness)).alias("score"),
            entropy.alias("cross_entropy"),
            F.coalesce(is_outlier, language.isNull()).alias("rejected"),
        )


def fit_identifier(
    labelled: DataFrame,
    order: int = 4,
    max_ngrams: int | None = MAX_NGRAMS,
    false_rejections: float = 0.01,
) -> LanguageIdentifier:
    """Fit a language identifier on all rows that have both ``text`` and ``lang``.

    Counts, discounts and context totals are computed from all n-grams of these texts. The in-memory models hold all
    unigrams and, across languages, the ``max_ngrams`` most frequent n-grams of each other length, which bounds what is
    collected and sent to the executors. The remaining n-grams stay in a table and are joined to the texts, so the limit
    does not affect results. A warning is logged when this slower path is used; it never is without ``max_ngrams``. A
    tenth of the texts is first held out to calibrate the scores and the rejection threshold, which targets a false
    rejection rate of ``false_rejections`` on them.
    """
    if not 2 <= order <= 7:
        raise ValueError("order must be between 2 and 7.")
    bits = _bits_per_symbol(order)
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    texts = labelled.where(F.col("lang").isNotNull()).select(
        "lang", is_holdout.alias("held_back"), sanitized_text()
    )
    counts = _with_lower_order_ngrams(materialize(_count_ngrams(texts, order)), order)
    level_stats = _collect_level_statistics(counts)
    totals = [F.sum("count").alias("total"), F.sum("trial_count").alias("trial_total")]
    counts, context_cols = counts.withColumn("context", F.shiftright("key", bits)), [
        "lang",
        "length",
        "context",
    ]
    top_ngrams = materialize(
        _select_top_ngrams(counts, level_stats, max_ngrams).join(
            counts.groupBy(context_cols).agg(*totals), context_cols
        )
    )

    def build_models(
        count_col: str, total_col: str, discount_col: str
    ) -> dict[str, CharacterModel]:
        observed = top_ngrams.select(
            "lang",
            "length",
            "key",
            F.col(count_col).alias("count"),
            F.col(total_col).alias("total"),
        )
        observed = observed.where(F.col("count") > 0).toArrow()
        models = {}
        for lang in sorted(observed["lang"].unique().to_pylist()):
            lang_ngrams, lang_stats = observed.filter(pc.field("lang") == lang), [
                row for row in level_stats if row.lang == lang
            ]
            level_args = (
                (
                    lang_ngrams.filter(pc.field("length") == row.length),
                    row[discount_col],
                )
                for row in lang_stats
            )
            models[lang] = CharacterModel(
                [_NgramLevel.from_counts(*args, bits) for args in level_args]
            )
        return models

    fits_in_memory = top_ngrams.count() == sum(row.n_ngrams for row in level_stats)
    residuals, trial_residuals = (
        (
            None
            if fits_in_memory
            else _compute_residuals(counts, top_ngrams, level_stats, prefix)
        )
        for prefix in ("", "trial_")
    )
    trial_models = build_models("trial_count", "trial_total", "trial_discount")
    holdout = texts.where(
        F.col("held_back") & F.col("lang").isin(list(trial_models))
    ).select("lang", "text")
    calibration = _calibrate(
        _with_entropies(holdout, trial_models, trial_residuals, order),
        list(trial_models),
        false_rejections,
    )
    return LanguageIdentifier(
        order, build_models("count", "total", "discount"), *calibration, residuals
    )


def _bits_per_symbol(order: int) -> int:
    return 62 // order


@dataclass(frozen=True)
class _Ngrams:
    """The dictionary-encoded n-grams ending at each character of a list of text chunks."""

    rows: np.ndarray  # source row of each chunk
    starts: np.ndarray  # offset of each chunk's first character
    keys: np.ndarray  # distinct n-gram keys
    codes: np.ndarray  # index into keys for each character
    counted: (
        np.ndarray
    )  # mask over keys, false for consecutive separators since punctuation carries no signal

    @staticmethod
    def of(rows: list[int], chunks: list[str], order: int) -> _Ngrams:
        bits = _bits_per_symbol(order)
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        symbol_table = np.bincount(code_points)
        for code_point in np.flatnonzero(symbol_table):
            is_letter = unicodedata.category(chr(code_point))[0] in "LM"
            symbol_table[code_point] = (
                1 + ord(chr(code_point).lower()[0]) % (2**bits - 1) if is_letter else 0
            )
        symbols = symbol_table[code_points]
        keys = symbols.copy()
        for lag in range(1, order):
            keys[lag:] |= symbols[:-lag] << (bits * lag)
        starts = np.cumsum([0, *map(len, chunks[:-1])])
        keys[starts[:, None] + np.arange(order - 1)] = 0
        encoded = pa.array(keys).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        return _Ngrams(
            np.array(rows),
            starts,
            keys,
            encoded.indices.to_numpy().astype(np.intp),
            keys % 4**bits > 0,
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-key ``values`` over the counted characters of each chunk."""
        return np.add.reduceat((values * self.counted).take(self.codes), self.starts)


def _iter_ngram_windows(texts: Iterable[str], order: int) -> Iterator[_Ngrams]:
    """Yield all n-grams of ``texts`` in bounded windows. Each chunk is prefixed with its first n-gram's context."""
    rows, chunks, size = [], [], 0
    for row, text in enumerate(texts):
        padded = " " * (order - 1) + text + " "
        for start in range(0, len(text) + 1, _WINDOW_CHARS):
            rows.append(row)
            chunks.append(padded[start : start + _WINDOW_CHARS + order - 1])
            size += len(chunks[-1])
            if size >= _WINDOW_CHARS:
                yield _Ngrams.of(rows, chunks, order)
                rows, chunks, size = [], [], 0
    if rows:
        yield _Ngrams.of(rows, chunks, order)


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language: ``count`` covers all texts, ``trial_count`` excludes the holdout set."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped_texts = defaultdict(list)
            for language, is_holdout, text in zip(
                batch["lang"], batch["held_back"], batch["text"]
            ):
                grouped_texts[language, is_holdout.as_py()].append(text)
            for (language, is_holdout), group in grouped_texts.items():
                for ngrams in _iter_ngram_windows(
                    (text.as_py() for text in group), order
                ):
                    keys = ngrams.keys[ngrams.counted]
                    counts = np.bincount(ngrams.codes)[ngrams.counted]
                    columns = [
                        pa.repeat(language, len(keys)),
                        keys,
                        counts,
                        counts * (not is_holdout),
                    ]
                    yield pa.record_batch(
                        columns, ["lang", "key", "count", "trial_count"]
                    )

    counts = texts.mapInArrow(
        count_batches, "lang string, key long, count long, trial_count long"
    ).groupBy("lang", "key")
    return counts.agg(
        F.sum("count").alias("count"), F.sum("trial_count").alias("trial_count")
    )


def _with_lower_order_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of every ``length``, using continuation counts (distinct predecessors) below ``order``."""
    levels = [counts.withColumn("length", F.lit(order))]
    continuation_counts = [
        F.count_if(F.col(name) > 0).alias(name) for name in ("count", "trial_count")
    ]
    for length in range(order - 1, 0, -1):
        suffix = (F.col("key") % 2 ** (_bits_per_symbol(order) * length)).alias("key")
        lower_order = levels[-1].groupBy("lang", suffix).agg(*continuation_counts)
        levels.append(materialize(lower_order).withColumn("length", F.lit(length)))
    return union_all(levels)


def _collect_level_statistics(counts: DataFrame) -> list[Row]:
    """Collect ``n_ngrams`` and the discounts with and without the holdout set, per ``lang`` and ``length``."""
    n_languages = counts.where(F.col("length") == 1).select("lang").distinct().count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"The labels name {n_languages} languages; at most {MAX_LANGUAGES} are supported."
        )

    def estimate_discount(count_col: str) -> Column:
        n_singletons, n_doubletons = (
            F.count_if(F.col(count_col) == frequency) for frequency in (1, 2)
        )
        return (n_singletons + 3) / (n_singletons + 2 * n_doubletons + 4)

    discounts = [
        estimate_discount("count").alias("discount"),
        estimate_discount("trial_count").alias("trial_discount"),
    ]
    return sorted(
        counts.groupBy("lang", "length")
        .agg(F.count("*").alias("n_ngrams"), *discounts)
        .collect()
    )


def _compute_language_quota(sizes: list[int], budget: int) -> int:
    """Return the max-min fair cap per language: the unused share of smaller languages goes to the larger ones."""
    remaining = budget
    for i, size in enumerate(sorted(sizes)):
        if size > (fair_share := remaining // (len(sizes) - i)):
            return fair_share
        remaining -= size
    return budget


def _select_top_ngrams(
    counts: DataFrame, level_stats: list[Row], max_ngrams: int | None
) -> DataFrame:
    """Select all unigrams and the top ``max_ngrams`` of each other length, using a histogram to avoid a sort."""
    if not max_ngrams:
        return counts
    within_quota = F.col("length") == 1
    for length in sorted({row.length for row in level_stats} - {1}):
        sizes = [row.n_ngrams for row in level_stats if row.length == length]
        if sum(sizes) > max_ngrams:
            message = "Cutting %d %d-grams to %d in memory. The others are joined to the texts."
            logging.getLogger(__name__).warning(message, sum(sizes), length, max_ngrams)
        within_quota |= (F.col("length") == length) & (
            F.col("n_ngrams") <= _compute_language_quota(sizes, max_ngrams)
        )
    # Bin counts into log-scale bands, four per doubling. Split each band by key hash so the cutoff can fall inside it.
    band = F.floor(4 * F.log2("count")) * 64 + F.pmod(F.xxhash64("key"), F.lit(64))
    banded = counts.withColumn("band", band)
    join_keys = ["lang", "length", "band"]
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("lang", "length").orderBy(F.desc("band"))
    )
    return banded.join(
        banded.groupBy(join_keys)
        .agg(cumulative_count.alias("n_ngrams"))
        .where(within_quota),
        join_keys,
        "left_semi",
    )


def _compute_residuals(
    counts: DataFrame, top_ngrams: DataFrame, level_stats: list[Row], prefix: str
) -> DataFrame:
    """Compute the model entries missing from ``top_ngrams``, using the count and discount columns with ``prefix``.

    Rows are keyed by ``lang``, ``length`` and ``key``. The ``value`` is the probability of a pruned n-gram or, where
    ``is_context`` is true, the exact back-off weight of a pruned n-gram's context.
    """
    rows = [(row.lang, row.length, row[f"{prefix}discount"]) for row in level_stats]
    discounts = F.broadcast(
        create_literal_df(
            counts.sparkSession, rows, "lang string, length int, discount double"
        )
    )
    context_cols = ["lang", "length", "context"]
    observed = counts.select(
        *context_cols, "key", F.col(f"{prefix}count").alias("count")
    ).where("count > 0")
    totals = observed.groupBy(context_cols).agg(
        F.sum("count").alias("total"), F.count("*").alias("n_ngrams")
    )
    totals = totals.join(discounts, ["lang", "length"])
    pruned = observed.join(top_ngrams, ["lang", "length", "key"], "left_anti")
    ngrams = pruned.join(totals, context_cols).selectExpr(
        "lang",
        "length",
        "false as is_context",
        "key",
        "float((count - discount) / total) as value",
    )
    contexts = totals.join(pruned, context_cols, "left_semi").selectExpr(
        "lang",
        "length",
        "true as is_context",
        "context as key",
        "float(discount * n_ngrams / total) as value",
    )
    return materialize(ngrams.unionByName(contexts))


def _cogroup_with_residuals(
    texts: DataFrame, rest: DataFrame, order: int
) -> PandasCogroupedOps:
    """Split ``texts`` into blocks of bounded size and cogroup each with the rows of ``rest`` its n-grams look up."""

    def extract_distinct_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ngrams in _iter_ngram_windows(
                (text.as_py() for text in batch["text"]), order
            ):
                yield pa.record_batch(
                    {
                        "block": pa.repeat(batch["block"][0], len(ngrams.keys)),
                        "ngram": ngrams.keys,
                    }
                )

    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text") + 16))).first()[0]
    n_blocks = max(1, math.ceil(n_bytes / _BLOCK_BYTES))
    bits = _bits_per_symbol(order)
    # Bucket by row id, which also spreads out duplicate texts. Materialize so that blocks are assigned only once.
    with_row_ids = texts.withColumn("block", F.monotonically_increasing_id())
    text_blocks = materialize(
        with_row_ids.withColumn("block", bucket("block", n_blocks))
    )
    text_blocks = text_blocks.repartitionById(n_blocks, "block").groupBy("block")
    lookup_exprs = [
        f"({length}, {is_context}, shiftright(ngram % {2 ** (bits * length)}, {bits * is_context}))"
        for length in range(2, order + 1)
        for is_context in (False, True)
    ]
    ngrams = text_blocks.applyInArrow(extract_distinct_keys, "block int, ngram long")
    lookup_keys = ngrams.selectExpr(
        "block",
        f"inline(array({', '.join(lookup_exprs)})) as (length, is_context, key)",
    )
    matched_residuals = lookup_keys.distinct().join(
        rest, ["length", "is_context", "key"]
    )
    return text_blocks.cogroup(
        matched_residuals.repartitionById(n_blocks, "block").groupBy("block")
    )


def _with_entropies(
    texts: DataFrame,
    models: Mapping[str, CharacterModel],
    rest: DataFrame | None,
    order: int,
) -> DataFrame:
    """Replace ``text`` with ``length`` and per-model ``entropies`` (bits per character; null if it has no letters)."""

    def score_batches(
        batches: Iterable[pa.RecordBatch], models: Sequence[CharacterModel]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.zeros(len(batch))
            total_bits = np.zeros((len(models), len(batch)))
            strings = (text.as_py() for text in batch["text"])
            for ngrams in _iter_ngram_windows(
                (text if any(map(str.isalpha, text)) else "" for text in strings), order
            ):
                np.add.at(lengths, ngrams.rows, ngrams.sums(np.ones(len(ngrams.keys))))
                for model_bits, model in zip(total_bits, models):
                    np.add.at(
                        model_bits,
                        ngrams.rows,
                        ngrams.sums(-np.log2(model.probabilities(ngrams.keys))),
                    )
            entropies = to_list_array(
                (total_bits / np.maximum(lengths, 1)).T.ravel(),
                [len(models)] * len(batch),
            )
            yield batch.drop_columns("text").append_column(
                "length", lengths
            ).append_column("entropies", entropies)

    def score_block(block: pa.Table, residuals: pa.Table) -> pa.Table:
        merged_models = [
            model.completed(residuals.filter(pc.equal(residuals["lang"], lang)))
            for lang, model in models.items()
        ]
        return pa.Table.from_batches(
            score_batches(block.drop_columns("block").to_batches(), merged_models)
        )

    schema = (
        f"{texts.drop('text').schema.toDDL()}, length double, entropies array<double>"
    )
    if rest is None:
        scored = texts.mapInArrow(
            lambda batches: score_batches(batches, list(models.values())), schema
        )
    else:
        scored = _cogroup_with_residuals(texts, rest, order).applyInArrow(
            score_block, StructType.fromDDL(schema).toNullable()
        )
    is_scored = (F.col("length") > 0) & (F.size("entropies") > 0)
    return scored.withColumn("entropies", F.when(is_scored, F.col("entropies")))


def _softmax_probability(entropy: Column, sharpness: float) -> Column:
    """Return the softmax probability of the language with this ``entropy``. Logits scale with sqrt(text length)."""
    scale = sharpness * F.sqrt("length")
    return 1 / F.aggregate(
        "entropies", F.lit(0.0), lambda acc, x: acc + F.exp(scale * (entropy - x))
    )


def _outlier_score(
    entropy: Column, language: Column, typical_entropies: Mapping[str, float]
) -> Column:
    """Score how far ``entropy`` exceeds the language's typical entropy, if known. Short texts get more tolerance."""
    entropy_map = F.map_from_arrays(
        F.lit(list(typical_entropies)), F.lit(list(typical_entropies.values()))
    ).cast("map<string, double>")
    return (entropy / entropy_map[language] - 1) * F.sqrt(
        F.least("length", F.lit(_REFERENCE_LENGTH))
    )


def _calibrate(
    scored: DataFrame, languages: list[str], false_rejections: float
) -> tuple[float, dict, float]:
    """Return the sharpness that minimizes log loss on ``scored``, the median entropies and the rejection threshold."""

    def quantile(value: Column, fraction: float) -> Column:
        """Compute a quantile, rounding first to bound the distinct values that the exact percentile has to hold."""
        return F.percentile(F.floor(100 * value) + 1, fraction) / 100

    label_entropy = F.col("own")
    label_position = F.array_position(
        F.lit(languages).cast("array<string>"), F.col("lang")
    ).cast("int")
    scored = materialize(
        scored.where(F.col("entropies").isNotNull()).withColumn(
            "own", F.get("entropies", label_position - 1)
        )
    )
    typical_entropies = dict(
        scored.groupBy("lang").agg(quantile(label_entropy, 0.5)).collect()
    )
    if not typical_entropies:
        return 1.0, typical_entropies, math.inf
    # The probability floor keeps a few mislabelled texts from flattening all scores.
    losses = [
        F.round(F.avg(-F.log(1e-3 + _softmax_probability(label_entropy, sharpness))), 4)
        for sharpness in _SHARPNESS_GRID
    ]
    threshold, *losses = scored.agg(
        quantile(
            _outlier_score(label_entropy, F.col("lang"), typical_entropies),
            1 - false_rejections,
        ),
        *losses,
    ).first()
    return min(zip(losses, _SHARPNESS_GRID))[1], typical_entropies, threshold
