"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are unigrams and bigrams of words and word shapes. Shape features let the model learn patterns that no
vocabulary captures, such as all-caps text or repeated words, from few labels. Updates follow McMahan et al. (2013).
Shards are trained in parallel, and their optimizer states are averaged after each round.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import WordBatch, find_run_starts, slice_text_batches
from reelrank.llm.columns import sanitized_text
from reelrank.llm.grouping import deduplicate_by_id
from reelrank.operators.ordering import sample_by_hash
from reelrank.runtime import materialize

# Feature vector layout: word n-gram buckets, shape n-gram buckets, text length buckets, then the bias term.
_WORD_SLOTS = 2**18
_SHAPE_SLOTS = 2**14
_LENGTH_SLOTS = 32
N_FEATURES = _WORD_SLOTS + _SHAPE_SLOTS + _LENGTH_SLOTS + 1

_EXAMPLES_PER_SHARD = 2_000
_WORD_WEIGHT = 0.5

# Byte-to-shape table: X for uppercase, x for lowercase and non-ASCII, 9 for digits. Punctuation maps to itself.
_BYTE_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"X" * 26 + b"9" * 10 + b"x" * (26 + 128),
)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate ``alpha``, smoothing ``beta``, and L1 (for sparsity) and L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update ``z`` and ``n`` in place with one training example."""
        prev_n = n[features]
        weights = self.weights(z[features], prev_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[features] = prev_n + gradient**2
        z[features] += (
            gradient
            - (np.sqrt(prev_n + gradient**2) - np.sqrt(prev_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained sparse model, stored as its non-zero weights and their feature indices."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` (1 if ``score`` >= 0.5).

        Null text is treated as empty, so only the length feature and the bias apply. Each row is scored independently
        on its full text, including duplicates and rows with a null id. Empty input gives empty output. Other columns
        are ignored, so their names cannot conflict.
        """

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            weights = np.zeros(N_FEATURES)
            weights[self.features] = self.weights
            for batch in slice_text_batches(batches):
                rows, features, values = _extract_sparse_features(batch["text"])
                margins = np.bincount(rows, weights[features] * values)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}
                )

        texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
        scores = texts.mapInArrow(score_batches, "doc_id long, score double")
        return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    rounds: int = 3,
    passes: int = 2,
    params: FtrlParams = FtrlParams(),
) -> QualityClassifier:
    """Train on a hash-based sample of at most ``max_examples`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``label`` (0 or 1). In each of the ``rounds``, every shard makes
    ``passes`` passes over its examples. Null labels and labels with no matching document are ignored, and multiple
    labels for one document are averaged. With no usable labels, every text scores 0.5. Shard assignment and example
    order are derived from the ids, so the model is deterministic across clusters and task retries.
    """
    doc_labels = (
        labels.where(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    doc_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = materialize(sample_by_hash(doc_labels, "doc_id", max_examples))
    n_shards = max(math.ceil(sample.count() / _EXAMPLES_PER_SHARD), 1)
    examples = deduplicate_by_id(
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    )
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    sort_key = F.xxhash64(F.lit("order"), "doc_id")
    examples = materialize(
        examples.select(
            shard.alias("shard"), sort_key.alias("order"), "label", sanitized_text()
        )
    )

    z, n = np.zeros(N_FEATURES), np.zeros(N_FEATURES)
    for _ in range(rounds):
        deltas = _compute_state_deltas(examples, z, n, passes, params).toArrow()
        updated_features = deltas["feature"].to_numpy()
        z[updated_features] += deltas["z"].to_numpy() / n_shards
        n[updated_features] += deltas["n"].to_numpy() / n_shards
    weights = params.weights(z, n)
    return QualityClassifier(np.flatnonzero(weights), weights[weights != 0])


def _compute_state_deltas(
    examples: DataFrame, z: np.ndarray, n: np.ndarray, passes: int, params: FtrlParams
) -> DataFrame:
    """Train each shard and sum the ``z`` and ``n`` deltas per feature. The result has at most ``N_FEATURES`` rows."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        vectors = []
        for batch in slice_text_batches(shard.to_batches()):
            rows, features, values = _extract_sparse_features(batch["text"])
            row_boundaries = find_run_starts(rows)[1:]
            vectors += zip(
                np.split(features, row_boundaries), np.split(values, row_boundaries)
            )
        local_z, local_n = z.copy(), n.copy()
        for _ in range(passes):
            for (features, values), label in zip(vectors, shard["label"].to_pylist()):
                params.update(local_z, local_n, features, values, label)
        updated_features = np.flatnonzero(local_n != n)
        # Round to multiples of 2**-30 so that the floating-point sums are exact and independent of shard order.
        z_delta, n_delta = (
            np.round(np.array([local_z - z, local_n - n])[:, updated_features] * 2**30)
            / 2**30
        )
        return pa.table({"feature": updated_features, "z": z_delta, "n": n_delta})

    deltas = examples.groupBy("shard").applyInArrow(
        train_shard, "feature long, z double, n double"
    )
    return deltas.groupBy("feature").agg(F.sum("z").alias("z"), F.sum("n").alias("n"))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _extract_word_shapes(words: WordBatch) -> np.ndarray:
    """Encode each word as the shapes of its first and last two bytes, plus a flag for repeating the previous word."""
    first_offsets = words.starts
    last_offsets = words.starts + words.lengths - 1
    shapes = np.zeros(len(first_offsets), np.uint64)
    for offsets in (
        first_offsets,
        np.maximum(last_offsets - 1, first_offsets),
        last_offsets,
    ):
        shapes = (
            shapes * np.uint64(256)
            + np.frombuffer(_BYTE_SHAPES, np.uint8)[words.data[offsets]]
        )
    shapes *= np.uint64(2)
    shapes[1:] += (words.hashes[1:] == words.hashes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    return shapes


def _extract_sparse_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix in COO format (row indices, feature indices, values), sorted by row.

    N-gram values scale with the square root of their relative frequency, so short and long texts have the same norm.
    """
    words = WordBatch.of(texts)
    row_bases = np.arange(len(texts)) * N_FEATURES
    word_bases = words.rows * N_FEATURES
    length_slots = np.minimum(
        np.log2(words.counts + 1).astype(np.int64), _LENGTH_SLOTS - 1
    )
    flat_indices = [
        row_bases + N_FEATURES - 1,
        row_bases + _WORD_SLOTS + _SHAPE_SLOTS + length_slots,
    ]
    for tokens, offset, n_slots in (
        (words.hashes, 0, _WORD_SLOTS),
        (_extract_word_shapes(words), _WORD_SLOTS, _SHAPE_SLOTS),
    ):
        for width in (1, 2):
            flat_indices.append(
                word_bases
                + offset
                + (words.ngrams(tokens, width).view(np.int64) & (n_slots - 1))
            )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, features = np.divmod(flat_indices, N_FEATURES)
    values = np.sqrt(counts / np.maximum(words.counts[rows], 1)) * np.where(
        features < _WORD_SLOTS, _WORD_WEIGHT, 1
    )
    return rows, features, np.where(features < _WORD_SLOTS + _SHAPE_SLOTS, values, 1)
