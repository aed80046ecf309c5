"""An inverted index from aligned token pairs to the documents that contain them, stored as compressed bitmaps.

Documents are numbered within segments of bounded size. Link counts are bit-sliced: for each pair and segment, bit ``d``
of plane ``p`` is bit ``p`` of the pair's link count in document ``d``. The OR of the planes is the pair's document
bitmap, and its popcount is the document frequency. Even a pair that occurs in every document takes only one row per
segment, and links are never exploded into rows. The same bitmaps propagate scores from pairs back to documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.batches import (
    to_binary_array,
    iter_bounded_ranges,
    flatten_to_bytes,
    find_run_starts,
)
from reelrank.llm.columns import sanitized_text
from reelrank.llm.grouping import materialize_and_clean_shuffle
from reelrank.llm.token_alignment import (
    ID_BITS,
    MAX_TEXTS,
    STRETCH_BYTES,
    Aligner,
    TokenLinks,
    TokenizerPair,
)

# A segment is flushed when it reaches this many documents or this many bitmap words.
SEGMENT_DOCUMENTS, SEGMENT_WORDS = 2**15, 2**20

PAIR = ["a_id", "b_id"]

# A single pass emits two row types: document rows (non-null position) and bitmap rows (non-null pair).
_DOCUMENT_FIELDS = dict.fromkeys(
    ["position", "doc_id", "n_a", "n_b", "n_groups"], pa.int64()
) | {"groups": pa.string()}
_BITMAP_FIELDS = dict.fromkeys(
    [*PAIR, "n_documents", "n_links"], pa.int64()
) | dict.fromkeys(["slots", "words"], pa.binary())
_INDEX_SCHEMA = pa.schema({"segment": pa.int64()} | _DOCUMENT_FIELDS | _BITMAP_FIELDS)

# A slot packs a word's index within its plane (high bits) and the plane number (low bits).
_WORD_BITS, _SLOT_BITS, _PLANE_BITS = 32, 16, 6
_UNPACKED_WORDS = 2**16


@dataclass(frozen=True)
class Bitmaps:
    """The bit planes of all pairs in a segment. Only non-zero words are stored, sorted by address (pair, then slot)."""

    addresses: np.ndarray
    words: np.ndarray

    @staticmethod
    def of(links: TokenLinks, first_position: int) -> Bitmaps:
        word_indices, bit_offsets = np.divmod(links.rows + first_position, _WORD_BITS)
        addresses = links.pairs << _SLOT_BITS | word_indices << _PLANE_BITS
        words = (1 << bit_offsets).astype(np.uint32)
        planes, counts = [], links.times
        while len(counts) or not planes:
            is_set = counts & 1 == 1
            has_higher_bits = counts > 1
            planes.append(Bitmaps(addresses[is_set], words[is_set]))
            addresses = addresses[has_higher_bits] + 1
            words = words[has_higher_bits]
            counts = counts[has_higher_bits] >> 1
        return Bitmaps.union(planes)

    @staticmethod
    def union(parts: Sequence[Bitmaps]) -> Bitmaps:
        """Merge bitmaps, combining words at the same address with bitwise OR."""
        addresses = np.concatenate([part.addresses for part in parts])
        order = np.argsort(addresses, kind="stable")
        words = np.concatenate([part.words for part in parts])[order]
        starts = find_run_starts(addresses[order])
        return Bitmaps(addresses[order[starts]], np.bitwise_or.reduceat(words, starts))

    @staticmethod
    def from_rows(rows: pa.Table) -> Bitmaps:
        """Deserialize bitmaps from stored rows, using the row index in place of each pair."""
        (slots, offsets), (words, _) = (
            flatten_to_bytes(rows[name].combine_chunks()) for name in ("slots", "words")
        )
        row_indices = np.arange(len(rows)).repeat(np.diff(offsets) // 2)
        return Bitmaps(row_indices << _SLOT_BITS | slots.view("<u2"), words.view("<u4"))

    @property
    def _planes(self) -> np.ndarray:
        return self.addresses & (2**_PLANE_BITS - 1)

    def to_rows(self) -> dict[str, np.ndarray | pa.Array]:
        """Serialize the bitmaps to columns with one row per pair."""
        pairs = self.addresses >> _SLOT_BITS
        starts = find_run_starts(pairs)
        offsets = np.append(starts, len(pairs))
        doc_bitmaps = Bitmaps.union(
            [Bitmaps(self.addresses - self._planes, self.words)]
        )
        doc_counts = np.bitwise_count(doc_bitmaps.words).astype(np.int64)
        return dict(zip(PAIR, np.divmod(pairs[starts], 2**ID_BITS))) | {
            "n_documents": np.add.reduceat(
                doc_counts, find_run_starts(doc_bitmaps.addresses >> _SLOT_BITS)
            ),
            "n_links": np.add.reduceat(
                np.bitwise_count(self.words) << self._planes, starts
            ),
            "slots": to_binary_array(
                self.addresses.astype("<u2").view(np.uint8), 2 * offsets
            ),
            "words": to_binary_array(
                self.words.astype("<u4").view(np.uint8), 4 * offsets
            ),
        }

    def postings(self) -> Iterator[TokenLinks]:
        """Decode each set bit into a posting: its pair, its document position and a link count of ``2**plane``."""
        planes = self._planes
        for start in range(0, len(self.words), _UNPACKED_WORDS):
            bits = np.unpackbits(
                self.words[start : start + _UNPACKED_WORDS].view(np.uint8),
                bitorder="little",
            )
            word_indices, bits = np.divmod(np.flatnonzero(bits.view(bool)), _WORD_BITS)
            pairs, slots = np.divmod(
                self.addresses[start + word_indices], 2**_SLOT_BITS
            )
            yield TokenLinks(
                pairs,
                (slots >> _PLANE_BITS) * _WORD_BITS + bits,
                1 << planes[start + word_indices],
            )


def token_groups(groups: Column) -> Column:
    """Parse groups serialized as ``a1,a2|b1;a3|b2,b3`` into an array of structs of ``a_ids`` and ``b_ids``."""

    def parse_ids(group: Column, part_number: int) -> Column:
        return F.split(F.split_part(group, F.lit("|"), F.lit(part_number)), ",").cast(
            "array<int>"
        )

    group_strings = F.array_remove(F.split(groups, ";"), "")
    return F.transform(
        group_strings,
        lambda group: F.struct(
            parse_ids(group, 1).alias("a_ids"), parse_ids(group, 2).alias("b_ids")
        ),
    )


@dataclass(frozen=True)
class PairIndex:
    """The aligned documents of a corpus and the bitmaps of their links, materialized in shared storage."""

    rows: DataFrame

    @staticmethod
    def build(
        documents: DataFrame,
        tokenizers: TokenizerPair,
        describe: Callable[[Column], Column] = token_groups,
        segment_words: int = SEGMENT_WORDS,
    ) -> PairIndex:
        """Tokenize each full ``text``, prefixed with a space, with both tokenizers, then align and index the tokens.

        ``describe`` maps a document's serialized groups to the value that is stored. Special token strings are treated
        as plain text. A text has no tokens if it is null or empty, or if tokenizer B's pieces do not reconstruct it.

        Every row is a document, including duplicates and rows without a ``doc_id``; empty input gives an empty index.
        Other columns are ignored, regardless of their names. Very long texts are aligned in chunks.
        """
        broadcast_tokenizers = documents.sparkSession.sparkContext.broadcast(tokenizers)

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _build_index_rows(
                batches, Aligner(broadcast_tokenizers.value), segment_words
            )

        texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
        prefixed_text = F.when(
            F.col("text") != "", F.concat(F.lit(" "), "text")
        ).otherwise("")
        with_row_ids = texts.withColumns(
            {"text": prefixed_text, "number": F.monotonically_increasing_id()}
        )
        rows = with_row_ids.mapInArrow(
            index_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
        return PairIndex(
            materialize_and_clean_shuffle(
                rows.withColumn("groups", describe(F.col("groups")))
            )
        )

    @property
    def bitmaps(self) -> DataFrame:
        """The bitmap rows, one per segment and pair that occurs in it."""
        return self.rows.where(F.col("a_id").isNotNull()).select(
            "segment", *_BITMAP_FIELDS
        )

    def pair_counts(self) -> DataFrame:
        """Return ``n_documents``, ``n_links`` and ``is_best`` for each linked ``a_id`` and ``b_id``.

        ``is_best`` marks the pairs with the highest document frequency for their ``a_id``, including ties.
        """
        totals = self.bitmaps.groupBy(*PAIR).agg(
            *(F.sum(name).alias(name) for name in ("n_documents", "n_links"))
        )
        return totals.withColumn(
            "is_best",
            F.col("n_documents")
            == F.max("n_documents").over(Window.partitionBy("a_id")),
        )

    def summed_over_links(self, weights: DataFrame) -> DataFrame:
        """Sum each non-key column of ``weights``, which must be unique by ``PAIR``, over each document's links.

        Weights are integers; missing pairs and nulls count as 0. Only the bitmap keys are joined with the weights,
        so the bitmaps themselves are shuffled once.
        """
        weight_cols = weights.drop(*PAIR).columns
        weights = weights.select(
            *PAIR, *(F.col(name).cast("long") for name in weight_cols)
        )
        segment_weights = (
            self.bitmaps.select("segment", *PAIR)
            .join(weights.hint("shuffle_hash"), PAIR, "left")
            .fillna(0)
        )
        document_cols = [
            name for name in _DOCUMENT_FIELDS if name not in ("position", "groups")
        ]

        def sum_segment_weights(rows: pa.Table, pair_weights: pa.Table) -> pa.Table:
            sort_keys = [(name, "ascending") for name in PAIR]
            documents = rows.filter(rows["position"].is_valid()).sort_by("position")
            pair_weights = pair_weights.sort_by(sort_keys)
            weight_arrays = [pair_weights[name].to_numpy() for name in weight_cols]
            sums = np.zeros((len(weight_cols), len(documents)), int)
            for links in Bitmaps.from_rows(
                rows.filter(rows["a_id"].is_valid()).sort_by(sort_keys)
            ).postings():
                for total, weight in zip(sums, weight_arrays):
                    np.add.at(total, links.rows, links.times * weight[links.pairs])
            return pa.table(
                [*documents.select(document_cols).columns, *sums, documents["groups"]],
                [*document_cols, *weight_cols, "groups"],
            )

        output_template = self.rows.select(
            *document_cols,
            *(F.lit(None).cast("long").alias(name) for name in weight_cols),
            "groups",
        )
        return (
            self.rows.groupBy("segment")
            .cogroup(segment_weights.groupBy("segment"))
            .applyInArrow(sum_segment_weights, output_template.schema)
        )

    def scored_documents(self) -> DataFrame:
        """Return each document with ``n_links``, ``n_best`` and ``count_sum``, its links' total document frequency."""
        weight_exprs = ["1 as n_links", "is_best as n_best", "n_documents as count_sum"]
        return self.summed_over_links(
            self.pair_counts().selectExpr(*PAIR, *weight_exprs)
        )


def _build_index_rows(
    batches: Iterable[pa.RecordBatch], aligner: Aligner, segment_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document rows, with bitmap rows after each segment. A segment's id is its first row's id."""
    segment_id, n_documents, parts = None, 0, []
    for batch in batches:
        sizes = np.diff(flatten_to_bytes(batch["text"])[1]) + STRETCH_BYTES // MAX_TEXTS
        for start, stop in iter_bounded_ranges(sizes, STRETCH_BYTES):
            segment_id = segment_id if parts else batch["number"][start].as_py()
            aligned = aligner.align(batch["text"][start:stop])
            positions = n_documents + np.arange(stop - start)
            yield _rows(
                segment_id,
                {
                    "position": positions,
                    "doc_id": batch["doc_id"][start:stop],
                    **aligned._asdict(),
                },
            )
            parts.append(Bitmaps.of(aligned.links, n_documents))
            n_documents += stop - start
            if (
                n_documents + MAX_TEXTS > SEGMENT_DOCUMENTS
                or sum(len(part.words) for part in parts) >= segment_words
            ):
                yield _rows(segment_id, Bitmaps.union(parts).to_rows())
                n_documents, parts = 0, []
    if parts:
        yield _rows(segment_id, Bitmaps.union(parts).to_rows())


def _rows(
    segment_id: int, columns: Mapping[str, np.ndarray | pa.Array]
) -> pa.RecordBatch:
    """Build a batch of index rows from ``columns``, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    columns = {"segment": np.full(n_rows, segment_id), **columns}
    return pa.record_batch(
        {name: columns.get(name, pa.nulls(n_rows)) for name in _INDEX_SCHEMA.names}
    ).cast(_INDEX_SCHEMA)
