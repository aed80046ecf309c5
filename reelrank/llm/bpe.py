"""Byte-level BPE encoding and decoding, with a tree merge for long texts.

A long text is repeatedly halved, at arbitrary characters, into short chunks. The chunks are encoded in separate tasks
and adjacent chunks are then merged bottom-up. Each merge re-encodes a window around the chunk boundary, doubling it
until the new tokens match the old ones on both sides. The result is identical to encoding the whole text at once:
pre-token boundaries depend only on nearby characters, and a token sequence is the BPE encoding of its text whenever
every adjacent pair is.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.batches import (
    to_binary_array,
    iter_bounded_ranges,
    flatten_to_bytes,
    to_list_array,
    slice_text_batches,
)
from reelrank.llm.columns import sanitized_text, with_columns_evaluated_once

CHUNK_CHARS = 2**15

_MAX_CACHED_WORDS = 400_000
_WORDS_PER_CALL = 2_000
_INITIAL_SEARCH_WIDTH = 32  # tokens on each side of a chunk boundary
_BOUNDARY_CONTEXT = (
    16  # bytes that can affect a pre-token boundary, excluding special tokens
)
_DECODE_BATCH_TOKENS = 2**18
_CHECKSUMS_SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"


class BytePairCodec:
    """Distributed encoder and decoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    The file is read on the driver. Special tokens already in a text are encoded to their own IDs, but none are added,
    and no truncation or padding is applied.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        tokenizer = read_tokenizer(tokenizer_file)
        token_bytes = build_token_bytes_table(tokenizer)
        self._tokenizer, self._spellings = map(
            spark.sparkContext.broadcast, (tokenizer, token_bytes)
        )

    def encode(
        self,
        documents: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        checksums: bool = False,
        leaf_chars: int = CHUNK_CHARS,
    ) -> DataFrame:
        """Return each row's ``keep`` columns and the token ``ids`` of its full text (empty for a null text).

        With ``checksums``, the IDs are also decoded in the same task, and the output includes ``n_tokens`` and the
        SHA-256 digests of the IDs (as little-endian 32-bit integers) and of the decoded text.

        There is one output row per input row, including duplicates and rows with nulls in ``keep``; empty input gives
        empty output. Only texts longer than ``leaf_chars`` characters are shuffled; the rest are encoded map-side.
        Columns other than ``keep`` and ``text`` are ignored, regardless of their names.
        """
        tokenizer = self._tokenizer
        token_bytes = self._spellings

        def encode_texts(
            batches: Iterable[pa.RecordBatch], encoder: _Encoder
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                yield batch.drop_columns("text").append_column(
                    "ids", encoder.encode(batch["text"])
                )

        def merge_chunks(
            batches: Iterable[pa.RecordBatch], encoder: _Encoder
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, chunks in enumerate(batch["leaves"]):
                    ids = encoder.concatenate(
                        [chunk.values.to_numpy() for chunk in chunks.values]
                    )
                    yield batch.slice(row_index, 1).drop_columns(
                        "leaves"
                    ).append_column("ids", to_list_array(ids, [len(ids)]))

        def apply_encoder(
            df: DataFrame, batch_fn: Callable, add_checksums: bool
        ) -> DataFrame:
            def encode_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batch_fn(
                    batches, _Encoder(tokenizer.value, token_bytes.value)
                ):
                    yield (
                        _with_checksums(batch, token_bytes.value)
                        if add_checksums
                        else batch
                    )

            passthrough_schema = df.drop("text", "leaves").schema.toDDL()
            return df.mapInArrow(
                encode_partition,
                f"{passthrough_schema}, ids array<int>"
                + f", {_CHECKSUMS_SCHEMA}" * add_checksums,
            )

        texts = documents.select(F.struct(*keep).alias("kept"), sanitized_text())
        short_df = apply_encoder(
            texts.where(F.length("text") <= leaf_chars), encode_texts, checksums
        )

        chunks_df = apply_encoder(
            _split_into_chunks(texts.where(F.length("text") > leaf_chars), leaf_chars),
            encode_texts,
            False,
        )
        sorted_chunks = F.sort_array(F.collect_list(F.struct("leaf", "ids")))["ids"]
        long_df = apply_encoder(
            chunks_df.groupBy("kept", "digest", "copies").agg(
                sorted_chunks.alias("leaves")
            ),
            merge_chunks,
            checksums,
        )
        long_df = long_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ).select(*short_df.columns)
        return short_df.union(long_df).select("kept.*", *short_df.columns[1:])

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` to text, including special tokens.

        A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        token_bytes = self._spellings

        @F.arrow_udf("string")
        def decoded(lists: pa.Array) -> pa.Array:
            return pa.array(_decode_texts(lists, token_bytes.value), pa.string())

        return decoded(ids)


def _decode_texts(lists: pa.ListArray, token_bytes: pa.Array) -> Iterator[str]:
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    unknown_id = len(token_bytes) - 1
    for start, stop in iter_bounded_ranges(lengths, _DECODE_BATCH_TOKENS):
        ids = lists[start:stop].flatten().fill_null(unknown_id).to_numpy()
        data, offsets = flatten_to_bytes(
            token_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        for start_byte, stop_byte in pairwise(
            offsets[np.cumsum([0, *lengths[start:stop]])]
        ):
            yield data[start_byte:stop_byte].tobytes().decode(errors="replace")


def _with_checksums(batch: pa.RecordBatch, token_bytes: pa.Array) -> pa.RecordBatch:
    id_lists = batch["ids"]
    columns = {
        "n_tokens": id_lists.value_lengths().cast(pa.int64()),
        "ids_sha256": [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in id_lists
        ],
        "decoded_sha256": [
            hashlib.sha256(text.encode()).hexdigest()
            for text in _decode_texts(id_lists, token_bytes)
        ],
    }
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def _split_into_chunks(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Split texts into numbered chunks, shuffled across tasks. Duplicate rows are collapsed into a ``copies`` count."""
    length = F.length("text")
    chunk_size = F.ceil(length / F.pow(2, F.ceil(F.log2(length / leaf_chars))))
    chunks = F.regexp_extract_all(
        "text", F.format_string("(?s).{1,%s}+", chunk_size), 0
    )
    texts = with_columns_evaluated_once(texts, digest=F.sha2("text", 256))
    chunks_df = texts.select(
        "kept", "digest", F.posexplode(chunks).alias("leaf", "text")
    )
    return chunks_df.groupBy(*chunks_df.columns).agg(F.count("*").alias("copies"))


def read_tokenizer(tokenizer_file: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, disabling any truncation or padding it configures."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Return each token's bytes by ID, plus an empty entry for unknown IDs. Unsupported tokenizers raise ValueError."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = model["type"] == "BPE" and not any(
        model.get(option)
        for option in (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
    )
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    crosses_word_boundaries = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(" ,.") & set(token["content"])
        for token in added_tokens
    )
    if (
        not is_plain_bpe
        or not is_byte_level
        or config["normalizer"]
        or crosses_word_boundaries
    ):
        raise ValueError(
            "Only byte-level BPE without normalization, prefix space or stripping is supported."
        )

    # The vocabulary maps printable Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), 256)
    )
    bytes_by_id = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token, token_id in model["vocab"].items()
    }
    bytes_by_id |= {token["id"]: token["content"].encode() for token in added_tokens}
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of offsets in UTF-8 text that no token can span.

    Boundaries fall before a space that follows a visible character, and before a comma or period that follows a letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (
        data[:-1] <= 0xDF
    )  # U+00C0 to U+07FF contains no whitespace
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & is_visible[:-1]
    is_boundary[1:-1] |= (
        ((data[1:] == 0x2C) | (data[1:] == 0x2E))
        & (data[:-1] >= 0x61)
        & (data[:-1] <= 0x7A)
    )
    return is_boundary


class _Encoder:
    """Per-task encoder that caches token IDs by word, since most words repeat."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: pa.Array) -> None:
        self._tokenizer = tokenizer
        self._spellings = token_bytes
        self._known = {}
        data, offsets = flatten_to_bytes(token_bytes)
        self._sizes = np.diff(offsets)
        self._begins_mid_character = np.append(data, 0)[offsets[:-1]] >> 6 == 0b10
        special_tokens = tokenizer.get_added_tokens_decoder()
        self._margin = _BOUNDARY_CONTEXT + max(
            (self._sizes[token_id] for token_id in special_tokens), default=0
        )

    def _tokens(self, segments: list[str]) -> np.ndarray:
        """Encode each segment independently and return the concatenated token IDs."""
        return np.array(
            self._tokenizer.encode(
                segments, is_pretokenized=True, add_special_tokens=False
            ).ids,
            np.int32,
        )

    def _learn(self, words: list[bytes]) -> None:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self._tokens([word.decode() for word in batch])
            token_offsets = np.searchsorted(
                np.cumsum(self._sizes[ids]), np.cumsum([0, *map(len, batch)]), "right"
            )
            packed_ids = to_binary_array(
                ids.view(np.uint8), token_offsets * ids.itemsize
            )
            self._known.update(zip(batch, packed_ids.to_numpy(zero_copy_only=False)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = find_word_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        self._learn([word for word in unique_words if word not in self._known])
        packed_ids = pa.array(
            [self._known[word] for word in unique_words], pa.large_binary()
        )
        id_bytes, id_offsets = flatten_to_bytes(packed_ids.take(words.indices))
        return to_list_array(
            id_bytes.view(np.int32),
            np.diff(id_offsets[np.searchsorted(word_offsets, offsets)]) // 4,
        )

    def concatenate(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Merge the token IDs of consecutive chunks into the token IDs of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        left = self.concatenate(chunks[:middle])
        right = self.concatenate(chunks[middle:])
        ids = np.concatenate([left, right])
        radius = _INITIAL_SEARCH_WIDTH
        while (merged := self._mended(ids, len(left), radius)) is None:
            radius *= 2
        return merged

    def _mended(self, ids: np.ndarray, boundary: int, radius: int) -> np.ndarray | None:
        """Re-encode ``ids`` within ``radius`` tokens of ``boundary``. Return None if either side fails to realign."""
        start = max(boundary - radius, 0)
        stop = min(boundary + radius, len(ids))
        while start > 0 and self._begins_mid_character[ids[start]]:
            start -= 1
        while stop < len(ids) and self._begins_mid_character[ids[stop]]:
            stop += 1
        old_ids = ids[start:stop]
        new_ids = self._tokens(
            [flatten_to_bytes(self._spellings.take(old_ids))[0].tobytes().decode()]
        )

        old_ends = np.cumsum(self._sizes[old_ids])
        new_ends = np.cumsum(self._sizes[new_ids])
        ends, old_indices, new_indices = np.intersect1d(
            old_ends, new_ends, assume_unique=True, return_indices=True
        )
        starts = ends - self._sizes[old_ids[old_indices]]
        is_match = old_ids[old_indices] == new_ids[new_indices]

        def find_anchor(start_byte: int, stop_byte: int) -> tuple[int, int] | None:
            """Return the old and new index of a shared token far enough inside the byte range to avoid edge effects."""
            matches = np.flatnonzero(
                is_match
                & (starts >= start_byte + self._margin)
                & (ends <= stop_byte - self._margin)
            )
            return (
                (old_indices[matches[0]], new_indices[matches[0]])
                if len(matches)
                else None
            )

        boundary_byte = self._sizes[ids[start:boundary]].sum()
        left_anchor = (0, 0) if start == 0 else find_anchor(0, boundary_byte)
        right_anchor = (
            (len(old_ids), len(new_ids))
            if stop == len(ids)
            else find_anchor(boundary_byte, old_ends[-1])
        )
        if left_anchor is None or right_anchor is None:
            return None
        return np.concatenate(
            [
                ids[: start + left_anchor[0]],
                new_ids[left_anchor[1] : right_anchor[1]],
                ids[start + right_anchor[0] :],
            ]
        )
