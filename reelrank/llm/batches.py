"""Utilities for processing Arrow batches of text in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

SLICE_BYTES = 2**21

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Larger batches are no faster, and leave buffers several times their size allocated in the JVM and in each worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than the hash table in ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def look_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """Binary search the sorted ``keys`` for each ``wanted`` key and return its value, or ``default`` if missing."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], default)


def iter_bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges whose ``sizes``, excluding each range's last row, sum to less than ``limit``."""
    return pairwise([*find_run_starts((np.cumsum(sizes) - sizes) // limit), len(sizes)])


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``SLICE_BYTES`` of ``text``, which must not be null."""
    for batch in batches:
        for start, stop in iter_bounded_ranges(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their start offsets, followed by the final end offset."""
    binary = strings.cast(pa.large_binary())
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, split on ASCII whitespace and kept in order."""

    data: np.ndarray  # concatenated text bytes, plus padding
    starts: np.ndarray  # byte offset of each word
    lengths: np.ndarray  # byte length of each word
    rows: np.ndarray  # index of the text containing each word
    counts: np.ndarray  # word count of each text

    @staticmethod
    def of(texts: pa.Array) -> WordBatch:
        data, offsets = flatten_to_bytes(texts)
        is_word_byte = np.append(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), False
        )
        prev_is_word_byte = np.roll(is_word_byte, 1)
        continues_word = is_word_byte & prev_is_word_byte
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte ^ continues_word)
        stops = np.flatnonzero(prev_is_word_byte ^ continues_word)
        counts = np.diff(np.searchsorted(starts, offsets))
        return WordBatch(
            np.pad(data, (0, 8)),
            starts,
            stops - starts,
            np.repeat(np.arange(len(texts)), counts),
            counts,
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word. Hashing is vectorized for short words, eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = self.lengths.astype(np.uint64) * _ODD_MULTIPLIER
        remaining = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            byte_masks = _PREFIX_BYTE_MASKS.take(
                self.lengths[remaining] - offset, mode="clip"
            )
            hashes[remaining] = _mix_hashes(
                _mix_hashes(
                    hashes[remaining]
                    + (uint64_view[self.starts[remaining] + offset] & byte_masks)
                )
            )
            remaining = np.flatnonzero(self.lengths > offset + 8)
        for word_index, start, length in zip(
            remaining, self.starts[remaining], self.lengths[remaining]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes

    def ngrams(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width`` ``symbols`` starting at each word, zero-padded past its text's end."""
        hashes = np.zeros(len(symbols), np.uint64)
        for shift in range(width):
            stop = max(len(symbols) - shift, 0)
            hashes[:stop] += symbols[shift:] * (self.rows[shift:] == self.rows[:stop])
            hashes = _mix_hashes(hashes)
        return hashes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the hash bits in place. The mapping is bijective, so it introduces no collisions."""
    hashes *= _ODD_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes
