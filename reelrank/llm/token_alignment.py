"""Alignment of two tokenizations of the same text: A is a byte-level BPE, and B is a SentencePiece model.

Tokens are split into groups at the byte offsets where both tokenizers end a token. Within a group, every A token is
linked to every B token. This module contains the per-task logic; ``pair_index`` runs it over a corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm.batches import (
    to_binary_array,
    iter_bounded_ranges,
    flatten_to_bytes,
    find_run_starts,
)
from reelrank.llm.bpe import (
    read_tokenizer,
    build_token_bytes_table,
    find_word_boundaries,
)

# An id pair is packed into one integer, with the B id in the low bits.
ID_BITS = 20
# Maximum number of texts per call, and the chunk size in bytes used to process them.
MAX_TEXTS, STRETCH_BYTES = 2**13, 2**19

_MAX_CACHED_WORDS = 400_000
_WORDS_PER_CALL = 2_000


@dataclass(frozen=True)
class TokenizerPair:
    """Both tokenizers and their lookup tables from token id to bytes."""

    a: Tokenizer
    b_model: bytes
    a_spellings: pa.Array
    b_spellings: pa.Array

    @staticmethod
    def read(tokenizer_file: str, piece_model_file: str) -> TokenizerPair:
        """Load both tokenizers on the driver. A must have a token for every byte, and B must preserve whitespace."""
        a = read_tokenizer(tokenizer_file)
        b_model = Path(piece_model_file).read_bytes()
        a_token_bytes = build_token_bytes_table(a)
        b = SentencePieceProcessor(model_proto=b_model)

        def get_piece_bytes(token_id: int) -> bytes:
            piece = b.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        if np.count_nonzero(pc.binary_length(a_token_bytes).to_numpy() == 1) < 256:
            raise ValueError(
                "The byte-level vocabulary must have a token for every byte."
            )
        if b"".join(map(get_piece_bytes, b.encode(" a  b "))) != b"  a  b ":
            raise ValueError(
                "The SentencePiece model must add one space, and keep all others."
            )
        if max(len(a_token_bytes), len(b)) > 2**ID_BITS:
            raise ValueError(f"A vocabulary may have at most {2**ID_BITS} entries.")
        return TokenizerPair(
            a,
            b_model,
            a_token_bytes,
            pa.array(map(get_piece_bytes, range(len(b))), pa.large_binary()),
        )


class TokenLinks(NamedTuple):
    """Parallel arrays of linked id ``pairs``, text ``rows`` and counts (``times``), sorted by pair and then by row."""

    pairs: np.ndarray
    rows: np.ndarray
    times: np.ndarray

    def summed(self) -> TokenLinks:
        keys = self.pairs * MAX_TEXTS + self.rows
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        return TokenLinks(
            *np.divmod(keys[order[starts]], MAX_TEXTS),
            np.add.reduceat(self.times[order], starts),
        )


class Alignment(NamedTuple):
    """Token and group counts per text, with the ``groups`` serialized as ``a1,a2|b1;a3|b2,b3``."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    links: TokenLinks


class _Tokens(NamedTuple):
    """One tokenizer's ``ids`` for a chunk of text. ``is_last`` marks the final token of each group."""

    ids: np.ndarray
    is_last: np.ndarray

    def groups(self) -> np.ndarray:
        return np.cumsum(self.is_last) - self.is_last

    def tallied(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and count of each distinct token in each group."""
        keys = np.sort(self.groups() << ID_BITS | self.ids)
        starts = find_run_starts(keys)
        return (
            keys[starts] >> ID_BITS,
            keys[starts] & (2**ID_BITS - 1),
            np.diff(starts, append=len(keys)),
        )


def _count_links(a: _Tokens, b: _Tokens, owners: np.ndarray) -> TokenLinks:
    """Count linked token pairs per row. ``owners`` maps each group to its row.

    On a long run of one character the tokenizers may never share a boundary, so one group can hold billions of links.
    Duplicate tokens are therefore aggregated before pairing.
    """
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = a.tallied(), b.tallied()
    b_sizes = np.bincount(b_groups, minlength=len(owners))
    fanout = b_sizes[a_groups]
    left = np.repeat(np.arange(len(a_ids)), fanout)
    right = (
        np.arange(len(left)) + (np.cumsum(b_sizes)[a_groups] - np.cumsum(fanout))[left]
    )
    return TokenLinks(
        a_ids[left] << ID_BITS | b_ids[right],
        owners[a_groups][left],
        a_counts[left] * b_counts[right],
    ).summed()


class Aligner:
    """Per-task token aligner. Caches token ids by word, since most words recur."""

    def __init__(self, tokenizers: TokenizerPair) -> None:
        self._a = tokenizers.a
        self._b = SentencePieceProcessor(model_proto=tokenizers.b_model)
        self._a.encode_special_tokens = True
        self._b_spellings = tokenizers.b_spellings
        self._known = {}
        self._a_sizes = np.diff(flatten_to_bytes(tokenizers.a_spellings)[1])

        data, offsets = flatten_to_bytes(tokenizers.b_spellings)
        self._b_sizes = np.diff(offsets)
        inner_offsets = np.setdiff1d(np.arange(len(data)), offsets)
        self._b_joins = np.zeros(
            (256, 256), bool
        )  # whether any piece contains this byte bigram
        self._b_joins[data[inner_offsets - 1], data[inner_offsets]] = True
        # B prepends a space to its input. A prefix character that never merges separates that space from the word.
        self._b_lead = chr(np.flatnonzero(~self._b_joins[:128].any(axis=1))[0])

        n_ids = max(len(self._a_sizes), len(self._b_sizes))
        self._written = pa.array(
            [f"{token_id}{sep}" for token_id in range(n_ids) for sep in ",|;"],
            pa.large_binary(),
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Align up to ``MAX_TEXTS`` texts already prefixed with a space. Texts B cannot round-trip get no tokens."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = find_word_boundaries(data)
        inner_offsets = np.flatnonzero(is_boundary)
        is_boundary[inner_offsets] = ~self._b_joins[
            data[inner_offsets - 1], data[inner_offsets]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries)
        text_starts = np.searchsorted(boundaries, offsets)

        chunks = []
        is_lossless = np.ones(len(texts), bool)
        for start, stop in list(
            iter_bounded_ranges(np.diff(boundaries), 2 * STRETCH_BYTES)
        ) or [(0, 0)]:
            ids, word_starts = self._encode(words[start:stop])
            lossy_word_indices = start + np.flatnonzero(np.diff(word_starts) == 0)
            is_lossless[
                np.searchsorted(text_starts, lossy_word_indices, "right") - 1
            ] = False
            chunks.append(
                self._align_stretch(
                    ids, word_starts[np.clip(text_starts, start, stop) - start]
                )
            )

        n_a, n_b, n_groups, groups, links = zip(*chunks)
        empty = pa.scalar(b"", pa.large_binary())
        groups = pc.if_else(
            is_lossless, pc.binary_join_element_wise(*groups, empty), empty
        )
        links = (
            links[0]
            if len(links) == 1
            else TokenLinks(*map(np.concatenate, zip(*links))).summed()
        )
        return Alignment(
            *(sum(counts) * is_lossless for counts in (n_a, n_b, n_groups)),
            pc.ascii_rtrim(groups.view(pa.large_string()), ";"),
            TokenLinks(*(field[is_lossless[links.rows]] for field in links)),
        )

    def _align_stretch(self, ids: np.ndarray, text_offsets: np.ndarray) -> Alignment:
        """Align one chunk of encoded words. ``text_offsets`` gives the start of each text in ``ids``."""
        is_a = ids >= 0
        a_ids, b_ids = ids[is_a], ~ids[~is_a]
        a_offsets = np.searchsorted(np.flatnonzero(is_a), text_offsets)

        a_ends = np.cumsum(self._a_sizes[a_ids])
        b_ends = np.cumsum(self._b_sizes[b_ids])
        end_counts = np.zeros(a_ends.max(initial=0) + 1, np.int8)
        end_counts[a_ends] = 1
        end_counts[b_ends] += 1
        a = _Tokens(a_ids, end_counts[a_ends] == 2)
        b = _Tokens(b_ids, end_counts[b_ends] == 2)
        a_stops = np.flatnonzero(a.is_last) + 1
        b_starts = np.append(0, np.flatnonzero(b.is_last) + 1)
        n_groups = np.diff(np.searchsorted(a_stops, a_offsets, "right"))

        interleaved = np.empty(len(ids), np.int32)
        interleaved[np.arange(len(a_ids)) + b_starts[a.groups()]] = (
            3 * a_ids + a.is_last
        )
        interleaved[np.arange(len(b_ids)) + a_stops[b.groups()]] = (
            3 * b_ids + 2 * b.is_last
        )
        serialized, ends = flatten_to_bytes(self._written.take(interleaved))
        groups = to_binary_array(serialized, ends[text_offsets])
        links = _count_links(a, b, np.arange(len(n_groups)).repeat(n_groups))
        return Alignment(
            np.diff(a_offsets),
            np.diff(text_offsets - a_offsets),
            n_groups,
            groups,
            links,
        )

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and word offsets. Each word's A ids are followed by its bitwise-inverted B ids."""
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        words = words.dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        uncached_words = [word for word in vocabulary if word not in self._known]
        for start in range(0, len(uncached_words), _WORDS_PER_CALL):
            self._learn(uncached_words[start : start + _WORDS_PER_CALL])
        packed = pa.array([self._known[word] for word in vocabulary], pa.large_binary())
        ids, starts = flatten_to_bytes(packed.take(words.indices))
        return ids.view(np.int32), starts // 4

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize ``words`` and cache their ids. A word that does not round-trip through B gets an empty entry."""
        texts = [word.decode() for word in words]
        empty = pa.scalar(b"", pa.large_binary())
        (encoded,) = self._a.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        a_ids = np.array(encoded.ids, np.int32)
        a_starts = np.searchsorted(
            np.cumsum(self._a_sizes[a_ids]), np.cumsum([0, *map(len, words)]), "right"
        )
        prefixed_ids = pa.array(
            self._b.encode([self._b_lead + text for text in texts], num_threads=1),
            pa.list_(pa.int32()),
        )
        pieces = pc.list_slice(prefixed_ids, len(self._b.encode(self._b_lead)))
        b_ids = pieces.values.to_numpy()
        b_starts = pieces.offsets.to_numpy().astype(np.int64)

        decoded, ends = flatten_to_bytes(self._b_spellings.take(b_ids))
        is_lossless = pc.equal(
            to_binary_array(decoded, ends[b_starts]), pa.array(words, pa.large_binary())
        )
        id_arrays = to_binary_array(
            a_ids.view(np.uint8), 4 * a_starts
        ), to_binary_array((~b_ids).view(np.uint8), 4 * b_starts)
        packed = pc.if_else(
            is_lossless, pc.binary_join_element_wise(*id_arrays, empty), empty
        )
        self._known.update(zip(words, packed.to_numpy(zero_copy_only=False)))
