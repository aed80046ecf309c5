from __future__ import annotations

import itertools

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.batches import WordBatch
from tests.llm import brute_force

TEXT_FRAGMENTS = [
    "a",
    "b",
    "\0",
    "é",
    "東",
    "\x08",
    "\x0e",
    "\xa0",
    " ",
    "\t",
    "\r\n",
    "abcdefg",
    "a" * 16,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=8,
)


@given(TEXTS_STRATEGY)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_words_respect_row_boundaries_and_map_one_to_one_to_hashes(texts):
    batch = WordBatch.of(pa.array(["before", *texts, "after"])[1:-1])
    expected = [
        (row, word.encode())
        for row, text in enumerate(texts)
        for word in brute_force.words(text)
    ]
    word_bytes = [
        batch.data[start : start + length].tobytes()
        for start, length in zip(batch.starts, batch.lengths)
    ]
    assert list(zip(batch.rows, word_bytes)) == expected
    assert (
        len(set(zip(word_bytes, batch.hashes)))
        == len(set(word_bytes))
        == len(set(batch.hashes))
    )


def test_similar_words_and_bigrams_have_no_hash_collisions():
    words = [
        "".join(letters)
        for length in range(1, 19)
        for letters in itertools.product("aA", repeat=length)
    ]
    batch = WordBatch.of(pa.array([" ".join(words)]))
    assert (
        len(set(batch.hashes)) == len(set(batch.ngrams(batch.hashes, 2))) == len(words)
    )
