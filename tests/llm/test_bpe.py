from __future__ import annotations

import os
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.bpe import BytePairCodec
from reelrank.llm.jobs import default_tokenizer_file
from reelrank.runtime import create_literal_df
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal

# Fragments whose boundaries are likely to expose incorrect splits of pre-tokens, merges or characters.
TEXT_FRAGMENTS = [
    *"ab1.'\n\t",
    " ",
    "  ",
    "'ll",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
    "<|end",
    "é",
    "\xa0",
    "　",
    "東",
    "😀",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, default_tokenizer_file())


@pytest.mark.parametrize("leaf_chars", [3, 150, 2**15])
def test_chunked_encoding_matches_whole_text_encoding(
    spark, codec, tokenizer, leaf_chars
):
    rng = random.Random(leaf_chars)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 600)))
            for _ in range(40)
        ),
    ]
    texts += [
        fragment * 1001 for fragment in ("a", " ", "\n", "ab", "0", "東", "'s", "=-")
    ]
    texts += [
        "".join(rng.choices("acgt", k=3000)),
        prose(1, min(5 * leaf_chars, 30_000), "cc"),
    ]
    rows = [*enumerate(texts), *[(None, texts[-1])] * 2, (0, texts[-2]), (0, texts[-1])]
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                ids,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(text or ""),
            )
        )
    assert_rows_equal(
        codec.encode(documents(spark, rows), checksums=True, leaf_chars=leaf_chars),
        expected,
    )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, codec, tokenizer):
    rng = random.Random(3)
    id_lists = [
        [],
        [50256, 99_999],
        *(
            [rng.randrange(id_limit) for _ in range(30)]
            for id_limit in [256, 50_257] * 20
        ),
    ]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    ids_df = create_literal_df(
        spark, zip([*id_lists, None, [None, -1, 64]]), "ids array<int>"
    )
    assert [
        text for (text,) in ids_df.select(codec.decode(F.col("ids"))).collect()
    ] == [*expected, "", "a"]


def test_encode_returns_no_rows_for_empty_input(spark, codec):
    assert codec.encode(documents(spark, []), checksums=True).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
