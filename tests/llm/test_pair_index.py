from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import token_alignment
from reelrank.llm.jobs import default_tokenizer_file
from reelrank.llm.pair_index import SEGMENT_DOCUMENTS, Bitmaps, PairIndex
from reelrank.llm.token_alignment import ID_BITS, Aligner, TokenLinks, TokenizerPair
from reelrank.runtime import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *"ab ,.'\n\t\r-1é 東😀",
    "  ",
    "'s",
    "the",
    " of",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def files():
    return default_tokenizer_file(), default_tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizers(files):
    return TokenizerPair.read(*files)


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 60))) for _ in range(count)
    ]


@pytest.mark.parametrize("segment_words", [1, 2**20])
def test_groups_counts_and_scores_match_brute_force(
    spark, files, tokenizers, segment_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "has a ▁ of its own",
        *generate_random_texts(300),
        *(prose(n, 80, "cc") for n in range(40)),
    ]
    rows = [
        *enumerate([*texts, prose(1, 5_000, "bb")]),
        (None, texts[-1]),
        (3, texts[3]),
    ]
    index = PairIndex.build(
        documents(spark, rows).repartition(3), tokenizers, segment_words=segment_words
    )

    groups_by_doc = brute_force.align_token_groups([text for _, text in rows], *files)
    expected = zip(
        rows, brute_force.compute_alignment_scores(groups_by_doc), groups_by_doc
    )
    assert_rows_equal(
        index.scored_documents(),
        [(doc_id, *scores, groups) for (doc_id, _), scores, groups in expected],
    )

    links = [brute_force.count_linked_pairs(groups) for groups in groups_by_doc]
    n_documents = Counter(pair for doc_links in links for pair in doc_links)
    n_links = sum(links, Counter())
    assert_rows_equal(
        index.pair_counts().drop("is_best"),
        [(*pair, n_documents[pair], n_links[pair]) for pair in n_links],
    )


def test_counts_run_without_shared_token_boundaries_without_enumerating_links(
    spark, files, tokenizers
):
    texts = ["#" * 1_500_000, "_" * 2_000]
    scored_df = (
        PairIndex.build(documents(spark, enumerate(texts)), tokenizers)
        .scored_documents()
        .drop("groups")
    )
    expected = brute_force.compute_alignment_scores(
        brute_force.align_token_groups(texts, *files)
    )
    assert_rows_equal(
        scored_df, [(doc_id, *scores) for doc_id, scores in enumerate(expected)]
    )
    assert expected[0][3] > 2**32


def test_identical_texts_produce_one_row_per_segment_and_pair(spark, tokenizers):
    n_docs = 3 * SEGMENT_DOCUMENTS
    index = PairIndex.build(
        spark.range(n_docs, numPartitions=1).selectExpr(
            "id as doc_id", "'the' as text"
        ),
        tokenizers,
    )
    assert index.bitmaps.count() == 4
    assert_rows_equal(
        index.scored_documents().groupBy("n_links", "n_best", "count_sum").count(),
        [(1, 1, n_docs, n_docs)],
    )


def test_custom_weights_are_summed_over_links(spark, tokenizers):
    index = PairIndex.build(
        documents(spark, [(1, "the cat and the dog"), (2, "a cat"), (3, None)]),
        tokenizers,
    )
    repeated_pair = index.pair_counts().where("n_links = 2 and n_documents = 1").first()
    weights = create_literal_df(
        spark,
        [(repeated_pair.a_id, repeated_pair.b_id, -7), (0, 0, 1)],
        "a_id int, b_id int, penalty int",
    )
    assert_rows_equal(
        index.summed_over_links(weights).select("doc_id", "penalty"),
        [(1, -14), (2, 0), (3, 0)],
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["▁"]])
def test_corpus_without_tokens_has_zero_scores(spark, tokenizers, texts):
    index = PairIndex.build(documents(spark, enumerate(texts)), tokenizers)
    assert_rows_equal(
        index.scored_documents(),
        [(doc_id, 0, 0, 0, 0, 0, 0, []) for doc_id in range(len(texts))],
    )


def test_chunking_preserves_alignment_and_unalignable_word_invalidates_text(
    tokenizers, monkeypatch
):
    texts = pa.array(
        [
            f" {text}"
            for text in [
                *generate_random_texts(50),
                f"{prose(1, 90)} ▁ {prose(2, 90)}",
                prose(3, 90),
            ]
        ]
    )
    unchunked = Aligner(tokenizers).align(texts)
    monkeypatch.setattr(token_alignment, "STRETCH_BYTES", 20)
    chunked = Aligner(tokenizers).align(texts)
    assert (
        chunked.groups == unchunked.groups
        and unchunked.n_a[50] == 0
        and 50 not in unchunked.links.rows
    )
    np.testing.assert_equal(
        [*chunked[:3], *chunked.links], [*unchunked[:3], *unchunked.links]
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 5), st.integers(0, 99)),
        st.integers(1, 2**40),
        min_size=1,
    )
)
def test_merged_bitmaps_round_trip_link_counts(link_counts):
    def build_bitmaps(first_row: int, last_row: int) -> Bitmaps:
        entries = sorted(
            (pair << ID_BITS, row - first_row, n)
            for (pair, row), n in link_counts.items()
            if first_row <= row <= last_row
        )
        return Bitmaps.of(
            TokenLinks(*np.array(entries, int).reshape(-1, 3).T), first_row
        )

    table = pa.table(
        Bitmaps.union([build_bitmaps(0, 40), build_bitmaps(41, 99)]).to_rows()
    )
    actual = Counter()
    for links in Bitmaps.from_rows(table).postings():
        for pair_index, row, n in zip(*links):
            actual[table["a_id"][pair_index].as_py(), row] += n
    assert actual == link_counts
    assert dict(
        zip(*table.select(["a_id", "n_documents"]).to_pydict().values())
    ) == Counter(pair for pair, _ in link_counts)


def test_rejects_unsupported_tokenizer_type(files):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.read(default_tokenizer_file("word_bpe_49k.json"), files[1])
