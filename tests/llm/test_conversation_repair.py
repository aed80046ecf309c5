"""All chat turns in this module are synthetic, and most are intentionally malformed."""

from __future__ import annotations

import itertools
import random

import pytest

from reelrank.llm.conversation_repair import (
    repair_conversations,
    compute_transcript_digests,
)
from reelrank.llm.repair_grammar import ChartParser, best_repair
from reelrank.llm.tables import SCHEMAS
from reelrank.runtime import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows_equal


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMAS["conversations"])
    )


def test_parser_finds_minimum_cost_repair_for_short_and_long_conversations():
    rng, parser = random.Random(1), ChartParser()
    short_sequences = [
        seq
        for length in range(1, 5)
        for seq in itertools.product("suaoSUA-", repeat=length)
    ]
    for terminals in [
        *short_sequences,
        *(rng.choices("suuaaoUA-", k=rng.randint(5, 150)) for _ in range(100)),
    ]:
        texts = [
            "" if terminal == "-" else str(n) + "." * terminal.islower()
            for n, terminal in enumerate(terminals)
        ]
        rows = [
            (None, terminal.lower(), text) for terminal, text in zip(terminals, texts)
        ]
        assert (
            best_repair(parser.parse(terminals))
            == brute_force.repair_conversation(rows)[0][-2:]
        )


@pytest.mark.parametrize("section_spans", [3, 512])
def test_reports_and_repaired_turns_match_brute_force(spark, section_spans):
    rng = random.Random(2)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "tool", "User", ""]
    texts = ["", " \t\n", " ", "Yes.", "No!\n", "cut", *(f"{n} 😀?" for n in range(30))]

    def generate_conversation(length: int) -> list[tuple]:
        return [
            (turn, rng.choice(roles), rng.choice(texts))
            for turn in sorted(rng.sample(range(-3, 99), length))
        ]

    conversations = {
        conv_id: generate_conversation(rng.choice([1, 2, 3, 5, 8, 13, 70]))
        for conv_id in [None, *range(200)]
    }
    rows = [
        (conv_id, *row)
        for conv_id, conv_turns in conversations.items()
        for row in conv_turns
    ]
    repair = repair_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows))), section_spans
    )

    expected = {
        conv_id: brute_force.repair_conversation(conv_turns)
        for conv_id, conv_turns in conversations.items()
    }
    assert_rows_equal(
        repair.report, [(conv_id, *report) for conv_id, (report, _) in expected.items()]
    )
    turns = [
        (conv_id, n, *turn)
        for conv_id, (_, conv_turns) in expected.items()
        for n, turn in enumerate(conv_turns)
    ]
    assert_rows_equal(repair.turns.drop("edit"), turns)
    transcripts = {
        conv_id: "\n".join(map(":".join, conv_turns))
        for conv_id, (_, conv_turns) in expected.items()
        if conv_turns
    }
    assert_rows_equal(
        compute_transcript_digests(repair.turns),
        zip(transcripts, map(brute_force.sha256, transcripts.values())),
    )


def test_handles_nulls_ties_duplicates_and_very_long_texts(spark):
    long_text = prose(1, 300_000)
    rows = [
        (1, 0, "user", "b."),
        (1, 0, "user", "a."),
        (1, 0, "user", "a."),
        (1, None, "system", "s."),
    ]
    rows += [(1, 3, None, "c"), (2, None, None, None)]
    rows += [
        (3, 0, "user", long_text),
        (3, 1, "user", f"{long_text}."),
        (3, 2, "user", long_text),
    ]
    rows += [(4, -(2**63), "user", "."), (4, 2**63 - 1, "assistant", ".")]
    repair = repair_conversations(make_turns_df(spark, rows))
    reports = [
        (1, 2, 0, 1, 1, 3, 8, "KKDIKR"),
        (2, 0, 1, 0, 0, 0, 3, "D"),
        (3, 0, 0, 1, 0, 2, 5, "KRD"),
    ]
    assert_rows_equal(repair.report, [*reports, (4, None, 0, 0, 0, 0, 0, "KK")])
    first_conversation = [
        ("system", "s."),
        ("user", "a."),
        ("assistant", ""),
        ("user", "b."),
        ("assistant", "c"),
    ]
    expected = [
        *enumerate(first_conversation),
        (0, ("user", long_text)),
        (1, ("assistant", f"{long_text}.")),
    ]
    assert_rows_equal(
        repair.turns.where("conv_id < 4").select("turn", "role", "text"),
        [(n, *turn) for n, turn in expected],
    )


def test_handles_skew_from_one_large_conversation(spark):
    n_turns = 30_001
    turns = spark.range(n_turns).selectExpr(
        "7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role"
    )
    repair = repair_conversations(turns.selectExpr("*", "concat(turn, '.') as text"))
    assert_rows_equal(repair.report, [(7, 0, 0, 0, 0, 0, 2, "K" * n_turns + "I")])
    assert_rows_equal(
        repair.turns.where(f"turn >= {n_turns}"), [(7, n_turns, "assistant", "", "I")]
    )


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(make_turns_df(spark, []))
    assert (
        repair.report.collect()
        == repair.turns.collect()
        == compute_transcript_digests(repair.turns).collect()
        == []
    )
