from __future__ import annotations

import itertools
from collections import Counter

import pytest

from reelrank.llm import curriculum
from reelrank.runtime import materialize, create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal, get_physical_plan, session_with_config

SOURCES = ["hot"] * 12 + ["Zed", "b", "b", "é", "é", "\U0001f600", "Ａ", "", None, None]
ROWS = [(i, prose(i, 5 + i % 60), None, SOURCES[i % len(SOURCES)]) for i in range(660)]
ROWS += [(1000 + i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [
    (2000, None, None, "silent"),
    (2001, "so few words", None, "A"),
    (2002, prose(1, 30_000), None, "hot"),
]


@pytest.fixture(scope="module")
def mix(spark):
    docs_df = documents(spark, [*ROWS, *ROWS[:5], (None, "no id", None, "hot")])
    sizes = curriculum.compute_document_sizes(docs_df)
    targets = curriculum.compute_source_targets(
        sizes, curriculum.assign_schedules_round_robin(sizes)
    )
    return (
        docs_df,
        sizes,
        targets,
        materialize(curriculum.sample_training_order(sizes, targets)),
    )


def test_source_usage_matches_capped_targets(mix):
    usage = {
        row.doc_id: row for row in curriculum.compute_document_usage(*mix[1:]).collect()
    }
    sizes, sampled_words = Counter(), Counter()
    for doc_id, text, _, source in ROWS:
        assert usage[doc_id].size == len(brute_force.words(text))
        assert (
            usage[doc_id].taken
            == len(usage[doc_id].positions) * usage[doc_id].size
            <= 3 * usage[doc_id].size
        )
        sizes[source] += usage[doc_id].size
        sampled_words[source] += usage[doc_id].taken
    targets = brute_force.source_targets(sizes)
    assert len(usage) == len(ROWS) and sampled_words["A"] == 9
    for doc_id, _, _, source in ROWS:
        assert (usage[doc_id].source_size, usage[doc_id].target) == pytest.approx(
            (sizes[source], targets[source])
        )
    assert all(
        abs(sampled_words[source] - targets[source]) <= 3
        for source in sizes.keys() - {"hot"}
    )
    assert abs(sampled_words["hot"] - targets["hot"]) <= 30_000 / 2


def test_positions_are_contiguous_and_independent_of_partitioning(mix):
    _, sizes, targets, samples = mix
    rows = sorted(samples.collect())
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert [row.word_offset for row in rows] == [
        0,
        *itertools.accumulate(row.size for row in rows[:-1]),
    ]
    assert [row.time for row in rows] == sorted(row.time for row in rows) and 0 < rows[
        0
    ].time < rows[-1].time < 1
    assert_rows_equal(
        curriculum.sample_training_order(sizes.repartition(5), targets),
        rows,
        tolerance=0,
    )


def test_order_documents_follows_training_order_and_preserves_columns(mix):
    docs_df, _, _, samples = mix
    ordered_df = curriculum.order_documents(docs_df, samples)
    assert ordered_df.columns == docs_df.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        row.doc_id for row in sorted(samples.collect())
    ]


def test_texts_are_shuffled_once_for_join_and_once_for_sort(spark):
    session = session_with_config(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    samples = create_literal_df(session, [(1, 1)], "doc_id long, position long")
    plan = get_physical_plan(
        curriculum.order_documents(documents(session, [(1, "a"), (2, "b")]), samples)
    )
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("Exchange rangepartitioning"),
    ) == (2, 1)


def test_each_source_follows_the_integral_of_its_schedule(spark):
    schedules = {
        "rising": [0.0, 2.0],
        "constant": [1.0],
        "late": [None, -1.0, 4.0],
        "never": [0.0],
    }
    expected_cdfs = {
        "rising": lambda t: t * t,
        "constant": lambda t: t,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
    }
    sources = [*schedules, "unscheduled"]
    sizes = curriculum.compute_document_sizes(
        documents(spark, [(n, "a b", None, sources[n % 5]) for n in range(1500)])
    )
    schedules_df = create_literal_df(
        spark, schedules.items(), "source string, schedule array<double>"
    )
    samples = curriculum.sample_training_order(
        sizes, curriculum.compute_source_targets(sizes, schedules_df, budget=0.6)
    ).collect()
    assert Counter(row.source for row in samples) == dict.fromkeys(expected_cdfs, 300)
    for source, time in itertools.product(expected_cdfs, (0.1, 0.5, 0.7, 0.95)):
        n_sampled = sum(row.source == source and row.time <= time for row in samples)
        assert n_sampled == pytest.approx(300 * expected_cdfs[source](time), abs=0.51)


def test_sources_with_a_large_document_still_meet_their_targets(spark):
    rows = [
        (i, "a " * (1 if i >= 20 else 20), None, str(i % 20)) for i in range(20 * 41)
    ]
    sizes = curriculum.compute_document_sizes(documents(spark, rows))
    targets = curriculum.compute_source_targets(
        sizes, curriculum.assign_schedules_round_robin(sizes, [[1]]), budget=0.5
    )
    samples = curriculum.sample_training_order(sizes, targets).collect()
    assert {
        sum(row.size for row in samples if row.source == str(source))
        for source in range(20)
    } == {30}
    assert 4 < sum(row.size == 20 for row in samples) < 16


def test_empty_input_returns_no_rows(spark):
    sizes = curriculum.compute_document_sizes(documents(spark, []))
    targets = curriculum.compute_source_targets(
        sizes, curriculum.assign_schedules_round_robin(sizes)
    )
    assert (
        curriculum.compute_document_usage(
            sizes, targets, curriculum.sample_training_order(sizes, targets)
        ).collect()
        == []
    )
