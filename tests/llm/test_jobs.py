"""Test every corpus job and the pipeline against the generated tables."""

from __future__ import annotations

import html
import re
from collections import Counter

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelrank import cli, sql_definitions
from reelrank.llm import jobs
from reelrank.llm.tables import SCHEMAS, read_table
from reelrank.runtime import submit_in_background, materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    spoiled,
    write_table,
)
from tests.support import assert_rows_equal, get_physical_plan

JOBS = cli.discover_commands([jobs])


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_job(job):
        df = job(spark, str(data_dir))
        return df.collect(), get_physical_plan(df)

    futures = dict(
        zip(
            JOBS,
            submit_in_background(
                spark, [lambda job=job: run_job(job) for job in JOBS.values()]
            ),
        )
    )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def beside_input(results, data_dir):
    inputs = pd.read_parquet(data_dir / "documents.parquet").merge(
        pd.read_parquet(data_dir / "labels.parquet"), "left"
    )

    def join_with_input(name: str) -> pd.DataFrame:
        joined = inputs.merge(
            pd.DataFrame([row.asDict() for row in results(name)[0]]),
            on="doc_id",
            validate="1:1",
        )
        assert len(joined) == len(inputs)
        return joined

    return join_with_input


@pytest.mark.parametrize("name", sorted(JOBS.keys() & set(sql_definitions.names())))
def test_job_matches_sql_definition(results, data_dir, name):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    assert_rows_equal(
        results(name)[0],
        connection.sql(sql_definitions.build_statement(name)).fetchall(),
    )


@pytest.mark.parametrize("name", JOBS)
def test_plans_have_no_cross_joins_and_native_jobs_have_no_python_udfs(results, name):
    is_native = name in ("mix_sources", "scan_licenses", "apply_quality_rules")
    assert not re.search(
        "Cartesian|NestedLoop" + "|Python|Pandas|Arrow" * is_native, results(name)[1]
    )


def test_source_mix_is_within_tolerance_of_targets(beside_input):
    sources = (
        beside_input("mix_sources")
        .groupby("source")
        .agg({"size": "sum", "taken": "sum", "target": "max"})
    )
    assert sources.target.to_dict() == pytest.approx(
        brute_force.source_targets(sources["size"].to_dict())
    )
    assert (sources.taken / sources.target).between(0.95, 1.05).all()


def test_trained_models_are_accurate_on_held_out_documents(beside_input):
    languages = beside_input("identify_languages").query("held_out")
    quality = beside_input("score_quality").query("held_out").dropna(subset="quality")
    assert (languages.lang_pred == languages.lang).mean() >= 0.98 and 300 < len(
        languages
    ) < 370
    assert (quality.predicted == quality.quality).mean() >= 0.98


def test_quality_rules_agree_with_unseen_labels(beside_input):
    rule_results = beside_input("apply_quality_rules")
    assert list(rule_results.base_failed) == [
        brute_force.compute_base_signals(text)[-1] for text in rule_results.text
    ]
    labeled = rule_results[~rule_results.base_failed].dropna(subset="quality")
    assert (labeled.kept == labeled.quality).mean() >= 0.99


def test_checksums_match_secret_spans_and_decoded_texts(beside_input):
    for row in beside_input("scan_secrets").itertuples():
        spans = brute_force.find_secret_spans(row.text, whole_matches=True)
        assert row.spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == brute_force.sha256(row.spans)
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
    tokenized = beside_input("tokenize_documents")
    assert list(tokenized.decoded_sha256) == list(
        map(brute_force.sha256, tokenized.text)
    )


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake. In the second text, the run of hex digits ends inside the key name.
    texts = [
        f'😀 Token = "{"ab" * 12}" passwd=short',
        f"{'0' * 23}api_key:AKIA{'X' * 16}",
        prose(1, 200),
        None,
    ]
    expected = ["assign:2:35,hex:11:35", "hex:0:24,assign:23:51,access:31:51", "", ""]
    scanned_df = jobs.scan_secrets(
        spark, write_table(spark, tmp_path, "documents", enumerate(texts))
    )
    actual = [(row.spans, row.base_sha256) for row in sorted(scanned_df.collect())]
    assert actual == [(spans, brute_force.sha256(spans)) for spans in expected]


def test_token_alignment_matches_brute_force(beside_input):
    aligned = beside_input("align_tokenizers")
    files = jobs.default_tokenizer_file(), jobs.default_tokenizer_file(
        "piece_bpe_32k.model"
    )
    groups_by_doc = brute_force.align_token_groups(aligned.text, *files)
    scores = aligned[
        ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    ].itertuples(index=False, name=None)
    assert list(scores) == brute_force.compute_alignment_scores(groups_by_doc)
    serialized = (
        ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        for groups in groups_by_doc
    )
    assert list(aligned.groups_sha256) == [
        text and brute_force.sha256(text) for text in serialized
    ]


def test_extracted_text_matches_article_element(results, data_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub("<br?>", "", re.search("(?s)<article>(.*)</article>", page)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = pd.read_parquet(data_dir / "pages.parquet").assign(
        text=lambda df: df.html.map(extract_article_text)
    )
    assert_rows_equal(
        results("extract_main_texts")[0],
        zip(pages.page_id, pages.url, pages.text, pages.text.map(len)),
    )


def test_repaired_chats_match_brute_force(results, data_dir):
    expected = []
    for conv_id, turns in (
        pd.read_parquet(data_dir / "conversations.parquet")
        .sort_values("turn")
        .groupby("conv_id")
    ):
        _, repaired = brute_force.repair_conversation(
            list(zip(turns.turn, turns.role, turns.text))
        )
        expected += [(conv_id, i, *turn) for i, turn in enumerate(repaired)]
    assert_rows_equal([row[:4] for row in results("repair_chats")[0]], expected)


def test_each_pipeline_stage_produces_expected_output(spark):
    fake_key = "0123abcd" * 5
    clean_rows = [
        (seed, prose(seed, 100), None, [None, "a", "b"][seed % 3], 7)
        for seed in range(45)
    ]
    row_with_secret = (
        50,
        f'{prose(50, 60)} token = "{fake_key}" {prose(51, 40)}',
        None,
        "A",
        7,
    )
    dedup_cases = [
        (60, clean_rows[0][1]),
        (61, apply_random_edits(clean_rows[1][1], 1, 1)),
        clean_rows[2],
        (None, prose(62, 50)),
    ]
    low_quality_rows = [
        (70 + i, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *(spoiled(n, 80) for n in range(8))]
        )
    ]
    stage_dfs = [
        documents(
            spark, [*clean_rows, row_with_secret, *dedup_cases, *low_quality_rows]
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    _, filtered, deduplicated, redacted, mixed, tokenized = (
        df.collect() for df in stage_dfs
    )

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(45), 50, 60, 61, 2, None]
    )
    assert_rows_equal([row[:5] for row in deduplicated], [*clean_rows, row_with_secret])
    redacted_text = row_with_secret[1].replace(fake_key, "[SECRET]")
    assert_rows_equal(
        [row[:5] for row in redacted],
        [*clean_rows, (50, redacted_text, None, "A", len(redacted_text))],
    )
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"A": 3, "a": 11, "b": 5, None: 27}, abs=1
    )

    ordered_docs = pd.concat(map(pd.read_parquet, sorted(stage_dfs[-2].inputFiles())))
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_file())
    sorted_rows = sorted(tokenized, key=lambda row: (row.shard, row.shard_row))
    assert [row.ids for row in sorted_rows] == [
        tokenizer.encode(text).ids for text in ordered_docs.text
    ]


def test_pipeline_does_not_truncate_very_long_text(spark, tmp_path):
    fake_key = "0123abcd" * 5
    text = (
        " ".join(f"{prose(n, 9, 'bb')[:-1]} part{n}." for n in range(6000))
        + f' token = "{fake_key}" ends it.'
    )
    rows = [
        (1, text),
        (2, apply_random_edits(text, 1, 50)),
        *((seed, prose(seed, 60)) for seed in range(3, 30)),
    ]
    tokens_df = corpus_pipeline.run(
        spark, write_table(spark, tmp_path, "documents", rows)
    ).where("doc_id <= 2")
    expected = (
        Tokenizer.from_file(jobs.default_tokenizer_file())
        .encode(text.replace(fake_key, "[SECRET]"))
        .ids
    )
    assert [(row.doc_id, row.ids) for row in tokens_df.collect()] == [(1, expected)]


def test_pipeline_handles_empty_table(spark, tmp_path):
    input_dir = write_table(spark, tmp_path, "documents", [])
    assert (
        read_table(spark, input_dir, "documents").isEmpty()
        and corpus_pipeline.run(spark, input_dir).collect() == []
    )


def test_in_memory_documents_are_tokenized_with_null_shard_columns(spark):
    (row,) = corpus_pipeline.tokenize(
        spark, documents(spark, [(1, None)]), ""
    ).collect()
    assert (row.shard, row.shard_row, row.ids) == (None, None, [])
