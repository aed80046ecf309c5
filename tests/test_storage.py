"""Test read/write round trips and idempotent writes for files and tables."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelrank import runtime
from reelrank.runtime import materialize, create_literal_df
from reelrank.sources import csv_folders, files, sinks
from reelrank.sources.datasets import read_dataset
from tests.support import assert_rows_equal, session_with_config, write_csv_export

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_csv_round_trip_preserves_text_and_numbers(spark, tmp_path):
    texts = [None, "", " ", " padded\t", 'a "b", c', '"', "\\", '\\"']
    texts += ["one\ntwo", "one\r\ntwo\r", "#x", "null", "é\U0001f3ac"]
    rows = [(text, 0.1 + 0.2 * i) for i, text in enumerate(texts)]
    df = create_literal_df(spark, rows, "text string, number double")
    sinks.save_csv(df, str(tmp_path), "texts")
    assert_rows_equal(sinks.save_csv(df, str(tmp_path), "texts"), rows, tolerance=0)


def test_rejects_report_exceeding_row_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        sinks.materialize_report(spark.range(sinks.MAX_REPORT_ROWS + 1))


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(2000)]
    (tmp_path / "ratings.csv").write_text("\n".join(lines))
    lines_df = csv_folders.read_lines(
        session_with_config(spark, {"spark.sql.files.maxPartitionBytes": 1500}),
        str(tmp_path),
    )
    assert [row.line_text for row in lines_df.orderBy("line_id").collect()] == lines


def test_read_dataset_quarantines_malformed_rows_and_rejects_incomplete_export(
    spark, tmp_path
):
    dataset = read_dataset(spark, write_csv_export(tmp_path / "whole"), str(tmp_path))
    assert (dataset.ratings.count(), dataset.tags.count()) == (9, 2)
    quarantine = spark.read.parquet(str(tmp_path / "quarantine.parquet"))
    assert_rows_equal(
        quarantine.drop("line_id"),
        [("whole", "ratings.csv", "broken", "malformed user_id")],
    )
    with pytest.raises(FileNotFoundError, match="links.csv"):
        read_dataset(spark, write_csv_export(tmp_path / "partial", without="links.csv"))


def test_intermediate_tables_use_checkpoint_dir_and_cleanup_removes_only_session_scratch(
    spark, tmp_path
):
    other_session = spark.newSession()
    retained_path, released_path = (
        Path(urlparse(materialize(session.range(3)).inputFiles()[0]).path)
        for session in (spark, other_session)
    )
    assert retained_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    runtime.release_scratch(other_session)
    files.remove_temporary_folder(spark, str(tmp_path))
    assert retained_path.exists() and tmp_path.exists() and not released_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
