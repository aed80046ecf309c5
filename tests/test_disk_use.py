"""Test the cleanup of shuffle files on executor disks."""

from __future__ import annotations

import time
from pathlib import Path

import pytest

from reelrank import runtime
from reelrank.sources import sinks
from reelrank.sources.bucketed import write_bucketed
from tests.support import session_with_config

WRITERS = {
    "scratch": lambda df, _: runtime.materialize(df),
    "table": lambda df, output_dir: sinks.save_parquet(df, output_dir, "counts"),
    "buckets": lambda df, output_dir: write_bucketed(
        df, f"{output_dir}/counts", "key", 2
    ),
}


def list_shuffle_files(spark) -> set[str]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        path.name
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).glob("*/shuffle_*")
    }


@pytest.mark.parametrize("write", WRITERS)
def test_table_write_cleans_up_shuffle_files(spark, tmp_path, write):
    existing_files = list_shuffle_files(spark)
    deadline = time.monotonic() + 30
    WRITERS[write](
        spark.range(1000).selectExpr("id % 7 as key").groupBy("key").count(),
        str(tmp_path),
    )
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    assert spark.conf.get(runtime.SHUFFLE_CLEANUP_KEY, None) is None


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    first = runtime.shuffle_cleanup_enabled(session)
    second = runtime.shuffle_cleanup_enabled(session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(runtime.SHUFFLE_CLEANUP_KEY, None) == "true"
    assert session.conf.get(runtime.SHUFFLE_CLEANUP_KEY, None) is None


def test_explicitly_disabled_shuffle_cleanup_is_not_overridden(spark):
    session = session_with_config(spark, {runtime.SHUFFLE_CLEANUP_KEY: "false"})
    with runtime.shuffle_cleanup_enabled(session):
        assert session.conf.get(runtime.SHUFFLE_CLEANUP_KEY) == "false"
    assert session.conf.get(runtime.SHUFFLE_CLEANUP_KEY, None) == "false"
