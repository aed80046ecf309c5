"""Test ingestion from a directory where CSV exports accumulate, using real files with synthetic data."""

from __future__ import annotations

import pytest
from reelrank.plans.ingestion import prepare_exports
from tests.support import assert_rows_equal, write_csv_export

COMPLETE_EXPORT_STATS = (True, 1, 9, 7, 2, 4, 30 / 9, 4, 2)
INCOMPLETE_EXPORT_STATS = (False, 0, 0, 0, 0, 0, None, 0, 0)


def test_handles_empty_directory_and_single_export(spark, tmp_path):
    assert prepare_exports(spark, str(tmp_path)).collect() == []
    assert_rows_equal(
        prepare_exports(spark, write_csv_export(tmp_path / "only")),
        [("only", *COMPLETE_EXPORT_STATS)],
    )


def test_exports_with_same_basename_are_processed_separately(spark, tmp_path):
    names = ["2023/export", "2024/export", "2024/late é/export", "export"]
    for name in names:
        write_csv_export(tmp_path / "in box" / name)
    assert_rows_equal(
        prepare_exports(spark, f"file://{tmp_path}/in box/"),
        [(name, *COMPLETE_EXPORT_STATS) for name in names],
    )
