"""Test that incremental and streaming jobs neither lose nor duplicate data when interrupted or rerun."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelrank.cli import get_jobs
from reelrank.runtime import RANGE_ROWS_KEY, run_concurrently
from reelrank.sources.tables import read_table
from reelrank.streaming.ratings import HourlyVolumeJob
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows_equal, session_with_config, write_tables

STREAMING_JOBS = [name for name in get_jobs() if name.startswith("stream_")]
REFRESH_JOBS = [
    "merge_rating_updates",
    "refresh_movie_popularity",
    "refresh_changed_user_lists",
]


def test_hot_timestamp_is_range_partitioned_and_late_batch_reads_few_ranges(
    spark, tmp_path
):
    session = session_with_config(spark, {RANGE_ROWS_KEY: 1000})
    columns = [
        "id as user_id",
        "1L as movie_id",
        "if(id % 4 = 0, 5d, 1d) as rating",
        "3601L as rated_at",
    ]
    updates = session.range(20_004).selectExpr(
        *columns, "timestamp_ntz '1970-01-01 02:00:00' as received_at"
    )
    job = HourlyVolumeJob(session, str(tmp_path))
    late_batch = updates.where("user_id >= 19999")
    job(updates.where("user_id < 20000"), 0)
    assert job.counted.read(late_batch).count() < 20_000 / 4
    for _ in range(2):
        job(late_batch, 1)
        assert_rows_equal(job.read(), [(3600, 20_004, 2.0, 0.25)])


def _get_source_table(name: str) -> str:
    tables = {
        "stream_movie_stats": "ratings",
        "stream_tag_text": "movie_tags",
        "stream_cold_start": "new_profiles",
    }
    return tables.get(name, "rating_updates")


# The second batch arrives as a new file, as a rewrite of the first file with all rows, or in place of the first batch.
ARRIVAL_CASES = [(name, "added") for name in STREAMING_JOBS] + [
    (name, "rewritten") for name in STREAMING_JOBS
]
ARRIVAL_CASES += [
    (name, "replaced") for name in [*REFRESH_JOBS, "stream_hourly_volume"]
]


@pytest.fixture(scope="module")
def delivered_twice(spark, tmp_path_factory):
    """Return each job's output after two runs that each deliver half of its input, out of time order."""

    def run_in_two_batches(name: str, arrival_mode: str, work_dir: Path) -> list:
        path = (
            Path(write_tables(work_dir / "in", generate_edge_case_tables()))
            / f"{_get_source_table(name)}.parquet"
        )
        rows = pq.read_table(path)
        path.unlink()
        path.mkdir()
        session = session_with_config(spark, {"spark.sql.shuffle.partitions": 2})
        midpoint = len(rows) // 2
        pq.write_table(rows[:midpoint], path / "first.parquet")
        get_jobs()[name](session, str(work_dir / "in"), str(work_dir / "out"))
        second_batch = rows if arrival_mode == "rewritten" else rows[midpoint:]
        pq.write_table(
            second_batch,
            path
            / ("second [1].parquet" if arrival_mode == "added" else "first.parquet"),
        )
        return get_jobs()[name](
            session, str(work_dir / "in"), str(work_dir / "out")
        ).collect()

    work_dirs = {case: tmp_path_factory.mktemp("delivered") for case in ARRIVAL_CASES}
    return dict(
        zip(
            work_dirs,
            run_concurrently(
                spark,
                [
                    lambda case=case: run_in_two_batches(*case, work_dirs[case])
                    for case in work_dirs
                ],
            ),
        )
    )
