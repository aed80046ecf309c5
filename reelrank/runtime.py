"""Session utilities shared by all jobs: shared storage, size limits and concurrent actions."""

from __future__ import annotations

import contextlib
import functools
import re
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources import files

T = TypeVar("T")

# Session config keys that limit per-process memory use and per-step input size, and their defaults.
SHARD_BYTES_KEY = "spark.reelrank.shardBytes"
BATCH_BYTES_KEY = "spark.reelrank.streamBatchBytes"
RANGE_ROWS_KEY = "spark.reelrank.rangeRows"
DEFAULT_LIMITS = {
    SHARD_BYTES_KEY: 256 * 2**20,
    BATCH_BYTES_KEY: 4 * 2**30,
    RANGE_ROWS_KEY: 4_000_000,
}

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder tuned for jobs with many short stages. These settings do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.codegen.useIdInClassName", False)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.sql.streaming.noDataMicroBatches.enabled", False)
    )


def limit(spark: SparkSession, name: str) -> int:
    """Return the configured limit for ``name``, falling back to ``DEFAULT_LIMITS``."""
    return int(spark.conf.get(name, str(DEFAULT_LIMITS[name])))


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config unless it is already set. Concurrent actions share the temporary value."""
    lock, holders = get_or_build(
        spark, ("setting", name), lambda: (threading.Lock(), [])
    )
    with lock:
        if acquired := bool(holders) or spark.conf.get(name, None) is None:
            holders.append(value)
            spark.conf.set(name, holders[0])
    try:
        yield
    finally:
        with lock:
            if acquired:
                holders.pop()
                if not holders:
                    spark.conf.unset(name)


def shuffle_cleanup_enabled(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Delete shuffle files after each write. Otherwise they accumulate until the driver runs garbage collection."""
    return setting(spark, SHUFFLE_CLEANUP_KEY, "true")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    It is optional only in local mode, which falls back to a temporary directory deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )

    def create_temp_dir() -> str:
        path = f"file://{tempfile.gettempdir()}/reelrank-{uuid.uuid4().hex}"
        files.make_temporary_folder(spark, path)
        return path

    return get_or_build(sc, "shared root", create_temp_dir)


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path for ``job_name`` in shared storage."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_root(spark)}/reelrank-output/{job_name}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory in shared storage that is deleted by ``release_scratch`` or on application exit."""
    path = f"{get_shared_root(spark)}/reelrank-scratch/{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    get_or_build(spark, "scratch", list).append(path)
    return path


def create_scratch_broadcast(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size. It is released by ``release_scratch`` or when no longer referenced."""
    broadcast = spark.sparkContext.broadcast(value)
    get_or_build(spark, "broadcasts", weakref.WeakSet).add(broadcast)
    return broadcast


def release_scratch(spark: SparkSession) -> None:
    """Delete this session's scratch directories and broadcasts, invalidating DataFrames that depend on them."""
    scratch_dirs = get_or_build(spark, "scratch", list)
    broadcasts = get_or_build(spark, "broadcasts", weakref.WeakSet)
    while scratch_dirs:
        files.remove_temporary_folder(spark, scratch_dirs.pop())
    while broadcasts:
        broadcasts.pop().destroy()


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``frame`` to shared storage as Parquet and read it back, so it is computed only once.

    The result survives executor loss and truncates the lineage. Unlike caching, this also gives the optimizer
    accurate size statistics, so later joins broadcast it only when it is small and can otherwise split skewed keys.
    """
    spark = frame.sparkSession
    path = create_scratch_dir(spark)
    with shuffle_cleanup_enabled(spark):
        frame.write.parquet(path, mode="append", partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a parameter grid, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def submit_in_background(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[Future[T]]:
    """Submit independent actions to a thread pool, so that stages with few tasks do not leave executors idle."""
    pool = ThreadPoolExecutor(max_workers=8)
    futures = [
        pool.submit(inheritable_thread_target(spark)(action)) for action in actions
    ]
    pool.shutdown(wait=False)
    return futures


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results. Waits for all of them, even if one fails."""
    futures = submit_in_background(spark, actions)
    wait(futures)
    return [future.result() for future in futures]


def get_or_build(owner: object, name: Hashable, build: Callable[[], T]) -> T:
    """Return the value cached on ``owner`` under ``name``, building it only once even under concurrent access."""
    cache, locks = vars(owner).setdefault("_remembered", ({}, {}))
    with locks.setdefault(name, threading.Lock()):
        if name not in cache:
            cache[name] = build()
    return cache[name]


def once(build: Callable[[Any], T]) -> property:
    """Decorate a method as a lazy, thread-safe cached property backed by ``get_or_build``."""
    return property(
        lambda self: get_or_build(self, build.__name__, lambda: build(self)),
        doc=build.__doc__,
    )
