"""Test the shuffle volume of each truncated SVD pass."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.operators import side_tables, svd
from tests.support import count_shuffled_rows


def test_basis_shuffle_volume_does_not_grow_with_user_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    shuffled_row_counts = []
    original_materialize = svd.materialize
    n_users = 3 * cores * side_tables.MOST_TASK_ROWS
    history = vectors.indicator_vector(
        F.array(F.lit(1), F.lit(2), F.lit(3)).cast("array<bigint>")
    )
    histories = (
        spark.range(n_users, numPartitions=3 * cores)
        .toDF("user_id")
        .withColumn("history", history)
    )
    movies = spark.range(1, 4).select(
        F.col("id").alias("movie_id"), F.lit(1.0).alias("scale")
    )
    monkeypatch.setattr(
        svd,
        "materialize",
        lambda df: shuffled_row_counts.append(count_shuffled_rows(df))
        or original_materialize(df),
    )
    assert svd.truncated_svd(histories, movies, 1).singular_values == pytest.approx(
        [(3 * n_users) ** 0.5]
    )
    assert max(shuffled_row_counts) <= 3 * (cores + 1)
