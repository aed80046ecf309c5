"""Test that salted joins and windows match their unsalted equivalents and spread hot keys across partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.operators import skew
from reelrank.plans.recommendations import recommend_user_cf
from tests.support import assert_rows_equal, session_with_config

FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark):
    return spark.range(6000).selectExpr(
        "case when id % 2 = 0 then 7 when id > 9 then id % 700 end as key", "id"
    )


def max_partition_size(df) -> int:
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


@pytest.mark.parametrize("key_rows", [4, 50, 5000, 10_000])
def test_salted_join_matches_unsalted_join(spark, key_rows, monkeypatch):
    monkeypatch.setattr(skew, "KEY_ROWS", key_rows)
    df = make_skewed_df(spark)
    lookup_df = spark.range(900).selectExpr("nullif(id % 600, 3) as key", "id as value")
    assert_rows_equal(
        skew.salted_join(df, lookup_df, "key", "id"), df.join(lookup_df, "key")
    )


def test_salted_join_spreads_hot_key_when_joined_with_own_aggregate(spark, monkeypatch):
    monkeypatch.setattr(skew, "KEY_ROWS", 50)
    df = make_skewed_df(session_with_config(spark, FORCE_SHUFFLE_CONFIG))
    key_counts = df.groupBy("key").count()
    assert (
        max_partition_size(skew.salted_join(df, key_counts, "key", "id"))
        < max_partition_size(df.join(key_counts, "key")) / 2
    )


@pytest.mark.parametrize("key_rows", [8, 5000, 10_000])
def test_salted_row_number_matches_unsalted_window_and_splits_hot_key(
    spark, key_rows, monkeypatch
):
    monkeypatch.setattr(skew, "KEY_ROWS", key_rows)
    key_window = Window.partitionBy("key")
    order_by = [F.col("id") % 3, F.desc("id")]
    df = (
        make_skewed_df(session_with_config(spark, FORCE_SHUFFLE_CONFIG))
        .dropna()
        .withColumn("length", F.count("*").over(key_window))
    )
    numbered_df = skew.with_salted_row_number(df, ["key"], order_by, most_rows=6000)
    assert_rows_equal(
        numbered_df,
        df.withColumn("position", F.row_number().over(key_window.orderBy(*order_by))),
    )
    assert (max_partition_size(numbered_df) < 3000) == (key_rows < 3000)
