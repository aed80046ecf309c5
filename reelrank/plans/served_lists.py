"""Jobs that evaluate logged lists from external recommenders against users' subsequent ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.evaluation import served, significance
from reelrank.feature_store import FeatureStore
from reelrank.runtime import materialize
from reelrank.sources.tables import read_table


def served_list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for each logged list, treating movies the user later rated highly as relevant."""
    metrics = served.compute_served_accuracy(
        read_table(spark, data_dir, "served_lists"),
        read_table(spark, data_dir, "rating_updates"),
    )
    return metrics.selectExpr(
        *served.LOGGED_LIST_KEY,
        "bigint(size(relevant)) as relevant_count",
        "bigint(hits) as hits",
        "precision_at_k",
        "recall_at_k",
        "ndcg_at_k",
        "average_precision",
        "reciprocal_rank",
    )


def served_list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intra-list content diversity of each logged list."""
    return served.diversity(
        read_table(spark, data_dir, "served_lists"), FeatureStore.read(spark, data_dir)
    )


def served_coverage_and_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog coverage and popularity bias of each logged recommender."""
    return served.compute_coverage_and_bias(
        read_table(spark, data_dir, "served_lists"), FeatureStore.read(spark, data_dir)
    )


def _compare_recommenders(
    spark: SparkSession, data_dir: str, paired_test: significance.PairedTest
) -> DataFrame:
    metrics = served_list_metrics(spark, data_dir)
    scores = materialize(
        metrics.selectExpr("recommender as model", "user_id", "ndcg_at_k")
    )
    results = paired_test(scores, materialize(significance.all_pairs(scores)))
    return results.withColumnsRenamed(
        {"model_a": "recommender_a", "model_b": "recommender_b"}
    )


def served_paired_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test on NDCG for each pair of logged recommenders, over the users served by both."""
    return _compare_recommenders(spark, data_dir, significance.t_test)


def served_signed_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Wilcoxon signed-rank test on NDCG for each pair of logged recommenders, over the users served by both."""
    return _compare_recommenders(spark, data_dir, significance.signed_rank_test)
