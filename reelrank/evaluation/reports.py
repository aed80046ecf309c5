"""Reports that aggregate an evaluation run's recommendation lists by model."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.evaluation import significance
from reelrank.evaluation.metrics import ACCURACY_METRICS
from reelrank.evaluation.trial import EvaluationRun
from reelrank.feature_store import FeatureStore
from reelrank.functions.numeric import round_value
from reelrank.models.catalog_models import ContentBased, Hybrid, ItemBased, Popularity
from reelrank.operators import splits
from reelrank.operators.popularity import compute_count_quantile
from reelrank.runtime import materialize, create_literal_df

METRICS = [*ACCURACY_METRICS, "coverage", "diversity"]

# A movie is popular if its rating count is at or above this quantile of the catalog.
POPULAR_QUANTILE = 0.8

# Model variants for the ablation study; hybrid weights are for collaborative, content and popularity scores.
ABLATION_BASELINE = "popularity_only"
ABLATIONS = {
    ABLATION_BASELINE: Popularity(),
    "cf_only_item": ItemBased(),
    "content_only": ContentBased(),
    "cf_content_no_pop": Hybrid(0.55, 0.45, 0.0),
    "cf_pop_no_content": Hybrid(0.7, 0.0, 0.3),
    "content_pop_no_cf": Hybrid(0.0, 0.7, 0.3),
    "hybrid_default": Hybrid(),
}


def compute_mean_accuracy(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute mean metrics and the list count for each row of ``groups``. Groups with no lists get zeros."""
    metric_cols = {
        name: column
        for name, column in {**ACCURACY_METRICS, "diversity": "diversity"}.items()
        if column in lists.columns
    }
    key_cols = [name for name in groups.columns if name in lists.columns]
    metrics_df = lists.groupBy(*key_cols).agg(
        *[F.avg(column).alias(name) for name, column in metric_cols.items()],
        F.count("*").alias("evaluated_users"),
    )
    return groups.join(metrics_df, key_cols, "left").fillna(
        0, [*metric_cols, "evaluated_users"]
    )


def compute_catalog_coverage(
    lists: DataFrame, key_cols: Sequence[str], catalog_size: int
) -> DataFrame:
    """Compute the number of distinct recommended movies per group as a fraction of the catalog size."""
    recommended = lists.select(
        *key_cols, F.explode("movie_ids").alias("movie_id")
    ).distinct()
    return recommended.groupBy(*key_cols).agg(
        F.try_divide(F.count("*"), F.lit(catalog_size)).alias("coverage")
    )


def compute_all_metrics(
    lists: DataFrame, groups: DataFrame, catalog_size: int
) -> DataFrame:
    """Compute all ``METRICS`` and the list count for each row of ``groups``."""
    key_cols = [name for name in groups.columns if name in lists.columns]
    metrics_df = compute_mean_accuracy(lists, groups).join(
        compute_catalog_coverage(lists, key_cols, catalog_size), key_cols, "left"
    )
    return metrics_df.fillna({"coverage": 0.0}).select(
        *groups.columns, *METRICS, "evaluated_users"
    )


def compare_models(evaluation: EvaluationRun) -> DataFrame:
    """Report accuracy, coverage and diversity per model, ordered by descending NDCG."""
    metrics_df = compute_all_metrics(
        evaluation.lists, evaluation.models, evaluation.store.catalog_size
    )
    return metrics_df.orderBy(
        F.desc("ndcg_at_k"), F.desc("recall_at_k"), "model"
    ).limit(len(evaluation.names))


def build_ablation_report(evaluation: EvaluationRun) -> DataFrame:
    """Compare the ``ABLATIONS``, including each variant's percentage NDCG gain over the popularity baseline."""
    evaluation = evaluation.only(ABLATIONS)
    baseline = (
        evaluation.only([ABLATION_BASELINE]).lists.agg(F.avg("ndcg_at_k")).scalar()
    )
    gain = round_value(F.try_divide(100 * (F.col("ndcg_at_k") - baseline), baseline))
    return (
        compare_models(evaluation)
        .withColumnRenamed("model", "ablation_setting")
        .withColumn("ndcg_gain_percent", gain)
    )


def assign_user_segments(store: FeatureStore) -> DataFrame:
    """Assign an ``activity_segment`` to every training user."""
    counts = store.histories.selectExpr(
        "user_id", "size(history.keys) as train_rating_count"
    )
    return store.fitted(
        "segments",
        lambda: materialize(
            splits.assign_activity_segments(counts).drop("train_rating_count")
        ),
    )


def compare_models_by_segment(evaluation: EvaluationRun) -> DataFrame:
    """Compare models within each user activity tertile, including their NDCG rank and gap to the best model."""
    segments = assign_user_segments(evaluation.store)
    segment_sizes = segments.groupBy("activity_segment").agg(
        F.count("*").alias("segment_train_users")
    )
    groups = segment_sizes.withColumn("model", F.explode(F.lit(list(evaluation.names))))
    metrics_df = compute_all_metrics(
        evaluation.lists.join(segments, "user_id"),
        groups,
        evaluation.store.catalog_size,
    )
    ndcg_window = Window.partitionBy("activity_segment").orderBy(
        round_value("ndcg_at_k").desc(), "model"
    )
    return metrics_df.select(
        "activity_segment",
        "model",
        *[name for name in METRICS if name not in ("map_at_k", "mrr_at_k")],
        "evaluated_users",
        "segment_train_users",
        F.row_number().over(ndcg_window).alias("ndcg_rank"),
        round_value(F.first("ndcg_at_k").over(ndcg_window) - F.col("ndcg_at_k")).alias(
            "ndcg_gap"
        ),
    )


def compute_popularity_bias(
    lists: DataFrame,
    key_col: str,
    popularity: DataFrame,
    quantile: float = POPULAR_QUANTILE,
) -> DataFrame:
    """Compute catalog coverage and mean popularity metrics over the non-empty lists of each ``key_col`` group.

    Each movie is weighted by the inverse of its list's length, which gives the mean of means in one aggregation.
    Movies missing from the catalog count as 0 for every metric.
    """
    rating_count = F.zeroifnull("rating_count")
    metric_cols = {
        "avg_rating_count": rating_count,
        "avg_rating_mean": F.zeroifnull("rating_mean"),
        "avg_weighted_rating": F.zeroifnull("weighted_rating"),
        "popular_item_ratio": (
            rating_count >= compute_count_quantile(popularity, quantile)
        ).cast("double"),
    }
    # Pre-aggregate by movie and list length to avoid join skew: a movie on every list contributes only a few rows.
    list_items = lists.select(
        key_col,
        F.size("movie_ids").alias("length"),
        F.explode("movie_ids").alias("movie_id"),
    )
    exposure = (
        list_items.groupBy(key_col, "movie_id", "length")
        .count()
        .join(popularity, "movie_id", "left")
    )
    weight = F.col("count") / F.col("length")
    num_covered_movies = F.count_distinct(
        F.when(F.col("rating_count").isNotNull(), F.col("movie_id"))
    )
    return exposure.groupBy(key_col).agg(
        *[
            (F.sum(weight * metric) / F.sum(weight)).alias(name)
            for name, metric in metric_cols.items()
        ],
        (num_covered_movies / max(popularity.count(), 1)).alias(
            "recommended_catalog_coverage"
        ),
    )


def build_popularity_bias_report(
    evaluation: EvaluationRun, quantile: float = POPULAR_QUANTILE
) -> DataFrame:
    """Report popularity bias per model, ordered from most to least biased."""
    user_counts = evaluation.lists.groupBy("model").agg(
        F.count("*").alias("evaluated_users")
    )
    bias = compute_popularity_bias(
        evaluation.lists, "model", evaluation.store.popularity, quantile
    )
    report = (
        evaluation.models.join(bias, "model", "left")
        .join(user_counts, "model", "left")
        .fillna(0)
    )
    return report.orderBy(
        F.desc("popular_item_ratio"), F.desc("avg_rating_count"), "model"
    ).limit(len(evaluation.names))


def compute_pairwise_significance(
    evaluation: EvaluationRun,
    test: significance.PairedTest = significance.signed_rank_test,
) -> DataFrame:
    """Run a paired significance test on per-user NDCG for each pair of models, ordered by ascending p-value."""
    pairs = list(itertools.combinations(evaluation.names, 2))
    results = test(
        evaluation.lists,
        create_literal_df(
            evaluation.store.spark, pairs, "model_a string, model_b string"
        ),
    )
    mean_ndcg = evaluation.lists.groupBy("model").agg(F.avg("ndcg_at_k"))
    for suffix in "ab":
        results = results.join(
            mean_ndcg.toDF(f"model_{suffix}", f"mean_ndcg_{suffix}"),
            f"model_{suffix}",
            "left",
        )
    difference = round_value(F.col("mean_ndcg_a") - F.col("mean_ndcg_b")).alias("diff")
    report = results.select(
        *significance.PAIR,
        "mean_ndcg_a",
        "mean_ndcg_b",
        difference,
        "p_value",
        "significant",
    )
    return report.orderBy(F.asc_nulls_last("p_value"), *significance.PAIR).limit(
        len(pairs)
    )
