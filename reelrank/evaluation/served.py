"""Evaluate the lists served by an external recommender, using its impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.evaluation import metrics
from reelrank.evaluation.reports import compute_popularity_bias
from reelrank.feature_store import FeatureStore
from reelrank.operators.cleaning import PAIR
from reelrank.operators.ordering import top_k_per_group
from reelrank.operators.ranking import DEFAULT_TOP_K
from reelrank.runtime import run_concurrently, materialize

LOGGED_LIST_KEY = ["recommender", "user_id"]


def clean_logged_ranks(log: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Deduplicate each list's movies, keeping the lowest slot, and return the top ``k`` with ``rank`` 1, 2, ..."""
    best_slots = (
        log.dropna(subset=PAIR)
        .groupBy(*LOGGED_LIST_KEY, "movie_id")
        .agg(F.min("slot").alias("slot"))
    )
    return top_k_per_group(best_slots, LOGGED_LIST_KEY, ["slot", "movie_id"], k)


def _collect_ranked_lists(ranks: DataFrame, listed: str = "true") -> DataFrame:
    movie_ids = F.expr(
        f"sort_array(collect_list(struct(rank, movie_id)) filter (where {listed})).movie_id"
    )
    return ranks.groupBy(*LOGGED_LIST_KEY).agg(movie_ids.alias("movie_ids"))


def compute_served_accuracy(
    log: DataFrame, later_ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute accuracy metrics for each list whose user has a relevant movie in ``later_ratings``."""
    lists = _collect_ranked_lists(clean_logged_ranks(log, k)).join(
        metrics.get_relevant_movies(later_ratings), "user_id"
    )
    return metrics.with_accuracy_metrics(lists, k)


def diversity(log: DataFrame, store: FeatureStore, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compute each list's diversity over the movies found in the catalog, which are counted in ``known_movies``."""

    def build_catalog_lists() -> DataFrame:
        catalog_movies = store.catalog.selectExpr("movie_id", "true as known")
        return materialize(
            _collect_ranked_lists(
                clean_logged_ranks(log, k).join(catalog_movies, "movie_id", "left"),
                listed="known",
            )
        )

    lists, content = run_concurrently(
        store.spark, [build_catalog_lists, lambda: store.content]
    )
    diversity_df = metrics.with_diversity(lists, LOGGED_LIST_KEY, content)
    return diversity_df.select(
        *LOGGED_LIST_KEY, F.size("movie_ids").alias("known_movies"), "diversity"
    )


def compute_coverage_and_bias(
    log: DataFrame, store: FeatureStore, k: int = DEFAULT_TOP_K
) -> DataFrame:
    lists, popularity = run_concurrently(
        store.spark,
        [
            lambda: materialize(_collect_ranked_lists(clean_logged_ranks(log, k))),
            lambda: store.popularity,
        ],
    )
    counts = lists.groupBy("recommender").agg(F.count("*").alias("list_count"))
    return counts.join(
        compute_popularity_bias(lists, "recommender", popularity), "recommender"
    )
