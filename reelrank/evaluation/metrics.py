"""Per-list ranking and diversity metrics. Each recommendation list is a row with ``movie_ids`` in rank order."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numeric import round_value
from reelrank.operators import cleaning
from reelrank.operators.side_tables import SideTable
from reelrank.operators.splits import MIN_RELEVANT_RATING
from reelrank.operators.vector_sums import with_cosine_sum

# Maps each report-level accuracy metric to the per-list metric it averages.
ACCURACY_METRICS = {
    "precision_at_k": "precision_at_k",
    "recall_at_k": "recall_at_k",
    "ndcg_at_k": "ndcg_at_k",
    "hit_rate_at_k": "hit_rate_at_k",
    "map_at_k": "average_precision",
    "mrr_at_k": "reciprocal_rank",
}
PER_LIST_METRICS = [
    "precision_at_k",
    "recall_at_k",
    "hit_rate_at_k",
    "ndcg_at_k",
    "average_precision",
    "reciprocal_rank",
    "diversity",
]


def get_relevant_movies(
    ratings: DataFrame, min_rating: float = MIN_RELEVANT_RATING
) -> DataFrame:
    """Return the sorted ids of the movies each user rated at least ``min_rating``, omitting users with none."""
    relevant_ratings = cleaning.filter_valid_ratings(ratings).where(
        F.col("rating") >= min_rating
    )
    return relevant_ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_set("movie_id")).alias("relevant")
    )


def with_accuracy_metrics(lists: DataFrame, k: int) -> DataFrame:
    """Add ``hits`` and accuracy metrics for the top ``k`` ``movie_ids``, using ``relevant`` as the ground truth.

    Metrics with a zero denominator are 0. Precision divides by ``k`` even if the list is shorter.
    """
    hit_ranks = f"transform(array_intersect(slice(movie_ids, 1, {k}), relevant), id -> array_position(movie_ids, id))"
    ideal_dcg = list(
        itertools.accumulate(
            (1 / math.log2(rank + 1) for rank in range(1, k + 1)), initial=0.0
        )
    )
    hits = F.size("hit_ranks")
    max_hits = F.least(F.size("relevant"), F.lit(k))
    dcg = F.expr(
        "aggregate(hit_ranks, 0d, (total, rank) -> total + 1 / log2(rank + 1))"
    )
    precision_sum = F.expr(
        "aggregate(transform(hit_ranks, (rank, i) -> (i + 1) / rank), 0d, (total, p) -> total + p)"
    )
    ratios = {
        "precision_at_k": (hits, F.lit(k)),
        "recall_at_k": (hits, F.size("relevant")),
        "hit_rate_at_k": (hits, hits),
        "ndcg_at_k": (dcg, F.lit(ideal_dcg)[max_hits]),
        "average_precision": (precision_sum, max_hits),
        "reciprocal_rank": (F.lit(1), F.array_min("hit_ranks")),
    }
    metric_cols = {
        name: F.zeroifnull(F.try_divide(*ratio)) for name, ratio in ratios.items()
    }
    return (
        lists.withColumn("hit_ranks", F.expr(hit_ranks))
        .withColumns({"hits": hits, **metric_cols})
        .drop("hit_ranks")
    )


def with_diversity(
    lists: DataFrame, key_cols: Sequence[str], content: SideTable
) -> DataFrame:
    """Add ``diversity``: 1 minus the mean pairwise content cosine similarity, or 0 for fewer than two movies."""
    num_pairs = F.size("movie_ids") * (F.size("movie_ids") - 1) / 2
    diversity = F.when(
        num_pairs > 0, round_value(1 - F.col("cosine_sum") / num_pairs)
    ).otherwise(0.0)
    return (
        with_cosine_sum(lists, key_cols, content, "content")
        .withColumn("diversity", diversity)
        .drop("cosine_sum")
    )
