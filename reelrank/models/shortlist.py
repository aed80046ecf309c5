"""Approximate top-k recommendations from a candidate shortlist, for when full catalog scoring is too expensive.

Most movies never rank near the top for any user. Exact recommendations for a sample of probe users identify
the ones that do, and all users are then scored against only those. The shortlist size depends on the diversity
of user preferences, not on the number of users or the catalog's long tail.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.feature_store import FeatureStore
from reelrank.models.catalog_models import CatalogModel
from reelrank.models.recommend import CatalogRanker
from reelrank.operators.ordering import sample_by_hash
from reelrank.operators.ranking import explode_ranked_lists
from reelrank.operators.scores import Block, Score, flatten_scores
from reelrank.runtime import materialize

NUM_PROBE_USERS = 1000
# A movie is shortlisted if it ranks in the top ``PROBE_DEPTH * k`` for any probe user.
PROBE_DEPTH = 3


@dataclass(frozen=True)
class _NegatedScore(Score):
    score: Score

    @property
    def parts(self) -> Sequence[Score]:
        return (self.score,)

    def compute(self, block: Block) -> np.ndarray:
        return -block[self.score]


def _count_shortlist_hits(
    ranker: CatalogRanker, model: CatalogModel, probe_users: DataFrame, k: int
) -> DataFrame:
    """Count the probe users with each movie in their top ``PROBE_DEPTH * k`` (``near``) and top ``k`` (``listed``).

    The highest- and lowest-ranked movies for every score are also shortlisted, to limit the effect on scaling.
    """
    extreme_scores = [
        signed_score
        for score in flatten_scores([model])
        for signed_score in (score, _NegatedScore(score))
    ]
    scores = {
        "lists": model,
        **{
            f"end {index}": signed_score
            for index, signed_score in enumerate(extreme_scores)
        },
    }
    ranked = explode_ranked_lists(
        ranker.lists(probe_users, scores, PROBE_DEPTH * k)
    ).where("model = 'lists' or rank = 1")
    is_near_top = F.col("model") == "lists"
    hit_counts = [
        F.count_if(is_near_top).alias("near"),
        F.count_if(is_near_top & (F.col("rank") <= k)).alias("listed"),
    ]
    return materialize(ranked.groupBy("movie_id").agg(*hit_counts))


def recommend_from_shortlist(
    store: FeatureStore,
    model: CatalogModel,
    k: int,
    recall: float = 0.97,
    num_probe_users: int = NUM_PROBE_USERS,
) -> DataFrame:
    """Return full-length top-k lists for all training users, with roughly the given ``recall`` of the exact lists.

    The miss rate is a leave-one-out estimate: a recommended movie shortlisted by only one probe user would have
    been missed without that user. The sample grows until the estimate meets the recall target.
    """
    ranker = CatalogRanker.fit(store, [model])
    audience = store.histories
    while True:
        shortlist = _count_shortlist_hits(
            ranker,
            model,
            materialize(sample_by_hash(audience, "user_id", num_probe_users)),
            k,
        )
        shortlist_size, miss_rate = shortlist.selectExpr(
            "count(*)", "try_divide(sum(if(near = 1, listed, 0)), sum(listed))"
        ).first()
        if (miss_rate or 0) <= 1 - recall or num_probe_users >= audience.count():
            break
        num_probe_users *= 4

    # Also probe users who may have seen nearly all of the shortlist, so that they still get full-length lists.
    heavy_users = audience.where(F.size("history.keys") + k > shortlist_size)
    if not heavy_users.isEmpty():
        shortlist = shortlist.unionByName(
            _count_shortlist_hits(ranker, model, heavy_users, k)
        )
    return ranker.narrowed(shortlist).lists(audience, {"lists": model}, k).drop("model")
