"""Score the evaluated users once and reuse their recommendation lists across all reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.evaluation import metrics
from reelrank.feature_store import FeatureStore
from reelrank.models.recommend import Recommender
from reelrank.operators.ranking import LIST_KEY, DEFAULT_TOP_K
from reelrank.operators.splits import MIN_RELEVANT_RATING
from reelrank.runtime import materialize, create_literal_df


def get_train_users(store: FeatureStore) -> DataFrame:
    """Return the users with a non-empty training ``history``, along with their ``relevant`` test movies."""
    relevant = F.filter(
        "test", lambda held_out: held_out.rating >= MIN_RELEVANT_RATING
    )["movie_id"]
    return store.users.where("size(history.keys) > 0").select(
        "user_id", "history", relevant.alias("relevant")
    )


def evaluated_users(store: FeatureStore) -> DataFrame:
    """Return the users from ``get_train_users`` who have at least one relevant movie."""
    return get_train_users(store).where("size(relevant) > 0")


def evaluate_recommendations(
    recommender: Recommender,
    users: DataFrame,
    k: int,
    model_names: Iterable[str] | None = None,
) -> DataFrame:
    """Compute accuracy metrics per model and evaluated user. ``relevant`` is passed through from ``users``."""
    lists = recommender.lists(users, k, model_names).selectExpr(
        *LIST_KEY, "relevant", "items.movie_id as movie_ids"
    )
    return metrics.with_accuracy_metrics(lists, k)


@dataclass(frozen=True)
class EvaluationRun:
    """Evaluation results.

    ``lists`` has one row per ``model`` and evaluated ``user_id``, with ``movie_ids``, ``relevant`` and the metrics.
    """

    store: FeatureStore
    names: Sequence[str]
    lists: DataFrame

    @classmethod
    def run(
        cls, recommender: Recommender, k: int = DEFAULT_TOP_K, diversity: bool = True
    ) -> EvaluationRun:
        """Evaluate the models on all ``evaluated_users``. Diversity is the only metric that needs content features."""
        store = recommender.store
        return cls.of(
            store,
            list(recommender.models),
            recommender.lists(evaluated_users(store), k),
            k,
            diversity,
        )

    @classmethod
    def of(
        cls,
        store: FeatureStore,
        model_names: Sequence[str],
        lists: DataFrame,
        k: int,
        diversity: bool = True,
    ) -> EvaluationRun:
        """Evaluate ``items`` lists precomputed for ``get_train_users``, skipping users with no relevant movies."""
        evaluated = lists.where("size(relevant) > 0").selectExpr(
            *LIST_KEY, "relevant", "items.movie_id as movie_ids"
        )
        return cls(store, model_names, evaluated).cut_to(k, diversity)

    def cut_to(self, k: int, diversity: bool = True) -> EvaluationRun:
        """Truncate each list to its top ``k`` movies and recompute the metrics without rescoring."""
        lists = self.lists.select(
            *LIST_KEY, "relevant", F.slice("movie_ids", 1, k).alias("movie_ids")
        )
        lists = metrics.with_accuracy_metrics(lists, k)
        if diversity:
            lists = metrics.with_diversity(lists, LIST_KEY, self.store.content)
        return replace(self, lists=materialize(lists))

    def only(self, model_names: Iterable[str]) -> EvaluationRun:
        model_names = list(model_names)
        return replace(
            self,
            names=model_names,
            lists=self.lists.where(F.col("model").isin(model_names)),
        )

    @property
    def models(self) -> DataFrame:
        """One row per ``model``, so that reports include every model even when there are no evaluated users."""
        return create_literal_df(
            self.store.spark, [(name,) for name in self.names], "model string"
        )
