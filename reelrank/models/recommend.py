"""Fit models and generate top-k recommendations in batch."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable, Mapping
from concurrent.futures import Future
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.feature_store import FeatureStore
from reelrank.models.catalog_models import (
    STANDARD_MODELS,
    CatalogModel,
    ModelInputs,
    Popularity,
)
from reelrank.operators import ranking
from reelrank.operators.candidates import Candidates
from reelrank.operators.ranking import DEFAULT_TOP_K
from reelrank.operators.scores import Score, flatten_scores
from reelrank.operators.side_tables import SideTable, spread
from reelrank.operators.top_candidates import select_top_candidates
from reelrank.runtime import (
    run_concurrently,
    submit_in_background,
    materialize,
    union_all,
)

# A plugin model takes the store and the audience and returns ``user_id, movie_id, score`` rows on any scale.
# Only movies that it scores can be recommended. With a ``model`` column it can represent multiple scorers.
Scorer = Callable[[FeatureStore, DataFrame], DataFrame]
Model = CatalogModel | Scorer


def build_audience(store: FeatureStore, users: DataFrame) -> DataFrame:
    """Return each distinct ``user_id`` in ``users`` with its training ``history``, null for unknown users."""
    return materialize(
        users.select("user_id")
        .dropna()
        .distinct()
        .join(store.histories, "user_id", "left")
    )


def _excluded_movie_ids(exclude_seen: bool) -> Column:
    return F.coalesce(F.when(F.lit(exclude_seen), F.col("history.keys")), F.array())


def _filter_side_table(table: SideTable, movies: DataFrame) -> SideTable:
    return SideTable(table.table.join(movies, "movie_id", "left_semi"), "movie_id")


class CatalogRanker:
    """Ranks a catalog for any audience, using its ``prior`` and the fitted inputs of one model family."""

    def __init__(
        self,
        catalog: SideTable,
        inputs: ModelInputs,
        partition_by_user: Callable[[DataFrame], DataFrame] = spread,
    ) -> None:
        self._catalog = catalog
        self._inputs = inputs
        self._by_user = partition_by_user
        eligible_movies = functools.reduce(_filter_side_table, inputs.required, catalog)
        self._candidates = Candidates(
            [eligible_movies, *inputs.movies], inputs.similarities
        )

    @classmethod
    def fit(cls, store: FeatureStore, models: Iterable[CatalogModel]) -> CatalogRanker:
        """Fit ``models`` and their components concurrently, with one fit per model class."""
        variants_by_class: dict[type, list[Score]] = defaultdict(list)
        for model in flatten_scores(models):
            variants_by_class[type(model)].append(model)
        fit_tasks = [
            functools.partial(model_cls.prepare, variants, store)
            for model_cls, variants in variants_by_class.items()
        ]
        catalog, *inputs = run_concurrently(
            store.spark, [lambda: store.candidates, *fit_tasks]
        )
        return cls(catalog, sum(inputs, ModelInputs()), store.by_user)

    def narrowed(self, movies: DataFrame) -> CatalogRanker:
        """Return a ranker that reuses this fit but restricts candidates and score scaling to ``movies``."""
        tasks = [
            functools.partial(_filter_side_table, table, movies)
            for table in (self._catalog, *self._inputs.movies)
        ]
        catalog, *tables = run_concurrently(movies.sparkSession, tasks)
        similarities = [
            similarity.narrowed(catalog) for similarity in self._inputs.similarities
        ]
        return CatalogRanker(
            catalog,
            replace(self._inputs, movies=tables, similarities=similarities),
            self._by_user,
        )

    def lists(
        self,
        audience: DataFrame,
        scores: Mapping[str, Score],
        k: int,
        details: Mapping[str, Score] | None = None,
        exclude_seen: bool = True,
    ) -> DataFrame:
        # If the candidates are not broadcast, joining them already repartitions the users.
        users = self._by_user(audience) if self._candidates.is_broadcast else audience
        users = functools.reduce(DataFrame.transform, self._inputs.user_steps, users)
        users = users.withColumn("excluded", _excluded_movie_ids(exclude_seen))
        passthrough_cols = [
            name for name in audience.columns if name not in ("user_id", "history")
        ]
        return select_top_candidates(
            users,
            "user_id",
            self._candidates,
            scores,
            k,
            details,
            passthrough_cols,
            self._inputs.sums,
            audience,
        )


class PopularityRanker:
    """Uses one global ranking, with no per-user scoring, when popularity is the only model in its family."""

    def __init__(self, catalog: DataFrame) -> None:
        self._scores = catalog.withColumnRenamed("prior", "score")

    def lists(
        self,
        audience: DataFrame,
        scores: Mapping[str, Score],
        k: int,
        details: None = None,
        exclude_seen: bool = True,
    ) -> DataFrame:
        if details:
            raise ValueError("Popularity has no parts to report.")
        recommendations = ranking.with_global_top_k(
            audience, _excluded_movie_ids(exclude_seen), self._scores, k
        ).drop("history")
        return union_all(
            recommendations.withColumn("model", F.lit(name)) for name in scores
        )


Ranker = CatalogRanker | PopularityRanker


def _fit_family(store: FeatureStore, models: Collection[CatalogModel]) -> Ranker:
    return (
        PopularityRanker(store.prior)
        if set(models) == {Popularity()}
        else CatalogRanker.fit(store, models)
    )


class Recommender:
    """Fits named models once on a feature store and generates recommendations for any audience.

    All models use the same ranking rules: scores are scaled to 0..1 per user, seen movies are excluded, and ties
    go to the lower movie ID. Fitting runs in the background, and each model waits only for its own fit.
    """

    def __init__(
        self, store: FeatureStore, models: Mapping[str, Model] = STANDARD_MODELS
    ) -> None:
        self.store = store
        self.models: dict[str, Model] = {}
        self._rankers: dict[str, Future[Ranker]] = {}
        self._add(models)

    def register(self, name: str, model: Model) -> Recommender:
        """Register an additional built-in or plugin model."""
        if name in self.models:
            raise ValueError(f"A model named {name!r} is already registered.")
        self._add({name: model})
        return self

    def _add(self, models: Mapping[str, Model]) -> None:
        families: dict[Hashable, dict[str, CatalogModel]] = defaultdict(dict)
        for name, model in models.items():
            if isinstance(model, CatalogModel):
                families[model.family][name] = model
        fit_tasks = [
            functools.partial(_fit_family, self.store, family.values())
            for family in families.values()
        ]
        for family, future in zip(
            families.values(), submit_in_background(self.store.spark, fit_tasks)
        ):
            self._rankers.update(dict.fromkeys(family, future))
        self.models.update(models)

    def lists(
        self,
        audience: DataFrame | None = None,
        k: int = DEFAULT_TOP_K,
        names: Iterable[str] | None = None,
        details: Mapping[str, Score] | None = None,
        exclude_seen: bool = True,
    ) -> DataFrame:
        """Return one row per ``model`` and ``user_id``, with up to ``k`` scored movies in ``items``, best first.

        ``audience`` contains ``user_id``, ``history`` and any passthrough columns. If omitted, the output covers
        all training users and any user scored by a plugin. ``names`` selects a subset of the models. ``details``
        are components of those models whose scores are included with each item.
        """
        names = list(self.models if names is None else names)
        if unknown := [name for name in names if name not in self.models]:
            raise KeyError(
                f"Unknown models {unknown}; registered are {list(self.models)}."
            )
        if k < 0:
            raise ValueError(f"A list cannot have {k} movies.")

        users = self.store.histories if audience is None else audience
        families: dict[Future[Ranker], dict[str, Score]] = defaultdict(dict)
        for name in filter(self._rankers.get, names):
            families[self._rankers[name]][name] = self.models[name]

        def recommend_for_family(future: Future[Ranker]) -> DataFrame:
            return future.result().lists(
                users, families[future], k, details, exclude_seen
            )

        plugin_names = [name for name in names if name not in self._rankers]
        tasks = [functools.partial(recommend_for_family, future) for future in families]
        tasks += [
            functools.partial(self._plug_in_lists, name, audience, k, exclude_seen)
            for name in plugin_names
        ]
        return union_all(run_concurrently(self.store.spark, tasks))

    def _plug_in_lists(
        self, name: str, audience: DataFrame | None, k: int, exclude_seen: bool
    ) -> DataFrame:
        users = self.store.histories if audience is None else audience
        scores = self.models[name](self.store, users.select("user_id", "history"))
        scaled = ranking.min_max_scale_scores(
            scores
            if "model" in scores.columns
            else scores.withColumn("model", F.lit(name))
        )
        recommendations = ranking.collect_top_k_lists(
            ranking.exclude_seen_movies(scaled, users) if exclude_seen else scaled, k
        )
        if audience is None:
            return recommendations
        defaults = {
            "model": F.coalesce("model", F.lit(name)),
            "items": F.coalesce("items", F.array()),
        }
        return (
            audience.drop("history")
            .join(recommendations, "user_id", "left")
            .withColumns(defaults)
        )
