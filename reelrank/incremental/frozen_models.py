"""Persist fitted models and use them to score new rating histories without refitting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.feature_store import FeatureStore
from reelrank.functions.vectors import VECTOR_SCHEMA
from reelrank.models.catalog_models import (
    ModelInputs,
    ItemBased,
    MatrixFactorization,
    build_factor_inputs,
    fall_back_to_popularity,
)
from reelrank.models.recommend import CatalogRanker
from reelrank.operators.candidates import mark_candidates
from reelrank.operators.ranking import DEFAULT_TOP_K
from reelrank.operators.scores import Block, Score
from reelrank.operators.side_tables import SideTable
from reelrank.runtime import run_concurrently
from reelrank.sources import sinks

_SCHEMAS = {
    "catalog_prior": "movie_id bigint, prior double, listed boolean",
    "movie_similarity": f"movie_id bigint, similar {VECTOR_SCHEMA}",
    "movie_factors": f"movie_id bigint, factors {VECTOR_SCHEMA}",
}


@dataclass(frozen=True)
class _FoldInModel(Score):
    """Scores with ``model``, falling back to popularity for new users whose movies give the fitted model no signal."""

    model: MatrixFactorization = MatrixFactorization()

    decimals = MatrixFactorization.decimals

    @property
    def parts(self) -> Sequence[Score]:
        return (self.model,)

    def compute(self, block: Block) -> np.ndarray:
        raw_scores = self.model.compute(block)
        min_score, score_range = block.scale(self.model, raw_scores)
        return fall_back_to_popularity(
            block,
            (raw_scores - min_score[:, None]) / score_range[:, None],
            np.isfinite(score_range),
        )


class FrozenModels:
    """Per-movie parameters of fitted models, stored in ``folder``. Recommendations always use the saved copy."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def save_similarities(self, store: FeatureStore) -> None:
        self._save(store, "movie_similarity", lambda: store.similar_movies)

    def save_factors(self, store: FeatureStore) -> None:
        self._save(
            store, "movie_factors", lambda: store.decomposition().truncated_movies()
        )

    def item_based(self, k: int = DEFAULT_TOP_K) -> Callable[[DataFrame], DataFrame]:
        """Load the similarities and return a function that maps rating histories to top-k recommendations."""
        return self._load(
            ItemBased(), ItemBased().inputs(self._read("movie_similarity")), k
        )

    def factor_based(self, k: int = DEFAULT_TOP_K) -> Callable[[DataFrame], DataFrame]:
        """Load the movie factors and return a function that folds in rating histories to get top-k recommendations."""
        movie_factors = SideTable(self._read("movie_factors"), "movie_id")
        return self._load(
            _FoldInModel(),
            build_factor_inputs(F.col("history"), movie_factors, movie_factors),
            k,
        )

    def _save(
        self, store: FeatureStore, name: str, fit: Callable[[], DataFrame]
    ) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: sinks.save_parquet(
                    mark_candidates(store.prior), self.folder, "catalog_prior"
                ),
                lambda: sinks.save_parquet(fit(), self.folder, name),
            ],
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _load(
        self, scorer: Score, inputs: ModelInputs, k: int
    ) -> Callable[[DataFrame], DataFrame]:
        ranker = CatalogRanker(
            SideTable(self._read("catalog_prior"), "movie_id"), inputs
        )
        return lambda histories: ranker.lists(histories, {"frozen": scorer}, k).drop(
            "model"
        )
