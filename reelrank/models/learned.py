"""Latent factor models trained on observed ratings only, or on the user-movie interaction graph."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.feature_store import FeatureStore
from reelrank.functions import vectors
from reelrank.models.catalog_models import (
    CatalogModel,
    ModelInputs,
    build_factor_inputs,
    fall_back_to_popularity,
)
from reelrank.operators import als, svd
from reelrank.operators.scores import Block
from reelrank.operators.side_tables import SideTable
from reelrank.runtime import materialize

FEWEST_STARS, MOST_STARS = 0.5, 5.0

# These hyperparameters were tuned on validation splits of the training data.
EXPLICIT_OBJECTIVE = als.Objective(regularization=0.15)
IMPLICIT_OBJECTIVE = als.Objective(regularization=0.2, confidence=2.0)
# Pseudo-count that shrinks user and movie biases toward zero.
BIAS_SHRINKAGE = 3
# A tighter solver tolerance does not improve the recommendations.
EMBEDDING_TOLERANCE = 0.03


def _clip_rating(rating: Column) -> Column:
    return F.greatest(F.lit(FEWEST_STARS), F.least(F.lit(MOST_STARS), rating))


class _EmbeddingModel(CatalogModel):
    """Scores movies rated in the training set by the dot product of user and movie ``factors``."""

    @property
    def family(self) -> Hashable:
        return self

    def compute(self, block: Block) -> np.ndarray:
        raw_scores = block.shard.index("factors").multiply(block.vectors("factors"))
        return fall_back_to_popularity(
            block, raw_scores, block.vectors("history").sizes() > 0
        )


@dataclass(frozen=True)
class ImplicitFactors(_EmbeddingModel):
    """Implicit-feedback ALS: every rating is a positive signal, and higher ratings have higher confidence."""

    objective: als.Objective = IMPLICIT_OBJECTIVE

    @classmethod
    def prepare(
        cls, variants: Sequence[ImplicitFactors], store: FeatureStore
    ) -> ModelInputs:
        def clip_history_ratings(histories: DataFrame) -> DataFrame:
            clipped_ratings = F.transform("history.weights", _clip_rating)
            return histories.withColumn(
                "history", vectors.vector(F.col("history.keys"), clipped_ratings)
            )

        factor_model = als.FactorModel.fit(
            clip_history_ratings(store.histories),
            store.movie_totals,
            variants[0].objective,
        )
        steps = [clip_history_ratings, factor_model.with_user_factors]
        return ModelInputs(
            movies=[factor_model.movies],
            user_steps=steps,
            required=[store.movie_totals],
        )


@dataclass(frozen=True)
class GraphFilter(_EmbeddingModel):
    """Smooths each user's ratings over the user-movie graph (Shen et al., 2021).

    Message passing along degree-normalized edges, as in a graph convolution, preserves the graph's leading
    eigenvectors and attenuates the rest. This model learns those eigenvectors directly as movie embeddings.
    ``damping`` is added to every degree so that small connected components do not dominate the dimensions.
    """

    dimensions: int = 32
    damping: float = 10.0

    @classmethod
    def prepare(
        cls, variants: Sequence[GraphFilter], store: FeatureStore
    ) -> ModelInputs:
        model = variants[0]
        degree = F.size("history.keys")
        weights = F.array_repeat(1 / F.sqrt(degree + model.damping), degree)
        edges = store.histories.withColumn(
            "history", vectors.vector(F.col("history.keys"), weights)
        )
        nodes = store.movie_totals.withColumn(
            "scale", 1 / F.sqrt(F.col("rating_count") + model.damping)
        )
        embeddings = svd.truncated_svd(
            edges, nodes, model.dimensions, EMBEDDING_TOLERANCE
        ).movies.join(nodes, "movie_id")
        projection_factors, scoring_factors = (
            SideTable(
                embeddings.select(
                    "movie_id", vectors.scale_vector("factors", scale).alias("factors")
                ),
                "movie_id",
            )
            for scale in (F.col("scale"), 1 / F.col("scale"))
        )
        return build_factor_inputs(
            vectors.indicator_vector(F.col("history.keys")),
            projection_factors,
            scoring_factors,
        ) + ModelInputs(required=[nodes])


def predict_ratings(
    train: DataFrame, wanted: DataFrame, objective: als.Objective = EXPLICIT_OBJECTIVE
) -> DataFrame:
    """Add a ``prediction`` to each user-movie pair in ``wanted`` from the global mean, biases and latent factors.

    Pairs whose user or movie is missing from ``train`` are flagged as ``cold`` and fall back to the global mean.
    """
    global_mean = train.agg(F.zeroifnull(F.avg("rating"))).first()[0]
    deviations = train.withColumn(
        "deviation", _clip_rating(F.col("rating")) - global_mean
    )
    bias = F.sum("deviation") / (F.count("*") + BIAS_SHRINKAGE)
    movies = materialize(deviations.groupBy("movie_id").agg(bias.alias("movie_bias")))
    users = (
        deviations.join(movies, "movie_id")
        .withColumn("deviation", F.col("deviation") - F.col("movie_bias"))
        .groupBy("user_id")
        .agg(
            bias.alias("user_bias"),
            vectors.collect_vector(F.col("movie_id"), F.col("deviation")).alias(
                "history"
            ),
        )
    )
    residuals = F.transform(
        "history.weights", lambda deviation: deviation - F.col("user_bias")
    )
    users = materialize(
        users.withColumn("history", vectors.vector(F.col("history.keys"), residuals))
    )

    factor_model = als.FactorModel.fit(users, movies, objective)
    user_params = factor_model.with_user_factors(users).selectExpr(
        "user_id", "user_bias", "factors.weights as user_factors"
    )
    movie_params = factor_model.movies.table.selectExpr(
        "movie_id", "factors.weights as movie_factors"
    )
    movie_params = materialize(movies.join(movie_params, "movie_id"))
    joined = wanted.join(user_params.hint("merge"), "user_id", "left").join(
        movie_params, "movie_id", "left"
    )
    dot_product = vectors.total(
        F.zip_with("user_factors", "movie_factors", lambda x, y: x * y)
    )
    offset = F.zeroifnull(F.col("user_bias") + F.col("movie_bias") + dot_product)
    is_cold = F.col("user_bias").isNull() | F.col("movie_bias").isNull()
    return joined.select(
        *wanted.columns,
        is_cold.alias("cold"),
        _clip_rating(global_mean + offset).alias("prediction"),
    )
