"""Standard recommenders, each of which scores every catalog movie from 0 to 1 for every user.

Models run in two phases: ``prepare`` fits the model with Spark, and ``compute`` scores a batch of users
against a task's shard of movies. Cold-start users fall back to popularity scores.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.feature_store import FeatureStore
from reelrank.functions import vectors
from reelrank.functions.numeric import MIN_NONZERO
from reelrank.operators import svd
from reelrank.operators.candidates import NeighborRatings, ItemSimilarities
from reelrank.operators.scores import Block, Score
from reelrank.operators.side_tables import SideTable
from reelrank.operators.vector_sums import WeightedSum

# The minimum rating for a movie to count as liked, and the default size of a user's neighborhood.
MIN_LIKED_RATING = 3.5
DEFAULT_NUM_NEIGHBORS = 30


@dataclass(frozen=True)
class ModelInputs:
    """Inputs to ``compute`` that are produced by fitting a model."""

    # Tables of ``movie_id`` and vector columns.
    movies: Sequence[SideTable] = ()
    # Movie or neighbor vectors that are joined to the users who need them.
    similarities: Sequence[ItemSimilarities] = ()
    # Transformations that add columns to any DataFrame with ``user_id`` and ``history``.
    user_steps: Sequence[Callable[[DataFrame], DataFrame]] = ()
    # Weighted sums of movie vectors that then replace some of those columns.
    sums: Sequence[WeightedSum] = ()
    # Tables that must contain a movie's ``movie_id`` for it to be recommended.
    required: Sequence[DataFrame] = ()

    def __add__(self, other: ModelInputs) -> ModelInputs:
        return ModelInputs(
            *(
                (*left, *right)
                for left, right in zip(vars(self).values(), vars(other).values())
            )
        )


class CatalogModel(Score):
    """Base class for catalog models, which can read their own inputs, user ``history`` and movie ``prior``."""

    is_scaled = True

    @property
    def family(self) -> Hashable:
        """Grouping key for models that share their inputs and are scored in one pass."""
        return type(self)

    @classmethod
    def prepare(
        cls, variants: Sequence[CatalogModel], store: FeatureStore
    ) -> ModelInputs:
        """Fit once for all ``variants`` of this class in a family, such as those of a hyperparameter grid."""
        return ModelInputs()


def fall_back_to_popularity(
    block: Block, raw_scores: np.ndarray, is_known: np.ndarray
) -> np.ndarray:
    """Overwrite the rows of unknown users with popularity scores, in place, and return ``raw_scores``."""
    raw_scores[~is_known] = block.shard.values("prior")
    return raw_scores


def _max_score_range(block: Block) -> np.ndarray:
    """Return the maximum range of scores that are either priors or bounded by the norm of the user's history."""
    return 1 + 2 * block.vectors("history").lengths()


def build_factor_inputs(
    weights: Column, projection_factors: SideTable, scoring_factors: SideTable
) -> ModelInputs:
    """Build inputs to score user ``factors``, a weighted sum of ``projection_factors``, against ``scoring_factors``."""
    return ModelInputs(
        movies=[scoring_factors],
        user_steps=[lambda users: users.withColumn("factors", weights)],
        sums=[WeightedSum("factors", projection_factors, "factors")],
    )


class _HybridFamilyModel(CatalogModel):
    family = "hybrid and its parts"


@dataclass(frozen=True)
class Popularity(_HybridFamilyModel):
    """Non-personalized baseline that scores each movie by its smoothed mean rating."""

    is_scaled = False

    def compute(self, block: Block) -> np.ndarray:
        return np.tile(block.shard.values("prior"), (block.shape[0], 1))


@dataclass(frozen=True)
class UserBased(CatalogModel):
    """User-based collaborative filtering: neighbor ratings weighted by similarity. Missing ratings count as 0.

    Exact search compares users who share a movie other than the most common ones. Setting a target ``recall``
    enables approximate search, which finds about that fraction of the neighbors and compares far fewer pairs.
    """

    neighbors: int = DEFAULT_NUM_NEIGHBORS
    recall: float | None = None

    @property
    def family(self) -> Hashable:
        return UserBased, self.recall

    @classmethod
    def prepare(cls, variants: Sequence[UserBased], store: FeatureStore) -> ModelInputs:
        largest_variant = max(variants, key=lambda variant: variant.neighbors)
        return ModelInputs(
            similarities=[
                NeighborRatings(
                    store.scoring_ratings,
                    F.col("neighbors.keys"),
                    largest_variant.neighbors,
                )
            ],
            user_steps=[
                functools.partial(largest_variant._with_neighbors, store=store)
            ],
        )

    def _with_neighbors(self, audience: DataFrame, store: FeatureStore) -> DataFrame:
        """Add a ``neighbors`` vector of similarities keyed by user ID, nearest first."""
        neighborhoods = store.neighborhoods(self.neighbors, self.recall, audience)
        return audience.join(
            store.beside_users(neighborhoods).hint("merge"), "user_id", "left"
        )

    def compute(self, block: Block) -> np.ndarray:
        # Skip normalizing by the user's total similarity, since it has no effect after scaling.
        neighbors = block.vectors("neighbors")
        ranks = np.arange(len(neighbors.rows)) - neighbors.offsets[neighbors.rows]
        raw_scores = block.shard.similarities().multiply(
            neighbors.where(ranks < self.neighbors)
        )
        return fall_back_to_popularity(block, raw_scores, neighbors.sizes() > 0)


@dataclass(frozen=True)
class ItemBased(_HybridFamilyModel):
    """Item-based collaborative filtering: the similarity-weighted mean of the user's ratings of liked movies."""

    liked_from: float = MIN_LIKED_RATING

    def inputs(self, similar_movies: DataFrame | SideTable) -> ModelInputs:
        liked_ids = F.filter(
            vectors.entries("history"), lambda entry: entry.weight >= self.liked_from
        )["key"]
        return ModelInputs(similarities=[ItemSimilarities(similar_movies, liked_ids)])

    @classmethod
    def prepare(cls, variants: Sequence[ItemBased], store: FeatureStore) -> ModelInputs:
        return min(variants, key=lambda variant: variant.liked_from).inputs(
            store.scoring_similarities
        )

    def widest_span(self, block: Block) -> np.ndarray:
        return _max_score_range(block)

    def compute(self, block: Block) -> np.ndarray:
        history = block.vectors("history")
        liked = history.where(history.weights >= self.liked_from)
        similarities = block.shard.similarities()
        raw_scores = similarities.multiply(liked)
        support = block.shard.cached("support", similarities.absolute).multiply(
            liked.ones()
        )
        # The epsilon avoids 0/0 and also breaks ties between equal means in favor of higher support.
        support += 1e-9
        raw_scores /= support
        return fall_back_to_popularity(block, raw_scores, liked.sizes() > 0)


@dataclass(frozen=True)
class MatrixFactorization(CatalogModel):
    """Scores movies by a truncated SVD reconstruction of the rating matrix with rank ``components``."""

    components: int = svd.DEFAULT_NUM_COMPONENTS

    # An iterative solver has lower numerical precision than a plain sum.
    decimals = 6
    min_span = 1e-6

    @classmethod
    def prepare(
        cls, variants: Sequence[MatrixFactorization], store: FeatureStore
    ) -> ModelInputs:
        movie_factors = SideTable(
            store.decomposition(max(variant.components for variant in variants)).movies,
            "movie_id",
        )
        return build_factor_inputs(F.col("history"), movie_factors, movie_factors)

    def widest_span(self, block: Block) -> np.ndarray:
        return _max_score_range(block)

    def compute(self, block: Block) -> np.ndarray:
        factors = block.vectors("factors")
        raw_scores = block.shard.index("factors").multiply(
            factors.where(factors.keys <= self.components)
        )
        return fall_back_to_popularity(
            block, raw_scores, block.vectors("history").sizes() > 0
        )


@dataclass(frozen=True)
class ContentBased(_HybridFamilyModel):
    """Scores movies by cosine similarity to the rating-weighted mean content vector of the user's liked movies."""

    liked_from: float = MIN_LIKED_RATING

    @property
    def column(self) -> str:
        return f"profile_{self.liked_from}".replace(".", "_")

    def _favorites(self) -> Column:
        """Return the liked entries of ``history``, or the three highest-rated entries if none are liked."""
        history = vectors.entries("history")
        liked = F.filter(history, lambda entry: entry.weight >= self.liked_from)
        by_rating_desc = F.sort_array(
            F.transform(
                history, lambda entry: F.struct(-entry.weight, entry.alias("entry"))
            )
        )
        has_liked = F.array_max("history.weights") >= self.liked_from
        return F.when(has_liked, liked).otherwise(
            F.slice(by_rating_desc["entry"], 1, 3)
        )

    def with_shares(self, audience: DataFrame) -> DataFrame:
        """Add the favorites' normalized weights as ``column``; null if there are none or their ratings sum to 0."""
        ratings = F.col("favorites.weight")
        total = vectors.total("favorites.weight")
        weights = vectors.vector(
            F.col("favorites.key"),
            vectors.transform_with_value(
                ratings, total, lambda rating, rating_sum: rating / rating_sum
            ),
        )
        with_favorites = audience.withColumn("favorites", self._favorites())
        return with_favorites.select(
            *audience.columns, F.when(total != 0, weights).alias(self.column)
        )

    def profile(self, store: FeatureStore) -> WeightedSum:
        return WeightedSum(self.column, store.content, "content")

    @classmethod
    def prepare(
        cls, variants: Sequence[ContentBased], store: FeatureStore
    ) -> ModelInputs:
        return ModelInputs(
            movies=[store.content],
            user_steps=[variant.with_shares for variant in variants],
            sums=[variant.profile(store) for variant in variants],
        )

    def widest_span(self, block: Block) -> float:
        return 2.0

    def compute(self, block: Block) -> np.ndarray:
        profiles = block.vectors(self.column)
        profiles = profiles.where(np.abs(profiles.weights) >= MIN_NONZERO)
        # Profiles contain most features, so dense multiplication is cheaper even for the rarer ones.
        raw_scores = block.shard.index("content", unit=True, dense_share=0).multiply(
            profiles.unit()
        )
        return fall_back_to_popularity(
            block, raw_scores, np.asarray(block.rows[self.column].is_valid())
        )


# Components of the hybrid model, keyed by their field names in the recommendation output.
HYBRID_COMPONENTS = {
    "cf_score": ItemBased(),
    "content_score": ContentBased(),
    "popularity_score": Popularity(),
}


@dataclass(frozen=True)
class Hybrid(_HybridFamilyModel):
    """A rescaled weighted sum of the item-based, content and popularity scores."""

    cf_weight: float = 0.45
    content_weight: float = 0.35
    popularity_weight: float = 0.20

    is_blend = True

    @property
    def weights(self) -> tuple[float, float, float]:
        return self.cf_weight, self.content_weight, self.popularity_weight

    @property
    def parts(self) -> Sequence[CatalogModel]:
        return tuple(HYBRID_COMPONENTS.values())

    def widest_span(self, block: Block) -> float:
        return sum(map(abs, self.weights))

    def compute(self, block: Block) -> np.ndarray:
        component_scores = block.cached(
            self.parts, lambda: np.stack([block[model].ravel() for model in self.parts])
        )
        return np.dot(self.weights, component_scores).reshape(block.shape)


def build_standard_models(
    neighbor_recall: float | None = None,
) -> dict[str, CatalogModel]:
    """Build the six models compared in experiments. ``neighbor_recall`` makes the user-based model approximate."""
    return {
        "popularity": Popularity(),
        "user_cf": UserBased(recall=neighbor_recall),
        "item_cf": ItemBased(),
        "matrix_factorization": MatrixFactorization(),
        "content_based": ContentBased(),
        "hybrid": Hybrid(),
    }


STANDARD_MODELS = build_standard_models()
