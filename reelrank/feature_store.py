"""Preprocessed data and features shared by all models and reports."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.operators import (
    cleaning,
    co_ratings,
    content,
    popularity,
    scope,
    similarity,
    splits,
    svd,
)
from reelrank.operators.approximate_neighbors import (
    build_user_neighbor_vectors,
    user_neighbors,
)
from reelrank.operators.candidates import mark_candidates
from reelrank.operators.side_tables import SideTable, spread
from reelrank.runtime import run_concurrently, materialize, once, get_or_build
from reelrank.sources.datasets import Dataset, read_dataset

T = TypeVar("T")


@dataclass(frozen=True)
class PreprocessingConfig:
    """Filters and size limits for the raw input. The defaults keep all ratings; 0 or None disables a limit."""

    min_user_ratings: int = 1
    min_movie_ratings: int = 1
    max_users: int | None = None
    max_movies: int | None = None
    max_matrix_cells: int | None = None
    vocabulary_size: int = content.VOCABULARY_SIZE


class NoRatingsError(ValueError):
    """Raised when no ratings remain after cleaning and filtering."""


class FeatureStore:
    """Train and test ratings, the movie catalog, and the features fitted on them.

    Each table is lazily materialized to shared storage on first access, so a job computes only what it
    uses and models reuse the tables they have in common.
    """

    def __init__(
        self,
        dataset: Dataset,
        split_ratings: DataFrame,
        catalog_ratings: DataFrame,
        vocabulary_size: int = content.VOCABULARY_SIZE,
    ) -> None:
        """``split_ratings`` holds clean ratings labeled 'train' or 'test'; ``catalog_ratings`` defines the catalog."""
        self.spark = split_ratings.sparkSession
        self.dataset = dataset
        self.vocabulary_size = vocabulary_size
        self._split = split_ratings
        self._rated = catalog_ratings

    @classmethod
    def prepare(
        cls, dataset: Dataset, config: PreprocessingConfig = PreprocessingConfig()
    ) -> FeatureStore:
        """Clean and filter the ratings, and hold out each user's latest highly rated movie."""
        raw = cleaning.cast_ratings(dataset.ratings)
        clean = cleaning.latest_ratings(raw)
        filtered = scope.filter_by_min_ratings(
            clean, config.min_user_ratings, config.min_movie_ratings
        )
        filtered = scope.limit_to_cell_budget(
            filtered, config.max_matrix_cells, config.max_users, config.max_movies
        )
        # If no filter was applied, derive the catalog from the raw ratings to skip deduplication.
        return cls(
            dataset,
            splits.hold_out_latest(filtered),
            raw if filtered is clean else filtered,
            config.vocabulary_size,
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        config: PreprocessingConfig = PreprocessingConfig(),
        quarantine_dir: str | None = None,
    ) -> FeatureStore:
        """Build a store from the Parquet tables or four CSV files in ``data_dir``, quarantining bad CSV lines."""
        return cls.prepare(read_dataset(spark, data_dir, quarantine_dir), config)

    def require_ratings(self) -> FeatureStore:
        if cleaning.filter_valid_ratings(self._rated).isEmpty():
            raise NoRatingsError(
                "No rating survives cleaning and the activity filters. Check the input or lower the minimum counts."
            )
        return self

    def validation(self) -> FeatureStore:
        """Split a validation set off the training data, for tuning hyperparameters without test set leakage."""
        return _SharedCatalogStore(self, splits.hold_out_latest(self.train))

    def folds(self, num_folds: int) -> dict[int, FeatureStore]:
        """Return one store per cross-validation fold, skipping folds with an empty train or test set."""
        fold_ratings = materialize(splits.assign_folds(self.ratings, num_folds))
        non_empty_folds = sorted(fold_ratings.agg(F.collect_set("fold")).first()[0])
        return {
            fold: _FoldStore(self, fold_ratings, fold, num_folds)
            for fold in non_empty_folds
            if len(non_empty_folds) > 1
        }

    def fitted(self, name: Hashable, fit: Callable[[], T]) -> T:
        """Return the result cached under ``name``, calling ``fit`` to compute it on first access."""
        return get_or_build(self, name, fit)

    @once
    def users(self) -> DataFrame:
        """All clean ratings grouped into one row per user, so that models do not need to reshuffle them."""
        return materialize(splits.by_user(self._split))

    @property
    def histories(self) -> DataFrame:
        """Each training user's ``history``: their training ratings as a vector keyed by movie id."""
        return self.users.where("size(history.keys) > 0").select("user_id", "history")

    def by_user(self, target_users: DataFrame) -> DataFrame:
        """Partition ``target_users`` by user before scoring."""
        return spread(target_users)

    def beside_users(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by user for a join with the users table, which is not shuffled if it is bucketed."""
        return df.repartition("user_id")

    @property
    def train(self) -> DataFrame:
        ratings = F.inline(F.arrays_zip("history.keys", "history.weights", "times"))
        return self.users.select("user_id", ratings).toDF(*cleaning.RATING_COLUMNS)

    @property
    def test(self) -> DataFrame:
        return self.users.select("user_id", F.inline("test"))

    @property
    def ratings(self) -> DataFrame:
        """The union of the train and test ratings."""
        return self.train.unionByName(self.test)

    @once
    def movie_totals(self) -> DataFrame:
        ratings = self.users.select(F.inline(vectors.entries("history"))).toDF(
            "movie_id", "rating"
        )
        return materialize(popularity.movie_totals(ratings))

    @property
    def _movies(self) -> DataFrame:
        return cleaning.deduplicate_movies(self.dataset.movies)

    @once
    def catalog(self) -> DataFrame:
        """The movies eligible for recommendation."""
        return materialize(cleaning.filter_rated_movies(self._movies, self._rated))

    @once
    def catalog_size(self) -> int:
        return self.catalog.count()

    @property
    def tags(self) -> DataFrame:
        return cleaning.deduplicate_tags(self.dataset.tags)

    @property
    def described_catalog(self) -> DataFrame:
        return cleaning.with_tag_text(self.catalog, self.tags)

    @once
    def popularity(self) -> DataFrame:
        totals, catalog = run_concurrently(
            self.spark, [lambda: self.movie_totals, lambda: self.catalog]
        )
        return popularity.compute_popularity_stats(totals, catalog)

    @once
    def prior(self) -> DataFrame:
        return popularity.compute_popularity_prior(self.popularity)

    @once
    def candidates(self) -> SideTable:
        """The candidate set ranked by all models: the catalog movies with their popularity ``prior``."""
        return SideTable(mark_candidates(self.prior), "movie_id")

    @once
    def term_occurrences(self) -> DataFrame:
        return materialize(
            content.term_occurrences(self.catalog, self.tags, self.dataset.stop_words)
        )

    @once
    def vocabulary(self) -> DataFrame:
        occurrences, num_movies = run_concurrently(
            self.spark, [lambda: self.term_occurrences, lambda: self.catalog_size]
        )
        return content.vocabulary(occurrences, num_movies, self.vocabulary_size)

    @property
    def term_weights(self) -> DataFrame:
        return content.compute_tfidf(self.vocabulary, self.term_occurrences)

    @once
    def _movie_content(self) -> DataFrame:
        steps = [
            lambda: self.term_weights,
            lambda: content.build_year_features(self.catalog),
        ]
        terms, years = run_concurrently(self.spark, steps)
        return materialize(
            content.by_movie(
                content.build_genre_features(self.catalog),
                years,
                content.build_text_features(terms),
            )
        )

    @property
    def content_features(self) -> DataFrame:
        return self._movie_content.select("movie_id", F.inline("features"))

    @property
    def content_vectors(self) -> DataFrame:
        """The ``content`` vector of each catalog movie with at least one feature."""
        return content.content_vectors(self._movie_content)

    @once
    def content(self) -> SideTable:
        return SideTable(self.content_vectors, "movie_id")

    @once
    def similar_movies(self) -> DataFrame:
        return materialize(
            similarity.compute_movie_similarity_vectors(
                self.histories, self.movie_totals
            )
        )

    @property
    def scoring_similarities(self) -> DataFrame | SideTable:
        """``similar_movies`` in the representation that is cheapest for scoring this store's users."""
        return self.similar_movies

    @property
    def scoring_ratings(self) -> DataFrame | SideTable:
        """``histories`` in the same format as ``scoring_similarities``, for scoring users from their neighbors."""
        return self.histories.toDF("movie_id", "similar")

    def neighbors(
        self, k: int, recall: float | None = None, target_users: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``k`` nearest neighbors of ``target_users`` (default: all training users) as ranked rows.

        The search is approximate if ``recall`` is set.
        """
        return user_neighbors(self.histories, k, recall, target_users)

    def neighborhoods(
        self, k: int, recall: float | None, target_users: DataFrame
    ) -> DataFrame:
        """Return each user's ``k`` nearest ``neighbors`` as a similarity vector keyed by user id, nearest first."""
        return build_user_neighbor_vectors(self.histories, k, recall, target_users)

    def decomposition(
        self, num_components: int = svd.DEFAULT_NUM_COMPONENTS
    ) -> svd.Decomposition:
        movies = self.movie_totals.withColumn("scale", F.lit(1.0))
        return self.fitted(
            ("svd", num_components),
            lambda: svd.truncated_svd(self.histories, movies, num_components),
        )


class _SharedCatalogStore(FeatureStore):
    """A store with its own ratings that reuses the parent's catalog and content features."""

    def __init__(self, parent: FeatureStore, split_ratings: DataFrame) -> None:
        super().__init__(
            parent.dataset, split_ratings, parent._rated, parent.vocabulary_size
        )
        self._parent = parent

    @property
    def catalog(self) -> DataFrame:
        return self._parent.catalog

    @property
    def _movie_content(self) -> DataFrame:
        return self._parent._movie_content


class _FoldStore(FeatureStore):
    """A store that uses one fold as the test set. The catalog, features and models use only the other folds.

    Additive statistics are computed once for all folds: term occurrences per movie and co-rating sums per movie pair.
    """

    def __init__(
        self, parent: FeatureStore, fold_ratings: DataFrame, fold: int, num_folds: int
    ) -> None:
        split_ratings = fold_ratings.selectExpr(
            *cleaning.RATING_COLUMNS, f"if(fold = {fold}, 'test', 'train') as split"
        )
        super().__init__(
            parent.dataset,
            split_ratings,
            split_ratings.where("split = 'train'"),
            parent.vocabulary_size,
        )
        self._parent = parent
        self._dealt = fold_ratings
        self._fold = fold
        self._folds = num_folds

    @once
    def similar_movies(self) -> DataFrame:
        def compute_fold_sums() -> DataFrame:
            return materialize(
                co_ratings.sums_without_each_fold(self._dealt, self._folds),
                partition_by="fold",
            )

        sums = self._parent.fitted(
            ("co-ratings", self._folds), compute_fold_sums
        ).where(F.col("fold") == self._fold)
        return materialize(co_ratings.sums_to_cosines(sums, self.movie_totals))

    @property
    def _movies(self) -> DataFrame:
        return self._parent.catalog

    @property
    def term_occurrences(self) -> DataFrame:
        return self._parent.term_occurrences.join(self.catalog, "movie_id", "left_semi")
