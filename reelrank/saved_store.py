"""Feature stores backed by persisted data: the processed tables and the models fitted on them."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.feature_store import FeatureStore
from reelrank.functions.vectors import VECTOR_SCHEMA
from reelrank.operators import content, svd
from reelrank.operators.approximate_neighbors import to_neighbor_vectors
from reelrank.operators.side_tables import SideTable, choose_num_partitions
from reelrank.operators.top_candidates import BLOCK_ROWS
from reelrank.runtime import run_concurrently, materialize, once
from reelrank.sources import files, sinks
from reelrank.sources.bucketed import read_bucketed, write_bucketed
from reelrank.sources.datasets import Dataset
from reelrank.sources.tables import RATINGS_SCHEMA

PROCESSED_TABLE_SCHEMAS = {
    "movies_clean": (
        "movie_id bigint, title string, genres string, release_year int, clean_title string, tag_text string"
    ),
    "ratings_train": RATINGS_SCHEMA,
    "ratings_test": RATINGS_SCHEMA,
    "movie_popularity": (
        "movie_id bigint, rating_count bigint, rating_mean double, weighted_rating double, popularity_score double"
    ),
    "movie_content_features": "movie_id bigint, feature string, value double",
}
_USER_TABLE_SCHEMAS = {
    "users": (
        f"user_id bigint, history {VECTOR_SCHEMA}, times array<bigint>,"
        " test array<struct<movie_id: bigint, rating: double, rated_at: bigint>>"
    ),
    "user_neighbors": "user_id bigint, rank int, neighbor_id bigint, score double",
}
_MODEL_TABLES = (
    *PROCESSED_TABLE_SCHEMAS,
    *_USER_TABLE_SCHEMAS,
    "movie_similarity",
    "movie_factors",
)


class NotSavedError(FileNotFoundError):
    """Saved tables or models are missing or incomplete."""


def _save_processed(
    store: FeatureStore, folder: str, save_fn: Callable[..., DataFrame]
) -> dict[str, DataFrame]:
    table_getters = {
        "movies_clean": lambda: store.described_catalog,
        "ratings_train": lambda: store.train,
        "ratings_test": lambda: store.test,
        "movie_popularity": lambda: store.popularity,
        "movie_content_features": lambda: store.content_features,
    }
    write_actions = [
        lambda name=name: save_fn(table_getters[name](), folder, name)
        for name in table_getters
    ]
    return dict(zip(table_getters, run_concurrently(store.spark, write_actions)))


def save_processed_tables(store: FeatureStore, output_dir: str) -> dict[str, DataFrame]:
    """Write the five processed tables as CSV and return DataFrames backed by the written files."""
    return _save_processed(store, output_dir, sinks.save_csv)


class ProcessedStore(FeatureStore):
    """Feature store backed by the five processed tables, for running models and holdout reports without raw input."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self.tables = tables
        train, test = (
            tables[f"ratings_{split}"].withColumn("split", F.lit(split))
            for split in ("train", "test")
        )
        ratings = train.unionByName(test)
        movies = tables["movies_clean"]
        tags = movies.selectExpr("movie_id", "tag_text as tag")
        super().__init__(Dataset.of(ratings, movies, tags), ratings, ratings)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> ProcessedStore:
        """Load the tables written by ``save_processed_tables``."""
        if missing := [
            name
            for name in PROCESSED_TABLE_SCHEMAS
            if not sinks.has_csv(spark, folder, name)
        ]:
            raise NotSavedError(
                f"{folder} lacks the processed tables {', '.join(missing)}; run prepare_feature_store."
            )
        tables = {
            name: sinks.read_csv(spark, folder, name, schema)
            for name, schema in PROCESSED_TABLE_SCHEMAS.items()
        }
        return ProcessedStore(tables)

    @property
    def catalog(self) -> DataFrame:
        return self.tables["movies_clean"].drop("tag_text")

    @property
    def described_catalog(self) -> DataFrame:
        return self.tables["movies_clean"]

    @property
    def popularity(self) -> DataFrame:
        return self.tables["movie_popularity"]

    @once
    def _movie_content(self) -> DataFrame:
        return materialize(content.by_movie(self.tables["movie_content_features"]))


def save_models(
    store: FeatureStore, folder: str, num_neighbors: int, num_components: int
) -> None:
    """Fit the six standard models and save their artifacts with the processed tables for a ``FittedStore``.

    Each fit is written to a new versioned directory and committed by its manifest, so serving never reads a partial
    fit. User tables share the same bucketing, so reports and tuning can join and score them without a shuffle.
    """
    spark = store.spark
    version = max(
        (int(path.rpartition("-")[2]) + 1 for path in _list_fit_dirs(spark, folder)),
        default=0,
    )
    # Use at least two buckets: Spark does not treat a single bucket as hash partitioning.
    fit_dir = f"{folder}/fit-{version:06d}"
    num_buckets = max(choose_num_partitions(store.users, store.users.count()), 2)
    write_actions = [
        lambda: write_bucketed(
            store.neighbors(num_neighbors),
            f"{fit_dir}/user_neighbors.parquet",
            "user_id",
            num_buckets,
        ),
        lambda: sinks.save_parquet(
            store.decomposition(num_components).movies, fit_dir, "movie_factors"
        ),
        lambda: sinks.save_parquet(store.similar_movies, fit_dir, "movie_similarity"),
        lambda: write_bucketed(
            store.users, f"{fit_dir}/users.parquet", "user_id", num_buckets
        ),
        lambda: _save_processed(store, fit_dir, sinks.save_parquet),
    ]
    run_concurrently(spark, write_actions)
    svd_metadata = {
        name: value
        for name, value in vars(store.decomposition(num_components)).items()
        if name != "movies"
    }
    sizes = {
        "neighbors": num_neighbors,
        "components": num_components,
        "user_buckets": num_buckets,
    }
    sinks.save_json(spark, fit_dir, "manifest", sizes | svd_metadata)


def _list_fit_dirs(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in files.list_child_names(spark, folder)
        if name.startswith("fit-")
    ]


def find_latest_fit_dir(spark: SparkSession, folder: str) -> str | None:
    """Return the directory of the latest completed ``save_models`` run in ``folder``, or None."""
    committed_dirs = (
        path
        for path in reversed(_list_fit_dirs(spark, folder))
        if files.exists(spark, f"{path}/manifest.json")
    )
    return next(committed_dirs, None)


class FittedStore(ProcessedStore):
    """Feature store backed by the latest fit in ``folder``. Never refits; missing artifacts raise ``NotSavedError``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        fit_dir = find_latest_fit_dir(spark, folder)
        if fit_dir is None:
            raise NotSavedError(
                f"{folder} holds no saved models; run fit_models first."
            )
        if missing := [
            name
            for name in _MODEL_TABLES
            if not files.is_committed(spark, f"{fit_dir}/{name}.parquet")
        ]:
            raise NotSavedError(
                f"The saved models in {fit_dir} lack {', '.join(missing)}; run fit_models again."
            )
        self._manifest = json.loads(files.read_text(spark, f"{fit_dir}/manifest.json"))

        def read_model_table(name: str) -> DataFrame:
            path = f"{fit_dir}/{name}.parquet"
            if name in _USER_TABLE_SCHEMAS:
                return read_bucketed(
                    spark,
                    path,
                    _USER_TABLE_SCHEMAS[name],
                    "user_id",
                    self._manifest["user_buckets"],
                )
            return spark.read.parquet(path)

        tables = run_concurrently(
            spark, [functools.partial(read_model_table, name) for name in _MODEL_TABLES]
        )
        super().__init__(dict(zip(_MODEL_TABLES, tables)))

    @property
    def sizes(self) -> tuple[int, int]:
        """The neighbor count and SVD component count of the saved models."""
        return self._manifest["neighbors"], self._manifest["components"]

    def _require(self, name: str, wanted: int) -> None:
        if wanted > self._manifest[name]:
            raise NotSavedError(
                f"The saved models have {self._manifest[name]} {name}, not {wanted}."
            )

    @property
    def users(self) -> DataFrame:
        return self.tables["users"]

    def beside_users(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the user tables. Spark skips the shuffle if it comes from the bucketed tables."""
        return df.repartition(self._manifest["user_buckets"], "user_id")

    by_user = beside_users

    @property
    def similar_movies(self) -> DataFrame:
        return self.tables["movie_similarity"]

    @once
    def scoring_similarities(self) -> SideTable:
        """Movie similarities, broadcast once for all reports if within the size limit, to avoid shuffling users."""
        return SideTable(self.similar_movies, "movie_id")

    @once
    def scoring_ratings(self) -> SideTable:
        """Ratings for scoring, broadcast like ``scoring_similarities`` if they have at most ``BLOCK_ROWS`` rows."""
        return SideTable(super().scoring_ratings, "movie_id", most_rows=BLOCK_ROWS)

    def neighbors(
        self, k: int, recall: float | None = None, target_users: DataFrame | None = None
    ) -> DataFrame:
        self._require("neighbors", k)
        top_neighbors = self.tables["user_neighbors"].where(F.col("rank") <= k)
        return (
            top_neighbors
            if target_users is None
            else top_neighbors.join(target_users, "user_id", "left_semi")
        )

    def neighborhoods(
        self, k: int, recall: float | None, target_users: DataFrame
    ) -> DataFrame:
        return to_neighbor_vectors(self.neighbors(k, recall, target_users))

    def decomposition(
        self, num_components: int = svd.DEFAULT_NUM_COMPONENTS
    ) -> svd.Decomposition:
        self._require("components", num_components)
        manifest = self._manifest
        return svd.Decomposition(
            self.tables["movie_factors"],
            manifest["singular_values"],
            manifest["is_truncated"],
        )


def open_store(spark: SparkSession, folder: str) -> FeatureStore:
    """Load the latest fit if ``folder`` contains saved models, otherwise build a store from its raw input."""
    return (
        FittedStore(spark, str(folder))
        if _list_fit_dirs(spark, str(folder))
        else FeatureStore.read(spark, folder)
    )
