"""Movie and user feature jobs. Content features are ``movie_id, feature, value`` rows with zero values omitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.feature_store import FeatureStore
from reelrank.functions import vectors
from reelrank.functions.numeric import MIN_NONZERO
from reelrank.models.catalog_models import ContentBased
from reelrank.operators import content, popularity, similarity
from reelrank.operators.side_tables import spread
from reelrank.plans.preparation import catalog_movies, train_ratings
from reelrank.runtime import run_concurrently, materialize


def genre_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre indicators and genre count of each catalog movie."""
    return content.build_genre_features(catalog_movies(spark, data_dir))


def year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decade indicator and recency score of each catalog movie."""
    return content.build_year_features(FeatureStore.read(spark, data_dir).catalog)


def text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 300 most frequent unigrams and bigrams in the catalog's titles, genres and tags."""
    return FeatureStore.read(spark, data_dir).vocabulary


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized TF-IDF weights of the vocabulary terms for each catalog movie."""
    return FeatureStore.read(spark, data_dir).term_weights


def content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined genre, year and text features of each catalog movie."""
    return FeatureStore.read(spark, data_dir).content_features


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog movie's training rating count and mean, smoothed rating and popularity score."""
    totals = popularity.movie_totals(train_ratings(spark, data_dir))
    return popularity.compute_popularity_stats(totals, catalog_movies(spark, data_dir))


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training ratings, mean-centered per user."""
    return similarity.mean_center_ratings(train_ratings(spark, data_dir))


def user_content_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's content profile as the rating-weighted mean feature vector of the movies they liked."""
    store = FeatureStore.read(spark, data_dir)
    model = ContentBased()

    def build_feature_lookup() -> DataFrame:
        feature_names = store.content_features.select("feature").distinct()
        return materialize(feature_names.withColumn("key", vectors.name_key("feature")))

    tasks = [
        lambda: spread(store.histories),
        lambda: model.profile(store),
        build_feature_lookup,
    ]
    histories, profile_transform, feature_lookup = run_concurrently(spark, tasks)
    profiles = profile_transform.apply(model.with_shares(histories), "user_id")
    entries = profiles.select("user_id", F.inline(vectors.entries(model.column)))
    nonzero_entries = entries.where(F.abs("weight") >= MIN_NONZERO)
    return nonzero_entries.join(feature_lookup, "key", "left").selectExpr(
        "user_id", "feature", "weight as value"
    )
