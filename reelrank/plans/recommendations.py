"""Jobs that recommend unseen movies for all users, individual requests and cold-start profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.feature_store import FeatureStore
from reelrank.functions import text
from reelrank.functions.numeric import round_for_ranking
from reelrank.models import serving
from reelrank.models.catalog_models import (
    HYBRID_COMPONENTS,
    CatalogModel,
    ContentBased,
    Hybrid,
    ItemBased,
    MatrixFactorization,
    Popularity,
    UserBased,
)
from reelrank.models.cold_start import ColdStart
from reelrank.models.recommend import Recommender
from reelrank.models.shortlist import recommend_from_shortlist
from reelrank.operators import ranking
from reelrank.operators.ranking import DEFAULT_TOP_K, explode_ranked_lists
from reelrank.plans.preparation import clean_movies, train_ratings
from reelrank.runtime import run_concurrently, materialize, resolve_output_dir
from reelrank.saved_store import open_store
from reelrank.sources import sinks
from reelrank.sources.tables import read_table

_LIST_COLUMNS = ["user_id", "rank", "movie_id", "title", "genres", "score"]


def _recommend_with_titles(
    spark: SparkSession,
    data_dir: str,
    model: CatalogModel,
    k: int,
    components: Mapping[str, CatalogModel] | None = None,
) -> DataFrame:
    store = open_store(spark, data_dir)
    recommendations = explode_ranked_lists(
        Recommender(store, {"lists": model}).lists(k=k, details=components)
    )
    return ranking.with_titles(recommendations, store.catalog).select(
        *_LIST_COLUMNS, *(components or ())
    )


def recommend_popularity(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unseen movies by smoothed rating."""
    return _recommend_with_titles(spark, data_dir, Popularity(), k)


def recommend_user_cf(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    model: UserBased = UserBased(),
) -> DataFrame:
    """Return each user's top ``k`` unseen movies by user-based collaborative filtering (30 neighbors by default)."""
    return _recommend_with_titles(spark, data_dir, model, k)


def approx_user_cf_lists(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, recall: float = 0.95
) -> DataFrame:
    """Return user-based recommendations, using approximate nearest neighbors to avoid comparing all user pairs."""
    return _recommend_with_titles(spark, data_dir, UserBased(recall=recall), k)


def recommend_item_cf(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unseen movies by item-based collaborative filtering."""
    return _recommend_with_titles(spark, data_dir, ItemBased(), k)


def recommend_matrix_factorization(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    model: MatrixFactorization = MatrixFactorization(),
) -> DataFrame:
    """Return each user's top ``k`` unseen movies by low-rank matrix factorization (rank 20 by default)."""
    return _recommend_with_titles(spark, data_dir, model, k)


def recommend_content_based(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unseen movies by similarity to their content profile."""
    return _recommend_with_titles(spark, data_dir, ContentBased(), k)


def recommend_hybrid(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, model: Hybrid = Hybrid()
) -> DataFrame:
    """Return each user's top ``k`` unseen movies by hybrid score, along with its three component scores."""
    return _recommend_with_titles(spark, data_dir, model, k, HYBRID_COMPONENTS)


def approx_hybrid_lists(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, recall: float = 0.97
) -> DataFrame:
    """Approximate all users' hybrid recommendations from a shortlist of candidates that rank near the top ``k``."""
    recommendations = explode_ranked_lists(
        recommend_from_shortlist(
            FeatureStore.read(spark, data_dir), Hybrid(), k, recall
        )
    )
    return recommendations.withColumn("score", round_for_ranking(F.col("score")))


def explain_hybrid_lists(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K, model: Hybrid = Hybrid()
) -> DataFrame:
    """Return a human-readable explanation for each hybrid recommendation."""
    recommender = Recommender(open_store(spark, data_dir), {"hybrid": model})
    return serving.explained_lists(recommender, "hybrid", k).select(
        "user_id", "rank", "movie_id", "reason"
    )


def recommended_genre_mix(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count the occurrences of each raw genre label in each user's hybrid recommendations."""
    recommendations = _recommend_with_titles(spark, data_dir, Hybrid(), k)
    genres = recommendations.select(
        "user_id", F.explode(text.split_genres("genres")).alias("genre")
    )
    return genres.groupBy("user_id", "genre").agg(F.count("*").alias("occurrences"))


def recommend_from_outside_scores(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Normalize raw scores from external scorers and return the top ``k`` unseen movies per scorer and user."""
    store = FeatureStore.read(spark, data_dir)
    scores = read_table(spark, data_dir, "outside_scores").withColumnRenamed(
        "scorer", "model"
    )
    recommender = Recommender(store, {}).register(
        "outside", lambda _store, _users: scores
    )
    lists, catalog = run_concurrently(
        spark, [lambda: recommender.lists(k=k), lambda: store.catalog]
    )
    return ranking.with_titles(explode_ranked_lists(lists), catalog).selectExpr(
        "model as scorer", *_LIST_COLUMNS
    )


def user_top_history(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Return each user's top-rated movies in the training set, for display alongside their recommendations."""
    movies = materialize(clean_movies(spark, data_dir))
    top_rated = ranking.with_titles(
        ranking.get_top_rated(train_ratings(spark, data_dir), k), movies
    )
    return top_rated.select("user_id", "rank", "movie_id", "rating", "title", "genres")


def answer_user_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write recommendations with explanations for each request, using the requested model and list length.

    Rejected requests are written separately.
    """
    output_path = resolve_output_dir(spark, output_dir, "requests")
    requests = serving.validate_requests(read_table(spark, data_dir, "user_requests"))
    sinks.save_parquet(requests.rejected, output_path, "rejected_requests")
    responses = serving.answer_requests(
        FeatureStore.read(spark, data_dir), requests.accepted
    )
    return sinks.save_parquet(responses, output_path, "request_lists")


def recommend_cold_start(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each new profile's top ``k`` movies with the genre, favorites, keyword and popularity component scores."""
    cold_start = ColdStart(
        FeatureStore.read(spark, data_dir), read_table(spark, data_dir, "profile_likes")
    )
    return explode_ranked_lists(
        cold_start.lists(read_table(spark, data_dir, "new_profiles"), k)
    )


def onboard_new_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write initial recommendations with explanations for each new profile, using the requested list length.

    Rejected profiles are written separately.
    """
    output_path = resolve_output_dir(spark, output_dir, "onboarding")
    profiles = serving.validate_profiles(read_table(spark, data_dir, "new_profiles"))
    sinks.save_parquet(profiles.rejected, output_path, "rejected_profiles")
    store = FeatureStore.read(spark, data_dir)
    likes = read_table(spark, data_dir, "profile_likes")
    return sinks.save_csv(
        serving.welcome_profiles(store, profiles.accepted, likes),
        output_path,
        "first_lists",
    )
