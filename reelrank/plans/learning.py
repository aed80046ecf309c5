"""Training jobs for explicit-feedback, implicit-feedback and graph-based models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.evaluation import reports
from reelrank.evaluation.trial import EvaluationRun
from reelrank.feature_store import FeatureStore
from reelrank.functions.numeric import round_for_ranking
from reelrank.models.catalog_models import CatalogModel, MatrixFactorization, Popularity
from reelrank.models.learned import GraphFilter, ImplicitFactors, predict_ratings
from reelrank.models.recommend import Recommender
from reelrank.operators.ranking import DEFAULT_TOP_K, explode_ranked_lists
from reelrank.plans.preparation import k_fold_by_time
from reelrank.runtime import materialize


def learn_rating_factors(
    spark: SparkSession, data_dir: str, num_folds: int = 5
) -> DataFrame:
    """Fit biases and latent factors on all folds but the last, and predict the ratings in the held-out fold."""
    ratings_with_folds = materialize(
        k_fold_by_time(spark, data_dir, num_folds).drop("rated_at")
    )
    is_held_out = F.col("fold") == num_folds - 1
    return predict_ratings(
        ratings_with_folds.where(~is_held_out),
        ratings_with_folds.where(is_held_out).drop("fold"),
    )


def _build_recommendations(
    spark: SparkSession, data_dir: str, model: CatalogModel, k: int
) -> DataFrame:
    recommendations = explode_ranked_lists(
        Recommender(FeatureStore.read(spark, data_dir), {"learned": model}).lists(k=k)
    )
    return recommendations.select(
        "user_id", "rank", "movie_id", round_for_ranking(F.col("score")).alias("score")
    )


def learn_implicit_ranker(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Fit 20 latent factors on implicit feedback and return each user's top ``k`` unseen movies."""
    return _build_recommendations(spark, data_dir, ImplicitFactors(), k)


def learn_graph_recommender(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Fit embeddings on the user-movie graph and return each user's top ``k`` unseen movies."""
    return _build_recommendations(spark, data_dir, GraphFilter(), k)


def learned_model_comparison(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare the implicit-feedback and graph models against the popularity and matrix factorization baselines."""
    models = {
        "popularity": Popularity(),
        "matrix_factorization": MatrixFactorization(),
        "implicit_factors": ImplicitFactors(),
        "graph_filter": GraphFilter(),
    }
    return reports.compare_models(
        EvaluationRun.run(Recommender(FeatureStore.read(spark, data_dir), models), k)
    )
