"""Per-movie rating statistics and popularity scores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numeric import min_max_scale
from reelrank.runtime import materialize

# A movie's own mean outweighs the global mean once its rating count exceeds this quantile of the catalog's counts.
PRIOR_QUANTILE = 0.6


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Compute the count, sum, sum of squares and maximum absolute value of each movie's ratings."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"),
        F.sum("rating").alias("rating_sum"),
        F.expr("sum(rating * rating) as rating_squares"),
        F.expr("max(abs(rating)) as rating_peak"),
    )


def compute_popularity_stats(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each catalog movie's count, mean, smoothed ``weighted_rating`` and log-scaled ``popularity_score``.

    The weighted rating is a Bayesian average: the fewer ratings a movie has, the more its mean shrinks towards
    the global mean. The global mean includes ratings of movies outside the catalog.
    """
    catalog_ids = catalog.select("movie_id", F.lit(True).alias("listed"))
    movies = materialize(
        catalog_ids.join(totals, "movie_id", "full").fillna(
            {"rating_count": 0, "rating_sum": 0.0}
        )
    )
    count = F.col("rating_count")
    total = F.col("rating_sum")
    catalog_rating_count = F.when(F.col("listed"), count)
    # The exact percentile keeps one entry per distinct count: at most sqrt(2n) entries for n ratings.
    global_mean, prior_weight, min_count, max_count = movies.agg(
        F.zeroifnull(F.try_divide(F.sum(total), F.sum(count))),
        F.greatest(F.percentile(catalog_rating_count, PRIOR_QUANTILE), F.lit(1.0)),
        F.zeroifnull(F.min(catalog_rating_count)),
        F.zeroifnull(F.max(catalog_rating_count)),
    ).first()
    return movies.where("listed").select(
        "movie_id",
        count,
        F.coalesce(F.try_divide(total, count), F.lit(global_mean)).alias("rating_mean"),
        ((total + prior_weight * global_mean) / (count + prior_weight)).alias(
            "weighted_rating"
        ),
        min_max_scale(
            F.log1p(count), F.log1p(F.lit(min_count)), F.log1p(F.lit(max_count))
        ).alias("popularity_score"),
    )


def compute_popularity_prior(popularity: DataFrame) -> DataFrame:
    """Compute each movie's ``prior``, the score for cold-start users, by scaling its weighted rating to [0, 1]."""
    low, high = popularity.agg(
        F.min("weighted_rating"), F.max("weighted_rating")
    ).first()
    return popularity.select(
        "movie_id", min_max_scale(F.col("weighted_rating"), low, high).alias("prior")
    )


def compute_count_quantile(popularity: DataFrame, quantile: float) -> float:
    """Return the exact, linearly interpolated quantile of the rating counts, or infinity for an empty catalog."""
    value = popularity.agg(F.percentile("rating_count", quantile)).first()[0]
    return math.inf if value is None else value
