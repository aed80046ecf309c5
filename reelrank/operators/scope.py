"""Filter cleaned ratings to the users and movies with enough activity.

User counts use a window, since a user has at most one row per movie. A movie may have a row from nearly
every user, so movie counts use an aggregation and a join that Spark can broadcast or split on skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.runtime import materialize


def _filter_active_users(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Keep users with at least ``min_ratings`` ratings, adding each user's margin over the minimum as ``spare``."""
    margin = F.count("*").over(Window.partitionBy("user_id")) - min_ratings
    return ratings.withColumn("spare", margin).where("spare >= 0")


def _compute_movie_margins(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Return each movie's rating count minus ``min_ratings`` as ``spare``, which is negative below the minimum."""
    return materialize(
        ratings.groupBy("movie_id").agg((F.count("*") - min_ratings).alias("spare"))
    )


def _filter_by_ids(
    ratings: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return ratings.join(ids, ids.columns, how).select(*ratings.columns)


def filter_by_min_ratings(
    ratings: DataFrame, min_user_ratings: int, min_movie_ratings: int
) -> DataFrame:
    """Drop users, then movies, with too few ratings. Each filter runs once, so users may end up below the minimum."""
    if min_user_ratings > 1:
        ratings = _filter_active_users(ratings, min_user_ratings).drop("spare")
    if min_movie_ratings > 1:
        ratings = materialize(ratings)
        ratings = _filter_by_ids(
            ratings,
            _compute_movie_margins(ratings, min_movie_ratings)
            .where("spare >= 0")
            .select("movie_id"),
        )
    return ratings


def compute_k_core(
    ratings: DataFrame, min_user_ratings: int, min_movie_ratings: int
) -> DataFrame:
    """Return the largest subset of ratings in which every user and movie meets its minimum count.

    After the initial filter, each iteration aggregates only the ratings of pruned users and movies, and materializes
    only their ids. Pruning a movie removes fewer than ``min_movie_ratings`` users, so the catalog size bounds both id
    sets, and the remaining ratings are never shuffled or rewritten. The loop converges when no more movies are pruned.
    """
    ratings = materialize(_filter_active_users(ratings, min_user_ratings))
    movie_margins = _compute_movie_margins(ratings, min_movie_ratings)
    pruned_movies = movie_margins.where("spare < 0").select("movie_id")
    prev_pruned_count = None
    pruned_count = pruned_movies.count()
    while pruned_count != prev_pruned_count:
        removals = (
            _filter_by_ids(ratings, pruned_movies).groupBy("user_id", "spare").count()
        )
        pruned_users = materialize(removals.where("count > spare").select("user_id"))
        removals = movie_margins.join(
            _filter_by_ids(ratings, pruned_users).groupBy("movie_id").count(),
            "movie_id",
            "left",
        )
        pruned_movies = materialize(
            removals.where("zeroifnull(count) > spare").select("movie_id")
        )
        prev_pruned_count = pruned_count
        pruned_count = pruned_movies.count()
    return _filter_by_ids(
        _filter_by_ids(ratings, pruned_movies, "left_anti"), pruned_users, "left_anti"
    ).drop("spare")


def filter_most_active(
    ratings: DataFrame, max_users: int | None, max_movies: int | None
) -> DataFrame:
    """Filter ratings to the most active users, then to the movies they rate most often. 0 or None means no limit."""
    for key, limit in (("user_id", max_users), ("movie_id", max_movies)):
        if limit:
            most_active = (
                ratings.groupBy(key).count().orderBy(F.desc("count"), key).limit(limit)
            )
            ratings = _filter_by_ids(ratings, materialize(most_active.select(key)))
    return ratings


def limit_to_cell_budget(
    ratings: DataFrame,
    max_cells: int | None,
    max_users: int | None = None,
    max_movies: int | None = None,
) -> DataFrame:
    """Apply ``filter_most_active``, deriving any limit that is None so that users x movies fits ``max_cells``."""
    if not (max_cells or max_users or max_movies):
        return ratings
    ratings = materialize(ratings)
    if max_cells:
        n_users, n_movies = ratings.agg(
            F.count_distinct("user_id"), F.count_distinct("movie_id")
        ).first()
        if n_users * n_movies > max_cells:
            if max_users is None:
                max_users = min(n_users, math.isqrt(max_cells))
            if max_movies is None:
                max_movies = max(1, max_cells // (max_users or n_users))
    return filter_most_active(ratings, max_users, max_movies)
