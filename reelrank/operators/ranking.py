"""Build ranked lists from ``user_id, movie_id, score`` rows: scale scores, exclude seen movies, keep the top k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numeric import is_finite, round_for_ranking
from reelrank.operators.cleaning import PAIR
from reelrank.operators.ordering import top_k_per_group

DEFAULT_TOP_K = 10
LIST_KEY = ["model", "user_id"]


def min_max_scale_scores(scores: DataFrame) -> DataFrame:
    """Min-max scale the scores per model and user. If a group's scores are all equal, they become 0.

    Non-finite scores are treated as 0, and duplicate movies keep their highest score.
    """
    finite_score = F.when(is_finite("score"), F.col("score")).otherwise(0.0)
    # Halving is exact and prevents overflow when subtracting two very large scores.
    deduped = (
        scores.dropna(subset=PAIR)
        .groupBy(*LIST_KEY, "movie_id")
        .agg((F.max(finite_score) / 2).alias("score"))
    )
    window = Window.partitionBy(*LIST_KEY)
    low = F.min("score").over(window)
    high = F.max("score").over(window)
    # Downstream steps all operate per user, so they reuse this partitioning without another shuffle.
    by_user = deduped.repartition("user_id")
    return by_user.withColumn(
        "score",
        F.when(high > low, (F.col("score") - low) / (high - low)).otherwise(0.0),
    )


def exclude_seen_movies(scores: DataFrame, histories: DataFrame) -> DataFrame:
    """Drop the scores of movies already in the user's ``history``."""
    seen = histories.selectExpr("user_id as viewer_id", "history.keys as seen")
    return scores.join(
        seen,
        F.expr("user_id = viewer_id and array_contains(seen, movie_id)"),
        "left_anti",
    )


def collect_top_k_lists(scores: DataFrame, k: int) -> DataFrame:
    """Return one row per model and user, with the top ``k`` movies and their scores as ``items``."""
    top_k = top_k_per_group(
        scores, LIST_KEY, [round_for_ranking(F.col("score")).desc(), "movie_id"], k
    )
    items = F.expr(
        "sort_array(collect_list(struct(rank, struct(movie_id, score) as item))).item as items"
    )
    return top_k.groupBy(*LIST_KEY).agg(items)


def with_global_top_k(
    users: DataFrame, excluded: Column, scores: DataFrame, k: int
) -> DataFrame:
    """Add ``items``: the top ``k`` movies not in ``excluded``, ranked by ``scores`` shared by all users.

    With n movies excluded, the result lies within the top n + k. Users are therefore never shuffled: they all read
    the same prefix of the ranking, which is only ``k`` longer than the longest existing ``excluded`` array.
    """
    max_excluded = users.agg(F.zeroifnull(F.max(F.size(excluded)))).first()[0]
    sort_key = F.struct(-round_for_ranking(F.col("score")), "movie_id", "score")
    ranked = (
        scores.orderBy(sort_key)
        .limit(max_excluded + k)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("head"))
    )
    prefix = ranked.selectExpr(
        "struct(head.movie_id as movie_id, head.score as score)"
    ).scalar()
    prefix_cols = {
        f"_{name}s": F.slice(prefix[name], F.lit(1), F.size(excluded) + k)
        for name in ("movie_id", "score")
    }

    def build_item(movie_id: Column) -> Column:
        score = F.element_at(
            "_scores", F.array_position("_movie_ids", movie_id).cast("int")
        )
        return F.struct(movie_id.alias("movie_id"), score.alias("score"))

    items = F.transform(
        F.slice(F.array_except("_movie_ids", excluded), 1, k), build_item
    )
    return users.withColumns(prefix_cols).select(*users.columns, items.alias("items"))


def explode_ranked_lists(lists: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item, with a 1-based ``rank``."""
    key_cols = [name for name in lists.columns if name != "items"]
    # With a non-outer explode, Spark would compute every list a second time just to filter out the empty ones.
    rows = lists.select(
        *key_cols, F.posexplode_outer("items").alias("position", "item")
    ).dropna(subset="position")
    return rows.select(*key_cols, (F.col("position") + 1).alias("rank"), "item.*")


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres``. Both are null if the movie is missing from ``movies``."""
    return df.join(movies.select("movie_id", "title", "genres"), "movie_id", "left")


def get_top_rated(ratings: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` highest ratings with their ``rank``, breaking ties by lowest movie id."""
    return top_k_per_group(ratings, ["user_id"], [F.desc("rating"), "movie_id"], k)
