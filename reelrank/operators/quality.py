"""Data quality metrics: counts of the raw input rows that cleaning will drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators import cleaning
from reelrank.runtime import union_all

UNUSABLE = "unusable"
SUPERSEDED = "superseded"
UNKNOWN_MOVIE = "unknown_movie"


def count_input_issues(
    ratings: DataFrame, movies: DataFrame, tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one ``row_count`` per table and issue, including zero counts.

    ``unusable`` rows lack a required value, ``superseded`` rows duplicate the key of another valid row, and
    ``unknown_movie`` rows reference a movie that has no valid record.
    """
    known_movies = (
        movies.where(cleaning.is_valid_movie())
        .select("movie_id", F.lit(True).alias("known"))
        .distinct()
    )

    def count_issues(
        table_name: str,
        df: DataFrame,
        is_valid: Column,
        key_cols: Sequence[str],
        issues: Sequence[str],
    ):
        per_key = df.groupBy(is_valid.alias("usable"), *key_cols).agg(
            F.count("*").alias("rows")
        )
        # Aggregate per movie before the join so that popular movies cannot skew it.
        per_movie = per_key.groupBy("usable", "movie_id").agg(
            F.sum("rows").alias("rows"), F.count("*").alias("keys")
        )
        totals = per_movie.join(known_movies, "movie_id", "left").selectExpr(
            f"zeroifnull(sum(rows) filter (where not usable)) as {UNUSABLE}",
            f"zeroifnull(sum(rows - keys) filter (where usable)) as {SUPERSEDED}",
            f"zeroifnull(sum(rows) filter (where usable and known is null)) as {UNKNOWN_MOVIE}",
        )
        return totals.unpivot(
            [F.lit(table_name).alias("table_name")], list(issues), "issue", "row_count"
        )

    all_issues = [UNUSABLE, SUPERSEDED, UNKNOWN_MOVIE]
    return union_all(
        [
            count_issues(
                "ratings",
                ratings,
                cleaning.is_valid_rating(),
                cleaning.PAIR,
                all_issues,
            ),
            count_issues(
                "movies",
                movies,
                cleaning.is_valid_movie(),
                ["movie_id"],
                [UNUSABLE, SUPERSEDED],
            ),
            count_issues(
                "movie_tags",
                tags,
                cleaning.is_valid_tag(),
                ["movie_id"],
                [UNUSABLE, UNKNOWN_MOVIE],
            ),
            count_issues(
                "movie_links",
                links,
                F.col("movie_id").isNotNull(),
                ["movie_id"],
                all_issues,
            ),
        ]
    )
