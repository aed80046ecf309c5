"""Exploratory analysis of raw data. Ratings are the valid rows before deduplication, so duplicates are counted."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import epoch, text
from reelrank.functions.numeric import round_value
from reelrank.operators.cleaning import PAIR
from reelrank.operators.ordering import with_running_totals
from reelrank.runtime import run_concurrently, materialize, create_literal_df, union_all

# The head of the long-tail distribution is the top 1 / HEAD_DIVISOR of movies by rating count.
HEAD_DIVISOR = 5
RATING_BINS, COUNT_BINS = 10, 50


def build_matrix_cells(ratings: DataFrame) -> DataFrame:
    """Return the observed cells of the user-movie matrix, averaging duplicate ratings of a pair."""
    return ratings.groupBy(*PAIR).agg(
        F.avg("rating").alias("rating"), F.count("*").alias("rating_count")
    )


def build_matrix_corner(ratings: DataFrame, size: int = 50) -> DataFrame:
    """Return the dense, zero-filled submatrix for the ``size`` lowest user ids and ``size`` lowest movie ids."""

    def get_lowest_ids(key: str) -> list[int]:
        return [
            row[key] for row in ratings.select(key).distinct().orderBy(key).take(size)
        ]

    user_ids, movie_ids = run_concurrently(
        ratings.sparkSession,
        [lambda: get_lowest_ids("user_id"), lambda: get_lowest_ids("movie_id")],
    )
    rows = create_literal_df(
        ratings.sparkSession, enumerate(user_ids), "row_index int, user_id bigint"
    )
    grid = rows.select(
        "*",
        F.posexplode(F.lit(movie_ids).cast("array<bigint>")).alias(
            "column_index", "movie_id"
        ),
    )
    observed_cells = build_matrix_cells(
        ratings.where(
            F.col("user_id").isin(user_ids) & F.col("movie_id").isin(movie_ids)
        )
    )
    cells = grid.join(observed_cells, PAIR, "left")
    return cells.selectExpr(
        *PAIR, "row_index", "column_index", "zeroifnull(rating) as rating"
    )


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    counts = materialize(
        ratings.groupBy("rating").agg(F.count("*").alias("rating_count"))
    )
    return counts.withColumn(
        "percent",
        100 * F.col("rating_count") / counts.agg(F.sum("rating_count")).scalar(),
    )


def compute_long_tail(ratings: DataFrame) -> DataFrame:
    """Rank movies by rating count and compute the cumulative share of ratings at each rank."""
    movies = materialize(
        ratings.groupBy("movie_id").agg(
            F.count("*").alias("rating_count"), F.avg("rating").alias("rating_mean")
        )
    )
    movie_count, rating_count = movies.agg(
        F.count("*"), F.zeroifnull(F.sum("rating_count"))
    ).first()
    increments = {"rank": F.lit(1), "held": F.col("rating_count")}
    return with_running_totals(
        movies, [F.desc("rating_count"), "movie_id"], increments
    ).select(
        *movies.columns,
        "rank",
        F.try_divide("held", F.lit(rating_count)).alias("cumulative_share"),
        (F.col("rank") <= movie_count // HEAD_DIVISOR).alias("in_head"),
    )


def _count_frequencies(ratings: DataFrame) -> DataFrame:
    """Count the ``frequency`` of each ``value`` for three series in a single scan.

    The series are the rating values ('rating') and the rating counts per 'user' and per 'movie'.
    """
    counts = ratings.groupingSets(
        [["rating"], ["user_id"], ["movie_id"]], "rating", *PAIR
    ).count()
    values = counts.selectExpr(
        "case when rating is not null then 'rating' when user_id is not null then 'user' else 'movie' end as series",
        "coalesce(rating, count) as value",
        "if(rating is null, 1L, count) as frequency",
    )
    return materialize(
        values.groupBy("series", "value").agg(F.sum("frequency").alias("frequency"))
    )


def compute_histograms(ratings: DataFrame) -> DataFrame:
    """Compute equal-width histograms of ratings, user activity and movie popularity, including empty bins."""
    frequencies = _count_frequencies(ratings)

    def select_series(
        histogram: str, series: str, num_bins: int, value_expr: str = "value"
    ) -> DataFrame:
        series_df = frequencies.where(F.col("series") == series)
        return series_df.selectExpr(
            f"'{histogram}' as histogram",
            f"{num_bins} as bins",
            f"{value_expr} as value",
            "frequency",
        )

    values = union_all(
        [
            select_series("rating", "rating", RATING_BINS),
            select_series("user_activity", "user", COUNT_BINS),
            select_series("user_activity_log", "user", COUNT_BINS, "log1p(value)"),
            select_series("movie_popularity", "movie", COUNT_BINS),
        ]
    )
    margin = F.expr("if(min(value) = max(value), 0.5d, 0d)")
    bin_specs = values.groupBy("histogram", "bins").agg(
        (F.min("value") - margin).alias("start"),
        ((F.max("value") - F.min("value") + 2 * margin) / F.col("bins")).alias("width"),
    )
    bin_index = F.least(
        F.floor(round_value(F.expr("(value - start) / width"))), F.col("bins") - 1
    ).cast("int")
    binned_values = values.join(bin_specs, ["histogram", "bins"]).groupBy(
        "histogram", bin_index.alias("bin")
    )
    return (
        bin_specs.withColumn("bin", F.expr("explode(sequence(0, bins - 1))"))
        .join(
            binned_values.agg(F.sum("frequency").alias("frequency")),
            ["histogram", "bin"],
            "left",
        )
        .select(
            "histogram",
            "bin",
            round_value(F.expr("start + bin * width")).alias("lower_edge"),
            round_value(F.expr("start + (bin + 1) * width")).alias("upper_edge"),
            F.zeroifnull("frequency").alias("frequency"),
        )
    )


def _compute_series_statistics(frequencies: DataFrame) -> DataFrame:
    """Compute exact statistics per series. Each value spans sorted positions ``last - frequency + 1`` to ``last``."""
    totals = frequencies.groupBy("series").agg(
        F.sum("frequency").alias("size"),
        F.expr("sum(value * frequency) / sum(frequency) as mean"),
    )
    cumulative = with_running_totals(
        frequencies, ["value"], {"last": F.col("frequency")}, ["series"]
    ).join(totals, "series")
    statistics = {
        "median": "(min(value) filter (where last >= size / 2) + min(value) filter (where last > size / 2)) / 2",
        "std": "sqrt(try_divide(sum(frequency * pow(value - mean, 2)), size - 1))",
        "min": "min(value)",
        "max": "max(value)",
        "single_share": "sum(if(value = 1, frequency, 0)) / size",
        "high_share": "sum(if(value >= 4, frequency, 0)) / size",
        "head_total": f"sum(value * greatest(0, least(frequency, last - size + size div {HEAD_DIVISOR})))",
    }
    return cumulative.groupBy("series", "size", "mean").agg(
        *[F.expr(sql).alias(name) for name, sql in statistics.items()]
    )


def summarize_dataset(
    ratings: DataFrame, movies: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return a one-row summary of size, sparsity, rating values, user activity, long tail, genres and tags."""
    statistics = _compute_series_statistics(_count_frequencies(ratings))
    pivoted = statistics.agg(
        *[
            F.first(
                F.when(F.col("series") == series, F.struct(*statistics.columns)),
                ignorenulls=True,
            ).alias(name)
            for series, name in (
                ("rating", "ratings"),
                ("user", "users"),
                ("movie", "movies"),
            )
        ]
    )
    genre_count = F.size(text.split_genres("genres"))
    genre_stats = movies.dropna(subset="genres").agg(
        F.struct(F.avg(genre_count).alias("mean"), F.max(genre_count).alias("max"))
    )
    tags_per_movie = (
        tags.dropna(subset="movie_id").groupBy("movie_id").count().agg(F.avg("count"))
    )
    return pivoted.withColumns(
        {"genres": genre_stats.scalar(), "tags_per_movie": tags_per_movie.scalar()}
    ).selectExpr(
        "zeroifnull(ratings.size) as rating_count",
        "zeroifnull(users.size) as user_count",
        "zeroifnull(movies.size) as movie_count",
        "1 - ratings.size / users.size / movies.size as sparsity",
        "ratings.mean as rating_mean",
        "ratings.median as rating_median",
        "ratings.std as rating_std",
        "ratings.high_share",
        "users.mean as user_mean",
        "users.median as user_median",
        "cast(users.min as bigint) as user_min",
        "cast(users.max as bigint) as user_max",
        "users.single_share as single_user_share",
        "cast(movies.max as bigint) as movie_max",
        "movies.single_share as single_movie_share",
        "movies.head_total / ratings.size as head_share",
        "genres.mean as genres_mean",
        "genres.max as genres_max",
        "tags_per_movie",
    )


def count_movies_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count the cleaned ``movies`` in each genre, and how many of them have ratings."""
    rated_movies = ratings.selectExpr("movie_id", "true as rated").distinct()
    genre = F.explode(F.array_distinct(text.parse_valid_genres("genres"))).alias(
        "genre"
    )
    genres = movies.join(rated_movies, "movie_id", "left").select(genre, "rated")
    return genres.groupBy("genre").agg(
        F.count("*").alias("movie_count"), F.count("rated").alias("catalog_count")
    )


def count_ratings_by_period(ratings: DataFrame, period: Column) -> DataFrame:
    """Count ratings per ``period``, an expression over ``rated_at``."""
    return (
        ratings.where(epoch.is_valid_epoch("rated_at"))
        .groupBy(period)
        .agg(F.count("*").alias("rating_count"))
    )


def estimate_yearly_stats(ratings: DataFrame) -> DataFrame:
    """Estimate yearly distinct counts and median rating with fixed-size sketches, in one pass with no large shuffle.

    With 2^14 HyperLogLog registers, the standard error of a distinct count is 0.8 percent.
    """

    def estimate_distinct(column: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, 14))

    valid_ratings = ratings.where(epoch.is_valid_epoch("rated_at"))
    return valid_ratings.groupBy(
        F.year(epoch.utc_date("rated_at")).alias("rating_year")
    ).agg(
        F.count("*").alias("rating_count"),
        estimate_distinct("user_id").alias("user_count"),
        estimate_distinct("movie_id").alias("movie_count"),
        estimate_distinct(F.xxhash64(*PAIR)).alias("pair_count"),
        F.percentile_approx("rating", 0.5, 1000).alias("median_rating"),
    )


def extract_tag_occurrences(tags: DataFrame) -> DataFrame:
    """Return the normalized ``tag`` of each row, dropping blank tags."""
    return tags.select(text.normalize_tag("tag").alias("tag")).where("tag != ''")


def count_tags(tags: DataFrame) -> DataFrame:
    """Count occurrences of each normalized tag. Raw tags are pre-aggregated so each is normalized only once."""
    variant_counts = (
        tags.groupBy("tag")
        .count()
        .select(text.normalize_tag("tag").alias("tag"), "count")
    )
    counts = variant_counts.groupBy("tag").agg(
        F.expr("sum(count) filter (where tag != '') as tag_count")
    )
    return counts.dropna(subset="tag_count")


def find_frequent_tags(tags: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find tags with a relative frequency of at least ``min_support``, using a fixed-size frequent-items sketch.

    The sketch error is below 5% of ``min_support``, so a threshold at 90% of it keeps every frequent tag
    and excludes any tag below 80% of it.
    """
    threshold = 0.9 * min_support
    max_items_tracked = math.ceil(70 / min_support)
    sketch_result = extract_tag_occurrences(tags).selectExpr(
        "count(*) as uses",
        f"approx_top_k(tag, {math.ceil(2 / min_support)}, {max_items_tracked}) as leaders",
    )
    top_tags = sketch_result.select(
        "uses", F.inline("leaders").alias("tag", "tag_count")
    )
    return top_tags.where(F.col("tag_count") >= threshold * F.col("uses")).drop("uses")
