"""Test cleaning, filtering, splitting and feature engineering on small, manually verifiable inputs."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.functions import text
from reelrank.operators import cleaning, content, ordering, popularity, scope, splits
from reelrank.runtime import create_literal_df
from tests.support import assert_rows_equal, session_with_config, table


def pairs(spark, user_movies: dict[int, list[int]]):
    return table(
        spark,
        "ratings",
        [
            (user, movie, 4.0, 0)
            for user, movies in user_movies.items()
            for movie in movies
        ],
    )


def make_catalog_df(spark, *movies: tuple):
    return cleaning.deduplicate_movies(
        table(spark, "movies", [(n, n, *movie) for n, movie in enumerate(movies, 1)])
    )


@pytest.fixture(scope="module")
def many_partitions(spark):
    """Return a session with AQE coalescing disabled, so even small inputs span several partitions."""
    return session_with_config(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )


def test_deduplication_keeps_latest_then_highest_rating_with_null_timestamp_as_latest(
    spark,
):
    rows = [
        *[(1, 10, 5.0, 100), (1, 10, 2.0, 200)],
        *[(1, 11, 3.0, 100), (1, 11, 4.5, 100), (1, 11, 4.5, 100)],
        *[(1, 12, 1.0, None), (1, 12, 5.0, 2**63 - 1)],
        *[
            (1, 13, 0.0, 1),
            (1, 13, math.nan, 2),
            (1, 13, -math.inf, 3),
            (1, 13, None, 4),
        ],
        *[(None, 10, 4.0, 1), (1, None, 4.0, 1)],
    ]
    deduplicated_df = cleaning.latest_ratings(table(spark, "ratings", rows))
    expected = [
        (1, 10, 2.0, 200),
        (1, 11, 4.5, 100),
        (1, 12, 1.0, None),
        (1, 13, 0.0, 1),
    ]
    assert_rows_equal(deduplicated_df, expected)
    assert_rows_equal(cleaning.latest_ratings(deduplicated_df), expected)


def test_casts_string_ratings_and_uses_row_order_when_timestamp_is_missing(spark):
    rows = [("1", "10", "5"), ("1", "10", "2.5"), ("1", "11", "good"), ("x", "10", "4")]
    raw_df = create_literal_df(
        spark, rows, "user_id string, movie_id string, rating string"
    )
    assert_rows_equal(
        cleaning.latest_ratings(cleaning.cast_ratings(raw_df)).drop("rated_at"),
        [(1, 10, 2.5)],
    )


def test_extracts_release_year_only_from_title_suffix(spark):
    cases = [
        ("Paper Moon (1995)", 1995, "Paper Moon"),
        ("Glued(1999)", 1999, "Glued(1999)"),
        ("Padded (2001) ", 2001, "Padded (2001) "),
        ("Wide\u3000\t(1931)", 1931, "Wide"),
        ("Twice (1960) (1998)", 1998, "Twice (1960)"),
        ("Series (2006-2007)", None, "Series (2006-2007)"),
    ]
    movies = make_catalog_df(spark, *[(title, None) for title, _, _ in cases])
    assert_rows_equal(
        movies.select("title", "release_year", "clean_title", "genres"),
        [(*c, text.NO_GENRES) for c in cases],
    )


def test_tags_are_lowercased_by_unicode_rules_and_sorted_by_code_point(spark):
    tags = ["ΟΔΟΣ", " Éclair ", "éclair", "\U0001f600", "Ａ", "two  words", "\t"]
    rows = [*[(1, 1, tag, 0) for tag in tags], (1, 2, " ", 0), (1, None, "lost", 0)]
    tag_text_df = cleaning.aggregate_tag_text(
        cleaning.deduplicate_tags(table(spark, "movie_tags", rows))
    )
    assert_rows_equal(
        tag_text_df, [(1, "two  words éclair οδος ａ \U0001f600", 5), (2, "", 0)]
    )


def test_trimming_and_splitting_use_same_whitespace_characters(spark):
    characters = create_literal_df(
        spark, zip(map(chr, range(1, 0x3100))), "character string"
    )
    assert_rows_equal(
        characters.where(text.normalize_tag("character") == ""), zip(text.WHITE_SPACE)
    )
    assert_rows_equal(
        characters.where(F.size(text.distinct_words("character")) == 0),
        zip(text.WHITE_SPACE),
    )


def test_holdout_requires_three_ratings_including_a_high_rating(spark):
    rows = [
        *[(1, 10, 4.5, 1), (1, 20, 5.0, 2), (1, 30, 3.0, 3)],
        *[(2, 10, 5.0, 1), (2, 20, 5.0, 2)],
        *[(3, 10, 3.5, 1), (3, 20, 1.0, 2), (3, 30, 2.0, 3)],
        *[(4, 10, 4.0, 7), (4, 30, 4.0, 7), (4, 20, 4.0, 7)],
        *[(5, 10, 4.0, None), (5, 20, 5.0, 9), (5, 30, 5.0, 8)],
    ]
    split_df = splits.hold_out_latest(table(spark, "ratings", rows))
    assert_rows_equal(
        split_df.where("split = 'test'").select("user_id", "movie_id"),
        [(1, 20), (4, 30), (5, 10)],
    )
    assert_rows_equal(split_df.drop("split"), rows)


def test_folds_are_assigned_round_robin_in_time_order(spark):
    rows = [
        (1, movie, 4.0, rated_at)
        for movie, rated_at in [(10, None), (11, 5), (12, 1), (13, 5)]
    ]
    fold_assignments = splits.assign_folds(table(spark, "ratings", rows), 3)
    assert_rows_equal(
        fold_assignments.select("movie_id", "fold"),
        [(12, 0), (11, 1), (13, 2), (10, 0)],
    )


def test_shuffled_folds_depend_on_seed_but_not_on_partitioning(spark):
    ratings = pairs(spark, {user: list(range(20)) for user in range(5)})
    fold_assignments = sorted(splits.assign_folds(ratings, seed=42).collect())
    assert (
        sorted(splits.assign_folds(ratings.repartition(7), seed=42).collect())
        == fold_assignments
    )
    assert sorted(splits.assign_folds(ratings, seed=43).collect()) != fold_assignments


@pytest.mark.parametrize("seed", [None, 42])
def test_rejects_fewer_than_two_folds(spark, seed):
    with pytest.raises(ValueError, match="at least two folds"):
        splits.assign_folds(pairs(spark, {1: [1]}), 1, seed)


def test_k_core_prunes_entire_chain_unlike_single_pass_filter(spark):
    core = {101: [1, 2], 102: [1, 2]}
    chain = {user: [user + 1, user + 2] for user in range(1, 5)}
    ratings = pairs(spark, core | chain)
    assert_rows_equal(scope.compute_k_core(ratings, 2, 2), pairs(spark, core))
    assert scope.filter_by_min_ratings(ratings, 2, 2).count() == ratings.count() - 1


def test_cell_budget_recomputes_movie_counts_for_retained_users(spark):
    ratings = pairs(spark, {1: [1, 2, 3], 2: [2, 3, 4], 3: [9], 4: [9], 5: [9]})
    assert_rows_equal(
        scope.limit_to_cell_budget(ratings, 5), pairs(spark, {1: [2, 3], 2: [2, 3]})
    )
    assert_rows_equal(scope.limit_to_cell_budget(ratings, 25), ratings)


def test_running_totals_accumulate_across_partitions_of_hot_key(many_partitions):
    rows = [("hot", n) for n in range(300)] + [("cold", 7), ("warm", 1), ("warm", 2)]
    df = create_literal_df(many_partitions, rows, "key string, n bigint").repartition(5)
    totals = ordering.with_running_totals(
        df, [F.desc("n")], {"place": F.lit(1), "sum": F.col("n")}, ["key"]
    )
    window_values = {
        row: [n for key, n in rows if key == row[0] and n >= row[1]] for row in rows
    }
    assert_rows_equal(
        totals,
        [(*row, len(values), sum(values)) for row, values in window_values.items()],
    )


@pytest.mark.parametrize("inline", [0, content.INLINE_STOP_WORDS])
def test_bigrams_span_stop_words_tags_and_partitions_of_hot_movie(
    many_partitions, monkeypatch, inline
):
    monkeypatch.setattr(content, "RUN_PIECES", 7)
    monkeypatch.setattr(content, "INLINE_STOP_WORDS", inline)
    tags = [f"w{n:03} the" if n % 3 else "the" + "!" * n for n in range(200)]
    tags_df = cleaning.deduplicate_tags(
        table(many_partitions, "movie_tags", [(1, 1, tag, 0) for tag in tags])
    )
    catalog = make_catalog_df(many_partitions, ("Up the Hill (1990)", "Drama|X"))
    result = content.term_occurrences(
        catalog, tags_df, table(many_partitions, "stop_words", [("the",)])
    )
    words = ["up", "hill", "drama", *(f"w{n:03}" for n in range(200) if n % 3)]
    expected = Counter([*words, *map(" ".join, zip(words, words[1:]))])
    assert_rows_equal(result, [(1, term, count) for term, count in expected.items()])


def test_genre_and_year_features(spark):
    catalog = make_catalog_df(
        spark,
        ("A (1995)", "Action|Drama|Action|"),
        ("B (2005)", None),
        ("C (2000)", ""),
        ("D", "x"),
    )
    genres = [(1, "genre__Action", 1), (1, "genre__Drama", 1), (1, "genre_count", 3)]
    assert_rows_equal(
        content.build_genre_features(catalog),
        [*genres, (4, "genre__x", 1), (4, "genre_count", 1)],
    )
    decades = [
        (1, "decade__1990s", 1),
        (2, "decade__2000s", 1),
        (3, "decade__2000s", 1),
    ]
    assert_rows_equal(
        content.build_year_features(catalog),
        [*decades, (2, "recency_score", 1), (3, "recency_score", 0.5)],
    )


def test_weighted_rating_shrinks_toward_global_mean(spark):
    ratings = table(
        spark,
        "ratings",
        [
            (1, 1, 5.0, 0),
            (2, 1, 5.0, 0),
            (3, 1, 5.0, 0),
            (1, 2, 2.0, 0),
            (1, 99, 3.0, 0),
        ],
    )
    catalog = make_catalog_df(spark, ("A", None), ("B", None), ("Unrated", None))
    # The mean of all five ratings is 4, and the 0.6 quantile of the counts 0, 1 and 3 is 1.4.
    expected = [
        (1, 3, 5, (15 + 5.6) / 4.4, 1),
        (2, 1, 2, (2 + 5.6) / 2.4, 0.5),
        (3, 0, 4, 4, 0),
    ]
    assert_rows_equal(
        popularity.compute_popularity_stats(popularity.movie_totals(ratings), catalog),
        expected,
    )
