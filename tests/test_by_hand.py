"""Test jobs on small tables against manually calculated results."""

from __future__ import annotations

from math import log, sqrt

import pytest

from reelrank.plans import (
    exploration,
    features,
    ingestion,
    preparation,
    recommendations,
    served_lists,
)
from tests.support import assert_rows_equal, write_tables

TAG_LINES = [
    "userId,movieId,tag,timestamp",
    '1,2,"a, ""b""",3',
    "",
    ",2, ",
    "1,,lost,3",
    "1,2,x,soon",
]
LINK_LINES = ["movieId,imdbId,tmdbId", "1,007, +8 ", ",,", "2", "3,tt1,4", "4,5,6,7"]
FILE_LINES = [("tags.csv", line) for line in TAG_LINES] + [
    ("links.csv", line) for line in LINK_LINES
]
TABLES = {
    "ratings": [
        *[(1, 10, 5.0, 1), (1, 20, 3.0, 2), (1, 30, 4.0, 3)],
        *[(2, 10, 2.0, 1), (2, 10, 4.0, 2), (2, 20, 1.0, 3)],
        *[
            (3, 10, 3.0, 1),
            (3, 20, float("nan"), 2),
            (4, 40, 2.0, 1),
            (4, 50, 3.0, 1),
            (None, 10, 5.0, 1),
        ],
    ],
    "movies": [
        (1, 10, "Red Lake (1990)", "Drama"),
        (2, 20, "The Lake (2000)", "Drama|Comedy"),
        (3, 30, "Red", "Comedy"),
        (4, 40, "X", ""),
        (5, 10, "Again", "War"),
        (6, None, "No id", None),
    ],
    "movie_tags": [
        (1, 10, "RED", 1),
        (2, 10, " red", 1),
        (1, 99, "x", 1),
        (1, None, "x", 1),
    ],
    "movie_links": [(10, 1, 1), (10, 1, 1), (None, 2, 2), (77, 3, 3)],
    "stop_words": [("the",)],
    "served_lists": [
        ("a", 1, 1, 10),
        ("a", 1, 2, 20),
        ("a", 1, 3, 10),
        ("a", 2, 1, 99),
    ],
    "new_profiles": [
        (1, ["Comedy", "Comedy", "Drama"], "LAK red", None, None),
        (2, None, None, None, None),
    ],
    "profile_likes": [(2, 30)],
    "csv_lines": [(line_id, "f", *line) for line_id, line in enumerate(FILE_LINES)],
}

# The weighted rating uses the training mean of 3 as its prior, with a weight of 1.8 ratings.
WEIGHTED_RATINGS = {
    10: (12 + 5.4) / 4.8,
    20: (4 + 5.4) / 3.8,
    30: 3.0,
    40: (2 + 5.4) / 2.8,
}
# IDF of terms that occur in two and in one of the four movies, and the L2 norms of the movies' TF-IDF vectors.
IN_TWO, IN_ONE = 1 + log(5 / 3), 1 + log(5 / 2)
VECTOR_NORMS = {
    10: sqrt(7 * IN_TWO**2 + 2 * IN_ONE**2),
    20: sqrt(4 * IN_TWO**2 + IN_ONE**2),
}
VECTOR_NORMS[30] = sqrt(2 * IN_TWO**2 + IN_ONE**2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


def test_dataset_summary_statistics(spark, folder):
    rating_stats = (9, 4, 5, 1 - 9 / 20, 3.0, 3.0, sqrt(1.5), 3 / 9)
    user_stats = (2.25, 2.5, 1, 3, 1 / 4)
    movie_stats = (4, 3 / 5, 4 / 9)
    assert_rows_equal(
        exploration.explore_dataset(spark, folder),
        [(*rating_stats, *user_stats, *movie_stats, 1.2, 2, 1.5)],
    )


def test_exploration_histograms(spark, folder):
    nonempty_bins = {
        "rating": {0: 1, 2: 2, 5: 3, 7: 2, 9: 1},
        "user_activity": {0: 1, 25: 1, 49: 2},
        "user_activity_log": {0: 1, 29: 1, 49: 2},
        "movie_popularity": {0: 3, 16: 1, 49: 1},
    }
    rows = exploration.exploration_histograms(spark, folder).collect()
    assert len(rows) == 160 and all(
        row.frequency == nonempty_bins[row.histogram].get(row.bin, 0) for row in rows
    )
    assert ("rating", 2, 1.8, 2.2, 2) in rows


def test_movie_long_tail(spark, folder):
    expected = [
        (10, 4, 3.5, 1, 4 / 9, True),
        (20, 2, 2.0, 2, 6 / 9, False),
        (30, 1, 4.0, 3, 7 / 9, False),
    ]
    expected += [(40, 1, 2.0, 4, 8 / 9, False), (50, 1, 3.0, 5, 1.0, False)]
    assert_rows_equal(exploration.movie_long_tail(spark, folder), expected)


def test_input_quality_report(spark, folder):
    issues = {
        (table, issue): count
        for table, issue, count in ingestion.input_quality_report(
            spark, folder
        ).collect()
    }
    assert issues.pop(("ratings", "unusable")) == 2 and list(issues.values()) == [1] * 9


def test_activity_segments(spark, folder):
    expected = [
        (3, "low_activity", 1),
        (1, "low_activity", 2),
        (2, "medium_activity", 2),
        (4, "high_activity", 2),
    ]
    assert_rows_equal(preparation.activity_segments(spark, folder), expected)


def test_parses_tag_and_link_csv_lines(spark, folder):
    assert_rows_equal(
        ingestion.read_tags_csv(spark, folder),
        [(1, "f", 1, 2, 'a, "b"', 3), (3, "f", None, 2, " ", None)],
    )
    expected_links = [
        (7, "f", 1, 7, 8),
        (8, "f", None, None, None),
        (9, "f", 2, None, None),
    ]
    assert_rows_equal(ingestion.read_links_csv(spark, folder), expected_links)


def test_tfidf_weights(spark, folder):
    raw_weights = {
        10: {
            "red": 2 * IN_TWO,
            "lake": IN_TWO,
            "drama": IN_TWO,
            "lake drama": IN_TWO,
            "red lake": IN_ONE,
        },
        20: {
            "lake": IN_TWO,
            "drama": IN_TWO,
            "comedy": IN_TWO,
            "lake drama": IN_TWO,
            "drama comedy": IN_ONE,
        },
        30: {"red": IN_TWO, "comedy": IN_TWO, "red comedy": IN_ONE},
    }
    raw_weights[10]["drama red"] = IN_ONE
    expected = [
        (movie, term, weight / VECTOR_NORMS[movie])
        for movie in raw_weights
        for term, weight in raw_weights[movie].items()
    ]
    assert_rows_equal(
        features.tfidf_features(spark, folder).drop("occurrences"), expected
    )


def test_coverage_and_bias_of_served_lists(spark, folder):
    expected = [
        (
            "a",
            2,
            2.5 / 2,
            3 / 2,
            (WEIGHTED_RATINGS[10] + WEIGHTED_RATINGS[20]) / 4,
            1 / 4,
            2 / 4,
        )
    ]
    assert_rows_equal(served_lists.served_coverage_and_bias(spark, folder), expected)


def test_cold_start_score_components(spark, folder):
    similarity_10 = (1 + 2 * IN_TWO**2 / VECTOR_NORMS[30] / VECTOR_NORMS[10]) / (
        2 * sqrt(3)
    )
    similarity_20 = (3 + IN_TWO**2 / VECTOR_NORMS[30] / VECTOR_NORMS[20]) / (
        3 * sqrt(3)
    )
    ranked_components = {
        1: {10: (1 / 3, 0, 1), 20: (1, 0, 1 / 2), 30: (2 / 3, 0, 1 / 2), 40: (0, 0, 0)},
        2: {
            10: (0, similarity_10, 0),
            20: (0, similarity_20, 0),
            30: (0, 0, 0),
            40: (0, 0, 0),
        },
    }
    expected = []
    for profile, movies in ranked_components.items():
        for rank, (movie, components) in enumerate(movies.items(), 1):
            popularity = (
                0.35
                * (WEIGHTED_RATINGS[movie] - WEIGHTED_RATINGS[20])
                / (WEIGHTED_RATINGS[10] - WEIGHTED_RATINGS[20])
            )
            expected.append(
                (
                    profile,
                    rank,
                    movie,
                    sum(components) + popularity,
                    *components,
                    popularity,
                )
            )
    assert_rows_equal(recommendations.recommend_cold_start(spark, folder), expected)
