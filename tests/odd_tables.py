"""Small synthetic input tables covering every data quality issue the jobs are expected to handle."""

from __future__ import annotations

import itertools
import random
import string
from datetime import datetime, timedelta

NAN, INFINITY = float("nan"), float("inf")
LARGE_ID = 2**62

START_EPOCH_SECONDS = 1_700_000_000
SECONDS_PER_DAY = 86_400

USER_IDS = [*range(1, 68), -5, LARGE_ID]
MOVIE_IDS = [*range(100, 144), -7, LARGE_ID + 1]
HOT_MOVIE = 100
UNLISTED_MOVIE = 900
UNRATED_MOVIE = 901

GENRES = ["Action", "Comedy", "Drama", "Sci-Fi", "Horror", "Film-Noir"]
WORDS = [
    "night",
    "river",
    "the",
    "of",
    "Élan",
    "space",
    "ghost",
    "love",
    "war_2",
    "x",
    "東京物語",
    "dark",
    "house",
]
LONG_WORD = "".join(f"{number:03}" for number in range(1000))
MODELS = [
    "popularity",
    "user_cf",
    "item_cf",
    "matrix_factorization",
    "content_based",
    "hybrid",
]


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def _random_rating(rng: random.Random) -> float:
    return rng.choice([0.5, 1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0])


def _generate_ratings(rng: random.Random) -> list[tuple]:
    base_rows = [
        (
            user,
            movie,
            _random_rating(rng),
            START_EPOCH_SECONDS - rng.randrange(40) * 20 * SECONDS_PER_DAY,
        )
        for user in USER_IDS
        for movie in [HOT_MOVIE] * rng.randrange(8)
        + rng.sample(MOVIE_IDS, rng.choice([1, 2, 3, 5, 8, 13, 21]))
    ]
    invalid_rows = [(None, 101, 4.0, 1), (1, None, 4.0, 1)]
    invalid_rows += [
        (1, 101, None, 1),
        (1, UNRATED_MOVIE, NAN, 1),
        (2, 101, INFINITY, 1),
    ]
    out_of_range = [
        (3, 110, 0.0, START_EPOCH_SECONDS),
        (4, 111, -2.0, START_EPOCH_SECONDS),
        (5, 112, 11.25, START_EPOCH_SECONDS),
        (6, 200, 0.0, START_EPOCH_SECONDS),
    ]
    timestamp_edge_cases = [
        (7, 113, 1.0, None),
        (7, 113, 5.0, START_EPOCH_SECONDS),
        (8, 114, 4.5, None),
        (9, 115, 2.0, -5),
        (9, 116, 4.0, LARGE_ID),
    ]
    timestamp_ties = [
        (10, 117, 2.0, START_EPOCH_SECONDS),
        (10, 117, 4.5, START_EPOCH_SECONDS),
        (10, 118, 4.5, START_EPOCH_SECONDS),
    ]
    constant_ratings = [
        (70, movie, 4.0, START_EPOCH_SECONDS) for movie in MOVIE_IDS[:6]
    ]
    low_ratings_only = [
        (71, movie, 1.0 + movie % 3, START_EPOCH_SECONDS) for movie in MOVIE_IDS[:7]
    ]
    zero_sum_ratings = [
        (72, 101, 2.0, START_EPOCH_SECONDS),
        (72, 201, -2.0, START_EPOCH_SECONDS),
        (73, 102, 0.0, START_EPOCH_SECONDS),
    ]
    near_full_coverage = [
        (74, movie, _random_rating(rng), START_EPOCH_SECONDS) for movie in MOVIE_IDS
    ]
    skewed_user_ratings = [(74, MOVIE_IDS[i % 7], 1.0 + i % 5, i) for i in range(450)]
    not_in_catalog = [
        (75, UNLISTED_MOVIE, 5.0, START_EPOCH_SECONDS),
        (11, UNLISTED_MOVIE, 3.5, 5),
        (76, 902, 4.5, START_EPOCH_SECONDS),
    ]
    holdout_only = [(12, 202, 5.0, START_EPOCH_SECONDS + 1)]
    edge_case_movie_ratings = [
        (13 + movie % 9, movie, _random_rating(rng), 9) for movie in range(203, 212)
    ]
    return [
        *base_rows,
        *base_rows[:20],
        *invalid_rows,
        *out_of_range,
        *timestamp_edge_cases,
        *timestamp_ties,
        *constant_ratings,
        *low_ratings_only,
        *zero_sum_ratings,
        *near_full_coverage,
        *skewed_user_ratings,
        *not_in_catalog,
        *holdout_only,
        *edge_case_movie_ratings,
    ]


def _generate_rating_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(260):
        received_at = START_EPOCH_SECONDS + rng.randrange(4 * SECONDS_PER_DAY)
        delay = rng.choice(
            [
                0,
                30,
                5_000,
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 1,
                -SECONDS_PER_DAY,
                -SECONDS_PER_DAY - 1,
                900 * SECONDS_PER_DAY,
            ]
        )
        user = rng.choice([*USER_IDS, 80, 81, 82])
        movie = rng.choice(MOVIE_IDS[:25])
        rows.append(
            (
                user,
                movie,
                _random_rating(rng),
                received_at - delay,
                epoch_to_datetime(received_at + 0.75),
            )
        )
    edge_cases = [
        (None, 101, 4.0, START_EPOCH_SECONDS),
        (1, 101, NAN, START_EPOCH_SECONDS),
        (2, UNRATED_MOVIE, 4.5, None),
        (83, 903, 5.0, START_EPOCH_SECONDS),
        (84, 200, 5.0, START_EPOCH_SECONDS),
        (85, 902, 1.0, START_EPOCH_SECONDS),
    ]
    return [
        *rows,
        *rows[:15],
        *[(*row, epoch_to_datetime(START_EPOCH_SECONDS)) for row in edge_cases],
    ]


def _movies(rng: random.Random) -> list[tuple]:
    base_rows = [
        (
            movie,
            f"{' '.join(rng.sample(WORDS, 3)).title()} ({rng.randrange(1948, 2024)})",
            "|".join(rng.sample(GENRES, rng.randint(1, 4))),
        )
        for movie in [*MOVIE_IDS, UNRATED_MOVIE]
    ]
    edge_cases = [
        (None, "No id (1999)", "Drama"),
        (101, "A second entry (2001)", "Western"),
        (200, None, "Drama"),
        (200, 'Quotes "and", commas \\ too (1987)', None),
        (201, "Glued(1999)", "Drama|Drama|"),
        (202, "Trailing space (2003) ", "drama| Comedy"),
        (203, "No-break\u00a0(1931)", "(no genres listed)"),
        (204, "Range (2006-2007)", ""),
        (205, "A", ""),
        (206, "", "Action"),
        (207, "Line\nbreak\t(1975)", "Horror||Action"),
        (208, "Twin (1990)", "Comedy"),
        (209, "Twin (1990)", "Comedy"),
        (210, " Café \U0001f3ac (١٩٩٩)", "Comedy"),
        (211, "Carriage\r\nreturn (2010)\n", "Sci-Fi"),
    ]
    return [(entry_id, *row) for entry_id, row in enumerate([*base_rows, *edge_cases])]


def _tags(rng: random.Random) -> list[tuple]:
    base_rows = [
        (
            rng.choice(USER_IDS),
            rng.choice([HOT_MOVIE] * 15 + MOVIE_IDS[:30]),
            " ".join(rng.sample(WORDS, n_words)),
            START_EPOCH_SECONDS,
        )
        for n_words in [1, 2, 3] * 70
    ]
    texts = [
        "  DARK\t",
        "\u3000dark\u00a0",
        "",
        " ",
        "a+b [c]",
        "supercalifragilistic",
        "\U0001f600",
        "Ａ",
        "the of",
    ]
    edge_cases = [
        (1, None, "lost", 1),
        (None, 102, "anonymous", None),
        (1, 103, None, 1),
        (1, 205, " ", 1),
        (1, 999, "x", 1),
    ]
    edge_cases.append((3, 105, LONG_WORD, 1))
    return [
        *base_rows,
        *base_rows[:9],
        *[(2, 101, text, START_EPOCH_SECONDS) for text in texts],
        (3, 104, "long word " * 300, 1),
        *edge_cases,
    ]


def _generate_profiles(rng: random.Random) -> list[tuple]:
    base_rows = [
        (
            rng.sample(GENRES, rng.randrange(5)),
            " ".join(rng.sample(WORDS, rng.randrange(3))),
            rng.randint(5, 30),
        )
        for _ in range(14)
    ]
    edge_cases = [
        (None, None, None),
        ([], " \u00a0\t", 5),
        (["Drama", None, "Drama", "DRAMA", "Opera", ""], "NIGHT night\u3000ive", 30),
        (["(no genres listed)"], "a+b [c] .* | (19", 7),
        (["Comedy"], "supercalifragilistic supercalifragilisticX ercalifragilist", 0),
        (["Action"], "e", 31),
        (
            None,
            " ".join(
                [
                    *string.ascii_lowercase,
                    *map("".join, itertools.product("aeghilorstv", repeat=2)),
                ]
            ),
            10,
        ),
        (None, f"{LONG_WORD[1500:1600]} {LONG_WORD[-3:]} {LONG_WORD[:20]}x", 10),
    ]
    return [
        (
            profile_id,
            *row,
            epoch_to_datetime(START_EPOCH_SECONDS + profile_id % 3 * SECONDS_PER_DAY),
        )
        for profile_id, row in enumerate([*base_rows, *edge_cases])
    ]


def _generate_served_recommendations(rng: random.Random) -> list[tuple]:
    base_rows = [
        (
            recommender,
            user,
            rng.randint(1, 14),
            rng.choice([*MOVIE_IDS[:25], UNLISTED_MOVIE, 205]),
        )
        for recommender, user in itertools.product(["alpha", "Beta", "gamma"], USER_IDS)
        for _ in range(rng.choice([0, 1, 2, 10, 16]))
    ]
    duplicate_recommender_rows = [
        ("alpha again", *row[1:]) for row in base_rows if row[0] == "alpha"
    ]
    low_coverage_rows = [("rare", user, 1, HOT_MOVIE) for user in USER_IDS[:4]]
    return [
        *base_rows,
        *duplicate_recommender_rows,
        *low_coverage_rows,
        ("alpha", None, 1, 101),
        ("alpha", 1, 1, None),
        ("unknowns", 1, 1, 999),
    ]


def _generate_csv_lines() -> list[tuple]:
    # The malformed lines are intentional.
    ratings = [
        "1,10,4.0,100",
        "",
        "1,10,4.0,100",
        " 2 ,+11, .5 ,",
        '"3","012","3.50"',
        "4,13,5.,-7",
    ]
    bad_ratings = [
        "#5,1,1,1",
        "6;1;1;1",
        "7,1,good,1",
        "7,1,1e1,1",
        "7,1,4,1,1",
        "7,,4,1",
        '7,"1,4,1',
    ]
    bad_ratings += [f"{2**63},1,4,1", "7,1,4,1.5", "7,1\n,4", " "]
    movies = ['1,"Up, Down (1999)",A|B', '2,"Say ""hi""",', "3,Plain", '4,"",A']
    movies += ['5,Mid"quote,A', '6,"a"b,A', "x,T,A", "7, é ,A,"]
    tags = [
        "1,2,Funny,3",
        ',2," ",',
        '1,2,"a,b"',
        "1,,x,1",
        "1,2,,1",
        "u,2,x,1",
        "1,2,x,soon",
        "1,2,x\ry,1",
    ]
    links = ["1,0114709,862", ",,", "2", "3,tt1,4", "4,5,6,7", "movieId,imdbId,tmdbId"]
    full_export = {
        "ratings.csv": [
            "\ufeffuserId,movieId,rating,timestamp",
            *ratings,
            *bad_ratings,
        ],
        "movies.csv": ["movieId,title,genres", *movies],
        "tags.csv": ["userId,movieId,tag,timestamp", *tags],
        "links.csv": ["movieId,imdbId,tmdbId", *links],
    }
    folders = {
        "whole": {**full_export, "README.txt": ["About", "this export"]},
        "no time/100% +": {
            **full_export,
            "ratings.csv": [
                "userId,movieId,rating",
                "1,2,3",
                "1,2,3,4",
                "bad",
                "",
                "1,3,4.5",
            ],
        },
        "_bare": {
            "ratings.csv": ["", "1,2,3"],
            "movies.csv": ["header"],
            "tags.csv": [""],
            "links.csv": ["h", ""],
        },
        "partial": {
            "ratings.csv": full_export["ratings.csv"],
            "Movies.csv": full_export["movies.csv"],
        },
        "strays": {"notes.txt": ["a", "b"]},
    }
    lines = [
        (folder, name, line)
        for folder, files in folders.items()
        for name in files
        for line in files[name]
    ]
    return [(7 * i - 100, *line) for i, line in enumerate(lines)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    request_users = [*USER_IDS[:20], 70, 71, 72, 74, 75, 999]
    list_sizes = [5, 10, 30, None]
    requests = [
        (user, model, rng.choice(list_sizes))
        for user in request_users
        for model in rng.sample([*MODELS, None], 6)
    ]
    requests += [
        (None, "hybrid", 5),
        (1, "Hybrid", 5),
        (1, "hybrid", 0),
        (1, "hybrid", 31),
        (999, None, None),
    ]
    requests = [
        (
            request_id,
            *row,
            epoch_to_datetime(START_EPOCH_SECONDS + request_id % 3 * SECONDS_PER_DAY),
        )
        for request_id, row in enumerate(requests)
    ]
    edge_case_scores = [1.0, None, NAN, -INFINITY]
    scores = [
        (
            scorer,
            user,
            rng.choice([*MOVIE_IDS, 999]),
            rng.choice([rng.uniform(-9, 9)] * 9 + edge_case_scores),
        )
        for scorer, user in itertools.product(["net", "Net"], [*USER_IDS[:12], 74, 999])
        for _ in range(rng.choice([1, 3, 30]))
    ]
    tables = {
        "ratings": _generate_ratings(rng),
        "rating_updates": _generate_rating_updates(rng),
        "movies": _movies(rng),
        "movie_tags": _tags(rng),
        "movie_links": [
            (100, 1, 2),
            (100, 1, 2),
            (101, None, None),
            (None, 3, 4),
            (999, 5, 6),
        ],
        "stop_words": [("the",), ("of",), ("no",)],
        "csv_lines": _generate_csv_lines(),
        "user_requests": [*requests, *requests[:5]],
        "new_profiles": _generate_profiles(rng),
        "profile_likes": [
            *[(rng.randrange(10), rng.choice(MOVIE_IDS[:12])) for _ in range(25)],
            *[(15, None), (16, UNRATED_MOVIE), (17, 205), (18, 208), (99, 101)],
        ],
        "outside_scores": [
            *scores,
            ("net", None, 101, 1.0),
            ("flat", 1, 130, 2.0),
            ("flat", 1, 131, 2.0),
        ],
        "served_lists": _generate_served_recommendations(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
