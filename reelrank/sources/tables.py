"""Schemas and reader for the input tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "rating_updates": f"{RATINGS_SCHEMA}, received_at timestamp_ntz",
    "movies": "entry_id bigint, movie_id bigint, title string, genres string",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_at bigint",
    "movie_links": "movie_id bigint, imdb_id bigint, tmdb_id bigint",
    "stop_words": "word string",
    "csv_lines": "line_id bigint, folder string, file_name string, line_text string",
    "user_requests": (
        "request_id bigint, user_id bigint, model_name string, top_k int, requested_at timestamp_ntz"
    ),
    "new_profiles": (
        "profile_id bigint, liked_genres array<string>, keywords string, top_k int, created_at timestamp_ntz"
    ),
    "profile_likes": "profile_id bigint, movie_id bigint",
    "outside_scores": "scorer string, user_id bigint, movie_id bigint, score double",
    "served_lists": "recommender string, user_id bigint, slot int, movie_id bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
