"""Load an experiment's raw input from Parquet tables or a folder of CSV files."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from reelrank.runtime import once, resolve_output_dir, create_literal_df, union_all
from reelrank.sources import csv_folders, csv_records, files, sinks
from reelrank.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)


class Dataset:
    """Lazily loaded input tables, so a job requires only the tables it reads."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame | None]
    ) -> None:
        self._spark, self._open = spark, load_table

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        movies: DataFrame,
        tags: DataFrame | None = None,
        stop_words: DataFrame | None = None,
    ) -> Dataset:
        tables = {
            "ratings": ratings,
            "movies": movies,
            "movie_tags": tags,
            "stop_words": stop_words,
        }
        return cls(ratings.sparkSession, tables.get)

    @once
    def ratings(self) -> DataFrame:
        return self._open("ratings")

    @once
    def movies(self) -> DataFrame:
        return self._open("movies")

    @once
    def tags(self) -> DataFrame:
        """Movie tags, or an empty DataFrame if the optional table is missing."""
        return self._open("movie_tags") or create_literal_df(
            self._spark, [], SCHEMAS["movie_tags"]
        )

    @once
    def stop_words(self) -> DataFrame:
        """Stop words, defaulting to Spark's English list."""
        custom_words = self._open("stop_words")
        return custom_words or create_literal_df(
            self._spark,
            zip(StopWordsRemover.loadDefaultStopWords("english")),
            "word string",
        )


def read_csv_dataset(
    spark: SparkSession, folder: str, quarantine_dir: str | None = None
) -> Dataset:
    """Read a four-file CSV export. Bad lines are quarantined with their reasons, and a warning logs the location."""
    missing = [
        name
        for name in csv_records.FILE_NAMES
        if not files.exists(spark, f"{folder}/{name}")
    ]
    if missing:
        raise FileNotFoundError(
            f"{folder} has no ratings.parquet, and as a CSV export it lacks {', '.join(missing)}."
        )
    formats = (
        csv_records.RATINGS_FORMAT,
        csv_records.MOVIES_FORMAT,
        csv_records.TAGS_FORMAT,
    )
    paths = [f"{folder}/{file_format.file_name}" for file_format in formats]
    lines = csv_records.data_lines(csv_folders.read_lines(spark, paths, str(folder)))
    ratings, movies, tags = (
        csv_records.parse_records(lines, file_format) for file_format in formats
    )
    bad_lines = union_all(records.quarantined for records in (ratings, movies, tags))
    if num_bad_lines := bad_lines.count():
        quarantine_dir = resolve_output_dir(spark, quarantine_dir, "bad_lines")
        sinks.save_parquet(bad_lines, quarantine_dir, "quarantine")
        log.warning(
            "Set %d bad lines of %s aside in %s/quarantine.parquet.",
            num_bad_lines,
            folder,
            quarantine_dir,
        )
    return Dataset.of(
        ratings.accepted,
        movies.accepted.withColumnRenamed("line_id", "entry_id"),
        tags.accepted,
    )


def read_tables(spark: SparkSession, data_dir: str, **overrides: DataFrame) -> Dataset:
    """Read the Parquet tables in ``data_dir``. DataFrames in ``overrides`` replace the tables of the same name."""
    child_names = files.list_child_names(spark, str(data_dir))

    def load_table(name: str) -> DataFrame | None:
        if name in overrides:
            return overrides[name]
        return (
            read_table(spark, data_dir, name)
            if name == "movies" or f"{name}.parquet" in child_names
            else None
        )

    return Dataset(spark, load_table)


def read_dataset(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> Dataset:
    """Read the Parquet tables in ``data_dir``, falling back to CSV if ``ratings.parquet`` is missing."""
    if files.exists(spark, f"{data_dir}/ratings.parquet"):
        return read_tables(spark, data_dir)
    return read_csv_dataset(spark, data_dir, quarantine_dir)
