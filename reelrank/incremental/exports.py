"""Incrementally prepare tables from a growing directory of CSV exports. Each export is an independent dataset."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import cleaning, splits
from reelrank.runtime import run_concurrently, materialize, create_literal_df, union_all
from reelrank.saved_store import PROCESSED_TABLE_SCHEMAS
from reelrank.sources import csv_folders, csv_records, files, sinks
from reelrank.sources.csv_records import FILE_NAMES, CSV_FORMATS
from reelrank.sources.range_tables import TableFolder
from reelrank.sources.tables import RATINGS_SCHEMA, SCHEMAS

log = logging.getLogger(__name__)

TABLE_SCHEMAS = {
    "catalog": f"folder string, {PROCESSED_TABLE_SCHEMAS['movies_clean']}",
    "ratings_train": f"folder string, {RATINGS_SCHEMA}",
    "ratings_test": f"folder string, {RATINGS_SCHEMA}",
    "quarantine": f"{SCHEMAS['csv_lines']}, reason string",
}
_FOLDERS_SCHEMA = (
    "folder string, complete boolean, quarantined_lines bigint, loaded_ratings bigint, train_ratings bigint,"
    " test_ratings bigint, user_count bigint, rating_mean double, catalog_movies bigint, tagged_movies bigint,"
    " missing_files array<string>, stamp bigint, load bigint"
)


class PreparedExports:
    """Incrementally loaded export tables, as defined in ``TABLE_SCHEMAS``.

    Each run writes new and changed exports as one load, then commits it by updating the load ID of those folders.
    Readers see the previous loads until the commit, so an interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self._loads = f"{output_dir}/loads"
        self._tables = TableFolder(spark, output_dir)
        self.folders = self._tables.table(
            "folders", _FOLDERS_SCHEMA, ["folder"], F.xxhash64("folder")
        )

    def table(self, name: str) -> DataFrame:
        """Return the current rows of a table in ``TABLE_SCHEMAS``, across all folders."""
        current_loads = self.folders.read().select("folder", "load")
        paths = [
            f"{self._loads}/{name}/{load_id}.parquet"
            for (load_id,) in current_loads.select("load").distinct().collect()
        ]
        if not paths:
            return create_literal_df(self.spark, [], TABLE_SCHEMAS[name])
        df = self.spark.read.schema(f"{TABLE_SCHEMAS[name]}, load bigint").parquet(
            *paths
        )
        return df.join(current_loads, ["folder", "load"], "left_semi").select(
            *df.drop("load").columns
        )

    def take_up(self, root: str) -> None:
        """Ingest the exports at or under ``root`` that were added, completed or changed since the last run.

        Exports are keyed by their path relative to ``root``, so ``2023/export`` and ``2024/export`` are distinct.
        """
        spark = self.spark
        load_id = self.folders.read().selectExpr("zeroifnull(max(load) + 1)").first()[0]
        files_df = materialize(_list_files(spark, root))
        is_required = F.col("file_name").isin(FILE_NAMES)
        present_files = F.collect_set(F.when(is_required, F.col("file_name")))
        folders_df = files_df.groupBy("folder").agg(
            F.array_except(F.lit(FILE_NAMES), present_files).alias("missing_files"),
            F.zeroifnull(
                F.bit_xor(F.when(is_required, F.xxhash64("path", "stamp")))
            ).alias("stamp"),
        )
        changed_df = folders_df.join(
            self.folders.read(), ["folder", "stamp"], "left_anti"
        )
        changed_df = materialize(
            changed_df.withColumn("complete", F.size("missing_files") == 0)
        )
        if changed_df.isEmpty():
            return

        paths = (
            files_df.where(is_required)
            .join(changed_df.where("complete"), "folder", "left_semi")
            .select("path")
        )
        paths = [files.to_literal_path(row.path) for row in paths.collect()]
        lines = (
            csv_folders.read_lines(spark, paths, root)
            if paths
            else create_literal_df(spark, [], SCHEMAS["csv_lines"])
        )
        stats_df = self._load(csv_records.data_lines(lines), load_id)
        count_columns = stats_df.drop("folder", "rating_mean").columns
        summary_df = materialize(
            changed_df.join(stats_df, "folder", "left").fillna(0, count_columns)
        )
        self._tables.upsert(
            {self.folders: summary_df.withColumn("load", F.lit(load_id).cast("bigint"))}
        )

        for folder, missing_files in (
            summary_df.where("loaded_ratings = 0")
            .select("folder", "missing_files")
            .toLocalIterator()
        ):
            log.warning(
                "The export %s has no %s.",
                folder,
                ", ".join(missing_files) or "usable rating",
            )

    def _load(self, lines: DataFrame, load_id: int) -> DataFrame:
        """Parse the CSV data lines, write the output tables and return per-folder statistics of the written data."""
        parse_tasks = [
            functools.partial(csv_records.parse_records, lines, file_format)
            for file_format in CSV_FORMATS
        ]
        ratings, movies, tags, links = run_concurrently(self.spark, parse_tasks)
        ratings_df = _qualify_ids(ratings.accepted)
        split_df = materialize(
            _unqualify_ids(splits.hold_out_latest(cleaning.latest_ratings(ratings_df)))
        )
        movies_df = cleaning.deduplicate_movies(
            _qualify_ids(movies.accepted).withColumnRenamed("line_id", "entry_id")
        )
        tags_df = cleaning.deduplicate_tags(_qualify_ids(tags.accepted))
        tables = {
            "catalog": _unqualify_ids(
                cleaning.with_tag_text(
                    cleaning.filter_rated_movies(movies_df, ratings_df), tags_df
                )
            ),
            "ratings_train": split_df.where("split = 'train'").drop("split"),
            "ratings_test": split_df.where("split = 'test'").drop("split"),
            "quarantine": union_all(
                records.quarantined for records in (ratings, movies, tags, links)
            ),
        }

        def write_table(name: str) -> DataFrame:
            df = tables[name].withColumn("load", F.lit(load_id).cast("bigint"))
            return sinks.save_parquet(
                df, f"{self._loads}/{name}", str(load_id)
            ).withColumn("part", F.lit(name))

        written_dfs = run_concurrently(
            self.spark, [functools.partial(write_table, name) for name in tables]
        )
        combined_df = union_all(
            [
                *written_dfs,
                ratings.accepted.select("folder", F.lit("loaded").alias("part")),
            ]
        )
        return combined_df.groupBy("folder").agg(
            F.expr("count_if(part = 'quarantine') as quarantined_lines"),
            F.expr("count_if(part = 'loaded') as loaded_ratings"),
            F.expr("count_if(part = 'ratings_train') as train_ratings"),
            F.expr("count_if(part = 'ratings_test') as test_ratings"),
            F.expr("count(distinct user_id) as user_count"),
            F.expr("avg(rating) as rating_mean"),
            F.expr("count_if(part = 'catalog') as catalog_movies"),
            F.expr("count_if(tag_text != '') as tagged_movies"),
        )


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file's ``path``, ``folder``, ``file_name`` and ``stamp``. Empty files are listed with a null stamp."""
    input_files = spark.read.option("recursiveFileLookup", True).text(root).inputFiles()
    paths = create_literal_df(spark, zip(input_files), "path string").select(
        F.regexp_replace("path", ":///", ":/").alias("path")
    )
    return csv_folders.with_file_columns(
        paths.join(files.list_files(spark, root), "path", "left"), root
    )


def _qualify_ids(df: DataFrame) -> DataFrame:
    """Turn each ID into a (folder, id) composite key, so all exports can be cleaned together without ID collisions."""
    id_columns = [name for name in cleaning.PAIR if name in df.columns]
    return df.withColumns(
        {name: F.struct("folder", F.col(name).alias("id")) for name in id_columns}
    ).drop("folder")


def _unqualify_ids(df: DataFrame) -> DataFrame:
    flat_columns = [
        F.col(f"{name}.id").alias(name) if name in cleaning.PAIR else name
        for name in df.columns
    ]
    return df.select("movie_id.folder", *flat_columns)
