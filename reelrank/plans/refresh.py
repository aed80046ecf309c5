"""Incremental jobs that apply ``rating_updates`` to stored results.

Each job initializes its state only if ``output_dir`` has none. Reruns are idempotent, even after an interruption:
they resume from the stored state and do not reapply updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.feature_store import FeatureStore
from reelrank.incremental.frozen_models import FrozenModels
from reelrank.incremental.popularity import PopularityTable
from reelrank.incremental.ratings import MergedRatings, merged_histories
from reelrank.operators import cleaning
from reelrank.operators.ranking import explode_ranked_lists
from reelrank.operators.splits import build_rating_histories
from reelrank.plans.preparation import clean_movies, clean_ratings
from reelrank.runtime import run_concurrently, materialize, resolve_output_dir
from reelrank.sources.range_tables import TableFolder
from reelrank.sources.tables import RATINGS_SCHEMA, read_table

_STORED_LISTS_SCHEMA = "user_id bigint, items array<struct<movie_id: bigint, score: double>>, refreshed boolean"


def merge_rating_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily update batches into the stored cleaned ratings and return each rating with its merge status."""
    merged_ratings = MergedRatings(
        spark, resolve_output_dir(spark, output_dir, "merged_ratings")
    )
    if not merged_ratings.table.starts():
        merged_ratings.start(clean_ratings(spark, data_dir))
    merged_ratings.merge(read_table(spark, data_dir, "rating_updates"))
    return merged_ratings.table.read()


def refresh_movie_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the updates to the stored popularity table and return it with the number of ratings added per movie."""
    table = PopularityTable(
        spark,
        resolve_output_dir(spark, output_dir, "popularity"),
        clean_movies(spark, data_dir),
    )
    if not table.is_started:
        table.start(read_table(spark, data_dir, "ratings"))
    return table.apply(read_table(spark, data_dir, "rating_updates"))


def refresh_changed_user_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored item-based lists of users whose ratings changed, without retraining, and return all lists.

    The merged ratings are also stored, so each update batch builds on all previous ones.
    """
    output_path = resolve_output_dir(spark, output_dir, "item_based_lists")
    models = FrozenModels(spark, output_path)
    tables = TableFolder(spark, output_path)
    ratings_table = tables.table("ratings", RATINGS_SCHEMA, cleaning.PAIR)
    lists_table = tables.table("lists", _STORED_LISTS_SCHEMA, ["user_id"])
    if ratings_table.starts():
        recommend = models.item_based()
    else:
        store = FeatureStore.read(spark, data_dir)
        models.save_similarities(store)
        recommend = models.item_based()
        initial_lists = recommend(store.histories).withColumn("refreshed", F.lit(False))
        tables.overwrite({ratings_table: store.ratings, lists_table: initial_lists})

    updates = cleaning.filter_valid_ratings(
        read_table(spark, data_dir, "rating_updates")
    )
    histories = materialize(
        merged_histories(cleaning.latest_ratings(updates), ratings_table.read(updates))
    )
    changed_users = histories.where("is_changed").select("user_id", "history")
    if not changed_users.isEmpty():
        entries = F.inline(F.arrays_zip("history.keys", "history.weights", "times"))
        merged_ratings = (
            ratings_table.beside(histories, changed_users)
            .select("user_id", entries)
            .toDF(*cleaning.RATING_COLUMNS)
        )
        new_lists = materialize(
            recommend(changed_users).withColumn("refreshed", F.lit(True))
        )
        tables.overwrite(
            {
                ratings_table: merged_ratings,
                lists_table: lists_table.with_rows(new_lists),
            }
        )
    return explode_ranked_lists(lists_table.read()).select(
        "user_id", "rank", "movie_id", "score", "refreshed"
    )


def fold_in_updated_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the movie factors, fold in the users who first appear in the updates, and return their recommendations."""
    store = FeatureStore.read(spark, data_dir)
    models = FrozenModels(spark, resolve_output_dir(spark, output_dir, "factors"))
    updates = cleaning.latest_ratings(read_table(spark, data_dir, "rating_updates"))
    new_user_ratings = updates.join(store.histories, "user_id", "left_anti")
    _, histories = run_concurrently(
        spark,
        [
            lambda: models.save_factors(store),
            lambda: build_rating_histories(new_user_ratings),
        ],
    )
    return explode_ranked_lists(models.factor_based()(histories))
