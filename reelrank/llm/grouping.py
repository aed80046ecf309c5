"""Skew-resistant group operations that stay distributed across tasks regardless of group size."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.runtime import materialize, setting

_NUM_SALTS = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately, so they don't accumulate on disk."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add the ``aggregates`` for each row's ``key`` group, keeping only groups that satisfy ``having``.

    A window function would send a hot key to a single task. Instead, rows are partially aggregated before the shuffle,
    and the results are joined back using a salt derived from ``salt_by``. A group's aggregates are replicated only for
    the salts it uses. Rows with a null key are dropped.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    )
    groups = salted.groupBy(key).agg(
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    groups = groups if having is None else groups.where(having)
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.getbit("_salts", salt) == 1,
    )
    return salted.join(
        groups.withColumn("_salt", F.explode(used_salts)), [key, "_salt"]
    ).drop("_salt", "_salts")


def text_precedence() -> Column:
    """Return the deduplication sort key: among rows with the same ``doc_id``, the lowest value is kept."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the first row for each non-null ``doc_id``, ordered by ``text_precedence`` and then ``source``.

    The result is partitioned by id, so a subsequent join on it does not shuffle these rows again.
    """
    sort_keys = [text_precedence(), *({"source"} & set(documents.columns))]
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_keys))
    temp_col = f"place_{uuid.uuid4().hex}"
    return (
        documents.where(F.col("doc_id").isNotNull())
        .withColumn(temp_col, row_number)
        .where(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component`` (smallest reachable node), given edges between ``node`` and ``other``.

    The smallest node of each component is omitted from the output. The algorithm alternates large-star and small-star
    steps (Kiveris et al., 2014), which flattens even a long chain in a logarithmic number of iterations.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbor = F.col("least")

    def select_edges(df: DataFrame, source: Column, target: Column) -> DataFrame:
        return df.select(source.alias("node"), target.alias("other"))

    def with_min_neighbor(df: DataFrame) -> DataFrame:
        return with_group_aggregates(df, "node", "other", least=F.min("other"))

    edges = materialize_and_clean_shuffle(
        select_edges(
            edges.where(node != other), F.greatest(node, other), F.least(node, other)
        ).distinct()
    )
    while not _is_star_forest(edges):
        larger_neighbors = with_min_neighbor(
            edges.union(select_edges(edges, other, node))
        ).where(other > node)
        edges = materialize_and_clean_shuffle(
            select_edges(larger_neighbors, other, F.least(node, min_neighbor))
        )
        new_source = F.when(other == min_neighbor, node).otherwise(other)
        edges = materialize_and_clean_shuffle(
            select_edges(with_min_neighbor(edges), new_source, min_neighbor).distinct()
        )
    return edges.withColumnRenamed("other", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other incident edges."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("other", F.lit(False))
    )
    node_status = endpoints.groupBy("node").agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.where("unsettled").count() == 0
