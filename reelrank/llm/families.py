"""Detect large families of near-duplicates without pairwise comparisons.

Two sets that share ``a`` and ``b`` shingles with a third set, the pivot, share at least ``a + b - len(pivot)`` with
each other. Testing this lower bound against a Jaccard threshold decomposes into one term per set, its slack: two sets
are linked if their slacks sum to zero or more. The bound holds for any pivot, but the original text is a good choice,
and a majority vote over a small sample of its near-duplicates reconstructs it.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.grouping import materialize_and_clean_shuffle, with_group_aggregates
from reelrank.operators.ordering import top_k_per_group
from reelrank.runtime import create_literal_df

NO_FAMILY = 0

_PIVOT_SAMPLE_SIZE = 15


def find_families(
    hubs: DataFrame,
    with_shingles: Callable[[DataFrame], DataFrame],
    least: Fraction,
    pairwise: bool,
) -> DataFrame:
    """Return ``doc_id``, ``slack`` and ``family`` for each set in ``hubs``, with ``NO_FAMILY`` if no link is proven.

    Each row of ``hubs`` has a ``doc_id``, a high-frequency ``shingle`` (a hub), and ``n_sets``, the number of sets
    containing it. ``with_shingles`` adds the full shingle set to rows with a ``doc_id``. If ``pairwise`` is true, every
    pair in a family has a similarity of ``least`` or more. Otherwise members are only guaranteed to be connected
    through the member closest to the pivot, and may be up to twice as far from the pivot.
    """
    if hubs.isEmpty():
        return create_literal_df(
            hubs.sparkSession, [], "doc_id long, slack long, family long"
        )
    largest_hubs = hubs.groupBy("doc_id").agg(
        F.max(F.struct("n_sets", "shingle")).alias("hub")
    )
    shingle_sets = materialize_and_clean_shuffle(
        with_shingles(largest_hubs.select("doc_id", "hub.*"))
    )

    # Using sqrt(n_sets) salts keeps both the number of sets per salt and the pivot's replication factor low.
    n_salts = F.ceil(F.sqrt("n_sets"))
    pivots = materialize_and_clean_shuffle(
        _compute_pivots(hubs, shingle_sets).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
    )
    salted = shingle_sets.withColumn("salt", F.pmod(F.xxhash64("doc_id"), n_salts))

    twice_overlap_term = 2 * F.size(F.array_intersect("shingles", "pivot")).cast(
        "long"
    ) - F.size("pivot")
    twice_threshold_term = F.size("shingles").cast("long") * 2 * least.numerator
    scored = salted.join(pivots.hint("merge"), ["shingle", "salt"]).select(
        "doc_id",
        # Hubs that reconstruct the same pivot get the same family id.
        F.xxhash64("pivot").bitwiseOR(1).alias("family"),
        (
            twice_overlap_term * (least.denominator + least.numerator)
            - twice_threshold_term
        ).alias("slack"),
    )
    partner_slack = F.lit(0) if pairwise else F.max("slack")
    members = with_group_aggregates(
        materialize_and_clean_shuffle(scored),
        "family",
        "doc_id",
        partner_slack=partner_slack,
    )
    family = F.when(
        F.col("slack") + F.col("partner_slack") >= 0, F.col("family")
    ).otherwise(NO_FAMILY)
    return materialize_and_clean_shuffle(
        members.select("doc_id", "slack", family.alias("family")).distinct()
    )


def _compute_pivots(hubs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Compute each hub's ``pivot``: the sorted shingles that occur in a majority of its sampled sets."""
    sampled_docs = top_k_per_group(
        hubs, ["shingle"], [F.xxhash64("doc_id"), "doc_id"], _PIVOT_SAMPLE_SIZE
    )
    sampled_sets = sampled_docs.join(
        shingle_sets.select("doc_id", "shingles").hint("merge"), "doc_id"
    ).distinct()
    sampled_shingles = sampled_sets.select(
        "shingle", "n_sets", F.explode("shingles").alias("held")
    )
    shingle_counts = sampled_shingles.groupBy(*sampled_shingles.columns).count()
    majority_shingles = shingle_counts.where(
        2 * F.col("count") > F.least("n_sets", F.lit(_PIVOT_SAMPLE_SIZE))
    )
    return majority_shingles.groupBy("shingle", "n_sets").agg(
        F.sort_array(F.collect_list("held")).alias("pivot")
    )


def build_family_links(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per ``family`` member, with its id as ``first_id``.

    ``root`` is the smallest id in the family, and ``n_links`` is the sum of the other members' ``copies``.
    """
    members = shingle_sets.where(F.col("family") != NO_FAMILY)
    members = with_group_aggregates(
        members, "family", "doc_id", root=F.min("doc_id"), total=F.sum("copies")
    )
    return members.selectExpr("doc_id as first_id", "root", "total - copies as n_links")
