"""Cosine nearest neighbor search over user preference vectors, using a prefix-filtered similarity join.

Two users have a positive cosine only if their mean-centered ratings share a sign on some movie, so the join runs on
postings: one row per movie, sign and user. Consider the rarest movie on which two users agree. Rarer movies add
nothing positive, so the cosine is at most the product of their ``reach`` values: the L2 norms of their unit vectors
over that movie and all more popular ones (Bayardo et al., 2007). The most popular movies therefore have the smallest
bounds and generate few candidate pairs.

Each posting list is sorted by ``reach`` and split into bounded blocks, and queries against long lists are salted. An
initial pass compares each user with the top block of a few lists, giving a lower bound on their k-th best score. A
second pass probes only the blocks that can still beat that threshold. These are located through tiers of blocks that
double in length, which avoids joining a query to every block of a long list.

The number of salts depends on the actual query count, not the list length. Buckets with the same salt in a span of
adjacent blocks share a partition key (``party``), so a query vector is shuffled only once for all those blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.functions.numeric import MIN_NONZERO, round_for_ranking
from reelrank.operators import meetings
from reelrank.operators.skew import with_salted_row_number, salted_join
from reelrank.runtime import run_concurrently, materialize, once

POSTING_LIST_KEY = ["movie_id", "is_above"]
BLOCK_KEY = [*POSTING_LIST_KEY, "block"]
TIER_KEY = [*POSTING_LIST_KEY, "tier"]

# Block offsets within a posting list. The first blocks are small because most queries need no others.
BLOCK_STARTS, LONGEST_BLOCK = (0, 256, 1024), 4096
# Number of postings spanned by one partition key, and the approximate number of queries per salt.
SPAN_MEMBERS, SALTED_ASKERS = 16_384, 16_384
# Number of posting lists probed per user in the initial pass: the highest-weighted among those long enough.
OPENING_LISTS = 3

_ROUNDING_TOLERANCE = 1e-12


def build_preference_vectors(histories: DataFrame) -> DataFrame:
    """Build a mean-centered ``taste`` vector for each user whose ratings vary. Zero ratings are treated as missing."""
    nonzero_entries = F.filter(
        vectors.entries("history"), lambda entry: entry.weight != 0
    )
    ratings = F.array_remove("history.weights", 0.0)
    centered = vectors.transform_with_value(
        ratings,
        vectors.total(ratings) / F.size(ratings),
        lambda rating, mean: rating - mean,
    )
    nonconstant_histories = histories.where(F.array_min(ratings) < F.array_max(ratings))
    return nonconstant_histories.select(
        "user_id", vectors.vector(nonzero_entries["key"], centered).alias("taste")
    )


def postings(preferences: DataFrame, k: int) -> DataFrame:
    """Build a row per ``POSTING_LIST_KEY`` and user, with the list ``length`` and normalized ``weight`` and ``reach``."""
    entries = preferences.select(
        "user_id", F.inline(vectors.entries("taste")).alias("movie_id", "lean")
    ).where("lean != 0")
    rater_counts = entries.groupBy("movie_id").agg(
        F.expr("count(*) as n_raters"), F.expr("count_if(lean > 0) as n_above")
    )
    list_length = F.expr("if(lean > 0, n_above, n_raters - n_above)")

    user_window = Window.partitionBy("user_id")
    sum_squares = F.expr("sum(lean * lean)")
    prefix_window = user_window.orderBy(F.desc("n_raters"), "movie_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    probe_rank = F.row_number().over(
        user_window.orderBy(list_length <= 2 * k, F.abs("lean").desc(), "movie_id")
    )
    return salted_join(entries, rater_counts, "movie_id", "user_id").select(
        "movie_id",
        F.expr("lean > 0 as is_above"),
        "user_id",
        list_length.alias("length"),
        (F.abs("lean") / F.sqrt(sum_squares.over(user_window))).alias("weight"),
        F.sqrt(sum_squares.over(prefix_window) / sum_squares.over(user_window)).alias(
            "reach"
        ),
        ((probe_rank <= OPENING_LISTS) & (list_length > 2 * k)).alias("is_opening"),
    )


def _block_start(position: Column) -> Column:
    """Return the start offset of the block containing the zero-based ``position``."""
    starts = [F.when(position >= start, start) for start in BLOCK_STARTS]
    return F.greatest(*starts, position - position % LONGEST_BLOCK)


def _can_enter_top_k() -> Column:
    """Check whether a candidate in a block or tier can beat the query's ``needed`` score, or tie it with a lower id."""
    upper_bound = round_for_ranking(
        F.col("strength") * F.col("top_strength") + _ROUNDING_TOLERANCE
    )
    threshold = F.col("needed")
    return (upper_bound > threshold) | (
        (upper_bound == threshold) & F.expr("first_id < last_id")
    )


class NeighborSearch:
    """Search ``preferences`` for the ``k`` nearest neighbors of every user, or only of those in ``audience``.

    ``strength`` names the postings column used to sort the posting lists and bound the cosines.
    """

    def __init__(
        self,
        preferences: DataFrame,
        k: int,
        audience: DataFrame | None = None,
        strength: str = "reach",
    ) -> None:
        self.tastes, self.k = preferences, k
        postings_df = (
            postings(preferences, k)
            .withColumnRenamed(strength, "strength")
            .drop("weight", "reach")
        )
        ranked = with_salted_row_number(
            postings_df,
            POSTING_LIST_KEY,
            [round_for_ranking(F.col("strength")).desc(), "user_id"],
            most_rows=preferences.count(),
        )
        with_blocks = ranked.withColumn("block", _block_start(F.col("position") - 1))
        self.postings = materialize(with_blocks.drop("position", "length"))
        self._askers = (
            self.postings
            if audience is None
            else self.postings.join(audience, "user_id", "left_semi")
        )

    @once
    def blocks(self) -> DataFrame:
        aggregations = F.max("strength").alias("top_strength"), F.min("user_id").alias(
            "first_id"
        )
        return materialize(
            self.postings.groupBy(*BLOCK_KEY)
            .agg(*aggregations)
            .withColumn("tier", F.length(F.bin("block")))
        )

    @once
    def tiers(self) -> DataFrame:
        aggregations = F.max("top_strength").alias("top_strength"), F.min(
            "first_id"
        ).alias("first_id")
        return materialize(self.blocks.groupBy(*TIER_KEY).agg(*aggregations))

    def _seats(self, asks: DataFrame) -> DataFrame:
        """Assign each block's queries to salted buckets and replicate its candidates once per salt in use."""
        asks = materialize(asks.select(*BLOCK_KEY, "user_id", "floor"))
        span = F.expr(f"block div {SPAN_MEMBERS}")
        num_salts = F.ceil(
            F.max("count").over(Window.partitionBy(*POSTING_LIST_KEY, span))
            / SALTED_ASKERS
        )
        asks = asks.join(
            materialize(
                asks.groupBy(*BLOCK_KEY)
                .count()
                .select(*BLOCK_KEY, num_salts.alias("salts"))
            ),
            BLOCK_KEY,
        )
        asks = asks.withColumn("salt", F.pmod(F.xxhash64("user_id"), F.col("salts")))
        candidates = self.postings.join(
            materialize(asks.select(*BLOCK_KEY, "salt").distinct()), BLOCK_KEY
        )
        assignment_cols = (
            F.xxhash64(*BLOCK_KEY, "salt").alias("meeting"),
            F.xxhash64(*POSTING_LIST_KEY, span, "salt").alias("party"),
            "user_id",
        )
        return materialize(
            asks.select(*assignment_cols, "floor").unionByName(
                candidates.select(*assignment_cols), allowMissingColumns=True
            )
        )

    @once
    def opening_seats(self) -> DataFrame:
        initial_cols = {"block": F.lit(0).cast("bigint"), "floor": F.lit(MIN_NONZERO)}
        return self._seats(self._askers.where("is_opening").withColumns(initial_cols))

    @once
    def opening(self) -> DataFrame:
        """The ranked neighbors found in the initial pass."""
        return materialize(
            meetings.rank_top_pairs(
                meetings.compare_within_buckets(
                    self.opening_seats, self.tastes, self.k
                ),
                self.k,
            )
        )

    @property
    def to_beat(self) -> DataFrame:
        """The rounded cosine and id of the k-th neighbor from the initial pass, for users with k neighbors."""
        kth_neighbors = self.opening.where(F.col("rank") == self.k)
        return kth_neighbors.select(
            "user_id",
            round_for_ranking(F.col("score")).alias("level"),
            F.col("neighbor_id").alias("last_id"),
        )

    def blocks_in_reach(self, threshold_factor: float = 1.0) -> DataFrame:
        """Join each query to the blocks of tiers that can beat ``needed``, its k-th score times ``threshold_factor``."""
        tiers, thresholds = run_concurrently(
            self.tastes.sparkSession, [lambda: self.tiers, lambda: self.to_beat]
        )
        queries = self._askers.drop("block").join(thresholds, "user_id", "left")
        queries = queries.withColumn("needed", F.zeroifnull("level") * threshold_factor)
        prefixes = queries.where(
            round_for_ranking(F.col("strength") + _ROUNDING_TOLERANCE)
            >= F.col("needed")
        )
        return (
            prefixes.join(tiers, POSTING_LIST_KEY)
            .where(_can_enter_top_k())
            .drop("top_strength", "first_id")
            .join(self.blocks, TIER_KEY)
        )

    def further_seats(self, threshold_factor: float = 1.0) -> DataFrame:
        """Assign second-pass buckets for blocks whose bound can beat a query's k-th score times ``threshold_factor``."""
        probes = (
            self.blocks_in_reach(threshold_factor)
            .where(_can_enter_top_k())
            .where("block > 0 or not is_opening")
        )
        threshold = F.greatest(F.col("level") - 2 * MIN_NONZERO, F.lit(MIN_NONZERO))
        return self._seats(probes.withColumn("floor", threshold))

    def neighbors(self, second_pass_assignments: DataFrame) -> DataFrame:
        """Merge both passes into rows of ``user_id``, ``rank``, ``neighbor_id`` and a positive cosine ``score``."""
        pairs = self.opening.drop("rank").unionByName(
            meetings.compare_within_buckets(
                second_pass_assignments, self.tastes, self.k
            )
        )
        return meetings.rank_top_pairs(pairs, self.k).select(
            "user_id", "rank", "neighbor_id", "score"
        )
