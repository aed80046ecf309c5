"""Mixing sources along a curriculum, in built-in functions alone.

Training runs from time 0 to time 1. A source's schedule lists its weight at evenly spaced times, joined by straight
lines. The integral of the schedule decides how many words the source gives in all; its running integral is the
demand for them over time. A document is placed at the time when that demand reaches the document's middle word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import WORD_PATTERN, sanitized_text
from reelrank.llm.grouping import (
    deduplicate_by_id,
    text_precedence,
    with_group_aggregates,
)
from reelrank.operators.ordering import with_running_totals, with_row_number
from reelrank.runtime import materialize

# Schedules with the mean weights 5, 2 and 1: one that fades, one that stays, and one that is phased in.
STAGGERED_SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0), (0.0, 1.0, 2.0))


def _null_safe_source_key() -> Column:
    """A join key under which the null source is a source like any other."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, which is 0 for a null text.

    Rows that repeat an id are one document, and rows without an id are left out. A text of any length is counted whole,
    where it is read. Other columns are not read, whatever their names.
    """
    size = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    first = F.min(F.struct(text_precedence(), "source", size)).alias("first")
    sizes = documents.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(first)
    return materialize(
        sizes.select("doc_id", "first.source", "first.size").withColumn(
            "source_key", _null_safe_source_key()
        )
    )


def assign_schedules_round_robin(
    sizes: DataFrame, cycle: Sequence[Sequence[float]] = STAGGERED_SCHEDULES
) -> DataFrame:
    """``source`` and ``schedule``: those of ``cycle`` in turn, for the sources by code point and null last."""
    sources = with_row_number(
        sizes.select("source").distinct(), [F.col("source").asc_nulls_last()], "place"
    )
    schedules = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in cycle)
    )
    return sources.select(
        "source",
        schedules[((F.col("place") - 1) % len(cycle)).cast("int")].alias("schedule"),
    )


def compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Per source: ``source_size``, its mean ``weight``, and the ``target`` number of words to take from it.

    The sources share ``budget`` times the corpus's words by weight. None gives more than ``max_epochs`` times its
    size; the excess is shared by weight among the others. Missing schedules and null or negative weights count as 0,
    a single weight holds at all times, and of several schedules for one source the greatest is used.
    """
    given = schedules.groupBy(_null_safe_source_key()).agg(
        F.max(F.col("schedule").cast("array<double>")).alias("schedule")
    )
    sources = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = _with_schedule_integrals(sources.join(given, "source_key", "left"))
    sources = materialize(
        sources.withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    all_words, all_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()

    # Sources reach their caps in the order of cap / weight. Each guess of how many are capped gives a number of
    # words per unit of weight, and every wrong guess gives too few.
    cap, weight = F.col("cap"), F.col("weight")
    filled = with_running_totals(
        sources.where(weight > 0),
        [cap / weight, "source_key"],
        {"caps": cap, "weights": weight},
    )
    words_left = budget * all_words - (F.col("caps") - cap)
    weight_left = F.greatest(all_weight - (F.col("weights") - weight), weight)
    level = filled.agg(F.zeroifnull(F.max(words_left / weight_left))).first()[0]
    return sources.withColumn("target", F.least(cap, weight * level)).drop("cap")


def _with_schedule_integrals(sources: DataFrame) -> DataFrame:
    """Add ``areas``, the integral of the schedule up to each of its times, and the last of them as ``weight``."""
    schedule, zero = F.col("schedule"), F.lit(0.0)
    two_or_more = F.when(F.size(schedule) > 1, schedule).otherwise(
        F.array_repeat(F.get(schedule, 0), 2)
    )
    sources = sources.withColumn(
        "schedule",
        F.transform(two_or_more, lambda w: F.greatest(F.nanvl(w, zero), zero)),
    )
    steps = F.size(schedule) - 1
    sums = F.aggregate(
        F.sequence(F.lit(1), steps),
        F.array(zero),
        lambda so_far, at: F.array_append(
            so_far, F.element_at(so_far, -1) + (schedule[at - 1] + schedule[at]) / 2
        ),
    )
    sources = sources.withColumn(
        "areas", F.transform(sums, lambda total: total / steps)
    )
    return sources.withColumn("weight", F.element_at("areas", -1))


def _inverse_schedule_cdf(share: Column) -> Column:
    """When the schedule's running integral reaches ``share`` of its total: the root of a quadratic in one step."""
    schedule = F.col("schedule")
    areas = F.col("areas")
    steps = F.size(schedule) - 1
    demand = share * F.col("weight")
    step = F.size(F.filter(areas, lambda area: area < demand)) - 1
    rest = (demand - areas[step]) * steps
    start = schedule[step]
    slope = schedule[step + 1] - schedule[step]
    reached = F.sqrt(F.greatest(start * start + 2 * slope * rest, F.lit(0.0)))
    return (step + 2 * rest / (start + reached)) / steps


def _shuffle_sort_keys(seed: int) -> list[Column | str]:
    """Epoch by epoch, each shuffled by hash.

    A document of over a tenth of the target would leave a wide gap if the target ran out within it. So it is moved
    to the start of the last epoch if its hash says that it is read, and to the end if not.
    """
    size = F.col("size")
    whole = F.col("source_size")
    shuffle = F.xxhash64(F.lit(seed), "epoch", "doc_id")
    wanted = F.col("target") - (F.col("epoch") - 1) * whole
    is_read = (size <= wanted) & (
        (shuffle / 2.0**64 + 0.5 < wanted / whole) | (size > whole - wanted)
    )
    is_bulky = (size > F.col("target") / 10) & (wanted < whole)
    return [
        "epoch",
        F.when(~is_bulky, 0).when(is_read, -1).otherwise(1),
        shuffle,
        "doc_id",
    ]


def sample_training_order(
    sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """The training order, one row for each time that a document is shown.

    ``position`` numbers the rows from 1 and ``word_offset`` counts the words before them; ``doc_id``, ``source``,
    ``size``, ``epoch`` and ``time`` follow. A source is read epoch by epoch, each in its own order drawn from
    ``seed``, for as long as whole documents fit its target. The document that best fills the remaining gap closes
    it. Documents without words are never drawn, equal times go by id, no rows give no rows, and reruns agree.

    A very long document is never cut. If it has over a tenth of its source's target, it does not wait for its turn in
    the last, partial epoch: it is read first, with the chance that its turn would have come, or else last.
    """
    size = F.col("size")
    target = F.col("target")
    end = F.col("end")
    wanted = targets.where(target > 0).select("source_key", "source_size", "target")
    epochs = F.sequence(F.lit(1), F.ceil(target / F.col("source_size")).cast("int"))
    copies = (
        sizes.where(size > 0)
        .join(wanted, "source_key")
        .withColumn("epoch", F.explode(epochs))
    )
    queued = with_running_totals(
        copies, _shuffle_sort_keys(seed), {"end": size}, ["source_key"]
    )
    queued = materialize(queued.drop("source_size"))

    spare = with_group_aggregates(
        queued.where(end > target), "source_key", "doc_id", filled=F.min(end - size)
    )
    spare = spare.withColumn("end", F.col("filled") + size)
    best_fit = F.min_by(
        F.struct(*queued.columns), F.struct(F.abs(end - target), "doc_id")
    )
    closing = (
        spare.where(end - size / 2 < target)
        .groupBy("source_key")
        .agg(best_fit.alias("best"))
        .select("best.*")
    )

    drawn = queued.where(end <= target).unionByName(closing)
    timed = drawn.join(
        targets.select("source_key", "schedule", "areas", "weight"), "source_key"
    ).select(
        "doc_id",
        "source",
        "size",
        "epoch",
        _inverse_schedule_cdf((end - size / 2) / target).alias("time"),
    )
    placed = with_running_totals(
        timed, ["time", "doc_id", "epoch"], {"position": F.lit(1), "end": size}
    )
    return placed.select("position", (end - size).alias("word_offset"), *timed.columns)


def compute_document_usage(
    sizes: DataFrame, targets: DataFrame, draws: DataFrame
) -> DataFrame:
    """Per document: ``size``, ``source_size``, ``target``, the words ``taken`` from it, and its ``positions``."""
    shown = draws.groupBy("doc_id").agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list("position")).alias("positions"),
    )
    rows = sizes.join(
        targets.select("source_key", "source_size", "target"), "source_key"
    ).join(shown, "doc_id", "left")
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        F.coalesce("positions", F.array().cast("array<long>")).alias("positions"),
    )


def order_documents(documents: DataFrame, draws: DataFrame) -> DataFrame:
    """The drawn ``documents``, repeats included, range-sorted by position. All columns stay, whatever their names."""
    rows = deduplicate_by_id(documents).select("doc_id", F.struct("*").alias("row"))
    return (
        rows.join(draws.select("doc_id", "position"), "doc_id")
        .orderBy("position")
        .select("row.*")
    )
