"""Detect faults in chat conversations and repair them with minimum-cost edits.

Turns are sorted, compared and parsed without their text, which is joined back only for retained turns. No step
collects all the turns of a conversation: they are numbered by range and parsed in sections, and the sections' chart
cells are then merged level by level. See ``repair_grammar`` for the edits and their costs.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import repair_grammar as grammar
from reelrank.llm.batches import flatten_to_bytes
from reelrank.llm.columns import sanitized_text
from reelrank.llm.grouping import materialize_and_clean_shuffle
from reelrank.operators.ordering import with_row_number

FAULT_TYPES = ["blank", "duplicate", "truncated"]
# Maximum number of turns, or chart cells from the previous level, per section.
SECTION_SPANS = 512

_WHITE_SPACE = " \t\n\v\f\r"
_PREFIX_CHARS = 16
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class RepairResult:
    """Repair output: ``report`` has one row per ``conv_id``, and ``turns`` has one row per repaired turn.

    The report counts ``gaps`` in the turn numbers, turns with each of the ``FAULT_TYPES`` and ``illegal`` role
    transitions, and includes the repair's ``cost`` and ``audit`` (its edit script). Each repaired turn has its
    ``conv_id``, a new zero-based ``turn`` number, its ``role`` and ``text``, and the ``edit`` that produced it.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, section_spans: int = SECTION_SPANS
) -> RepairResult:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``. Roles are classified by their first character.

    A turn has at most one fault, in order of precedence: blank, duplicate (same role and text as an earlier turn) or
    truncated (does not end in one of ``.!?``). Blank and duplicate turns are deleted. Ties between equal-cost repairs
    are broken by the smallest ``audit``.

    Null text is treated as blank and a null role as empty. Null turn numbers sort first, and rows with a null
    ``conv_id`` form one conversation. Rows with the same turn number are ordered by role, then by text prefix and hash;
    a repeated row is a duplicate. Texts of any length are compared in full using a 64-bit hash. ``gaps`` is null if it
    overflows 64 bits. Empty input gives empty output, and other columns are ignored, regardless of their names.
    """
    if section_spans < 2:
        raise ValueError("A section must hold at least two spans.")
    # Wrap the ID in a struct to make the join key null-safe.
    conversation_key = F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )
    role = F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role")
    normalized_df = turns.select(
        conversation_key, F.col("turn").cast("long"), role, sanitized_text()
    )
    normalized_df = normalized_df.withColumn("fingerprint", F.xxhash64("role", "text"))

    ordered_df = materialize_and_clean_shuffle(_assign_positions(normalized_df))
    parsed_df = materialize_and_clean_shuffle(
        _parse_conversations(
            _with_faults(ordered_df),
            ordered_df.agg(F.max("position")).first()[0] or 0,
            section_spans,
        )
    )
    report_df = parsed_df.join(_count_gaps(ordered_df).hint("merge"), "conversation")
    return RepairResult(
        report_df.select(
            "conversation.conv_id", "gaps", *FAULT_TYPES, "illegal", "cost", "audit"
        ),
        _apply_edits(normalized_df, ordered_df, parsed_df),
    )


def _assign_positions(df: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` per conversation and reduce ``text`` to ``ending``, its last non-space character."""
    last_char = F.substring(F.rtrim("text", F.lit(_WHITE_SPACE)), -1, 1)
    metadata_df = df.withColumns(
        {"ending": last_char, "opening": F.substring("text", 1, _PREFIX_CHARS)}
    ).drop("text")
    numbered_df = with_row_number(
        metadata_df,
        ["turn", "role", "opening", "fingerprint"],
        "position",
        ["conversation"],
    )
    return numbered_df.withColumn("position", F.col("position") - 1).drop("opening")


def _with_faults(ordered_df: DataFrame) -> DataFrame:
    first_occurrences = ordered_df.groupBy("conversation", "fingerprint").agg(
        F.min("position").alias("position")
    )
    first_occurrences = first_occurrences.select(
        "conversation", "position", F.lit(True).alias("is_first")
    )
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("is_first").isNull(), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    return ordered_df.join(
        first_occurrences.hint("merge"), ["conversation", "position"], "left"
    ).withColumn("fault", fault)


def _count_gaps(ordered_df: DataFrame) -> DataFrame:
    missing_count = (
        F.max("turn").cast("decimal(21)") - F.min("turn") + 1 - F.count_distinct("turn")
    )
    return ordered_df.groupBy("conversation").agg(
        F.zeroifnull(missing_count).try_cast("long").alias("gaps")
    )


def _parse_conversations(
    turns: DataFrame, max_position: int, section_spans: int
) -> DataFrame:
    """Reduce each conversation to one row, parsing as many levels of sections as the longest conversation needs."""
    fault = F.col("fault")
    first_char = F.substring("role", 1, 1)
    role_initial = F.when(
        first_char.isin(*grammar.ROLE_INITIALS), first_char
    ).otherwise(grammar.OTHER_ROLE)
    terminal = (
        F.when(fault.isNull(), role_initial)
        .when(fault == "truncated", F.upper(role_initial))
        .otherwise(grammar.UNUSABLE)
    )
    spans = turns.select(
        "conversation",
        "position",
        terminal.alias("span"),
        role_initial.alias("first_role"),
        role_initial.alias("last_role"),
        F.lit(0).alias("illegal"),
        *(fault.eqNullSafe(name).cast("int").alias(name) for name in FAULT_TYPES),
    )
    while max_position := max_position // section_spans:
        spans = _parse_sections(
            _group_into_sections(spans, section_spans), is_last_level=False
        )
    return _parse_sections(
        _group_into_sections(spans, section_spans), is_last_level=True
    )


def _group_into_sections(spans: DataFrame, section_spans: int) -> DataFrame:
    """Group adjacent ``spans`` in order, summing their counts and adding the illegal role transitions between them."""
    sections = spans.groupBy(
        "conversation", F.expr(f"position div {section_spans} as section")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("position", "span", "first_role", "last_role"))
        ).alias("parts"),
        *(F.sum(name).alias(name) for name in (*FAULT_TYPES, "illegal")),
    )
    parts = F.col("parts")

    def is_illegal_transition(part: Column, index: Column) -> Column:
        return ~F.concat(F.get(parts, index - 1)["last_role"], part["first_role"]).isin(
            grammar.VALID_ROLE_PAIRS
        )

    return sections.select(
        "conversation",
        F.col("section").alias("position"),
        parts[0]["first_role"].alias("first_role"),
        F.element_at(parts, -1)["last_role"].alias("last_role"),
        (F.col("illegal") + F.size(F.filter(parts, is_illegal_transition))).alias(
            "illegal"
        ),
        *FAULT_TYPES,
        parts["span"].alias("spans"),
    )


def _parse_sections(sections: DataFrame, is_last_level: bool) -> DataFrame:
    """Replace each section's ``spans`` with one parsed ``span``, or with ``cost`` and ``audit`` on the last level."""

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = grammar.ChartParser()
        for batch in filter(len, batches):
            cells = map(parser.parse, batch["spans"].to_pylist())
            passthrough = batch.drop_columns("spans")
            if is_last_level:
                costs, audits = map(pa.array, zip(*map(grammar.best_repair, cells)))
                yield passthrough.append_column("cost", costs).append_column(
                    "audit", audits
                )
            else:
                yield passthrough.append_column(
                    "span", pa.array(map(json.dumps, cells))
                )

    added_fields = "cost long, audit string" if is_last_level else "span string"
    return sections.mapInArrow(
        parse_partition,
        f"{sections.drop('spans').schema.toNullable().toDDL()}, {added_fields}",
    )


def _read_audits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode audits into one row per non-delete edit, with its new turn number, user flag and original position.

    Each inserted turn gets a distinct negative position to avoid skew from all of them hashing to the same partition.
    """
    for batch in batches:
        edit_codes, offsets = flatten_to_bytes(batch["audit"])
        output_edits, input_edits = (
            np.flatnonzero(edit_codes != ord(edit))
            for edit in (grammar.DELETE, grammar.INSERT)
        )
        output_offsets = np.searchsorted(output_edits, offsets)
        input_offsets = np.searchsorted(input_edits, offsets)
        for start in range(0, len(output_edits), _ROWS_PER_BATCH):
            output_indices = np.arange(
                start, min(start + _ROWS_PER_BATCH, len(output_edits))
            )
            edit_indices = output_edits[output_indices]
            row_indices = np.searchsorted(offsets, edit_indices, "right") - 1
            edits = edit_codes[edit_indices]
            turns = output_indices - output_offsets[row_indices]
            positions = (
                np.searchsorted(input_edits, edit_indices) - input_offsets[row_indices]
            )
            columns = {
                "conversation": batch["conversation"].take(row_indices),
                "position": np.where(edits == ord(grammar.INSERT), ~turns, positions),
                "turn": turns,
                "is_user": (output_offsets[row_indices + 1] - output_indices) % 2 == 0,
                "edit": pa.array(edits.view("S1")).cast(pa.string()),
            }
            yield pa.record_batch(columns)


def _apply_edits(
    normalized_df: DataFrame, ordered_df: DataFrame, parsed_df: DataFrame
) -> DataFrame:
    schema = "conversation struct<conv_id: long>, position long, turn long, is_user boolean, edit string"
    edits_df = parsed_df.select("conversation", "audit").mapInArrow(
        _read_audits, schema
    )
    position_key = ["conversation", "position"]
    content_key = ["conversation", "fingerprint"]
    keyed_edits_df = edits_df.join(
        ordered_df.select(*position_key, "fingerprint").hint("merge"),
        position_key,
        "left",
    )
    keyed_edits_df = keyed_edits_df.withColumn(
        "fingerprint", F.coalesce("fingerprint", "position")
    )
    texts_df = normalized_df.drop("turn").dropDuplicates(content_key)
    role = (
        F.when(F.col("edit") == grammar.KEEP, F.col("role"))
        .when(F.col("is_user"), "user")
        .otherwise("assistant")
    )
    return keyed_edits_df.join(texts_df.hint("merge"), content_key, "left").select(
        "conversation.conv_id",
        "turn",
        role.alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "edit",
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Return the ``sha256`` of the newline-joined ``role:text`` lines for each ``conv_id`` in the repaired ``turns``.

    SHA-256 is sequential, so each conversation is streamed through a single task without being held in memory.
    """

    def hash_lines(lines: Iterable[tuple[int | None, bytes]]) -> str:
        hasher = hashlib.sha256()
        for index, (_, line) in enumerate(lines):
            hasher.update(b"\n" + line if index else line)
        return hasher.hexdigest()

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (
            (conv_id, hash_lines(group))
            for conv_id, group in itertools.groupby(lines, itemgetter(0))
        )
        while chunk := list(itertools.islice(digests, _ROWS_PER_BATCH)):
            conv_ids, hashes = zip(*chunk)
            yield pa.record_batch(
                {"conv_id": pa.array(conv_ids, pa.int64()), "sha256": pa.array(hashes)}
            )

    lines_df = turns.select(
        "conv_id", "turn", F.concat_ws(":", "role", "text").cast("binary").alias("line")
    )
    sorted_df = lines_df.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return sorted_df.select("conv_id", "line").mapInArrow(
        hash_partition, "conv_id long, sha256 string"
    )
