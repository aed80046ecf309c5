"""Exact Jaccard self-join on word shingles, using a token-group matrix (based on Li, Yu and Koudas, 2021).

1. Deduplicate documents by shingle set, and prune sets with too many unique shingles to match any other set.
2. Partition the remaining sets into size-bounded groups of similar documents. Large ``families`` of near-duplicates
   get dedicated groups, and groups from the same family are never compared with each other.
3. Build the token-group matrix, which stores each group's union of shingles as (shingle, group) rows.
4. Probe the matrix with each document's rarest shingles to get an upper bound on its overlap with every other group.
5. Keep a group as a candidate only if that bound meets the threshold and at least one of its members shares enough
   shingles with other groups. Verify each candidate exactly with a matrix multiplication.

Document pairs are never materialized as rows: each comparison emits a link count and a root per document. Shingles
are compared by 64-bit hashes and whole sets by 128-bit hashes, so the result is exact barring hash collisions.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelrank.llm.batches import (
    WordBatch,
    distinct,
    to_list_array,
    look_up,
    find_run_starts,
    slice_text_batches,
)
from reelrank.llm.columns import sanitized_text
from reelrank.llm.families import NO_FAMILY, build_family_links, find_families
from reelrank.llm.grouping import (
    connected_components,
    deduplicate_by_id,
    materialize_and_clean_shuffle,
    text_precedence,
    with_group_aggregates,
)
from reelrank.operators.ordering import with_running_totals

GROUP_SHINGLES = 2**17

_MIN_MEMBER_SHINGLES = (
    256  # Minimum weight of a document, which caps the number of members per group
)
_NUM_ANCHOR_CANDIDATES = 8
_BUCKET_SHINGLES = 2**19
_PRODUCT_COLUMNS = 2**13
_MULTIPLE_OWNERS = 0
_QUERIES_SCHEMA = (
    "array<struct<doc_id: long, size: long, n_unprobed: long, probes: array<long>>>"
)


def cluster_similar_documents(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    group_shingles: int = GROUP_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their shingle sets.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set,
    ``n_links``.

    A shingle set contains a document's distinct ``width``-word n-grams after ASCII lowercasing; a shorter text yields
    a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id``
    is the smallest id in the connected component. Null and blank texts have empty sets and no links. Rows are
    deduplicated by id, rows with a null id are dropped, and empty input returns an empty result. Texts are never
    truncated, and one with more than ``group_shingles`` shingles is the last member of its group. Other columns are
    ignored, regardless of their names.

    Each task holds two groups of about ``group_shingles`` shingles at a time. Exact duplicates add no comparisons.
    Near-duplicates need one comparison each if their distance from their common text is within about half of what
    ``threshold`` allows, or within all of it when ``count_links`` is false. More distant ones are compared with every
    candidate group.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        text_precedence().alias("precedence"),
        sanitized_text(),
    )
    sketches = materialize_and_clean_shuffle(_compute_sketches(texts, width))
    exact_clusters = with_group_aggregates(
        sketches, "fingerprint", "doc_id", first_id=F.min("doc_id"), copies=F.count("*")
    )
    exact_clusters = materialize_and_clean_shuffle(
        exact_clusters.where(F.col("n_shingles") > 0)
    )

    candidates = materialize_and_clean_shuffle(
        _filter_link_candidates(
            exact_clusters.where(F.col("doc_id") == F.col("first_id")),
            texts,
            width,
            min_similarity,
        )
    )
    links = materialize_and_clean_shuffle(
        _find_links(
            candidates, texts, width, min_similarity, group_shingles, count_links
        )
    )

    components = connected_components(
        links.select(F.col("first_id").alias("node"), F.col("root").alias("other"))
    )
    link_stats = links.groupBy("first_id").agg(F.sum("n_links").alias("n_links"))
    link_stats = materialize_and_clean_shuffle(
        link_stats.join(
            components.withColumnRenamed("node", "first_id"), "first_id", "left"
        )
    )
    clustered = exact_clusters.join(link_stats, "first_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "first_id").alias("component_id"),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    result = clustered.union(
        sketches.where(F.col("n_shingles") == 0).select(
            "doc_id", "n_shingles", "doc_id", F.lit(0)
        )
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each cluster from ``cluster_similar_documents``, preserving all input columns."""
    clusters = cluster_similar_documents(documents, width, threshold, count_links=False)
    representatives = materialize_and_clean_shuffle(
        clusters.where(F.col("doc_id") == F.col("component_id")).select("component_id")
    )
    return deduplicate_by_id(documents).join(
        representatives, F.col("doc_id") == representatives["component_id"], "left_semi"
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = WordBatch.of(pc.ascii_lower(texts))
    hashes = words.ngrams(words.hashes, width).view(np.int64)
    starts = np.cumsum(words.counts) - words.counts
    stops = starts + np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    return [distinct(hashes[start:stop]) for start, stop in zip(starts, stops)]


def _compute_owner_id(shingles: np.ndarray) -> int:
    """Hash a shingle set to a signed 64-bit id that never equals the ``_MULTIPLE_OWNERS`` sentinel."""
    return xxhash.xxh3_64_intdigest(shingles) - 2**63 or 1


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    """Compute the size, fingerprint, owner id and smallest few hashes of each document's shingle set."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = _build_shingle_sets(batch["text"], width)
            columns = {
                "doc_id": batch["doc_id"],
                "precedence": batch["precedence"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "owner": [_compute_owner_id(shingles) for shingles in shingle_sets],
                "smallest": pa.array(
                    [shingles[:_NUM_ANCHOR_CANDIDATES] for shingles in shingle_sets],
                    pa.list_(pa.int64()),
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, precedence long, n_shingles long, fingerprint binary, owner long, smallest array<long>"
    sketches = texts.mapInArrow(sketch_batches, schema)
    return (
        sketches.groupBy("doc_id")
        .agg(F.min(F.struct(*sketches.columns[1:])).alias("first"))
        .select("doc_id", "first.*")
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``shingles`` and the owner of each, or ``_MULTIPLE_OWNERS`` if it is shared."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = find_run_starts(shingles)
    min_owners = np.minimum.reduceat(owners, starts)
    max_owners = np.maximum.reduceat(owners, starts)
    return shingles[starts], np.where(
        min_owners == max_owners, min_owners, _MULTIPLE_OWNERS
    )


def _filter_link_candidates(
    sets: DataFrame, texts: DataFrame, width: int, least: Fraction
) -> DataFrame:
    """Filter out ``sets`` that provably have no links.

    A set has no links if more than ``1 - least`` of its shingles occur in no other set. A lower bound on that count
    is sufficient, so only a hash range covering twice that fraction is sampled, across all documents. Tasks
    pre-aggregate shingles before the shuffle, so a very frequent shingle produces only one entry per batch.
    """
    sample_fraction = min(max(2 * (1 - least), Fraction(1, 10)), 1)
    max_hash = int(sample_fraction * (2**64 - 1)) - 2**63
    n_sampled = sample_fraction * sets.agg(F.zeroifnull(F.sum("n_shingles"))).first()[0]
    n_buckets = max(math.ceil(n_sampled / _BUCKET_SHINGLES), 2)
    bucket_width = (max_hash + 2**63) // n_buckets

    def bucket_shingles(
        shingles: list[np.ndarray], owners: list[int]
    ) -> pa.RecordBatch:
        shingles, owners = _resolve_shingle_owners(
            np.concatenate(shingles),
            np.repeat(owners, [len(sample) for sample in shingles]),
        )
        buckets, sizes = np.unique(shingles // bucket_width, return_counts=True)
        columns = {
            "bucket": buckets,
            "shingles": to_list_array(shingles, sizes),
            "owners": to_list_array(owners, sizes),
        }
        return pa.record_batch(columns)

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples, owners, buffer_size = [], [], 0
        for batch in slice_text_batches(batches):
            for shingles in _build_shingle_sets(batch["text"], width):
                samples.append(shingles[shingles <= max_hash])
                owners.append(_compute_owner_id(shingles))
                buffer_size += len(samples[-1]) + 1
            if buffer_size >= 2 * _BUCKET_SHINGLES:
                yield bucket_shingles(samples, owners)
                samples, owners, buffer_size = [], [], 0
        if owners:
            yield bucket_shingles(samples, owners)

    def find_unique_shingle_owners(bucket: pa.Table) -> pa.Table:
        _, owners = _resolve_shingle_owners(
            *(
                pc.list_flatten(bucket[name]).to_numpy()
                for name in ("shingles", "owners")
            )
        )
        return pa.table({"owner": owners[owners != _MULTIPLE_OWNERS]})

    postings = texts.select("text").mapInArrow(
        emit_postings, "bucket long, shingles array<long>, owners array<long>"
    )
    unique_counts = (
        postings.groupBy("bucket")
        .applyInArrow(find_unique_shingle_owners, "owner long")
        .groupBy("owner")
        .count()
    )
    size = F.col("n_shingles")
    n_unique = F.zeroifnull("count")
    can_link = (size - n_unique) * least.denominator >= size * least.numerator
    candidates = sets.join(unique_counts, "owner", "left").where(can_link)
    return candidates.select("doc_id", "precedence", "copies", "n_shingles", "smallest")


def _find_links(
    sets: DataFrame,
    texts: DataFrame,
    width: int,
    least: Fraction,
    group_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return rows with a set's ``first_id``, a ``root`` it is connected to, and a partial ``n_links`` count."""
    # Force sort-merge joins: tables of sets grow with the corpus, so they must not be broadcast even when small.
    texts = materialize_and_clean_shuffle(
        texts.join(sets.hint("merge"), ["doc_id", "precedence"], "left_semi").drop(
            "precedence"
        )
    )
    with_shingles = functools.partial(_with_shingles, texts=texts, width=width)

    anchor_candidates = sets.select("doc_id", F.explode("smallest").alias("shingle"))
    shared_anchors = materialize_and_clean_shuffle(
        with_group_aggregates(
            anchor_candidates,
            "shingle",
            "doc_id",
            having=F.col("n_sets") > 1,
            n_sets=F.count("*"),
        )
    )
    hot_anchors = shared_anchors.where(
        F.col("n_sets") * _MIN_MEMBER_SHINGLES > group_shingles
    )
    families = find_families(hot_anchors, with_shingles, least, pairwise=count_links)

    assignments = materialize_and_clean_shuffle(
        _assign_groups(
            sets.join(families, "doc_id", "left"), shared_anchors, group_shingles
        )
    )
    groups = materialize_and_clean_shuffle(_collect_groups(with_shingles(assignments)))
    return _compare(_join_candidate_groups(groups, least), least).unionByName(
        build_family_links(assignments)
    )


def _assign_groups(
    sets: DataFrame, shared_anchors: DataFrame, group_shingles: int
) -> DataFrame:
    """Assign each set to a ``group``.

    Similar sets usually have the same anchor: their family if they have one, otherwise their smallest shingle in
    ``shared_anchors``. Sets with the same anchor are sorted by size and split into groups of about ``group_shingles``
    shingles. Ties are broken by slack, so copies of a template that differ too much to link end up in groups that
    are pruned before comparison.
    """
    anchored = sets.join(
        shared_anchors.groupBy("doc_id").agg(F.min("shingle").alias("anchor")),
        "doc_id",
        "left",
    )
    anchor = F.coalesce(
        F.nullif("family", F.lit(NO_FAMILY)), "anchor", F.get("smallest", 0)
    )
    family = F.coalesce("family", F.lit(NO_FAMILY))
    anchored = anchored.withColumns({"anchor": anchor, "family": family}).drop(
        "precedence", "smallest"
    )
    weight = F.greatest("n_shingles", F.lit(_MIN_MEMBER_SHINGLES))
    running_totals = with_running_totals(
        anchored, ["n_shingles", "slack", "doc_id"], {"load": weight}, ["anchor"]
    )
    group = F.xxhash64(
        "family", "anchor", F.floor((F.col("load") - weight) / group_shingles)
    )
    return running_totals.select("doc_id", "copies", "family", group.alias("group"))


def _with_shingles(sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add a ``shingles`` column for each ``doc_id``. Duplicate rows in ``texts`` produce duplicate output rows."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = _build_shingle_sets(batch["text"], width)
            yield batch.drop_columns("text").append_column(
                "shingles",
                to_list_array(np.concatenate(shingle_sets), map(len, shingle_sets)),
            )

    joined = texts.join(sets.hint("merge"), "doc_id")
    return joined.mapInArrow(
        shingle_batches,
        f"{joined.drop('text').schema.toNullable().toDDL()}, shingles array<long>",
    )


def _collect_groups(members: DataFrame) -> DataFrame:
    """Aggregate each group into one row of ``members``, ``min_size`` and ``last`` (its largest set's size and id)."""
    size = F.size("shingles").cast("long").alias("size")
    return members.groupBy("group", "family").agg(
        F.collect_set(F.struct("doc_id", "copies", "shingles")).alias("members"),
        F.min(size).alias("min_size"),
        F.max(F.struct(size, "doc_id")).alias("last"),
    )


def _build_token_group_matrix(groups: DataFrame) -> DataFrame:
    """Return one row per group and distinct shingle, with the number of groups containing it as ``n_groups``.

    Shingles that occur in only one group or one family are excluded.
    """
    distinct_shingles = F.array_distinct(F.flatten("members.shingles"))
    cells = groups.select(
        "group", "family", F.explode(distinct_shingles).alias("shingle")
    )
    family_or_group = F.coalesce(F.nullif("family", F.lit(NO_FAMILY)), "group")
    n_groups = F.when(F.min(family_or_group) != F.max(family_or_group), F.count("*"))
    return with_group_aggregates(
        cells,
        "shingle",
        "group",
        having=F.col("n_groups").isNotNull(),
        n_groups=n_groups,
    )


def _build_probe_queries(
    groups: DataFrame, matrix: DataFrame, least: Fraction
) -> DataFrame:
    """Compute ``queries`` and ``reach`` for each group with ``cells`` in the matrix, and drop its ``members``.

    Queries are the members that could link to an equal-sized or larger set in another group. A match can miss only a
    limited number of the shingles that a query shares with other groups. The query's ``probes`` are its rarest shared
    shingles, at least one more than that limit (prefix filtering), so very frequent shingles are probed only as a
    last resort. ``reach`` is the size of the largest query from another group that any member could link to, given
    its shared shingles.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_QUERIES_SCHEMA))

    def select_queries(
        members: _GroupMembers, shared_shingles: np.ndarray, n_groups: np.ndarray
    ) -> tuple[list[tuple], int]:
        group_counts = look_up(shared_shingles, n_groups, members.shingles, 1)
        queries = []
        max_query_size = 0
        for doc_id, size, stop in zip(
            members.ids, members.sizes, np.cumsum(members.sizes)
        ):
            member_slice = slice(stop - size, stop)
            probes, n_unprobed = _select_rarest_shingles(
                members.shingles[member_slice], group_counts[member_slice], least
            )
            n_shared = len(probes) + n_unprobed
            max_query_size = max(
                max_query_size,
                min(
                    size,
                    n_shared * (least.numerator + least.denominator) // least.numerator
                    - size,
                ),
            )
            if len(probes):
                queries.append((doc_id, size, n_unprobed, probes))
        return queries, max_query_size

    def add_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = zip(batch["members"], batch["cells"])
            results = (
                select_queries(
                    _GroupMembers.of(members.values),
                    *map(np.asarray, group_cells.values.flatten()),
                )
                for members, group_cells in rows
            )
            queries, max_query_sizes = zip(*results)
            output_batch = batch.drop_columns("members").append_column(
                "queries", pa.array(queries, arrow_type)
            )
            yield output_batch.append_column(
                "reach", pa.array(max_query_sizes, pa.int64())
            )

    cells = matrix.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("shingle", "n_groups"))).alias("cells")
    )
    joined = groups.join(cells, "group")
    return joined.mapInArrow(
        add_queries,
        f"{joined.drop('members').schema.toNullable().toDDL()}, queries {_QUERIES_SCHEMA}, reach long",
    )


def _select_rarest_shingles(
    shingles: np.ndarray, group_counts: np.ndarray, least: Fraction
) -> tuple[np.ndarray, int]:
    """Return a set's probe shingles, ranked by ``group_counts``, and the number of shared shingles left unprobed."""
    shared_indices = np.flatnonzero(group_counts > 1)
    n_required = (
        len(shared_indices) - math.ceil(len(shingles) * 2 * least / (1 + least)) + 1
    )
    if n_required < 1:
        return shingles[:0], len(shared_indices)
    probe_indices = shared_indices[
        np.argsort(group_counts[shared_indices], kind="stable")
    ][: 2 * n_required]
    # Extra probes tighten the overlap bound, so keep those that cost little more than the required ones.
    probe_indices = probe_indices[
        group_counts[probe_indices] <= 2 * group_counts[probe_indices[n_required - 1]]
    ]
    return shingles[probe_indices], len(shared_indices) - len(probe_indices)


def _join_candidate_groups(groups: DataFrame, least: Fraction) -> DataFrame:
    """Pair each group's ``members`` with the ``queries`` from each other group that pass the overlap bound.

    Multi-member groups without a family also get a row with null ``queries`` for the within-group comparison.
    """
    group_summaries = materialize_and_clean_shuffle(
        _build_probe_queries(groups, _build_token_group_matrix(groups), least)
    )
    min_size = F.col("min_size")
    query_groups = group_summaries.where("size(queries) > 0")
    probes = query_groups.selectExpr(
        "group as query_group", "family as query_family", "queries"
    )
    lookups = probes.select(
        "query_group",
        "query_family",
        F.array_min("queries.size").alias("min_query"),
        F.array_max("queries.size").alias("max_query"),
        F.explode(F.array_distinct(F.flatten("queries.probes"))).alias("shingle"),
    )
    # Prune cells that no query can match first, or a frequent shingle would join each of them to every lookup.
    min_query_sizes = lookups.groupBy("shingle").agg(
        F.min("min_query").alias("smallest")
    )
    cells = group_summaries.selectExpr(
        "group",
        "family",
        "min_size",
        "last",
        "reach",
        "explode(cells.shingle) as shingle",
    )
    matrix = materialize_and_clean_shuffle(
        cells.join(min_query_sizes, "shingle").where("reach >= smallest")
    )

    # Include the target family in the join key so that two groups from the same family are never paired.
    shingle_families = (
        matrix.where(F.col("family") != NO_FAMILY)
        .select("shingle", "family")
        .distinct()
    )
    family_lookups = lookups.join(shingle_families, "shingle").where(
        F.col("family") != F.col("query_family")
    )
    lookups = lookups.withColumn("family", F.lit(NO_FAMILY)).unionByName(family_lookups)

    size_filter = F.expr("reach >= min_query") & (
        min_size * least.numerator <= F.col("max_query") * least.denominator
    )
    hits = lookups.join(matrix, ["shingle", "family"]).where(
        (F.col("group") != F.col("query_group")) & size_filter
    )
    hits = hits.groupBy("query_group", "group", "min_size", "last").agg(
        F.collect_list("shingle").alias("hits")
    )

    def is_candidate(query: Column) -> Column:
        max_overlap = (
            F.size(F.array_intersect("hits", query["probes"])) + query["n_unprobed"]
        )
        min_union = query["size"] + F.greatest(query["size"], min_size) - max_overlap
        precedes_last_member = F.struct(
            query["size"].alias("size"), query["doc_id"].alias("doc_id")
        ) < F.col("last")
        return precedes_last_member & (
            max_overlap * least.denominator >= min_union * least.numerator
        )

    candidates = hits.join(probes, "query_group").withColumn(
        "ids", F.filter("queries", is_candidate)["doc_id"]
    )
    candidates = candidates.where(F.size("ids") > 0).select(
        "query_group", "group", "ids"
    )
    cross_group = candidates.join(
        groups.withColumnRenamed("group", "query_group"), "query_group"
    ).select(
        "group",
        F.filter(
            "members", lambda member: F.array_contains("ids", member["doc_id"])
        ).alias("queries"),
    )
    within_group = groups.where(
        (F.col("family") == NO_FAMILY) & (F.size("members") > 1)
    ).select("members")
    return (
        cross_group.join(groups, "group")
        .select("members", "queries")
        .unionByName(within_group, allowMissingColumns=True)
    )


@dataclass(frozen=True)
class _GroupMembers:
    """The shingle sets of one group, with all shingles concatenated into a flat array."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray

    @staticmethod
    def of(members: pa.StructArray) -> _GroupMembers:
        ids, copies, shingle_sets = members.flatten()
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        return _GroupMembers(
            ids.to_numpy(), copies.to_numpy(), sizes, shingle_sets.flatten().to_numpy()
        )

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Build the member-by-shingle incidence matrix for the sorted shingles in ``columns``."""
        column_indices = look_up(columns, np.arange(len(columns)), self.shingles, -1)
        matrix = np.zeros((len(self.ids), len(columns)), np.float32)
        matrix[
            np.repeat(np.arange(len(self.ids)), self.sizes)[column_indices >= 0],
            column_indices[column_indices >= 0],
        ] = 1
        return matrix


def _compare(opened: DataFrame, least: Fraction) -> DataFrame:
    """Verify candidate groups, returning each linked set's count of linked documents and smallest connected set id."""

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((3, 0), np.int64)]
            for members, queries in zip(batch["members"], batch["queries"]):
                members = _GroupMembers.of(members.values)
                links.append(
                    _compute_links(
                        (
                            _GroupMembers.of(queries.values)
                            if queries.is_valid
                            else members
                        ),
                        members,
                        least,
                    )
                )
            yield pa.record_batch(
                list(np.hstack(links)), ["first_id", "root", "n_links"]
            )

    return opened.mapInArrow(compare_batches, "first_id long, root long, n_links long")


def _compute_links(
    queries: _GroupMembers, members: _GroupMembers, least: Fraction
) -> np.ndarray:
    if queries is members:
        sorted_shingles = np.sort(members.shingles)
        shared_shingles = distinct(
            sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
        )
    else:
        shared_shingles = np.intersect1d(
            distinct(queries.shingles), distinct(members.shingles), assume_unique=True
        )
    overlap = np.zeros((len(queries.ids), len(members.ids)), np.int64)
    for start in range(0, len(shared_shingles), _PRODUCT_COLUMNS):
        columns = shared_shingles[start : start + _PRODUCT_COLUMNS]
        overlap += (queries.incidence(columns) @ members.incidence(columns).T).astype(
            np.int64
        )

    # Count a link only when the query is the smaller set (ties broken by id), so each link is counted exactly once.
    sizes = queries.sizes[:, None]
    ids = queries.ids[:, None]
    is_smaller = (sizes < members.sizes) | (
        (sizes == members.sizes) & (ids < members.ids)
    )
    is_similar = (
        overlap * least.denominator
        >= (sizes + members.sizes - overlap) * least.numerator
    )
    is_linked = is_smaller & is_similar

    # Label propagation: queries and members alternately take the smallest root of their neighbours until convergence.
    nodes, node_indices = np.unique(
        np.concatenate([queries.ids, members.ids]), return_inverse=True
    )
    query_indices, member_indices = np.split(node_indices, [len(queries.ids)])
    roots = np.arange(len(nodes))
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        for targets, sources, adjacency in (
            (query_indices, member_indices, is_linked),
            (member_indices, query_indices, is_linked.T),
        ):
            roots[targets] = np.minimum(
                roots[targets],
                np.where(adjacency, roots[sources], len(nodes)).min(axis=1),
            )
        roots = roots[roots]
    n_links = np.bincount(
        node_indices,
        np.concatenate([is_linked @ members.copies, queries.copies @ is_linked]),
    ).astype(np.int64)
    return np.array([nodes, nodes[roots], n_links])[:, n_links > 0]
