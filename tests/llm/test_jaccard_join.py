from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm import jaccard_join
from reelrank.llm.grouping import connected_components, with_group_aggregates
from reelrank.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from reelrank.runtime import run_concurrently, create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import assert_rows_equal, session_with_config


def _generate_texts() -> dict[int, str | None]:
    words = [f"w{i}" for i in range(400)]
    shared_prefix = prose(0, 90)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "A b",
        "a\tB\n",
        "É",
        "é",
        "a b c",
        "a b c d",
        "a a a a a a a a",
    ]
    texts += [prose(seed, 20 + seed) for seed in range(1, 30)]
    texts += [apply_random_edits(prose(77, 150), seed, seed % 5) for seed in range(70)]
    texts += [f"{shared_prefix} {prose(seed, seed % 40)}" for seed in range(100, 180)]
    texts += [
        " ".join(words[start : start + 100]) for start in range(0, 200, 5)
    ]  # Long chain of overlapping texts
    texts += [
        " ".join(words[300 : 300 + size]) for size in (19, 20, 23, 24)
    ]  # Exactly at the 0.8 and 0.85 thresholds
    texts += [
        " ".join(rng.choices("ab", k=rng.randint(8, 60))) for _ in range(60)
    ]  # No rare shingles
    texts += [prose(5, 40_000), apply_random_edits(prose(5, 40_000), 1, 300)]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


TEXTS = _generate_texts()
SETTINGS = [(4, 0.85, 2**17), (5, 0.8, 2000), (2, 0.5, 700), (3, 1.0, 2000)]


@pytest.fixture(scope="module")
def classes(spark):
    docs_df = documents(
        spark, [*TEXTS.items(), *list(TEXTS.items())[::9], (None, "no id")]
    )
    tasks = [
        lambda setting=setting: cluster_similar_documents(docs_df, *setting).collect()
        for setting in SETTINGS
    ]
    return dict(zip(SETTINGS, run_concurrently(spark, tasks)))


@pytest.mark.parametrize("setting", SETTINGS)
def test_links_and_components_match_brute_force(classes, setting):
    assert_rows_equal(
        classes[setting], brute_force.compute_similarity_components(TEXTS, *setting[:2])
    )


def test_components_are_the_same_without_counting_links(spark):
    clusters_df = cluster_similar_documents(
        documents(spark, TEXTS.items()), 5, 0.8, 2000, count_links=False
    )
    assert_rows_equal(
        clusters_df,
        [row[:3] for row in brute_force.compute_similarity_components(TEXTS, 5, 0.8)],
    )


@pytest.mark.parametrize(("count_links", "n_edits"), [(True, 2), (False, 4)])
def test_skips_comparisons_between_groups_of_a_large_cluster(
    spark, monkeypatch, count_links, n_edits
):
    text = prose(9, 200)
    candidate_counts = []
    original_compare = jaccard_join._compare
    texts = {seed: apply_random_edits(text, seed, n_edits) for seed in range(1, 321)}
    texts |= {400: text, 0: f"{texts[1]} {prose(10, 40)}"}

    def compare_spy(candidates, threshold):
        candidate_counts.append(candidates.count())
        return original_compare(candidates, threshold)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    clusters_df = cluster_similar_documents(
        documents(spark, [*texts.items(), (7, texts[7])]), 5, 0.8, 2048, count_links
    )
    assert_rows_equal(
        clusters_df,
        [
            row[: len(clusters_df.columns)]
            for row in brute_force.compute_similarity_components(texts, 5, 0.8)
        ],
    )
    # The near-duplicates span 40 groups, and each group is compared only with the single outlier.
    assert 0 < candidate_counts[0] <= 41


def test_prunes_groups_too_dissimilar_from_their_template(spark, monkeypatch):
    template = " ".join(f"w{i}" for i in range(150))
    compared_ids = set()
    original_compare = jaccard_join._compare
    texts = {
        seed: apply_random_edits(template, seed, 2 + seed % 3) for seed in range(700)
    }

    def compare_spy(candidates, threshold):
        members = (
            candidates.dropna(subset="queries")
            .selectExpr("explode(members.doc_id)")
            .distinct()
        )
        compared_ids.update(doc_id for (doc_id,) in members.collect())
        return original_compare(candidates, threshold)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    clusters_df = cluster_similar_documents(
        documents(spark, texts.items()), 4, 0.85, 4096
    )
    assert_rows_equal(
        clusters_df, brute_force.compute_similarity_components(texts, 4, 0.85)
    )
    dissimilar_ids = {seed for seed in texts if seed % 3 == 2}
    assert compared_ids and len(compared_ids & dissimilar_ids) < len(dissimilar_ids) / 4


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = prose(1, 200)
    docs = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (4, text.upper()),
        (6, None),
        (7, None),
    ]
    docs = documents(
        spark, [*docs, (8, prose(2, 50)), (8, prose(3, 50)), (None, prose(4, 50))]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [3, 6, 7, 8]


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_similar_documents(documents(spark, []), threshold=0)


def test_shuffled_path_and_star_graphs_form_two_components(spark):
    path_nodes = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 200), 999]),
    ]
    assert_rows_equal(
        connected_components(create_literal_df(spark, edges, "node long, other long")),
        expected,
    )


def test_hot_key_rows_stay_distributed_across_partitions(spark):
    config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    skewed_df = (
        session_with_config(spark, config)
        .range(8000)
        .withColumn("key", F.least("id", F.lit(5)))
    )
    joined_df = with_group_aggregates(
        skewed_df, "key", "id", n=F.count("*")
    ).withColumn("task", F.spark_partition_id())
    partition_counts = joined_df.where("key = 5").groupBy("task", "n").count().collect()
    assert {row.n for row in partition_counts} == {7995} and max(
        row["count"] for row in partition_counts
    ) < 2000
