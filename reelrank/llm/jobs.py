"""Jobs that run each corpus operator over its full input table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe, curriculum, quality_rules, secret_scan, warc
from reelrank.llm.batches import configure_arrow_batch_size
from reelrank.llm.conversation_repair import repair_conversations
from reelrank.llm.html_extraction import extract_articles
from reelrank.llm.jaccard_join import cluster_similar_documents
from reelrank.llm.language_id import MAX_NGRAMS, fit_identifier
from reelrank.llm.license_templates import MENTION_TEMPLATES
from reelrank.llm.licenses import find_licenses
from reelrank.llm.pair_index import PairIndex
from reelrank.llm.quality_classifier import fit_classifier
from reelrank.llm.secret_examples import build_seed_findings
from reelrank.llm.tables import read_table
from reelrank.llm.token_alignment import TokenizerPair
from reelrank.llm.top_k import quantize, top_k
from reelrank.runtime import resolve_output_dir


def _read_documents_for_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    """Flag the one third of documents that is held out from training for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``, defaulting to the byte-level BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(
    spark: SparkSession, data_dir: str, budget: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Mix sources by curriculum, and report each document's sampled word count and positions in the training order."""
    sizes = curriculum.compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = curriculum.compute_source_targets(
        sizes, curriculum.assign_schedules_round_robin(sizes), budget, max_epochs
    )
    usage = curriculum.compute_document_usage(
        sizes, targets, curriculum.sample_training_order(sizes, targets)
    )
    return usage.withColumn(
        "positions", F.array_join(F.col("positions").cast("array<string>"), ",")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read them back and return the page records."""
    base_dir = resolve_output_dir(spark, output_dir, "archive_pages")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{base_dir}/archives")
    records = warc.read_archives(
        spark, f"{base_dir}/archives", f"{base_dir}/quarantine", payloads=False
    )
    pages = records.where(F.col("record_type").isin("response", "revisit"))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def link_similar_documents(
    spark: SparkSession,
    data_dir: str,
    width: int = 4,
    threshold: float = 0.85,
    count_links: bool = False,
) -> DataFrame:
    """Link near-duplicate documents by word-shingle similarity, and return each document's connected component.

    Enabling ``count_links`` requires many more comparisons among documents that share a template.
    """
    return cluster_similar_documents(
        _read_documents_for_udf(spark, data_dir),
        width,
        threshold,
        count_links=count_links,
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` quantized embeddings by inner product for each id that is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.where(F.col("vec_id") % query_every == 0), vectors, k)


def identify_languages(
    spark: SparkSession, data_dir: str, max_ngrams: int = MAX_NGRAMS
) -> DataFrame:
    """Predict each document's language from its text, using models fitted on the training split.

    The models keep up to ``max_ngrams`` n-grams of each length in memory, or all of them if it is 0. The remaining
    n-grams are looked up with a join.
    """
    documents = _read_documents_for_udf(spark, data_dir)
    predictions = fit_identifier(
        documents.where(~_is_held_out()), max_ngrams=max_ngrams
    ).identify(documents)
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "cross_entropy", "rejected"
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Round-trip each document through the tokenizer, and report its token count and both checksums."""
    codec = bpe.BytePairCodec(spark, tokenizer_file or default_tokenizer_file())
    return codec.encode(_read_documents_for_udf(spark, data_dir), checksums=True).drop(
        "ids"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text, using a classifier fitted on the training split's labels."""
    documents = _read_documents_for_udf(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    classifier = fit_classifier(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )
    return classifier.score(documents).select(
        "doc_id", _is_held_out(), "score", "predicted"
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document.

    The base columns cover only ``MENTION_TEMPLATES`` matches, while ``labels`` and ``score`` cover all matches.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    mentions = F.filter(
        matches,
        lambda match: match["label"].isin(
            [template.label for template in MENTION_TEMPLATES]
        ),
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.zeroifnull(F.array_max(matches["score"])).alias("score"),
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document, and report its text statistics and whether it is kept."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality_rules.judge(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def scan_secrets(
    spark: SparkSession, data_dir: str, findings_path: str | None = None
) -> DataFrame:
    """Scan each document for secrets, and report per-rule counts, a checksum of the rule spans, and all spans.

    A rule span covers the full match, so the span of an assignment starts at the variable name. The neural network is
    trained on the Parquet table of labelled findings at ``findings_path`` if given, otherwise on the seed findings.
    """

    def to_sortable_span(span: Column) -> Column:
        start = F.when(
            span["kind"].isin(*secret_scan.RULE_PATTERNS), span["match_start"]
        ).otherwise(span["start"])
        kind_order = F.array_position(
            F.lit([*secret_scan.RULE_PATTERNS, *secret_scan.CANDIDATE_PATTERNS]),
            span["kind"],
        )
        return F.struct(
            start,
            kind_order,
            F.concat_ws(":", span["kind"], start, span["end"]).alias("written"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_span))["written"], ","
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    documents = _read_documents_for_udf(spark, data_dir)
    findings = (
        spark.read.parquet(findings_path)
        if findings_path
        else build_seed_findings(documents)
    )
    scanned = secret_scan.fit_scanner(findings).scan(documents)
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULE_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.RULE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    piece_model_file: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document, and score its alignment links by document frequency."""

    def compute_checksum(groups: Column) -> Column:
        return F.when(groups != "", F.sha2(groups, 256)).otherwise("")

    tokenizers = TokenizerPair.read(
        tokenizer_file or default_tokenizer_file(),
        piece_model_file or default_tokenizer_file("piece_bpe_32k.model"),
    )
    index = PairIndex.build(
        _read_documents_for_udf(spark, data_dir), tokenizers, describe=compute_checksum
    )
    return index.scored_documents().withColumnRenamed("groups", "groups_sha256")


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text, removing boilerplate such as menus, ads and comments."""
    configure_arrow_batch_size(spark)
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repair_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's role order with minimum-cost edits, and return the turns with their edits."""
    configure_arrow_batch_size(spark)
    return repair_conversations(read_table(spark, data_dir, "conversations")).turns
