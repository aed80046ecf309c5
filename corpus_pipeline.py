"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the session, the previous stage's output and the data directory. Its result is written to Parquet
and read back, so losing an executor only loses its running tasks. All stages except the last preserve the document
schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import curriculum, jaccard_join, quality_rules
from reelrank.llm.batches import configure_arrow_batch_size
from reelrank.llm.bpe import BytePairCodec
from reelrank.llm.grouping import materialize_and_clean_shuffle
from reelrank.llm.jobs import default_tokenizer_file
from reelrank.llm.secret_examples import build_seed_findings
from reelrank.llm.secret_scan import fit_scanner
from reelrank.llm.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text.

    Texts are evaluated without truncation, and a document with a probability of exactly 0.5 is kept. Duplicate rows
    are kept or dropped together. Nulls in other columns and extra columns of any name pass through. Empty input
    returns an empty DataFrame.
    """
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by five-word shingle Jaccard similarity (>= 0.8) and keep the smallest id per cluster.

    Rows with the same id count as one document, and rows with a null id are dropped. Null and empty texts never
    match, and texts are compared without truncation. Extra columns of any name pass through. Empty input returns an
    empty DataFrame.
    """
    configure_arrow_batch_size(spark)
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and update ``n_chars`` where the text changed. No rows are dropped; null texts stay null.

    Texts are scanned without truncation, and overlapping secrets share one mask. Duplicate rows are preserved.
    Extra columns of any name pass through. Empty input returns an empty DataFrame.
    """
    configure_arrow_batch_size(spark)
    rows = docs.select(F.struct("*").alias("row"), "text")
    redacted = fit_scanner(build_seed_findings(docs)).redact(rows)
    text, row = F.col("text"), F.col("row")
    n_chars = F.when(text != row["text"], F.length(text)).otherwise(row["n_chars"])
    return redacted.select(
        row.withField("text", text).withField("n_chars", n_chars).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by per-source schedule to match the input word count, and sort them into training order.

    Each document appears zero to three times under its original id. A null source is treated as a separate source.
    Rows with the same id count as one document; rows with a null id or no words are dropped. Long texts are never
    split, and ties in schedule time are broken by id. Extra columns of any name pass through. Empty input returns an
    empty DataFrame.
    """
    sizes = curriculum.compute_document_sizes(docs)
    targets = curriculum.compute_source_targets(
        sizes, curriculum.assign_schedules_round_robin(sizes)
    )
    return curriculum.order_documents(
        docs, curriculum.sample_training_order(sizes, targets)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and checksums of the ids and the decoded text.

    Sorting by ``shard`` and ``shard_row``, the row's position in the input files, restores the training order. Both
    are null if the input is not file-backed. Null or empty text yields no tokens, and very long text is encoded in
    chunks that are merged exactly. There is one output row per input row, including duplicates, so empty input
    returns an empty DataFrame. Other columns are dropped.
    """
    configure_arrow_batch_size(spark)
    try:
        file_metadata = docs.metadataColumn("_metadata")
        docs_with_position = docs.select(
            "text", "doc_id", file_metadata["file_name"], file_metadata["row_index"]
        )
    except AnalysisException:
        docs_with_position = docs.select(
            "text", "doc_id", F.lit(None).cast("string"), F.lit(None).cast("long")
        )
    codec = BytePairCodec(spark, default_tokenizer_file())
    passthrough_cols = ("doc_id", "shard", "shard_row")
    return codec.encode(
        docs_with_position.toDF("text", *passthrough_cols),
        passthrough_cols,
        checksums=True,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
