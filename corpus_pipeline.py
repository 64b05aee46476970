"""A five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage's output is
materialized to shared storage, so losing an executor only requires recomputing part of one stage.

All stages except the last preserve their input columns. Null and empty texts are treated as clean,
and empty input produces empty output. Before any comparison, rows are deduplicated by ID, keeping
the row with the maximum text value. Rows with a null ID can't be compared with other texts, so they
pass through the near-deduplication and decontamination stages.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from changeflow.llm.corpus import deduplicate_by_key, read_table
from changeflow.llm.near_dedup import find_near_duplicates
from changeflow.llm.packing import pack_chunks
from changeflow.llm.recipes import (
    SEQUENCE_TOKENS,
    measure_contamination,
    chunk_corpus,
    train_toxicity_model,
)
from changeflow.llm.secret_scan import redact_secrets
from changeflow.llm.sketches import SimilarityConfig
from changeflow.llm.tasks import materialize_for_join
from changeflow.llm.toxicity import drop_toxic
from changeflow.session import build_session, materialize, materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the labels and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates."""
    similarity_config = SimilarityConfig(shingle_words=5, percent=80)
    clusters_df = materialize_and_clean_up(
        spark, lambda: find_near_duplicates(docs, similarity_config)
    )
    return _remove_rejected(docs, clusters_df.filter("NOT kept"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps with the benchmark."""
    contamination_df = materialize_and_clean_up(
        spark,
        lambda: measure_contamination(docs, read_table(spark, sf_dir, "benchmark")),
    )
    return _remove_rejected(docs, contamination_df.filter("contaminated"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of up to 2,048. Each row is a segment with its ``ids``."""
    return pack_chunks(chunk_corpus(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _remove_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_key(docs, "doc_id", "text").alias("docs")
    rejected_ids_df = materialize_for_join(rejected_df.select("doc_id")).alias(
        "rejected"
    )
    return deduplicated_df.join(
        rejected_ids_df, col("docs.doc_id") == col("rejected.doc_id"), "left_anti"
    )


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session("corpus pipeline"), data_dir).write.parquet(output)
