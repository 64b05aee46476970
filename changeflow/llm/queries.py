"""Predefined queries that run the corpus operators on a directory of tables.

Each query takes a Spark session and the data directory and processes a full table. It returns
counts and digests instead of the operator's output text, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from changeflow.llm import recipes
from changeflow.llm.corpus import assign_fold, read_table
from changeflow.llm.language_id import fit_languages, identify_languages
from changeflow.llm.near_dedup import find_near_duplicates
from changeflow.llm.packing import pack_chunks
from changeflow.llm.quality import evaluate_quality
from changeflow.llm.secret_scan import BASE_RULES, find_secrets
from changeflow.llm.sketches import SimilarityConfig
from changeflow.llm.suffix_array_dedup import remove_repeated_bytes
from changeflow.llm.suffix_tree_dedup import remove_repeated_passages
from changeflow.llm.toxicity import THRESHOLD, score_toxicity
from changeflow.llm.web_archive import WebArchive
from changeflow.session import scratch_folder


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of 400 bytes or more and report per-document statistics."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4, percent=80))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 words or more and report per-document statistics."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look each one up in the capture index and read its record back."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive.write(pages, scratch_folder(spark), min_revisit_bytes=0)
    return archive.fetch_pages(pages).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's position."""
    chunks = recipes.chunk_corpus(read_table(spark, data_dir, "documents"))
    return pack_chunks(chunks.drop("ids"), recipes.SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in the held-out third are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = recipes.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        recipes.is_toxicity_test().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        size("toxic_clauses").alias("n_clauses"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, perplexity under a corpus-trained model, and ``kept`` flag."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and a digest of matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return recipes.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The held-out quarter is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(4) == 2
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        col("language.score").alias("score"),
    )
