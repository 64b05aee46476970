"""Benchmark contamination detection using a training corpus's positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
)

from changeflow.llm.positional_index import PositionalIndex, extract_terms
from changeflow.session import materialize


def find_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each indexed document overlaps with the benchmark.

    Each benchmark item is split into overlapping phrases of ``window`` words; a shorter item is a
    single phrase. A document word counts as a hit if any phrase match covers it. Null and empty
    texts have no words, in both the corpus and the benchmark. Rows with the same ``item_id`` count
    as one item. Items with a null id contribute hits but are omitted from ``item_ids``.

    Args:
        index: Positional index of the corpus, reusable across benchmarks.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        window: Number of words per phrase.
        min_percent: Minimum percentage of matched words to flag a document as contaminated.
        slop: Allowed word displacement in a match; see ``PositionalIndex.search``.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``n_hit``, the sorted matching
        ``item_ids``, and ``contaminated``.
    """
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    item_ngrams = materialize(
        benchmark.select("item_id", extract_terms(col("text")).alias("words"))
        .filter(size("words") > 0)
        .withColumn("first", explode(starts))
        .select("item_id", F.slice("words", "first", window).alias("terms"))
        .distinct()
    )
    phrases = materialize(
        item_ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    matches = index.search(phrases, slop)
    lengths = materialize(index.lengths())

    hits = matches.join(
        phrases.select("phrase_id", size("terms").alias("words")), "phrase_id"
    )
    spans = hits.join(lengths, "doc_id").withColumn(
        "end", expr("least(start + words, n_words)")
    )
    matched_items = (
        matches.select("doc_id", "phrase_id")
        .distinct()
        .join(
            item_ngrams.join(phrases, "terms").select("phrase_id", "item_id"),
            "phrase_id",
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        lengths.join(_count_covered_words(spans), "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _count_covered_words(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    return (
        spans.withColumn("new", new_words)
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"))
    )
