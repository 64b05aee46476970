"""Language identification that picks the language whose PPM model best compresses the text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, struct, when, xxhash64

from changeflow.llm.byte_grams import NgramBatch, group_by_language, count_ngrams
from changeflow.llm.corpus import UNKNOWN_LANGUAGE, text_or_empty
from changeflow.llm.ppm import ContextTree
from changeflow.llm.tasks import materialize_for_join, apply_text_udf
from changeflow.session import materialize

SAMPLE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Per-language PPM context trees and priors, the latter as negative log2 probabilities."""

    depth: int
    trees: dict[str, ContextTree]
    prior_bits: dict[str, float]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted ``lang``, posterior ``score`` and code length ``bits``."""
        ngram_batch = NgramBatch(texts, self.depth + 1)
        languages = sorted(self.trees)
        trees = [self.trees[lang] for lang in languages]
        bits = np.array(
            [ngram_batch.sum_by_text(tree.bits(ngram_batch.grams)) for tree in trees]
        )
        cost = bits + [[self.prior_bits[lang]] for lang in languages]
        best = cost.argmin(axis=0)
        score = 1 / np.exp2(cost.min(axis=0) - cost).sum(axis=0)
        columns = [
            pa.array(languages).take(best),
            score,
            bits[best, np.arange(len(texts))],
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "bits"])


def fit_languages(
    docs: DataFrame, depth: int = 4, *, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Fit a model for each ``lang`` on whole documents, ignoring rows with no language or text.

    Args:
        docs: The labelled corpus.
        depth: Maximum context length in bytes.
        sample_bytes: Training sample size in bytes, which bounds the model size. Each language gets
            an equal quota, which its last document may exceed. Duplicate texts count once.
    """
    labelled = docs.select("lang", text_or_empty()).filter(
        "lang IS NOT NULL AND text != ''"
    )
    labelled = labelled.withColumn("draw", xxhash64("text"))
    text_bytes = octet_length("text").alias("bytes")
    texts = materialize(labelled.select("lang", "draw", text_bytes).distinct())
    lang_stats = materialize_for_join(
        texts.groupBy("lang").agg(
            count("*").alias("texts"), F.sum("bytes").alias("all_bytes")
        )
    )
    doc_counts = dict(lang_stats.select("lang", "texts").collect())
    sample_keys = _sample_by_language(
        texts.join(lang_stats, "lang"), sample_bytes // max(len(doc_counts), 1)
    )
    sample = labelled.join(
        materialize_for_join(sample_keys), ["lang", "draw"], "left_semi"
    ).distinct()

    ngram_counts = count_ngrams(sample, depth + 1).toArrow()
    ngrams = ngram_counts["gram"].to_numpy()
    counts = ngram_counts["count"].to_numpy()
    trees = {
        language: ContextTree(ngrams[rows], counts[rows], depth)
        for language, rows in group_by_language(ngram_counts["lang"].combine_chunks())
    }
    total = sum(doc_counts.values())
    return LanguageModel(
        depth, trees, {lang: np.log2(total / n) for lang, n in doc_counts.items()}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``language`` struct (``lang``, ``score``, ``bits``), using only the text.

    ``score`` is the language's posterior probability, and ``bits`` is the text's code length under
    its model. Ties are broken alphabetically. The language is ``und`` with a score of 0 if the text
    is null or contains no letters, or if the model is empty.
    """
    sql_type = "struct<lang: string, score: double, bits: double>"
    unknown = struct(lit(UNKNOWN_LANGUAGE), lit(0.0), lit(None)).cast(sql_type)
    if not model.trees:
        return docs.withColumn("language", unknown)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        text_or_empty(), lambda texts: model_bc.value.identify(texts), sql_type
    )
    has_letter = text_or_empty().rlike(r"\p{L}")
    return docs.withColumn("language", when(has_letter, prediction).otherwise(unknown))


def _sample_by_language(texts: DataFrame, quota: int) -> DataFrame:
    """Sample each language's texts in hash order until the byte quota is filled.

    Only the lowest hashes are ranked: enough for four times the quota plus a few dozen texts.
    """
    fraction = 4 * quota / col("all_bytes") + 32 / col("texts")
    candidates = texts.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
    byte_offset = F.sum("bytes").over(Window.partitionBy("lang").orderBy("draw")) - col(
        "bytes"
    )
    return (
        candidates.withColumn("fits", byte_offset <= quota)
        .filter("fits")
        .select("lang", "draw")
    )
