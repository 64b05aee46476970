"""Toxicity scoring based on the clauses matched by a weighted grammar.

Labels are used to learn corpus-specific insults and to calibrate the probability that a document
is toxic given its total clause weight. Without labels, the grammar's defaults apply.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count_if,
    desc,
    exp,
    inline,
    lit,
    log,
    log1p,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from changeflow.llm.arrays import parent_indices, run_starts
from changeflow.llm.corpus import text_or_empty
from changeflow.llm.tasks import (
    Arrays,
    broadcast_if_small,
    materialize_for_join,
    map_texts,
    apply_text_udf,
)
from changeflow.llm.toxicity_grammar import ENGLISH, Grammar, Role, tokenize
from changeflow.session import materialize, temporary

THRESHOLD = 0.7
MAX_INSULTS = 50_000

# One standalone insult scores 0.45, two score 0.8, and "you idiot" scores 0.93.
_DEFAULT_BIAS, _DEFAULT_SLOPE = -3.0, 4.0
# A learned insult needs high precision, significance, and evidence not explained by other words.
_MIN_PRECISION = 0.75
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_MIN_VOTES = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A document's score is ``sigmoid(bias + slope * log(1 + total weight of its clauses))``."""

    grammar: Grammar = field(default_factory=Grammar)
    bias: float = _DEFAULT_BIAS
    slope: float = _DEFAULT_SLOPE


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    lexicon: Mapping[Role, str] = ENGLISH,
    max_insults: int = MAX_INSULTS,
) -> ToxicityModel:
    """Fit a toxicity model on all labelled documents.

    Args:
        docs: The input corpus.
        labels: ``doc_id`` and ``toxic`` (0 or 1). Nulls are ignored, and conflicts resolve to 1.
        lexicon: The base lexicon.
        max_insults: Maximum number of learned insults to add to the lexicon.
    """
    doc_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = docs.select("doc_id", _valid_text()).join(
        materialize_for_join(doc_labels), "doc_id"
    )
    with temporary(labelled) as examples:
        known_insults = lexicon.get(Role.INSULT, "").split()
        grammar = Grammar(_learn_insults(examples, known_insults, max_insults), lexicon)
        # Rounding bounds the histogram size regardless of the number of documents.
        features = examples.select(
            F.round(_log_total_weight(_extract_clauses(grammar)), 2).alias("x"), "toxic"
        )
        histogram = sorted(features.groupBy("x", "toxic").count().collect())
    return ToxicityModel(
        grammar, *_calibrate(np.array(histogram, float).reshape(-1, 3))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``toxic_clauses``, an array of (``clause``, ``weight``), and ``toxicity``.

    Each row gets a score from 0 to 1 based only on its text. Null and empty texts get the same
    score as any text with no attack.
    """
    matched = docs.withColumn("toxic_clauses", _extract_clauses(model.grammar))
    log_odds = model.bias + model.slope * _log_total_weight(col("toxic_clauses"))
    return matched.withColumn("toxicity", 1 / (1 + exp(-log_odds)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("toxicity") < threshold).select("row.*")


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _extract_clauses(grammar: Grammar) -> Column:
    sql_type = "array<struct<clause: string, weight: double>>"
    return apply_text_udf(_valid_text(), grammar.clauses, sql_type)


def _log_total_weight(clauses: Column) -> Column:
    return log1p(aggregate(clauses["weight"], lit(0.0), lambda acc, x: acc + x))


def _learn_insults(
    examples: DataFrame, known_insults: list[str], limit: int
) -> dict[str, float]:
    """Weight each new and known insult by the smoothed fraction of its documents that are toxic."""
    n_docs, n_toxic = examples.select(F.count("*"), count_if(col("toxic") == 1)).first()
    base_rate = (n_toxic + 1) / (n_docs + 2)
    counts = map_texts(examples, _word_counts, "word string, uses bigint, hits bigint")

    positives = col("hits")
    negatives = col("uses") - col("hits")
    precision = col("share")
    llr = positives * log(precision / base_rate) + negatives * log(
        (1 - precision) / (1 - base_rate)
    )
    is_candidate = (precision >= _MIN_PRECISION) & (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
    is_known = col("word").isin(known_insults)
    prior = when(is_known, 1).otherwise(base_rate)
    candidates = materialize(
        counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("hits").alias("hits"))
        .withColumn("share", (positives + prior) / (col("uses") + 1))
        .filter(is_candidate | is_known)
        .select("word", "share")
    )

    # A heavily duplicated toxic text makes all its rare words candidates. To limit this, texts with
    # the same candidate set cast one log-scaled vote, which is split evenly among those words.
    toxic_texts = examples.filter("toxic = 1").select(
        xxhash64("text").alias("digest"), "text"
    )
    votes = (
        map_texts(toxic_texts, _document_word_pairs, "digest bigint, word string")
        .join(broadcast_if_small(candidates), "word")
        .groupBy("digest")
        .agg(sort_array(collect_set(struct("word", "share"))).alias("suspects"))
        .groupBy("suspects")
        .count()
        .select(
            inline("suspects"), ((1 + log("count")) / size("suspects")).alias("vote")
        )
        .groupBy("word", "share")
        .agg(F.round(F.sum("vote"), 6).alias("votes"))
    )
    ranked = votes.filter(col("votes") >= _MIN_VOTES).orderBy(desc("votes"), "word")
    selected = ranked.limit(limit).select("word", "share")
    return dict(selected.union(candidates.filter(is_known)).collect())


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the distinct (text, word) pairs as two index arrays."""
    vocabulary, tokens, offsets = tokenize(texts)
    pairs = np.sort(parent_indices(offsets) << 32 | tokens)
    pairs = pairs[run_starts(pairs)]
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF


def _word_counts(batch: pa.RecordBatch) -> Iterator[Arrays]:
    vocabulary, text_indices, word_ids = _distinct_words(batch["text"])
    toxic_word_ids = word_ids[batch["toxic"].to_numpy()[text_indices] == 1]
    doc_freq, toxic_doc_freq = (
        np.bincount(ids, minlength=len(vocabulary))
        for ids in (word_ids, toxic_word_ids)
    )
    yield {"word": vocabulary, "uses": doc_freq, "hits": toxic_doc_freq}


def _document_word_pairs(batch: pa.RecordBatch) -> Iterator[Arrays]:
    vocabulary, text_indices, word_ids = _distinct_words(batch["text"])
    yield {
        "digest": batch["digest"].take(text_indices),
        "word": vocabulary.take(word_ids),
    }


def _calibrate(histogram: np.ndarray) -> list[float]:
    """Fit a logistic regression on (feature, label, count) rows, regularized towards the defaults.

    The Newton step size is capped because the labels may be perfectly separable.
    """
    feature, label, count = histogram.T
    inputs = np.column_stack([np.ones(len(feature)), feature])
    prior = np.array([_DEFAULT_BIAS, _DEFAULT_SLOPE])
    coefs = prior.copy()
    for _ in range(100):
        prob = 0.5 + 0.5 * np.tanh(inputs @ coefs / 2)
        gradient = inputs.T @ (count * (prob - label)) + coefs - prior
        hessian = (inputs.T * count * prob * (1 - prob)) @ inputs + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return coefs.tolist()
