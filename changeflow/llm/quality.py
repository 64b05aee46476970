"""Document quality filtering with count-based heuristics and per-language perplexity bounds.

The language model is trained on all documents that the heuristics classify as prose. Unusually high
perplexity indicates markup, garbled text or text in another language. Unusually low perplexity
indicates padding and other boilerplate, which is easier to predict than prose.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log, percentile

from changeflow.functions.names import to_ddl
from changeflow.llm.arrays import Words, factorize, parent_indices, split_words, totals
from changeflow.llm.corpus import language_or_unknown, text_or_empty
from changeflow.llm.kneser_ney import KneserNeyModel, fit_kneser_ney
from changeflow.llm.tasks import materialize_for_join, apply_text_udf
from changeflow.session import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FLAG_COLUMNS = ("base_failed", "is_prose")
_METRICS_SCHEMA = to_ddl(
    dict.fromkeys(COUNT_COLUMNS, "bigint") | dict.fromkeys(_FLAG_COLUMNS, "boolean")
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams to pass the base rules.
        max_symbol_percent: Maximum symbols per 100 words for a document to be used in training.
        fence: Number of interquartile ranges that a language's bounds extend beyond the quartiles
            of the log perplexity of its prose (Tukey's fences).
        min_factor_below: Minimum ratio of the lower quartile to the lower bound.
        min_factor_above: Minimum ratio of the upper bound to the upper quartile. Both minimums are
            needed because perplexity varies widely for short texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    fence: float = 3.0
    min_factor_below: float = 1.4
    min_factor_above: float = 2.0

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``COUNT_COLUMNS`` and the ``base_failed`` and ``is_prose`` flags per text."""
        counts = n_words, _, n_symbols, _, n_repeat_words = _compute_text_stats(texts)
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        is_prose = ~base_failed & (100 * n_symbols <= self.max_symbol_percent * n_words)
        return pa.StructArray.from_arrays(
            [*counts, base_failed, is_prose], [*COUNT_COLUMNS, *_FLAG_COLUMNS]
        )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules | None = None,
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each (``doc_id``, ``lang``, ``text``) row.

    Null or empty text has no words and no perplexity, and is rejected. A null language is treated
    as a separate language. A language with no prose has no bounds, so all its documents are
    rejected. Rows are not deduplicated or filtered by id.

    Args:
        docs: The input corpus.
        rules: Quality thresholds.
        model: A model trained on trusted text. Defaults to one fitted on the corpus itself.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``,
        the count of ``#*$%&|<>`` characters; ``n_dup_lines``, the number of non-blank lines that
        duplicate an earlier line; ``n_repeat_words``, the number of words in repeated trigrams;
        ``base_failed``; ``kept``; and ``perplexity`` with its bounds, ``min_perplexity`` and
        ``max_perplexity``.
    """
    rules, texts = rules or QualityRules(), docs.select(
        "doc_id", language_or_unknown(), text_or_empty()
    )
    model = model or fit_kneser_ney(
        texts, only=lambda batch: rules.measure(batch).field("is_prose")
    )
    metrics_col = apply_text_udf(col("text"), rules.measure, _METRICS_SCHEMA)
    scored = model.score(texts).select(
        "doc_id", "lang", "perplexity", metrics_col.alias("measures")
    )
    metrics = materialize(scored).select("doc_id", "lang", "perplexity", "measures.*")
    bounds = [col("min_perplexity"), col("max_perplexity")]
    is_kept = ~col("base_failed") & coalesce(
        col("perplexity").between(*bounds), lit(False)
    )
    return metrics.join(
        materialize_for_join(_perplexity_bounds(metrics, rules)), "lang", "left"
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        "perplexity",
        *bounds
    )


def _perplexity_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    # Round to limit the number of distinct values that the exact percentile holds in memory.
    quartiles = percentile(F.round(log("perplexity"), 3), [0.25, 0.75])
    q1, q3 = exp(quartiles[0]), exp(quartiles[1])
    factor = (q3 / q1) ** rules.fence
    return (
        metrics.filter("is_prose")
        .groupBy("lang")
        .agg(
            (q1 / greatest(factor, lit(rules.min_factor_below))).alias(
                "min_perplexity"
            ),
            (q3 * greatest(factor, lit(rules.min_factor_above))).alias(
                "max_perplexity"
            ),
        )
    )


def _compute_text_stats(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    byte_lengths = pc.binary_length(texts).to_numpy()
    continuation_bytes = byte_lengths - pc.utf8_length(texts).to_numpy()
    cumulative_symbols = np.searchsorted(
        np.flatnonzero(_IS_SYMBOL[words.data]), np.cumsum(byte_lengths)
    )
    return [
        np.diff(words.offsets),
        totals(words.ends - words.begins, words.offsets) - continuation_bytes,
        np.diff(cumulative_symbols, prepend=0),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_idx = parent_indices(lines_per_text.offsets.to_numpy())
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_keys = np.sort((text_idx << 32 | factorize(lines))[has_word])
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-gram ids are collision-free: they start as the text index and are refined one word at a time.
    """
    word_ids = words.numbers()
    text_idx = parent_indices(words.offsets)
    starts = np.flatnonzero(
        text_idx[: 1 - _REPEAT_WORDS] == text_idx[_REPEAT_WORDS - 1 :]
    )
    ngram_ids = text_idx[starts]
    for offset in range(_REPEAT_WORDS):
        ngram_ids = factorize(ngram_ids << 32 | word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WORDS)] = True
    return totals(is_covered, words.offsets)
