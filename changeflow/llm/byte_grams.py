"""Byte n-grams, packed into integers in big-endian order.

One n-gram ends at each byte of a text. Texts are left-padded with newlines.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.arrays import sliding_uint64, flat_bytes, parent_indices, run_starts
from changeflow.llm.tasks import Arrays, map_texts

MAX_ORDER = 5
_TEXT_BITS = 63 - 8 * MAX_ORDER

type TextFilter = Callable[[pa.Array], pa.BooleanArray]


class NgramBatch:
    """The n-grams of a batch of texts, deduplicated so that a model scores each only once."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        data, offsets = flat_bytes(texts)
        self.lengths = np.diff(offsets)
        text_indices = parent_indices(offsets)
        padded = np.insert(data, np.repeat(offsets[:-1], order - 1), ord("\n"))
        windows = sliding_uint64(padded)[
            np.arange(len(data)) + (order - 1) * text_indices
        ]
        packed = (windows >> np.uint64(64 - 8 * order)).view(
            np.int64
        ) << _TEXT_BITS | text_indices
        packed.sort()
        starts = run_starts(packed >> _TEXT_BITS)
        self.grams = packed[starts] >> _TEXT_BITS
        self.counts = np.diff(starts, append=len(packed))
        self._texts = packed & (2**_TEXT_BITS - 1)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, aligned with ``grams``, over the n-gram occurrences in each text."""
        return np.bincount(
            self._texts, np.repeat(values, self.counts), len(self.lengths)
        )


def count_ngrams(
    texts: DataFrame, order: int, only: TextFilter | None = None
) -> DataFrame:
    """Return the ``count`` of each ``gram`` per ``lang``. ``lang`` and ``text`` must be non-null.

    ``only`` filters texts within the same task; an upstream filter would need a second worker.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"n-grams can have 1 to {MAX_ORDER} bytes")
    schema = "lang string, gram bigint, count bigint"
    partial_counts = map_texts(
        texts.select("lang", "text"), partial(_count, order, only), schema
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def group_by_language(languages: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each distinct language in a batch with its row indices."""
    for language in languages.unique():
        yield language.as_py(), pc.indices_nonzero(
            pc.equal(languages, language)
        ).to_numpy()


def ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return the last ``length`` bytes of each n-gram."""
    return ngrams & (256**length - 1)


def lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up queries in sorted, non-empty ``keys``; return in-bounds indices and a match mask."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


def _count(
    order: int, only: TextFilter | None, batch: pa.RecordBatch
) -> Iterator[Arrays]:
    if only:
        batch = batch.filter(only(batch["text"]))
    for language, row_indices in group_by_language(batch["lang"]):
        ngram_batch = NgramBatch(batch["text"].take(row_indices), order)
        languages = pa.repeat(language, len(ngram_batch.grams))
        yield {
            "lang": languages,
            "gram": ngram_batch.grams,
            "count": ngram_batch.counts,
        }
