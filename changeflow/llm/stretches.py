"""Prefilter a corpus to the candidate segments that may contain a duplicate window.

Shuffling every suffix with its text would multiply the corpus size by the window length. Instead,
each window selects a *seed*: its fixed-length substring with the smallest hash (a minimizer;
Roberts et al., 2004). Identical windows select the same seed at the same offset, so a window whose
seed is unique in the corpus is also unique. Consecutive windows usually share a seed and are
shuffled together as one *segment*.

Seed hashes are only used to prune windows. A collision adds work but does not affect the result.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from changeflow.llm.arrays import flat_bytes, run_starts, split_words, window_hashes
from changeflow.llm.tasks import Arrays, broadcast_if_small, map_texts
from changeflow.session import materialize, temporary

# Number of windows hashed at a time, sized to keep the arrays in the CPU cache.
_CHUNK_SIZE = 2**16
_POSITION_MASK = np.uint64(2**24 - 1)


class SymbolBatch(NamedTuple):
    """A flattened batch of the units (bytes or words) that make up windows.

    Attributes:
        symbols: Integer code for each unit. Equal units have equal codes.
        offsets: Start offset of each text in ``symbols``.
        locate: Maps unit ranges to byte ranges within the batch.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    locate: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class CandidateSegments(NamedTuple):
    """Deduplicated segments whose seed occurs more than once.

    Attributes:
        variants: One row per distinct segment: ``variant`` (its digest), ``content`` (bytes),
            ``seed``, ``lead`` (units before the seed), ``copies`` (occurrence count), and the
            ``doc_id`` and ``start`` of the first occurrence.
        places: Occurrences of each ``variant``: ``doc_id``, ``start`` and ``tail``, the number of
            following units covered by further overlapping copies in periodic text.
    """

    variants: DataFrame
    places: DataFrame


def byte_units(texts: pa.Array) -> SymbolBatch:
    """Convert texts to a batch with one symbol per byte."""
    return SymbolBatch(*flat_bytes(texts), lambda start, end: (start, end))


def word_units(texts: pa.Array) -> SymbolBatch:
    """Convert texts to a batch with one symbol per word."""
    words = split_words(texts)
    return SymbolBatch(
        words.hashes(),
        words.offsets,
        lambda start, end: (words.begins[start], words.ends[end - 1]),
    )


def find_candidate_segments(
    texts: DataFrame,
    units: Callable[[pa.Array], SymbolBatch],
    window: int,
    seed_length: int,
) -> CandidateSegments:
    """Find segments of (``doc_id``, ``text``) rows that cover each repeated window exactly once."""
    if not 1 <= seed_length <= window:
        raise ValueError(
            "a window must be at least as long as its seed, and a seed not empty"
        )
    schema = (
        f"doc_id {dict(texts.dtypes)['doc_id']}, start int, seed bigint, lead int, tail int, "
        "first_byte int, bytes int"
    )
    all_segments = map_texts(
        texts, partial(_segment_batch, units, window, seed_length), schema
    )
    with temporary(all_segments) as segments:
        candidates = materialize(
            rows_with_duplicate_key(segments, "seed")
            .groupBy("doc_id")
            .agg(
                sort_array(collect_list(struct(*segments.columns[1:]))).alias(
                    "stretches"
                )
            )
        )
    # When sorted by start offset, adjacent segments overlap and therefore compress well.
    with temporary(_extract_segment_content(texts, candidates)) as occurrences:
        variants = (
            occurrences.groupBy("seed", "variant", "lead", "content")
            .agg(
                count("*").alias("copies"),
                F.min(struct("doc_id", "start")).alias("first"),
            )
            .select("variant", "content", "seed", "lead", "copies", "first.*")
        )
        locations = occurrences.select("variant", "doc_id", "start", "tail")
        return CandidateSegments(materialize(variants), materialize(locations))


def rows_with_duplicate_key(materialized_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once.

    The number of duplicate keys grows with the corpus, so this uses a shuffle join. Materializing
    the keys first lets Spark split the rows of a hot key across several tasks.
    """
    duplicate_keys = (
        materialized_df.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    return materialized_df.join(materialize(duplicate_keys), key, "left_semi")


def _extract_segment_content(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    content = substring("text", col("first_byte") + 1, "bytes")
    return (
        texts.join(
            broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
        )
        .join(candidates, "doc_id")
        .select("doc_id", col("text").cast("binary").alias("text"), "stretches")
        .select("doc_id", "text", inline("stretches"))
        .select("doc_id", "start", "tail", "seed", "lead", content.alias("content"))
        .withColumn("variant", unhex(substring(sha2("content", 256), 1, 32)))
    )


def _segment_batch(
    units: Callable[[pa.Array], SymbolBatch],
    window: int,
    seed_length: int,
    batch: pa.RecordBatch,
) -> Iterator[Arrays]:
    symbols, offsets, locate = units(batch["text"])
    chunks = [
        _segment_chunk(symbols, offsets, chunk_start, window, seed_length)
        for chunk_start in range(0, len(symbols) - window + 1, _CHUNK_SIZE)
    ]
    if not chunks:
        return
    seed, start, end, lead, tail = np.concatenate(chunks, axis=1)
    text_idx = np.searchsorted(offsets, start, "right") - 1
    first_byte, end_byte = locate(start, end)
    yield {
        "doc_id": batch["doc_id"].take(text_idx),
        "seed": seed,
        "start": start - offsets[text_idx],
        "lead": lead,
        "tail": tail,
        "first_byte": first_byte - flat_bytes(batch["text"])[1][text_idx],
        "bytes": end_byte - first_byte,
    }


def _segment_chunk(
    symbols: np.ndarray,
    offsets: np.ndarray,
    chunk_start: int,
    window: int,
    seed_length: int,
) -> np.ndarray:
    """Return each segment's seed, start, end, lead and tail for one chunk of windows.

    The chunk covers up to ``_CHUNK_SIZE`` windows, beginning at ``chunk_start``.
    """
    symbols = symbols[chunk_start : chunk_start + _CHUNK_SIZE + window - 1]
    offsets = offsets - chunk_start
    seed_hashes = window_hashes(symbols, seed_length)
    packed_keys = (seed_hashes & ~_POSITION_MASK) | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    minimizers = _sliding_minimum(packed_keys, window - seed_length + 1)

    boundaries = np.concatenate([offsets, offsets - window + 1])
    start = np.union1d(
        run_starts(minimizers),
        boundaries[(boundaries >= 0) & (boundaries < len(minimizers))],
    )
    end = np.append(start[1:], len(minimizers)) + window - 1
    text_end = offsets[np.searchsorted(offsets, start, "right")]
    start, end, text_end = np.stack([start, end, text_end])[:, end <= text_end]

    seed_start = (minimizers[start] & _POSITION_MASK).astype(np.int64)
    seed = seed_hashes[seed_start].view(np.int64)
    keep_mask, tail = _collapse_periodic_segments(symbols, seed, start, end, text_end)
    return np.stack(
        [seed, start + chunk_start, end + chunk_start, seed_start - start, tail]
    )[:, keep_mask]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _collapse_periodic_segments(
    symbols: np.ndarray,
    seed: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    text_end: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the segments to keep, along with their tail lengths.

    Periodic text produces the same segment once per period. Two copies are enough to detect the
    duplicate, so later copies are collapsed into the second copy's tail.
    """
    keep_mask = np.ones(len(start), bool)
    tail = np.zeros(len(start), np.int64)
    matches_next = (
        (np.diff(text_end) == 0)
        & (seed[1:] == seed[:-1])
        & (np.diff(start) == np.diff(end))
    )
    runs = np.flatnonzero(np.diff(matches_next, prepend=False, append=False)).reshape(
        -1, 2
    )
    for first, last in runs[runs[:, 1] - runs[:, 0] > 1]:
        period = start[first + 1] - start[first]
        run_symbols = symbols[start[first] : end[last]]
        periodic_length = (
            np.append(run_symbols[period:] == run_symbols[:-period], False).argmin()
            + period
        )
        last = np.searchsorted(end, start[first] + periodic_length, "right") - 1
        if last > first + 1:
            keep_mask[first + 2 : last + 1] = False
            tail[first + 1] = end[last] - end[first + 1]
    return keep_mask, tail
