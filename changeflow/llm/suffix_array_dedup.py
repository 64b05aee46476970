"""Exact substring deduplication at the byte level, using a partitioned, sparse suffix array.

Identical windows fall in segments with the same seed, so a separate suffix array is built per
seed. A left-maximal repeat starts where the text preceding the seed diverges, so only the suffixes
at those branch points are sorted. Adjacent suffixes whose longest common prefix (LCP) is at least
one window long are repeats. Both sorts use deep-shallow sorting and compare the raw bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from changeflow.llm.arrays import binary_array, flat_bytes, lengths_to_offsets, totals
from changeflow.llm.corpus import unique_documents
from changeflow.llm.deep_shallow import common_prefix_length, argsort_strings
from changeflow.llm.spans import outside_spans_mask, with_spans
from changeflow.llm.stretches import byte_units, find_candidate_segments
from changeflow.llm.tasks import (
    OUTPUT_ROWS,
    Arrays,
    rows_to_columns,
    materialize_for_join,
    map_partitions,
    map_texts,
    iter_rows,
)

MAX_SEGMENTS_PER_SORT = 20_000


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, *, max_stretches: int = MAX_SEGMENTS_PER_SORT
) -> DataFrame:
    """Remove all occurrences of any repeated substring of at least ``min_bytes`` UTF-8 bytes.

    Occurrences may overlap or be in the same document, but never cross document boundaries. All
    matching is done on the original input. Empty and null texts count as zero bytes. Rows with a
    null id are dropped, and duplicate ids keep the lexicographically greatest text.

    Args:
        docs: The input corpus.
        min_bytes: Minimum length of a repeat to remove, in bytes.
        max_stretches: Maximum number of segments a task sorts at once. Does not affect the result.

    Returns:
        One row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the
        ``kept`` bytes. A span may split a multi-byte character, so ``kept`` is binary.
    """
    texts = unique_documents(docs)
    seed_length = max(min_bytes // 3, 1)
    annotated = with_spans(
        texts, _find_repeated_spans(texts, min_bytes, seed_length, max_stretches)
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    return map_texts(annotated, _remove_byte_spans, schema)


def _find_repeated_spans(
    texts: DataFrame, window: int, seed_length: int, max_stretches: int
) -> DataFrame:
    """Return spans whose union covers exactly the repeated windows.

    A seed in a passage shared by many documents is a hot key, with too many distinct contexts for
    one sort. Its segments are searched recursively as a separate corpus, using longer seeds. The
    recursion terminates because a seed as long as the window has no surrounding context.
    """
    variants, occurrences = find_candidate_segments(
        texts, byte_units, window, seed_length
    )
    is_hot = (col("count") > max_stretches) & lit(seed_length < window)
    hot_seeds = materialize_for_join(
        variants.groupBy("seed").count().filter(is_hot).select("seed")
    )
    partitioned = (
        variants.join(hot_seeds, "seed", "left_anti")
        .select("seed", "variant", "content", "lead", "copies")
        .repartition("seed")
        .sortWithinPartitions("seed")
    )
    spans = map_partitions(
        partitioned,
        partial(_search_seeds, window),
        "variant binary, first int, last int",
    )
    if not hot_seeds.isEmpty():
        skewed = variants.join(hot_seeds, "seed", "left_semi")
        hot_texts = skewed.select(
            col("variant").alias("doc_id"), col("content").alias("text")
        )
        next_seed_length = window - (window - seed_length) // 16
        duplicates = skewed.filter(col("copies") > 1).select(
            "variant", lit(0), F.length("content")
        )
        spans = spans.union(
            _find_repeated_spans(hot_texts, window, next_seed_length, max_stretches)
        ).union(duplicates)
    return occurrences.join(spans, "variant").selectExpr(
        "doc_id", "start + first AS start", "start + last + tail AS end"
    )


def _search_seeds(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    def iter_spans() -> Iterator[tuple[bytes, int, int]]:
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            # Two copies of a segment are enough to detect all of its repeats.
            segments = [row[1:-1] for row in rows for _ in range(min(row[-1], 2))]
            variants, contents, seed_offsets = zip(*segments, strict=True)
            repeats = _find_segment_repeats(contents, seed_offsets, window)
            yield from {
                (variants[segment_idx], *span) for segment_idx, span in repeats.items()
            }

    for rows in batched(iter_spans(), OUTPUT_ROWS):
        yield rows_to_columns(["variant", "first", "last"], rows)


def _find_segment_repeats(
    contents: Sequence[bytes], seed_offsets: Sequence[int], window: int
) -> dict[int, tuple[int, int]]:
    """Return at most one repeated span per segment, since all its windows overlap at the seed."""
    positions = _branch_points(contents, seed_offsets)
    suffixes = [contents[segment_idx][start:] for segment_idx, start in positions]
    spans: dict[int, tuple[int, int]] = {}
    for left, right in pairwise(argsort_strings(suffixes)):
        length = common_prefix_length(suffixes[left], suffixes[right])
        if length >= window:
            for segment_idx, start in (positions[left], positions[right]):
                span_start, span_end = spans.get(segment_idx, (start, start))
                spans[segment_idx] = min(span_start, start), max(
                    span_end, start + length
                )
    return spans


def _branch_points(
    contents: Sequence[bytes], seed_offsets: Sequence[int]
) -> list[tuple[int, int]]:
    """Return (segment index, offset) pairs where segments diverge, scanning back from the seed.

    In sorted order, the LCP of two strings is the minimum LCP of the adjacent pairs between them.
    One pass in each direction tracks those running minima on a monotonic stack.
    """
    reversed_prefixes = [
        content[:offset][::-1]
        for content, offset in zip(contents, seed_offsets, strict=True)
    ]
    order = argsort_strings(reversed_prefixes)
    lcp = [
        common_prefix_length(reversed_prefixes[left], reversed_prefixes[right])
        for left, right in pairwise(order)
    ]
    points = set()
    for segment_indices, lengths in ((order[1:], lcp), (order[-2::-1], lcp[::-1])):
        minima: list[int] = []
        for segment_idx, length in zip(segment_indices, lengths, strict=True):
            while minima and minima[-1] >= length:
                minima.pop()
            minima.append(length)
            points.update(
                (segment_idx, seed_offsets[segment_idx] - minimum) for minimum in minima
            )
    return list(points)


def _remove_byte_spans(batch: pa.RecordBatch) -> Iterator[Arrays]:
    data, offsets = flat_bytes(batch["text"])
    keep_mask = outside_spans_mask(batch["spans"], offsets)
    yield {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": batch["spans"],
        "kept": binary_array(
            data[keep_mask], lengths_to_offsets(totals(keep_mask, offsets))
        ),
    }
