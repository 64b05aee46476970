"""Shortest-pack-first histogram packing of documents into training sequences (Krell et al., 2021).

Chunks of equal length are interchangeable, so the packing plan needs only the length histogram,
whose size depends on the sequence length rather than the corpus size. Each chunk is then assigned
a position based on its rank among chunks of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from changeflow.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from changeflow.llm.corpus import text_or_empty
from changeflow.llm.tasks import MAX_BROADCAST_BYTES, Arrays, map_texts
from changeflow.llm.tokens import encoder_for
from changeflow.session import materialize

# Rank each length across this many partitions to avoid skew, as most chunks may share one length.
RANKING_PARTITIONS = 512


class Placement(NamedTuple):
    """Assigns ``count`` chunks, in rank order, to the same ``offset`` in consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


class _PackingPattern(NamedTuple):
    """``count`` consecutive sequences with the same chunk lengths, each holding ``used`` tokens."""

    used: int
    first_sequence: int
    count: int


def chunk_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Rows with null or duplicate ids are included. A null or empty text yields only ``end_id``.

    Args:
        docs: The corpus.
        tokenizer: Path to a ``tokenizers`` file. Only the driver needs access to it.
        end_id: End-of-document token id.
        capacity: Maximum number of tokens per sequence.

    Returns:
        One row per chunk with ``doc_id``, ``start``, ``length``, the document's token count
        ``doc_tokens``, and the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer).read_text("utf-8")
    )
    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(col("doc_id").cast("bigint"), text)
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_texts(texts, partial(_chunk_batch, definition, end_id, capacity), schema)


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``start``, ``length``) row.

    Sequences are numbered from 0, filled without gaps and hold at most ``capacity`` tokens. Other
    columns are passed through and break ties between chunks with null or duplicate ids, so the
    result is independent of input partitioning and deterministic across task retries.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    salted = (
        chunks.select(struct("*").alias("piece"), "length")
        # Cast to string so the chunk can be hashed regardless of its column types.
        .withColumn("digest", xxhash64(col("piece").cast("string"))).withColumn(
            "part", pmod("digest", lit(RANKING_PARTITIONS))
        )
    )
    counts = materialize(salted.groupBy("length", "part").count())
    if not counts.filter(
        ~col("length").between(1, capacity) | isnull("length")
    ).isEmpty():
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    histogram = dict(counts.groupBy("length").agg(F.sum("count")).collect())

    offset_window = Window.partitionBy("length").orderBy("part")
    rank_offset = (F.sum("count").over(offset_window) - col("count")).alias("before")
    rank_window = Window.partitionBy("length", "part").orderBy(
        "digest", "piece.doc_id", "piece.start"
    )
    ranked = (
        salted.withColumn("number", row_number().over(rank_window))
        .join(counts.select("length", "part", rank_offset), ["length", "part"])
        .withColumn("rank", col("before") + col("number") - 1)
    )

    plan = np.array(plan_packs(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = chunks.sparkSession.createDataFrame(
        pa.table(list(plan.T), Placement._fields)
    )
    local_rank = col("rank") - col("first_rank")
    return (
        ranked.join(
            broadcast(placements) if plan.nbytes <= MAX_BROADCAST_BYTES else placements,
            "length",
        )
        .filter((local_rank >= 0) & (local_rank < col("count")))
        .select(
            "piece.*",
            (col("first_sequence") + local_rank).alias("sequence_id"),
            "offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return the token ``ids``, padded to ``capacity``, and chunk ``lengths`` per ``sequence_id``.

    Sequences whose length is a power of two are left unpadded so they can be batched with others of
    the same length.
    """
    chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks, F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            when(bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign chunk lengths, longest first, to the shortest sequences with enough free space.

    If none has space, the minimum number of new sequences is added. Each length creates at most one
    pattern and splits at most one, so the plan size is bounded by the capacity regardless of the
    chunk counts.
    """
    placements: list[Placement] = []
    patterns: list[_PackingPattern] = []
    num_sequences = 0
    for length, total in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < total:
            if patterns and patterns[0].used + length <= capacity:
                used, start, count = heapq.heappop(patterns)
            else:
                used = 0
                start = num_sequences
                count = -((rank - total) // (capacity // length))
                num_sequences += count
            assigned = min(count, total - rank)
            placements.append(Placement(length, rank, assigned, start, used))
            heapq.heappush(patterns, _PackingPattern(used + length, start, assigned))
            if assigned < count:
                heapq.heappush(
                    patterns, _PackingPattern(used, start + assigned, count - assigned)
                )
            rank += assigned
    return placements


def _chunk_batch(
    definition: Broadcast[str], end_id: int, capacity: int, batch: pa.RecordBatch
) -> Iterator[Arrays]:
    ids, offsets = encoder_for(definition.value).encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // capacity)
    doc_indices = parent_indices(lengths_to_offsets(chunk_counts))
    starts = capacity * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
    yield {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": token_counts[doc_indices],
        "ids": binary_array(ids, lengths_to_offsets(lengths)),
    }
