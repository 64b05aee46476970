"""Passage deduplication at the word level, using prefix-partitioned suffix trees.

The suffix tree of a corpus does not fit on one machine, but each prefix's subtree can be built
independently (Mansour et al., 2011). Prefixes are extended until their suffixes fit in one task, so
"the" is partitioned by the words that follow it while a rare word is not. In a subtree, a node at
least one window deep is a repeated passage, and all its leaves except the earliest are duplicates.

Only suffixes that can start a repeat are inserted, and each is truncated at the end of its segment.
A passage longer than a segment is therefore reported as a chain of overlapping repeats.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_set,
    decode,
    encode,
    explode,
    get,
    lit,
    min_by,
    nvl2,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
)

from changeflow.llm.arrays import lengths_to_offsets, run_starts, split_words, totals
from changeflow.llm.corpus import WORD, unique_documents
from changeflow.llm.spans import outside_spans_mask, with_spans
from changeflow.llm.stretches import (
    find_candidate_segments,
    rows_with_duplicate_key,
    word_units,
)
from changeflow.llm.tasks import (
    Arrays,
    materialize_for_join,
    map_groups,
    map_texts,
    shuffle_partitions,
)
from changeflow.session import materialize, temporary

MAX_SUFFIXES_PER_PREFIX = 20_000
# Lower bound on the group size when groups are shrunk to increase parallelism.
_MIN_GROUP_SIZE = 2_000


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, *, max_suffixes: int = MAX_SUFFIXES_PER_PREFIX
) -> DataFrame:
    """Remove repeated sequences of at least ``min_words`` words, keeping the first occurrence.

    Occurrences are ordered by ``doc_id``, then by word position. Words are compared without
    normalization, and all matching is done on the original input. Empty and null texts count as
    zero words. Rows with a null id are dropped, and duplicate ids keep the lexicographically
    greatest text.

    Args:
        docs: The input corpus.
        min_words: Minimum length of a repeat to remove, in words.
        max_suffixes: Suffix count above which a prefix is extended. Does not affect the result.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as
        word positions, and the ``kept`` words joined by single spaces.
    """
    texts = unique_documents(docs)
    repeats = _find_repeats(texts, min_words, max_suffixes).select(
        "doc_id", "start", "end"
    )
    schema = (
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "spans array<struct<start: int, end: int>>, kept string"
    )
    return map_texts(with_spans(texts, repeats), _remove_word_spans, schema)


def find_repeats(
    docs: DataFrame, min_words: int = 20, *, max_suffixes: int = MAX_SUFFIXES_PER_PREFIX
) -> DataFrame:
    """Find the repeats that ``remove_repeated_passages`` removes, each with an earlier occurrence.

    Returns:
        ``doc_id``, the word positions ``start`` and ``end``, and the ``source_doc_id`` and
        ``source_start`` of an earlier occurrence. Repeats may overlap.
    """
    return _find_repeats(unique_documents(docs), min_words, max_suffixes)


def _find_repeats(texts: DataFrame, window: int, max_suffixes: int) -> DataFrame:
    normalized = _normalize_whitespace(texts)
    variants, occurrences = find_candidate_segments(
        normalized, word_units, window, math.ceil(window / 2)
    )
    grouped = _partition_by_prefix(
        _candidate_suffixes(variants, window), window, max_suffixes
    )
    leaves = grouped.select("group", "doc_id", "start", "text", "before", "variant")
    schema = (
        "doc_id bigint, start int, length int, source_doc_id bigint, source_start int, "
        "variant binary"
    )
    repeats = materialize(
        map_groups(leaves, ["group"], partial(_maximal_repeats, window), schema)
    )
    suffix_repeats = repeats.filter(col("variant").isNull()).withColumn("tail", lit(0))
    segment_repeats = (
        repeats.select("variant", "length", "source_doc_id", "source_start")
        .join(occurrences, "variant")
        .filter("doc_id != source_doc_id OR start != source_start")
    )
    # An occurrence with a nonzero tail is periodic, so its source starts one period earlier.
    period = f"(length - {window} + 1)"
    return suffix_repeats.unionByName(segment_repeats).selectExpr(
        "doc_id",
        "start",
        "start + length + tail AS end",
        "if(tail > 0, doc_id, source_doc_id) AS source_doc_id",
        f"if(tail > 0, start - {period}, source_start) AS source_start",
    )


def _normalize_whitespace(texts: DataFrame) -> DataFrame:
    """Collapse each run of whitespace to a single space and return ``text`` as binary.

    Periodicity is detected on words, but duplicate segments are matched on bytes, and only a
    duplicate's tail is removed. Equal word sequences must therefore have equal bytes. The Latin-1
    round trip preserves all other bytes, including invalid UTF-8.
    """
    text = decode(col("text").cast("binary"), "ISO-8859-1")
    normalized = regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " ")
    return texts.withColumn("text", encode(normalized, "ISO-8859-1"))


def _candidate_suffixes(variants: DataFrame, window: int) -> DataFrame:
    """Materialize the suffixes that can start a repeat, along with their prefix hashes.

    A candidate is an entire duplicated segment, or a suffix whose window hash is not unique.
    """
    words = regexp_extract_all(col("content").cast("string"), lit(WORD), 0)
    offset = col("offset")

    def hash_prefix(length: int, shift: int = 0) -> Column:
        return xxhash64(F.slice("words", offset + 1 + shift, length))

    window_hashes = (
        variants.withColumn("words", words)
        .withColumn("offset", explode(sequence(lit(0), size("words") - window)))
        .select("doc_id", "start", "offset", hash_prefix(window).alias("hash"))
    )
    duplicates = variants.filter(col("copies") > 1).select(
        "doc_id", "start", lit(0).alias("offset")
    )
    suffix_cols = [
        (col("start") + offset).alias("start"),
        array_join(F.slice("words", offset + 1, size("words")), " ").alias("text"),
        get("words", offset - 1).alias("before"),
        when(offset > 0, hash_prefix(window, -1)).alias("previous_window"),
        when((offset == 0) & (col("copies") > 1), col("variant")).alias("variant"),
        *(
            hash_prefix(length).alias(f"prefix_{length}")
            for length in _prefix_lengths(window)
        ),
    ]
    with temporary(window_hashes) as windows:
        offsets = materialize(
            duplicates.unionByName(
                rows_with_duplicate_key(windows, "hash").drop("hash")
            )
            .groupBy("doc_id", "start")
            .agg(collect_set("offset").alias("offsets"))
        )
    candidates = variants.join(offsets, ["doc_id", "start"]).withColumn("words", words)
    return materialize(
        candidates.withColumn("offset", explode("offsets")).select(
            "doc_id", *suffix_cols
        )
    )


def _prefix_lengths(window: int) -> list[int]:
    return [*(2**power for power in range((window - 1).bit_length())), window]


def _partition_by_prefix(
    suffixes: DataFrame, window: int, max_suffixes: int
) -> DataFrame:
    """Assign each suffix a ``group`` by its shortest prefix whose subtree fits the size limit."""
    total = suffixes.count()
    rows_per_partition = total // shuffle_partitions(suffixes.sparkSession)
    limit = min(max_suffixes, max(rows_per_partition, _MIN_GROUP_SIZE))

    # ``count`` is non-null while a suffix's prefix is still hot. All start with the empty prefix.
    suffixes = suffixes.withColumns({"prefix": lit(0), "count": lit(total)})
    for length in _prefix_lengths(window):
        next_prefix = nvl2("count", f"prefix_{length}", "prefix")
        suffixes = suffixes.withColumn("prefix", next_prefix).drop("count")
        hot_prefixes = materialize_for_join(
            suffixes.groupBy("prefix").count().filter(col("count") > limit)
        )
        if hot_prefixes.isEmpty():
            break
        suffixes = suffixes.join(hot_prefixes, "prefix", "left")
    else:
        suffixes = _salt_hot_prefixes(suffixes, hot_prefixes, window, limit)
    return suffixes.withColumn("group", pmod("prefix", lit(2 * total // limit + 1)))


def _salt_hot_prefixes(
    suffixes: DataFrame, hot_prefixes: DataFrame, window: int, limit: int
) -> DataFrame:
    """Salt window-length hot prefixes and replicate the earliest suffix to every salt bucket.

    A bucket may miss longer matches, so a salted suffix is not guaranteed to cover the next suffix.
    That suffix's ``before`` word is set to null so it is not discarded as left-extendable.
    """
    annotated = (
        suffixes.withColumn("parts", ceil(col("count") / limit))
        .drop("count")
        .join(
            hot_prefixes.withColumnRenamed("prefix", "previous_window"),
            "previous_window",
            "left",
        )
        .withColumn("before", when(col("count").isNull(), col("before")))
    )
    position = struct("doc_id", "start")
    earliest = (
        annotated.filter(col("parts").isNotNull())
        .groupBy(substring_index("text", " ", window))
        .agg(min_by(struct(*annotated.columns), position).alias("suffix"))
        .select("suffix.*", explode(sequence(lit(1), "suffix.parts")).alias("part"))
    )
    salted = annotated.withColumn("part", pmod(xxhash64(position), "parts") + 1)
    return salted.unionByName(earliest).withColumn("prefix", xxhash64("prefix", "part"))


def _maximal_repeats(window: int, leaves: pa.Table) -> Arrays:
    """Find each leaf's longest match with an earlier leaf, keeping only left-maximal matches.

    A leaf with a ``variant`` represents several identical suffixes, so it is itself a repeat.
    """
    leaves = leaves.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids = leaves["doc_id"].to_numpy()
    starts = leaves["start"].to_numpy()
    is_first = np.append(
        True, (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] != starts[:-1])
    )
    words = split_words(leaves["text"])

    length = np.zeros(len(leaves), np.int64)
    source = np.arange(len(leaves))
    for depth, leaf_ids, earliest in _levels(
        words.numbers(), words.offsets, np.flatnonzero(is_first)
    ):
        if depth >= window:
            is_repeat = leaf_ids != earliest
            length[leaf_ids[is_repeat]], source[leaf_ids[is_repeat]] = (
                depth,
                earliest[is_repeat],
            )
    extends_left = pc.equal(leaves["before"], leaves["before"].take(source)).fill_null(
        False
    )
    maximal_leaves = np.flatnonzero((length > 0) & ~extends_left.to_numpy())
    variant_leaves = np.flatnonzero(leaves["variant"].is_valid().to_numpy() & is_first)

    selected = np.append(maximal_leaves, variant_leaves)
    sources = np.append(source[maximal_leaves], variant_leaves)
    return {
        "doc_id": doc_ids[selected],
        "start": starts[selected],
        "length": np.append(
            length[maximal_leaves], np.diff(words.offsets)[variant_leaves]
        ),
        "source_doc_id": doc_ids[sources],
        "source_start": starts[sources],
        "variant": [None] * len(maximal_leaves)
        + leaves["variant"].take(variant_leaves).to_pylist(),
    }


def _levels(
    word_ids: np.ndarray, offsets: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Build the suffix tree breadth-first, vectorized over the nodes of each level.

    Yields the depth, the leaves that still share a node, and the earliest leaf of each one's node.
    """
    lengths = np.diff(offsets)
    vocab_size = int(word_ids.max()) + 1
    node, depth = np.zeros(len(leaves), np.int64), 0
    while (is_active := lengths[leaves] > depth).any():
        leaves = leaves[is_active]
        edge = node[is_active] * vocab_size + word_ids[offsets[leaves] + depth]
        order = np.argsort(edge, kind="stable")
        leaves = leaves[order]
        node_starts = run_starts(edge[order])
        sizes = np.diff(node_starts, append=len(leaves))
        is_shared = np.repeat(sizes > 1, sizes)
        leaves, node = (
            leaves[is_shared],
            np.repeat(leaves[node_starts], sizes)[is_shared],
        )
        depth += 1
        yield depth, leaves, node


def _remove_word_spans(batch: pa.RecordBatch) -> Iterator[Arrays]:
    words = split_words(batch["text"])
    keep_mask = outside_spans_mask(batch["spans"], words.offsets)
    kept_counts = totals(keep_mask, words.offsets)
    kept_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(kept_counts), words.strings().filter(keep_mask)
    )
    yield {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(words.offsets) - kept_counts,
        "spans": batch["spans"],
        "kept": pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary())).view(
            pa.large_string()
        ),
    }
