"""Near-duplicate clustering with bottom-k MinHash sketches.

1. Hash every shingle with a single hash function and keep each document's smallest values as its
   sketch. Documents with identical shingle sets are deduplicated.
2. Build an inverted index of the sketch values and apply prefix filtering. A matching pair must
   share a known minimum number of values, so each document is dropped from its longest posting
   lists, one fewer than that minimum. This prunes boilerplate and entirely unique documents.
3. Compare documents that share a posting list in *tiles* of bounded size. Within a tile, posting
   lists give the overlaps, the union sketch filters the candidates, and the full shingle sets
   verify the rest.

Candidate pairs are never enumerated. A tile returns at most one edge per document, and tiles run in
two passes: the first connects most of each cluster in linear time, and the second compares only
documents that are still in different components. Aggregates are materialized before being joined
back, because only then can Spark split a skewed posting list or cluster across several tasks.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from changeflow.llm.arrays import flat_bytes
from changeflow.llm.components import connected_components
from changeflow.llm.corpus import unique_documents
from changeflow.llm.sketches import SetBlock, SimilarityConfig, shingle_sets
from changeflow.llm.tasks import (
    Arrays,
    broadcast_if_small,
    materialize_for_join,
    map_groups,
    map_texts,
)
from changeflow.session import materialize

BLOCK_SHINGLES = 400_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    *,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents with similar shingle sets into connected components.

    A text with no words has an empty shingle set and matches nothing. Rows with a null id are
    dropped, and duplicate ids keep only their lexicographically greatest text.

    Args:
        docs: The corpus.
        similarity: Defaults to five-word shingles and a Jaccard similarity threshold of 0.8.
        block_shingles: Approximate shingles per block (half a tile). Does not affect the results.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        the component) and ``kept``, which is true for one document per component.
    """
    similarity = similarity or SimilarityConfig()
    texts = unique_documents(docs)
    schema = "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>, needed int"
    sketches = materialize(
        map_texts(texts, partial(_compute_sketches, similarity), schema)
    )
    canonical_docs = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    canonical_ids = broadcast_if_small(
        canonical_docs.select(col("node").alias("doc_id"))
    )
    candidates = materialize(
        _listed(sketches.join(canonical_ids, "doc_id", "left_semi"))
    )
    roots = _cluster_candidates(texts, candidates, similarity, block_shingles)
    return (
        sketches.join(canonical_docs.join(roots, "node", "left"), "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("root", "node", "doc_id").alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _listed(sketches: DataFrame) -> DataFrame:
    """Return candidate documents with the sketch ``values`` that remain after prefix filtering.

    ``hub`` is the smallest document id in those posting lists, which most near-duplicates share.
    """
    postings = sketches.select("doc_id", explode("sketch").alias("value"))
    stats = postings.groupBy("value").agg(
        count("*").alias("size"), F.min("doc_id").alias("head")
    )
    shared_postings = (
        postings.join(materialize(stats.filter("size > 1")), "value")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("size", "value", "head"))).alias("lists"))
    )
    return (
        shared_postings.join(
            sketches.select("doc_id", "n_shingles", "needed"), "doc_id"
        )
        .filter(size("lists") >= col("needed"))
        .withColumn("lists", F.slice("lists", 1, size("lists") - col("needed") + 1))
        .select(
            "doc_id",
            # A fixed per-document overhead also caps the number of tiny documents in a block.
            (col("n_shingles") + 256).alias("weight"),
            col("lists.value").alias("values"),
            array_min("lists.head").alias("hub"),
        )
    )


def _cluster_candidates(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig, capacity: int
) -> DataFrame:
    """Return the component ``root`` of each matched ``node`` among the candidates."""
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    doc_shingles = materialize(
        map_texts(
            candidate_texts,
            partial(_compute_shingle_sets, similarity),
            "doc_id bigint, shingles binary",
        )
    )

    def compare_tiles(assignments: DataFrame) -> DataFrame:
        tiles = doc_shingles.join(materialize_for_join(assignments), "doc_id")
        compare_fn = partial(_compare_tile, similarity)
        return map_groups(
            tiles, ["low", "high"], compare_fn, "node bigint, root bigint"
        )

    candidates = materialize(
        candidates.join(_partition_counts(candidates, capacity, "hub"), "hub")
    )
    first_pass = connected_components(
        compare_tiles(_assign_first_pass_tiles(candidates))
    )
    roots = first_pass.select(col("node").alias("doc_id"), "root")
    clustered = candidates.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    return connected_components(
        compare_tiles(_assign_second_pass_tiles(clustered, capacity)).union(first_pass)
    )


def _partition_counts(docs: DataFrame, capacity: int, *keys: str) -> DataFrame:
    return materialize(
        docs.groupBy(*keys).agg(ceil(F.sum("weight") / capacity).alias("parts"))
    )


def _hash_partition_id(num_partitions_col: str, salt: Column) -> Column:
    return pmod(xxhash64("doc_id", salt), col(num_partitions_col))


def _assign_first_pass_tiles(candidates: DataFrame) -> DataFrame:
    """Assign documents to tiles by ``hub``.

    A large hub is partitioned twice with different salts so that its tiles overlap.
    """
    salts = explode(sequence(lit(1), least("parts", lit(2))))
    block_id = xxhash64("hub", "deal", _hash_partition_id("parts", col("deal")))
    return candidates.withColumn("deal", salts).select(
        "doc_id",
        col("doc_id").alias("root"),
        *map(block_id.alias, ("block", "low", "high")),
    )


def _assign_second_pass_tiles(clustered: DataFrame, capacity: int) -> DataFrame:
    """Co-locate documents that share a posting list but neither a component nor a first-pass tile.

    A component that fills a block gets dedicated blocks, which need not be compared to each other.
    """
    component_partitions = _partition_counts(
        clustered, capacity, "hub", "root"
    ).withColumnRenamed("parts", "own_parts")
    keyed_docs = clustered.join(component_partitions, ["hub", "root"]).withColumn(
        "home", xxhash64("hub", when(col("own_parts") > 1, col("root")))
    )
    group_partitions = _partition_counts(
        keyed_docs, capacity, "home"
    ).withColumnRenamed("parts", "home_parts")
    blocks = materialize(
        keyed_docs.join(group_partitions, "home").withColumn(
            "block", xxhash64("home", _hash_partition_id("home_parts", lit(0)))
        )
    )
    return (
        blocks.join(_candidate_tiles(blocks), "block")
        .filter(size(array_intersect("values", "shared")) > 0)
        .select("doc_id", "root", "block", "low", "high")
    )


def _candidate_tiles(blocks: DataFrame) -> DataFrame:
    """Return the tiles (``low``, ``high``) containing each ``block``, with their ``shared`` values.

    In each posting list, only blocks with a document outside its largest component generate tiles.
    """
    postings = materialize(
        blocks.withColumn("value", explode("values"))
        .groupBy("value", "block")
        .agg(
            when(F.min("root") == F.max("root"), F.min("root")).alias("root"),
            F.max("own_parts").alias("own_parts"),
            F.max("parts").alias("parts"),
        )
    )
    largest = postings.groupBy("value").agg(
        F.max(struct("own_parts", "root")).root.alias("main")
    )
    unmerged = postings.join(materialize(largest), "value").filter(
        "root IS NULL OR NOT root <=> main"
    )
    return (
        unmerged.join(postings.select("value", col("block").alias("other")), "value")
        .filter("block != other OR parts > 1")
        .groupBy(
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
        )
        .agg(collect_set("value").alias("shared"))
        .withColumn("block", explode(array_distinct(array("low", "high"))))
    )


def _compute_sketches(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[Arrays]:
    doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
    sizes = np.array([len(hashes) for hashes in doc_shingles])
    yield {
        "doc_id": batch["doc_id"],
        "n_shingles": sizes,
        "digest": [
            hashlib.blake2b(hashes, digest_size=16).digest() for hashes in doc_shingles
        ],
        "sketch": [hashes[: similarity.sketch_size] for hashes in doc_shingles],
        "needed": similarity.least_overlap(sizes),
    }


def _compute_shingle_sets(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[Arrays]:
    doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
    yield {
        "doc_id": batch["doc_id"],
        "shingles": [hashes.tobytes() for hashes in doc_shingles],
    }


def _compare_tile(similarity: SimilarityConfig, tile: pa.Table) -> Arrays:
    """Return edges between components, comparing across a tile's two blocks or within its one."""
    initial_roots = tile["root"].to_numpy()
    if initial_roots.min() == initial_roots.max():
        return {"node": [], "root": []}
    data, offsets = flat_bytes(tile["shingles"])
    sets = SetBlock(data.view(np.int64), offsets // 8, similarity)
    is_low = tile["block"].to_numpy() == tile["low"].to_numpy()
    is_probe = is_low if is_low.all() or 2 * is_low.sum() <= len(is_low) else ~is_low
    is_target = is_low.copy() if is_low.all() else ~is_probe

    roots = initial_roots.copy()
    for probe in np.flatnonzero(is_probe):
        is_target[probe] = False
        if (eligible := is_target & (roots != roots[probe])).any():
            matched_roots = roots[np.append(sets.linked(probe, eligible), probe)]
            if len(matched_roots) > 1:
                roots[np.isin(roots, matched_roots)] = matched_roots.min()
    changed = roots != initial_roots
    return {"node": initial_roots[changed], "root": roots[changed]}
