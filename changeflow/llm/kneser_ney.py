"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998).

The models are byte-level, so they need no vocabulary and handle scripts without spaces. Spark
counts every n-gram in the corpus and derives the continuation counts, discounts and back-off
weights. Each model is stored as shards of sorted hash arrays, with the shard count scaling with its
size. N-grams are partitioned by the last two bytes of their context, so a single shard holds every
entry needed to score an n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from changeflow.llm.arrays import flat_bytes, mix64
from changeflow.llm.byte_grams import (
    NgramBatch,
    TextFilter,
    group_by_language,
    count_ngrams,
    lookup_sorted,
    ngram_suffixes,
)
from changeflow.llm.corpus import language_or_unknown, text_or_empty
from changeflow.llm.tasks import (
    Arrays,
    materialize_for_join,
    map_cogroups,
    map_groups,
    map_texts,
    apply_text_udf,
)
from changeflow.session import materialize

ENTRIES_PER_SHARD = 100_000
MAX_BROADCAST_MODEL_BYTES = 128 * 2**20
_UNIFORM_BITS = 8.0


class HashArrays(NamedTuple):
    """Sorted n-gram and context hashes with their discounted probabilities or back-off weights.

    The hash function is bijective, so there are no collisions.
    """

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_shards(cls, shards: pa.Table) -> Self:
        """Merge the serialized shards of one language, deduplicating their entries."""
        hashes = flat_bytes(shards["hashes"])[0].view("<u8")
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        return cls(
            unique_hashes, flat_bytes(shards["values"])[0].view("<f4")[first_indices]
        )

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last byte given its context."""
        probs = np.full(len(ngrams), 2**-_UNIFORM_BITS)
        for length in range(1, order + 1):
            suffixes = ngram_suffixes(ngrams, length)
            back_off = self._get(
                suffixes >> 8 | _tag(length, is_context=True), default=1.0
            )
            probs = self._get(suffixes | _tag(length), default=0.0) + back_off * probs
        return -np.log2(probs)

    def _get(self, entries: np.ndarray, default: float) -> np.ndarray:
        encoded = pa.array(entries).dictionary_encode()
        query_hashes = mix64(encoded.dictionary.to_numpy().view(np.uint64))
        sort_order = np.argsort(query_hashes)
        values = np.empty(len(query_hashes))
        positions, found = lookup_sorted(self.hashes, query_hashes[sort_order])
        values[sort_order] = np.where(found, self.values[positions], default)
        return values[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted, sharded Kneser-Ney model.

    ``shards`` has the columns ``lang``, ``shard``, ``hashes`` and ``values``, and can be saved like
    any other DataFrame.
    """

    order: int
    shards: DataFrame

    def score(
        self, docs: DataFrame, *, max_broadcast_bytes: int = MAX_BROADCAST_MODEL_BYTES
    ) -> DataFrame:
        """Add or replace the per-byte ``perplexity``, using the model for each row's ``lang``.

        Perplexity is null for null or empty text, and 256 for an unseen language. Models of up to
        ``max_broadcast_bytes`` are broadcast. For larger models, the n-grams are shuffled to their
        shards instead, with the same result.
        """
        size = self.shards.select(
            F.sum(F.length("hashes") + F.length("values"))
        ).first()[0]
        if (size or 0) > max_broadcast_bytes:
            return self._score_at_shards(docs)
        shards = self.shards.toArrow()
        models = {
            language: HashArrays.of_shards(shards.take(rows))
            for language, rows in group_by_language(shards["lang"].combine_chunks())
        }
        score_fn = partial(
            _compute_perplexities,
            docs.sparkSession.sparkContext.broadcast(models),
            self.order,
        )
        perplexity = apply_text_udf(
            text_or_empty(), score_fn, "double", language_or_unknown()
        )
        return docs.withColumn("perplexity", perplexity)

    def _score_at_shards(self, docs: DataFrame) -> DataFrame:
        key = unhex(
            sha2(concat(sha2(text_or_empty(), 256), language_or_unknown()), 256)
        )
        texts = docs.select(key.alias("key"), language_or_unknown(), text_or_empty())
        schema = "key binary, lang string, gram bigint, count bigint"
        counts = materialize(
            map_texts(texts, partial(_count_document_ngrams, self.order), schema)
        )
        shard_counts = self.shards.groupBy("lang").agg(F.count("*").alias("width"))
        ngrams = (
            counts.select("lang", "gram")
            .distinct()
            .join(materialize_for_join(shard_counts), "lang")
        )
        ngram_bits = map_cogroups(
            ngrams.select(
                "lang", _shard_id(shiftright("gram", 8)).alias("shard"), "gram"
            ),
            self.shards.select(
                *(col(name).alias(name) for name in self.shards.columns)
            ),
            ["lang", "shard"],
            partial(_score_ngrams, self.order),
            "lang string, gram bigint, bits double",
        )
        total_bits = F.sum(col("count") * coalesce("bits", lit(_UNIFORM_BITS)))
        scores = (
            counts.join(ngram_bits, ["lang", "gram"], "left")
            .groupBy("key")
            .agg(F.pow(2.0, total_bits / F.sum("count")).alias("perplexity"))
        )
        keyed_docs = docs.drop("perplexity").select(
            struct("*").alias("row"), key.alias("key")
        )
        return keyed_docs.join(scores, "key", "left").select("row.*", "perplexity")


def fit_kneser_ney(
    docs: DataFrame,
    order: int = 5,
    *,
    only: TextFilter | None = None,
    min_count: int = 2,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> KneserNeyModel:
    """Fit a model for each ``lang`` on all its texts. Null is treated as a separate language.

    Args:
        docs: Training documents.
        order: Maximum n-gram length in bytes.
        only: Filter that selects the training texts from each batch. Defaults to all texts.
        min_count: Multi-byte n-grams below this count are pruned, and their entire count goes to
            the back-off weight. Otherwise the model would score garbled text well after seeing it
            only once.
        entries_per_shard: Approximate number of entries per shard. Does not affect the results.
    """
    raw_counts = materialize(
        count_ngrams(docs.select(language_or_unknown(), text_or_empty()), order, only)
    )
    counts = materialize(_adjusted_counts(raw_counts, order))
    with_discounts = counts.join(
        materialize_for_join(_estimate_discounts(counts)), ["lang", "length"]
    )
    entries = materialize(_build_model_entries(with_discounts, min_count))

    shard_counts = entries.groupBy("lang").agg(
        ceil(F.count("*") / entries_per_shard).alias("width")
    )
    # Replicate entries with under two bytes of context: there are few, and every shard needs them.
    shard_ids = when(col("length") > 2, array(_shard_id(col("context")))).otherwise(
        sequence(lit(0).cast("bigint"), col("width") - 1)
    )
    sharded = entries.join(materialize_for_join(shard_counts), "lang").select(
        "lang", explode(shard_ids).alias("shard"), "entry", "value"
    )
    schema = "lang string, shard bigint, hashes binary, values binary"
    return KneserNeyModel(
        order, materialize(map_groups(sharded, ["lang", "shard"], _pack_shard, schema))
    )


def _adjusted_counts(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for lower orders."""
    levels = [raw_counts.withColumn("length", lit(order))]
    for length in range(order - 1, 0, -1):
        suffix = col("gram").bitwiseAND(256**length - 1).alias("gram")
        continuations = levels[-1].groupBy("lang", suffix).count()
        levels.append(continuations.withColumn("length", lit(length)))
    return reduce(DataFrame.unionByName, levels)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2, and 3 or more.

    Falls back to half the count when an estimate is undefined or out of range.
    """
    n = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    y = try_divide(n[1], n[1] + 2 * n[2])

    def discount(count: int) -> Column:
        estimate = count - (count + 1) * y * try_divide(n[count + 1], n[count])
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    return counts.groupBy("lang", "length").agg(
        array(*map(discount, (1, 2, 3))).alias("cuts")
    )


def _build_model_entries(counts: DataFrame, min_count: int) -> DataFrame:
    """Build one entry per retained n-gram and per context. A context has at most 256 n-grams."""
    count = col("count")
    context_window = Window.partitionBy("lang", "length", "context")
    is_retained = (count >= min_count) | (col("length") == 1)
    discount = element_at("cuts", least(count, lit(3)).cast("int"))
    total = F.sum(count).over(context_window)
    back_off_mass = F.sum(when(is_retained, discount).otherwise(count)).over(
        context_window
    )
    is_first_ngram = col("gram") == F.min(when(is_retained, col("gram"))).over(
        context_window
    )
    weighted = counts.withColumn("context", shiftright("gram", 8)).withColumns(
        {
            "share": when(is_retained, (count - discount) / total),
            "back_off": when(is_first_ngram, back_off_mass / total),
            "gram_entry": col("gram") + _tag(col("length")),
            "context_entry": col("context") + _tag(col("length"), is_context=True),
        }
    )
    unpivot_expr = (
        "stack(2, gram_entry, share, context_entry, back_off) AS (entry, value)"
    )
    return weighted.selectExpr("lang", "length", "context", unpivot_expr).dropna(
        subset="value"
    )


def _tag[T: (int, Column)](length: T, *, is_context: bool = False) -> T:
    """Return high-order tag bits that distinguish entries by length and kind."""
    return (2 * length + int(is_context)) * 2**56


def _shard_id(context: Column) -> Column:
    return pmod(xxhash64(context.bitwiseAND(0xFFFF)), col("width"))


def _pack_shard(entries: pa.Table) -> Arrays:
    hashes = mix64(entries["entry"].to_numpy().view(np.uint64))
    sort_order = np.argsort(hashes)
    return {
        "lang": entries["lang"][:1],
        "shard": entries["shard"][:1],
        "hashes": [hashes[sort_order].astype("<u8").tobytes()],
        "values": [entries["value"].to_numpy()[sort_order].astype("<f4").tobytes()],
    }


def _compute_perplexities(
    model: Broadcast[dict[str, HashArrays]],
    order: int,
    texts: pa.Array,
    languages: pa.Array,
) -> pa.Array:
    mean_bits = np.full(len(texts), _UNIFORM_BITS)
    for language, rows in group_by_language(languages):
        if language_model := model.value.get(language):
            ngram_batch = NgramBatch(texts.take(rows), order)
            bits = ngram_batch.sum_by_text(
                language_model.bits(ngram_batch.grams, order)
            )
            mean_bits[rows] = bits / np.maximum(ngram_batch.lengths, 1)
    return pa.array(2**mean_bits, mask=np.diff(flat_bytes(texts)[1]) == 0)


def _count_document_ngrams(order: int, batch: pa.RecordBatch) -> Iterator[Arrays]:
    doc_ngrams = [
        NgramBatch(batch["text"][row : row + 1], order) for row in range(len(batch))
    ]
    rows = np.repeat(np.arange(len(batch)), [len(doc.grams) for doc in doc_ngrams])
    yield {
        "key": batch["key"].take(rows),
        "lang": batch["lang"].take(rows),
        "gram": np.concatenate([doc.grams for doc in doc_ngrams]),
        "count": np.concatenate([doc.counts for doc in doc_ngrams]),
    }


def _score_ngrams(order: int, wanted: pa.Table, shard: pa.Table) -> Arrays:
    bits = HashArrays.of_shards(shard).bits(wanted["gram"].to_numpy(), order)
    return {"lang": wanted["lang"], "gram": wanted["gram"], "bits": bits}
