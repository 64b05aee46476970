"""A positional inverted index with phrase and proximity search, using only the DataFrame API."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    transform,
    translate,
    when,
)

from changeflow.llm.corpus import unique_documents
from changeflow.llm.tasks import broadcast_if_small, materialize_for_join
from changeflow.session import materialize

# A term is a run of ASCII letters, digits and non-ASCII characters.
_TERM = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_POSTINGS_SCHEMA = "term string, doc_id bigint, position int"


def extract_terms(text: Column) -> Column:
    """Tokenize text into ordered, ASCII-lowercased terms. Null yields an empty array."""
    return transform(_extract_raw_terms(coalesce(text, lit(""))), _ascii_lower)


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted (``term``, ``doc_id``, ``position``) postings.

    A document with no terms has a single posting with a null term and position.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> Self:
        """Index every term in a corpus and write the postings to a new directory.

        Documents are rebalanced into even partitions, and each partition is sorted to cluster its
        postings by term. Postings are never shuffled, and a frequent term's posting list is spread
        across all partitions. Rows with a null id are dropped, and the rest are deduplicated by id.
        """
        raw_terms = posexplode_outer(_extract_raw_terms(col("text"))).alias(
            "position", "spelling"
        )
        postings = (
            unique_documents(docs)
            # Postings are 10x the input size, so a full input split would exhaust the heap.
            .hint("rebalance", "doc_id")
            .select("doc_id", raw_terms)
            .select(_ascii_lower(col("spelling")).alias("term"), "doc_id", "position")
        )
        # A single small integer key enables radix sort, several times faster than sorting strings.
        postings.sortWithinPartitions(
            F.hash("term").bitwiseAND(0xFFFFFF)
        ).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return the word count (``n_words``) for each ``doc_id``."""
        return self.postings.groupBy("doc_id").agg(count("position").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return (``phrase_id``, ``doc_id``, ``start``) for every phrase match.

        Candidate starts are the positions of a phrase's rarest term minus that term's offset.
        The second rarest term prunes nearly all candidates, so the longer posting lists of the
        other terms are read only for the remaining documents.

        Args:
            phrases: Rows with a unique ``phrase_id`` and a ``terms`` array from ``extract_terms``.
            slop: Maximum distance in words between a term and its expected position, for every
                term but the first. Use 0 for exact phrase matches.
        """
        ranked_terms = materialize(self._rarest_first(phrases))
        rarest_terms = broadcast_if_small(ranked_terms.filter("rank = 1"))
        candidates = (
            _expand_by_slop(self.postings.join(rarest_terms, "term"), slop)
            .filter("shift = 0 OR offset > 0")
            .selectExpr("phrase_id", "doc_id", "position - offset AS start")
        )
        if slop:
            candidates = candidates.distinct()
        candidates = _intersect(
            materialize(candidates),
            ranked_terms.filter("rank = 2"),
            self.postings,
            slop,
        )
        candidate_doc_ids = materialize_for_join(candidates.select("doc_id").distinct())
        candidate_postings = self.postings.join(
            candidate_doc_ids, "doc_id", "left_semi"
        )
        return _intersect(
            candidates, ranked_terms.filter("rank > 2"), candidate_postings, slop
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their ``offset`` and ascending frequency ``rank``."""
        terms = phrases.select("phrase_id", posexplode("terms").alias("offset", "term"))
        frequencies = _postings_for_terms(terms, self.postings).groupBy("term").count()
        rank_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        return terms.join(frequencies, "term", "left").select(
            "phrase_id", "offset", "term", row_number().over(rank_window).alias("rank")
        )


def _intersect(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep the candidates where every given term of the phrase has a posting at its offset."""
    expected = candidates.join(broadcast_if_small(terms), "phrase_id").alias("wanted")
    term_postings = _expand_by_slop(_postings_for_terms(terms, postings), slop).alias(
        "found"
    )
    join_condition = expr(
        "found.term = wanted.term AND found.doc_id = wanted.doc_id "
        "AND position = start + offset AND (shift = 0 OR offset > 0)"
    )
    unmatched = expected.join(term_postings, join_condition, "left_anti")
    return materialize(
        candidates.join(
            unmatched.select(*candidates.columns), candidates.columns, "left_anti"
        )
    )


def _postings_for_terms(terms: DataFrame, postings: DataFrame) -> DataFrame:
    return postings.join(
        materialize_for_join(terms.select("term").distinct()), "term", "left_semi"
    )


def _expand_by_slop(postings: DataFrame, slop: int) -> DataFrame:
    """Explode each posting into one row per position within ``slop`` of the original."""
    shift = explode(sequence(lit(-slop), lit(slop))) if slop else lit(0)
    return postings.withColumn("shift", shift).withColumn(
        "position", expr("position + shift")
    )


def _extract_raw_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM), 0)


def _ascii_lower(term: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used
    only for pure ASCII terms.
    """
    translated = translate(term, _UPPER_CASE, _UPPER_CASE.lower())
    return when(length(term) == octet_length(term), lower(term)).otherwise(translated)
