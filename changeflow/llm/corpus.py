"""Shared helpers for reading, normalizing and deduplicating a corpus."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, crc32, lit, row_number, struct

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# The ISO 639 code for an undetermined language.
UNKNOWN_LANGUAGE = "und"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def language_or_unknown() -> Column:
    """Return the ``lang`` column with nulls replaced by ``UNKNOWN_LANGUAGE``."""
    return coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")


def unique_documents(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by ``doc_id``."""
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    return deduplicate_by_key(texts.filter(col("doc_id").isNotNull()), "doc_id", "text")


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep the first row per ``key`` by descending ``order_by``, and all rows with a null key.

    Only duplicate keys are ranked, so a table without duplicates costs one scan of the key column.
    """
    key_counts = df.filter(col(key).isNotNull()).groupBy(key).count()
    duplicate_keys = key_counts.filter(col("count") > 1).select(key)
    if duplicate_keys.isEmpty():
        return df
    sort_columns = [col("row")[name].desc() for name in order_by]
    rank = row_number().over(Window.partitionBy(col("row")[key]).orderBy(*sort_columns))
    duplicates = df.join(duplicate_keys, key, "left_semi").select(
        struct("*").alias("row")
    )
    deduplicated = (
        duplicates.withColumn("rank", rank).filter("rank = 1").select("row.*")
    )
    return df.join(duplicate_keys, key, "left_anti").union(deduplicated)


def assign_fold(num_folds: int) -> Column:
    """Return a zero-based fold index: the CRC-32 of ``doc_id`` as a string, mod ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
