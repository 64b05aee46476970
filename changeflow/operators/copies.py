"""Collapse duplicate rows into counts and expand them again.

Partitioning by column values can't separate identical rows, so they cause skew. Once collapsed,
even a billion duplicates pass through a window or join as a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from changeflow.functions.names import column

_COPY_COUNT_COLUMN = "_copies"
_COPIES_PER_BLOCK = 10_000


def fold_copies(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts."""
    return rows.groupBy(*map(column, rows.columns)).agg(
        count("*").alias(_COPY_COUNT_COLUMN)
    )


def explode_duplicates(counts_df: DataFrame) -> DataFrame:
    """Repeat each row by its occurrence count, spreading large counts across tasks."""
    block_start = col("_first")
    copy_count = col(_COPY_COUNT_COLUMN)
    block_starts = sequence(lit(1), copy_count, lit(_COPIES_PER_BLOCK))
    blocks = counts_df.withColumn("_first", explode(block_starts))
    copy_indices = sequence(
        block_start, least(block_start + _COPIES_PER_BLOCK - 1, copy_count)
    )
    # Set the partition count explicitly: each block is one small row until it is exploded, so
    # size-based partitioning would underestimate the work.
    num_partitions = counts_df.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.repartition(num_partitions, *map(column, blocks.columns))
        .withColumn("_copy", explode(copy_indices))
        .drop(_COPY_COUNT_COLUMN, "_first", "_copy")
    )
