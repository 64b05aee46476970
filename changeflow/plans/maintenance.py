"""Table maintenance jobs that speed up reads and reduce table size. None of them deletes files."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, pmod, row_number, unix_date, xxhash64

from changeflow.functions.clock import calendar_day, timestamp_ntz_literal
from changeflow.functions.ranges import array_literal, range_index
from changeflow.operators.latest import has_non_null_key, latest_changes
from changeflow.operators.sequenced import DELETED
from changeflow.session import materialize, size_based_file_packing
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.logs import ChangeLog, TimeRange, LogTable
from changeflow.spec import INGESTION_TIME, TableSpec

ROWS_PER_FILE = 1_000_000


def recluster(
    table: KeyedTable, rows_per_file: int = ROWS_PER_FILE, min_files: int = 4
) -> None:
    """Rewrite a table as evenly sized files with disjoint key ranges."""
    table.rewrite(max(min_files, math.ceil(table.read().count() / rows_per_file)))


def compact_by_day(log: LogTable, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact a log into as few files per ingestion day as ``rows_per_file`` allows."""
    with size_based_file_packing(log.spark):
        log.compact(lambda stored: _repartition_by_output_file(stored, rows_per_file))


def _repartition_by_output_file(stored: DataFrame, rows_per_file: int) -> DataFrame:
    """Distribute each day's rows across its output files by source file path and row index.

    Unlike a content hash, this also spreads duplicate rows evenly. Unlike a random number, it is
    deterministic across task retries.
    """
    day = unix_date(calendar_day(INGESTION_TIME))
    days, partition_offsets = [], [0]
    for epoch_day, row_count in sorted(stored.groupBy(day).count().collect()):
        days.append(epoch_day)
        partition_offsets.append(
            partition_offsets[-1] + math.ceil(row_count / rows_per_file)
        )
    start, end = (
        get(array_literal(partition_offsets, "int"), col("_day_no") + shift)
        for shift in (-1, 0)
    )
    row_position = F.hash("_metadata.file_path") + col("_metadata.row_index")
    return (
        stored.withColumn("_day_no", range_index(day, days, "int"))
        .withColumn("_task", (start + pmod(row_position, end - start)).cast("int"))
        .repartitionById(max(partition_offsets[-1], 1), "_task")
        .sortWithinPartitions(INGESTION_TIME)
        .drop("_day_no", "_task")
    )


def with_file_numbers(stored: DataFrame, order_column: str, *groups: str) -> DataFrame:
    """Add ``file_no``, numbering each group's files from 1 by their minimum ``order_column``.

    The file list is materialized first, so that Spark knows if it is small enough to broadcast.
    """
    df = stored.withColumn("_file", col("_metadata.file_path"))
    files = df.groupBy(*groups, "_file").agg(F.min(order_column).alias("least"))
    file_number = row_number().over(
        Window.partitionBy(*groups).orderBy("least", "_file")
    )
    numbered_files = materialize(files.select("_file", file_number.alias("file_no")))
    return df.join(numbered_files, "_file", "left").drop("_file")


def apply_retention(log: ChangeLog, spec: TableSpec, retention: timedelta) -> DataFrame:
    """Return all changes within ``retention`` of the last ingestion, plus the latest older change per key.

    Old deletes are retained, so the trimmed log still yields the same table in a sequenced merge.
    """
    last_ingestion = log.last_ingestion()
    if last_ingestion is None:
        return log.read()
    expired = TimeRange.before(last_ingestion - retention)
    return log.read(TimeRange(after=expired.until)).unionByName(
        latest_changes(log.read(expired), spec)
    )


def purge_tombstones(state: KeyedTable, ingested_before: datetime) -> None:
    """Delete tombstones ingested before the cutoff, which would otherwise be kept indefinitely.

    A stale change can reinsert a key once its tombstone is purged, so choose a cutoff older than
    the source's maximum redelivery window.
    """
    state.delete(
        col(DELETED) & (col(INGESTION_TIME) < timestamp_ntz_literal(ingested_before))
    )


def sample_histories(changes: DataFrame, spec: TableSpec, fraction: float) -> DataFrame:
    """Sample approximately ``fraction`` of the keys and return all their changes.

    Sampling by key hash needs no shuffle and is stable as the log grows. A smaller fraction
    always selects a subset of a larger one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share must lie between 0 and 1")
    normalized_hash = xxhash64(*spec.keys) / 2.0**64 + 0.5
    return changes.filter(has_non_null_key(spec.keys) & (normalized_hash <= fraction))
