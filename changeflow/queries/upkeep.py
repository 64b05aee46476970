"""Table maintenance queries: file layout, retention, quarantine, rebuilds, repairs and history."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from changeflow.feeds import SALES, SLIP_QUALITY_RULES
from changeflow.functions.clock import calendar_day
from changeflow.plans import maintenance, rebuild
from changeflow.plans.quarantine import quarantine_invalid_rows
from changeflow.plans.targets import SequencedTarget
from changeflow.queries.inputs import (
    BRONZE,
    SILVER,
    create_empty_lake,
    create_lake_with_bronze,
    read_changes,
    write_and_read_back,
    table_path,
)
from changeflow.sources.lakehouse import Lakehouse
from changeflow.sources.replay import restore_runs
from changeflow.spec import INGESTION_TIME
from changeflow.streaming.silver import run_flow

RETENTION = timedelta(hours=168)
TOMBSTONE_RETENTION = timedelta(days=14)
SAMPLE_FRACTION = 0.05
RESTORE_POINT = datetime(2025, 3, 20, 12)
ROLLBACK_DAY = date(2025, 3, 19)


def clustered_silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster silver into evenly sized files with disjoint key ranges and add ``file_no``."""
    silver = create_empty_lake(spark).keyed(SILVER, SALES.keys)
    silver.adopt(table_path(data_dir, "slip_state"), SALES.target_columns)
    maintenance.recluster(silver)
    return maintenance.with_file_numbers(silver.read(), "slip_seq_id")


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log per ingestion run, compact it by day and add each row's ``file_no``."""
    bronze = create_empty_lake(spark).log(BRONZE)
    restore_runs(read_changes(spark, data_dir), bronze)
    maintenance.compact_by_day(bronze)
    compacted = bronze.read_compacted().withColumn("day", calendar_day(INGESTION_TIME))
    return maintenance.with_file_numbers(compacted, INGESTION_TIME, "day").drop("day")


def bronze_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the log's last week in full, plus each slip's latest change before that cutoff."""
    lake = create_lake_with_bronze(spark, data_dir)
    retained_log = lake.log(BRONZE.companion("retained"))
    retained_log.append(
        maintenance.apply_retention(lake.source(BRONZE), SALES, RETENTION)
    )
    return retained_log.read()


def sample_slip_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a development bronze table from the full histories of a deterministic 5% of slips."""
    sample = maintenance.sample_histories(
        read_changes(spark, data_dir), SALES, SAMPLE_FRACTION
    )
    bronze = create_empty_lake(spark).log(BRONZE.companion("sample"))
    bronze.append(sample.hint("rebalance"))
    return bronze.read()


def expectations_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return changes that fail a quality rule; write the rest to a clean table."""
    lake = create_empty_lake(spark)
    clean, quarantine = (
        lake.snapshot(BRONZE.companion(suffix)) for suffix in ("clean", "quarantine")
    )
    quarantine_invalid_rows(
        read_changes(spark, data_dir), SLIP_QUALITY_RULES, clean, quarantine
    )
    return quarantine.read()


def silver_rebuild_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze as of ``RESTORE_POINT``."""
    lake = create_lake_with_bronze(spark, data_dir)
    rebuild.rebuild_silver(lake, BRONZE, SILVER, SALES, as_of=RESTORE_POINT)
    return lake.open(SILVER).read()


def rollback_bad_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver repairs needed to roll back one day's ingestion."""
    rollback_condition = calendar_day(INGESTION_TIME) == ROLLBACK_DAY
    return rebuild.plan_rollback_repairs(
        read_changes(spark, data_dir), SALES, rollback_condition
    )


def silver_after_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declarative flow's silver table after rolling back one day's ingestion."""
    lake = create_lake_with_bronze(spark, data_dir)
    silver = _build_sequenced_silver(lake)
    rebuild.roll_back(
        lake.source(BRONZE), silver, calendar_day(INGESTION_TIME) == ROLLBACK_DAY
    )
    return silver.read()


def silver_tombstone_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge tombstones older than two weeks and return the remaining rows and tombstones."""
    lake = create_lake_with_bronze(spark, data_dir)
    silver = _build_sequenced_silver(lake)
    if last_ingestion := lake.source(BRONZE).last_ingestion():
        maintenance.purge_tombstones(
            silver.table, ingested_before=last_ingestion - TOMBSTONE_RETENTION
        )
    return silver.read_with_tombstones()


def slip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history table: every slip version with its validity interval."""
    history = rebuild.build_version_history(read_changes(spark, data_dir), SALES)
    return write_and_read_back(history, SILVER.companion("history"))


def _build_sequenced_silver(lake: Lakehouse) -> SequencedTarget:
    run_flow(lake, BRONZE, SILVER, SALES)
    return SequencedTarget(lake, SILVER, SALES)
