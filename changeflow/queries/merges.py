"""Queries for deduplication, merges, merge dry runs and comparing merge strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.analytics import merges
from changeflow.analytics.sales import reconcile_totals, site_revenue
from changeflow.feeds import SALES, SLIP_COLUMNS
from changeflow.functions.clock import (
    truncate_to_hour,
    truncate_to_period,
    truncate_to_week,
)
from changeflow.operators import strict
from changeflow.operators.latest import latest_per_key
from changeflow.operators.sequenced import cast_changes
from changeflow.operators.snapshots import deduplicate_extract, diff_snapshots
from changeflow.plans.extracts import MERGE_ACTION, insert_missing, upsert_from_extract
from changeflow.plans.targets import SequencedTarget, StrictTarget
from changeflow.queries.inputs import (
    BRONZE,
    SILVER,
    create_empty_lake,
    read_pending_changes,
    read_changes,
    read_table,
    write_and_read_back,
    table_path,
)
from changeflow.sources.keyed import KeyedTable
from changeflow.spec import INGESTION_TIME

SCHEDULE_MINUTES = 15


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each slip, treating all of bronze as a single batch."""
    return latest_per_key(
        read_changes(spark, data_dir), ["slip_seq_id"], "creation_date"
    )


def latest_change_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each ``(site_id, slip_seq_id)`` composite key."""
    keys = ["site_id", "slip_seq_id"]
    return latest_per_key(read_changes(spark, data_dir), keys, "creation_date")


def site_revenue_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slip count and revenue per site after merging all changes into the deduplicated extract."""
    extract = deduplicate_extract(read_table(spark, data_dir, "slip_extract"), SALES)
    return site_revenue(
        strict.merge_strict(extract, read_changes(spark, data_dir), SALES)
    )


def merge_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next strict merge and count all pending changes by outcome."""
    silver = read_table(spark, data_dir, "slip_state")
    return strict.count_outcomes(silver, read_pending_changes(spark, data_dir), SALES)


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change data feed of the next strict merge, including update preimages and postimages."""
    silver = read_table(spark, data_dir, "slip_state").select(*SLIP_COLUMNS)
    change_feed = strict.compute_change_feed(
        silver, read_pending_changes(spark, data_dir), SALES
    )
    return write_and_read_back(change_feed, SILVER.companion("change_feed"))


def operation_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated changes in each hourly batch by operation type."""
    return merges.operation_counts(
        _read_hourly_batches(spark, data_dir), SALES, "batch_hour"
    )


def not_null_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hourly batches, flagging those that would fail a merge with ``refuse_null_keys``."""
    return merges.flag_null_key_batches(
        _read_hourly_batches(spark, data_dir), SALES, "batch_hour"
    )


def strict_replay_on_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after replaying all changes through the strict merge in 15-minute batches."""
    silver = StrictTarget(create_empty_lake(spark), SILVER, SALES)
    silver.create()
    silver.replay(
        read_changes(spark, data_dir),
        truncate_to_period(INGESTION_TIME, SCHEDULE_MINUTES),
    )
    return silver.read()


def strict_vs_sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slips whose state differs between a weekly strict merge and the declarative flow."""
    return merges.compare_merge_strategies(
        read_changes(spark, data_dir), SALES, truncate_to_week(INGESTION_TIME)
    )


def sequenced_merge_into_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all changes to the existing silver table in sequence order and return it, including tombstones."""
    silver = SequencedTarget(create_empty_lake(spark), SILVER, SALES)
    silver.adopt(table_path(data_dir, "slip_state"))
    changes = cast_changes(read_changes(spark, data_dir), SALES)
    silver.apply(changes, precedence=[SALES.sequence, INGESTION_TIME])
    return silver.read_with_tombstones()


def upsert_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after upserting the extract, with each row's ``merge_action``."""
    extract = read_table(spark, data_dir, "slip_extract")
    merged = upsert_from_extract(_seed_silver(spark, data_dir), extract, SALES)
    return merged.select(*SLIP_COLUMNS, MERGE_ACTION)


def load_missing_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after backfilling missing rows from the extract, flagged with ``was_inserted``."""
    extract = read_table(spark, data_dir, "slip_extract")
    merged = insert_missing(_seed_silver(spark, data_dir), extract, SALES)
    return merged.select(
        *SLIP_COLUMNS, (col(MERGE_ACTION) == "inserted").alias("was_inserted")
    )


def snapshot_diff_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed that would bring silver in sync with the extract."""
    extract = deduplicate_extract(read_table(spark, data_dir, "slip_extract"), SALES)
    change_feed = diff_snapshots(
        read_table(spark, data_dir, "slip_state"), extract, SALES
    )
    return write_and_read_back(change_feed, BRONZE.companion("from_extract"))


def reconcile_extract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile slip counts and revenue between silver and the extract, per site and sale day."""
    extract = deduplicate_extract(read_table(spark, data_dir, "slip_extract"), SALES)
    return reconcile_totals(read_table(spark, data_dir, "slip_state"), extract)


def _read_hourly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changes(spark, data_dir).withColumn(
        "batch_hour", truncate_to_hour(INGESTION_TIME)
    )


def _seed_silver(spark: SparkSession, data_dir: str) -> KeyedTable:
    silver = create_empty_lake(spark).keyed(SILVER, SALES.keys)
    silver.adopt(table_path(data_dir, "slip_state"), SALES.target_columns)
    return silver
