"""Streaming queries over the change log: silver tables, running aggregates and derived feeds.

Where the result doesn't depend on batch boundaries, the log is streamed in place. Every job keeps
a checkpoint, and a later run in the same lakehouse reads only the files that were added since.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date, when

from changeflow.analytics.sales import hourly_traffic, site_day_totals
from changeflow.feeds import SALES, SLIP_COLUMNS, SLIP_QUALITY_RULES, USER_EVENTS
from changeflow.functions.clock import truncate_to_week
from changeflow.operators.snapshots import deduplicate_extract
from changeflow.plans.targets import SequencedTarget, StrictTarget
from changeflow.queries.inputs import (
    BRONZE,
    EVENTS_BRONZE,
    EVENTS_SILVER,
    SILVER,
    create_empty_lake,
    create_lake_with_bronze,
    read_changes,
    read_table,
)
from changeflow.sources.replay import replay_changes
from changeflow.spec import INGESTION_TIME
from changeflow.streaming import derived, tallies
from changeflow.streaming.drain import drain
from changeflow.streaming.silver import (
    change_view_name,
    merge_stream,
    register_change_view,
    run_flow,
)

QUICK_VOID = timedelta(hours=24)


def silver_streaming_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict streaming merge once per ingestion week and return the silver table."""
    lake = create_empty_lake(spark)
    week = unix_date(truncate_to_week(INGESTION_TIME))
    for _ in replay_changes(read_changes(spark, data_dir), lake.log(BRONZE), week):
        merge_stream(lake, BRONZE, SILVER, SALES)
    return StrictTarget(lake, SILVER, SALES).read()


def silver_declarative_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declarative flow and return each slip's latest change, excluding deleted slips."""
    lake = create_lake_with_bronze(spark, data_dir)
    run_flow(lake, BRONZE, SILVER, SALES)
    return SequencedTarget(lake, SILVER, SALES).read()


def events_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event, using that feed's key, sequence and delete predicate."""
    lake = create_lake_with_bronze(spark, data_dir)
    run_flow(lake, EVENTS_BRONZE, EVENTS_SILVER, USER_EVENTS)
    return SequencedTarget(lake, EVENTS_SILVER, USER_EVENTS).read()


def bootstrap_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed silver from the extract, apply the change stream and label each row's ``origin``."""
    lake = create_lake_with_bronze(spark, data_dir)
    silver = SequencedTarget(lake, SILVER, SALES)
    silver.seed(deduplicate_extract(read_table(spark, data_dir, "slip_extract"), SALES))
    run_flow(lake, BRONZE, SILVER, SALES)
    origin = when(col(INGESTION_TIME).isNull(), "extract").otherwise("stream")
    return silver.read().select(*SLIP_COLUMNS, origin.alias("origin"))


def conform_change_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows that a consumer of the streaming view ``sales_fact_changes`` receives."""
    lake = create_lake_with_bronze(spark, data_dir)
    consumer = SILVER.companion("received")
    register_change_view(lake, BRONZE, SALES)
    sink = lake.log(consumer)
    sink.create(SALES.view_columns)
    drain(
        spark.table(change_view_name(BRONZE)),
        lake.checkpoint_path(consumer),
        sink.append,
    )
    return sink.read()


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed rows that pass and fail each data quality rule per day."""
    lake = create_lake_with_bronze(spark, data_dir)
    target = BRONZE.companion("quality")
    return tallies.track_expectations(lake, BRONZE, target, SLIP_QUALITY_RULES).read()


def stream_hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates, deletes and late arrivals per site and creation hour."""
    lake = create_lake_with_bronze(spark, data_dir)
    target = BRONZE.companion("hourly")
    group_keys = ["window_start", "site_id"]
    return _move_site_id_first(
        tallies.aggregate_changes(
            lake, BRONZE, target, group_keys, hourly_traffic
        ).read()
    )


def stream_site_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate current slips, items and revenue per site and sale day."""
    lake = create_lake_with_bronze(spark, data_dir)
    target = SILVER.companion("totals")
    group_keys = ["sale_day", "site_id"]
    totals = tallies.tally_current_rows(
        lake, BRONZE, target, SALES, group_keys, site_day_totals
    )
    return _move_site_id_first(totals.read())


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream, keeping the first delivery of each change."""
    lake = create_lake_with_bronze(spark, data_dir)
    target = BRONZE.companion("distinct")
    return derived.drop_redeliveries(lake, BRONZE, target, SALES).read()


def stream_applied_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective inserts, updates and deletes of each run, with old and new amounts."""
    lake = create_lake_with_bronze(spark, data_dir)
    target = SILVER.companion("effects")
    applied_changes = derived.publish_effects(
        lake, BRONZE, target, SALES, tracked=["amount_rp"]
    )
    column_renames = {"old_amount_rp": "old_amount", "new_amount_rp": "new_amount"}
    return applied_changes.read().withColumnsRenamed(column_renames)


def stream_quick_voids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slips that were deleted within 24 hours of being inserted."""
    lake = create_lake_with_bronze(spark, data_dir)
    target = SILVER.companion("quick_voids")
    return derived.match_quick_deletes(lake, BRONZE, target, SALES, QUICK_VOID).read()


def _move_site_id_first(rows: DataFrame) -> DataFrame:
    return rows.select("site_id", *rows.drop("site_id").columns)
