"""Queries for the watermark-based batch job, using ``slip_state`` and the ``cdc_watermarks`` control table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.analytics.merges import find_unapplied_changes
from changeflow.analytics.sales import site_revenue
from changeflow.feeds import SALES
from changeflow.functions.clock import timestamp_ntz_literal
from changeflow.plans.batch import BatchMerge
from changeflow.plans.targets import StrictOptions, StrictTarget
from changeflow.plans.watermarks import (
    WatermarkStore,
    backlog_per_target,
    add_missing_targets,
)
from changeflow.queries.inputs import (
    BATCH_SILVER,
    BRONZE,
    CONTROL,
    ENVIRONMENT,
    SILVER,
    read_batch_watermark,
    with_catalog,
    create_lake_with_bronze,
    read_changes,
    read_table,
    table_path,
)
from changeflow.sources.lakehouse import Lakehouse
from changeflow.spec import INGESTION_TIME

NEW_TARGET = SILVER.companion("new")
CRASH_TIME = datetime(2025, 3, 17)
CATCH_UP_SPAN = timedelta(hours=120)


def silver_watermark_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after merging all changes newer than its watermark in a single batch."""
    job = _create_batch_job(_setup_lakehouse(spark, data_dir))
    job.run()
    return job.target.read()


def batch_custom_watermark_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after a run watermarked on creation time instead of ingestion time."""
    job = _create_batch_job(
        _setup_lakehouse(spark, data_dir), watermark_column="CREATION_DATE"
    )
    job.run()
    return job.target.read()


def batch_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before the watermark commit, restart with more bronze data, and return silver."""
    lake = _setup_lakehouse(spark, data_dir)
    crashed_job = _create_batch_job(lake)
    backlog = crashed_job.backlog(until=CRASH_TIME - datetime.resolution)
    if backlog.new_rows:
        crashed_job.merge(backlog)
    restarted_job = _create_batch_job(lake)
    restarted_job.run()
    return restarted_job.target.read()


def backlog_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after processing its backlog in batches spanning at most five days."""
    job = _create_batch_job(_setup_lakehouse(spark, data_dir))
    job.catch_up(CATCH_UP_SPAN)
    return job.target.read()


def batch_load_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after a single run that treats each ingestion as a separate batch.

    This keeps an insert from being superseded by an update to the same slip in a later load,
    which happens when the whole backlog is deduplicated as one batch.
    """
    job = _create_batch_job(
        _setup_lakehouse(spark, data_dir), strict=StrictOptions(load_by_load=True)
    )
    job.run()
    return job.target.read()


def catalog_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return slip count and revenue per site, reading silver through the catalog."""
    lake = with_catalog(_setup_lakehouse(spark, data_dir))
    _create_batch_job(lake).run()
    return site_revenue(spark.table(lake.catalog_name(BATCH_SILVER)))


def watermark_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the backlog of each target, including one that has never run."""
    targets = add_missing_targets(
        read_table(spark, data_dir, "cdc_watermarks"), str(NEW_TARGET)
    )
    return backlog_per_target(read_changes(spark, data_dir), targets, SALES.keys)


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control table after advancing production watermarks to the latest bronze ingestion time."""
    lake = _setup_lakehouse(spark, data_dir)
    watermarks = WatermarkStore(lake, CONTROL)
    targets = add_missing_targets(watermarks.read(), str(NEW_TARGET))
    prod_targets = targets.filter(col("target_table").startswith(f"{ENVIRONMENT}_"))
    if last_ingestion := lake.source(BRONZE).last_ingestion():
        watermarks.advance(
            prod_targets.filter(
                col("watermark") < timestamp_ntz_literal(last_ingestion)
            ),
            last_ingestion,
        )
    return watermarks.read()


def watermark_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes at or before the watermark that were not applied to silver and that later runs will skip."""
    is_processed = col(INGESTION_TIME) <= timestamp_ntz_literal(
        read_batch_watermark(spark, data_dir)
    )
    processed = read_changes(spark, data_dir).filter(is_processed)
    return find_unapplied_changes(
        read_table(spark, data_dir, "slip_state"), processed, SALES
    )


def _setup_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = create_lake_with_bronze(spark, data_dir)
    StrictTarget(lake, BATCH_SILVER, SALES).adopt(table_path(data_dir, "slip_state"))
    WatermarkStore(lake, CONTROL).adopt(table_path(data_dir, "cdc_watermarks"))
    return lake


def _create_batch_job(
    lake: Lakehouse,
    watermark_column: str = INGESTION_TIME,
    strict: StrictOptions | None = None,
) -> BatchMerge:
    return BatchMerge(
        lake, BRONZE, BATCH_SILVER, CONTROL, SALES, watermark_column, strict
    )
