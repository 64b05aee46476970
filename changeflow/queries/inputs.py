"""Input table readers and scratch lakehouse setup for the queries."""

import uuid
from collections.abc import Iterator
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.feeds import SALES, SLIP_COLUMNS, USER_EVENTS
from changeflow.operators.conform import conform
from changeflow.plans.watermarks import CONTROL_COLUMNS, CONTROL_TABLE, get_watermark
from changeflow.session import scratch_folder
from changeflow.sources.lakehouse import Lakehouse, TableName
from changeflow.sources.landing import relative_source_file
from changeflow.sources.logs import TimeRange, ParquetLog
from changeflow.sources.replay import replay_files
from changeflow.spec import INGESTION_TIME, SOURCE_FILE

ENVIRONMENT = "prod"
SCHEMA = "sales"
SALES_FEED = "sales_fact"

BRONZE = TableName.in_environment(ENVIRONMENT, "bronze", SCHEMA, SALES_FEED)
SILVER = TableName.in_environment(ENVIRONMENT, "silver", SCHEMA, SALES_FEED)
CONTROL = TableName.in_environment(ENVIRONMENT, "checkpoints", SCHEMA, CONTROL_TABLE)
BATCH_SILVER = SILVER.companion("batch")
EVENTS_BRONZE = TableName(BRONZE.layer, "web", "events")
EVENTS_SILVER = TableName(SILVER.layer, "web", "events")

TABLES = {
    "slip_changes": SALES.columns,
    "slip_state": SALES.target_columns,
    "slip_extract": SLIP_COLUMNS,
    "landing_files": {
        "file_path": "string",
        "feed": "string",
        "arrived_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "cdc_watermarks": CONTROL_COLUMNS,
    "events": USER_EVENTS.columns,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and conform it to its expected schema, failing if a column is missing."""
    return conform(spark.read.parquet(table_path(data_dir, name)), TABLES[name])


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slip_changes")


def read_feed_files(
    spark: SparkSession, data_dir: str, feed: str = SALES_FEED
) -> DataFrame:
    return read_table(spark, data_dir, "landing_files").filter(col("feed") == feed)


def read_batch_watermark(spark: SparkSession, data_dir: str) -> datetime:
    """Return the watermark of the batch job that wrote ``slip_state``."""
    return get_watermark(
        read_table(spark, data_dir, "cdc_watermarks"), str(BATCH_SILVER)
    )


def read_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes ingested after the batch job's watermark."""
    pending_range = TimeRange(after=read_batch_watermark(spark, data_dir))
    return pending_range.filter(read_changes(spark, data_dir), INGESTION_TIME)


def create_empty_lake(spark: SparkSession) -> Lakehouse:
    """Create a scratch lakehouse without catalog registration, to avoid name collisions with real tables."""
    return replace(Lakehouse.under(spark, scratch_folder(spark)), catalog_prefix=None)


def with_catalog(lake: Lakehouse) -> Lakehouse:
    """Return a copy of the lakehouse that registers catalog databases under a unique scratch prefix."""
    return replace(lake, catalog_prefix=f"scratch_{uuid.uuid4().hex}_")


def create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse with ``slip_changes`` and ``events`` as external bronze tables."""
    external_tables = {
        bronze: ParquetLog(spark, table_path(data_dir, table))
        for bronze, table in ((BRONZE, "slip_changes"), (EVENTS_BRONZE, "events"))
    }
    return replace(create_empty_lake(spark), external=external_tables)


def write_and_read_back(rows: DataFrame, name: TableName) -> DataFrame:
    """Write ``rows`` to a table in a new scratch lakehouse and read it back."""
    table = create_empty_lake(rows.sparkSession).snapshot(name)
    table.overwrite(rows)
    return table.read()


def land_files_by_day(
    lake: Lakehouse, data_dir: str, feed: str = SALES_FEED
) -> Iterator[date | None]:
    """Write a feed's files to the landing folder, one arrival day at a time."""
    return replay_files(read_feed_files(lake.spark, data_dir, feed), lake.landing)


def with_relative_source_paths(
    rows: DataFrame, lake: Lakehouse, bronze: TableName
) -> DataFrame:
    """Make ``_source_file`` relative to the feed's landing folder."""
    return rows.withColumn(
        SOURCE_FILE, relative_source_file(lake.spark, lake.landing_path(bronze))
    )
