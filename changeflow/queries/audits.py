"""Exact audits of the change log: order, ties, protocol, lineage, profiles and restatements."""

from pyspark.sql import DataFrame, SparkSession

from changeflow.analytics import deliveries, protocol, sales
from changeflow.feeds import SALES, SLIP_FEED_COLUMNS
from changeflow.queries.inputs import read_changes


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that arrived after a newer version of the same slip."""
    return protocol.find_late_changes(read_changes(spark, data_dir), SALES)


def sequence_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slips that have conflicting changes with the same creation date."""
    return protocol.find_sequence_conflicts(read_changes(spark, data_dir), SALES)


def operation_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between operations in slip histories and flag whether each is expected."""
    counts = protocol.transition_counts(read_changes(spark, data_dir), SALES)
    return counts.withColumnRenamed("key_count", "slip_count")


def update_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates by the set of columns whose values changed."""
    counts = protocol.count_updates_by_changed_columns(
        read_changes(spark, data_dir), SALES
    )
    return counts.withColumnRenamed("key_count", "slip_count")


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bronze rows and count the current slips that came from each source file."""
    files = deliveries.file_lineage(read_changes(spark, data_dir), SALES)
    return files.withColumnRenamed("current_rows", "current_slips")


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column per ingestion day: null count, distinct count and mode frequency."""
    return deliveries.column_profile(
        read_changes(spark, data_dir), [*SLIP_FEED_COLUMNS]
    )


def site_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a site delivered no data."""
    return deliveries.delivery_gaps(read_changes(spark, data_dir), "site_id")


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving changes altered each site's daily totals after the day closed."""
    return sales.find_restatements(read_changes(spark, data_dir))
