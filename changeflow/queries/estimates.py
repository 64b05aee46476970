"""Approximate statistics and models for merge sizing and anomaly detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.analytics import estimates, models
from changeflow.feeds import SALES
from changeflow.functions.clock import timestamp_ntz_literal
from changeflow.operators.sequenced import current_rows
from changeflow.queries.inputs import (
    SILVER,
    create_empty_lake,
    read_pending_changes,
    read_changes,
    read_table,
)
from changeflow.session import materialize
from changeflow.spec import INGESTION_TIME

KEY_RANGES = 16
HOLDOUT_START = datetime(2025, 3, 24)


def approx_keys_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct counts of changed slips."""
    return estimates.approx_distinct_keys_per_day(
        read_changes(spark, data_dir), "slip_seq_id"
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between change creation and ingestion for each site."""
    return estimates.arrival_lag_percentiles(
        read_changes(spark, data_dir), "creation_date", "site_id"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slips and sites that account for at least 1% of the change log."""
    return estimates.find_hot_keys(
        read_changes(spark, data_dir), ["slip_seq_id", "site_id"]
    )


def approx_touched_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver into key ranges of roughly equal size and count the keys with pending changes in each."""
    silver = read_table(spark, data_dir, "slip_state")
    pending = read_pending_changes(spark, data_dir)
    return estimates.count_changes_by_key_range(
        silver, pending, "slip_seq_id", KEY_RANGES
    )


def feed_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's actual and expected daily volume over the last seven days."""
    return models.score_volumes(read_changes(spark, data_dir), "site_id")


def checkout_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of checkout time on item count using each site's current slips."""
    return models.fit_checkout_times(current_rows(read_changes(spark, data_dir), SALES))


def void_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each inserted slip's probability of deletion, holding the last week out of training."""
    examples = materialize(
        models.build_void_training_data(read_changes(spark, data_dir))
    )
    model_table = create_empty_lake(spark).snapshot(SILVER.companion("void_model"))
    models.VoidRiskModel.fit(examples, known_before=HOLDOUT_START).save(model_table)
    return examples.select(
        "slip_seq_id",
        (col(INGESTION_TIME) >= timestamp_ntz_literal(HOLDOUT_START)).alias("held_out"),
        col("voided_at").isNotNull().alias("voided"),
        models.VoidRiskModel.load(model_table).probability().alias("void_probability"),
    )
