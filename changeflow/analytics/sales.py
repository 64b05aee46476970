"""Revenue and traffic metrics for the sales feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from changeflow.feeds import MONEY_TYPE, SALES
from changeflow.functions.clock import calendar_day, truncate_to_hour
from changeflow.operators.merge import IS_CHANGE, union_stored_and_changes
from changeflow.operators.sequenced import is_delete
from changeflow.operators.strict import (
    BATCH,
    OTHER,
    latest_per_batch,
    classify_operation,
)
from changeflow.spec import DELETE, INGESTION_TIME, INSERT, UPDATE

REVENUE_TYPE = "decimal(28,2)"
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def site_revenue(slips: DataFrame) -> DataFrame:
    """Compute the slip count and revenue for each site."""
    return slips.groupBy("site_id").agg(
        count("*").alias("slip_count"), _revenue(col("amount_rp")).alias("revenue")
    )


def site_day_totals(slips: DataFrame, weight: str) -> DataFrame:
    """Sum slips, items and revenue per sale day and site. A ``weight`` of -1 retracts a slip."""
    return slips.groupBy(_sale_day(), "site_id").agg(
        F.sum(weight).alias("slip_count"),
        F.sum(zeroifnull("item_count").cast("bigint") * col(weight)).alias(
            "item_total"
        ),
        _revenue(col("amount_rp") * col(weight)).alias("revenue"),
    )


def hourly_traffic(changes: DataFrame) -> DataFrame:
    """Count changes of each operation type and late arrivals per creation hour and site."""
    operations = {"insert": INSERT, "update": UPDATE, "delete": DELETE, "other": OTHER}
    is_late = col(INGESTION_TIME) - col("creation_date") > lit(LATE_ARRIVAL_THRESHOLD)
    return (
        changes.filter(col("creation_date").isNotNull())
        .withColumn("kind", classify_operation(SALES))
        .groupBy(truncate_to_hour("creation_date").alias("window_start"), "site_id")
        .agg(
            *(
                count_if(col("kind") == op).alias(f"{n}_count")
                for n, op in operations.items()
            ),
            count_if(is_late).alias("late_count"),
        )
    )


def reconcile_totals(state: DataFrame, extract: DataFrame) -> DataFrame:
    """Compare slip count and revenue per site and sale day between silver and a cleaned extract."""
    filters = {"state": ~col(IS_CHANGE), "extract": col(IS_CHANGE)}
    return _totals_by_side(union_stored_and_changes(state, extract), filters)


def find_restatements(changes: DataFrame) -> DataFrame:
    """Find the sites and sale days whose totals have changed since the day closed.

    The change log is reduced to versions that were current at the end of any day, each with the
    day it was superseded. This covers all closing dates in one pass and limits the window input
    to one row per key and day.
    """
    key_window = Window.partitionBy(*SALES.keys).orderBy(BATCH)
    sort_key = struct(*SALES.order)
    versions = (
        latest_per_batch(changes, SALES, calendar_day(INGESTION_TIME))
        .withColumn("took_over", sort_key == F.max(sort_key).over(key_window))
        .filter("took_over")
        .withColumn("replaced_on", lead(BATCH).over(key_window))
        .filter(~is_delete(SALES) & col("start_date").isNotNull())
        .withColumn("amount_rp", col("amount_rp").try_cast(MONEY_TYPE))
    )
    sale_day = calendar_day("start_date")
    is_final = col("replaced_on").isNull()
    current_at_close = (col(BATCH) <= sale_day) & (
        is_final | (sale_day < col("replaced_on"))
    )
    totals = _totals_by_side(versions, {"closing": current_at_close, "final": is_final})
    return totals.filter(~col("balanced")).drop("balanced")


def _totals_by_side(slips: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Compute both sides' totals in one aggregation, so null grouping keys match without a join."""
    amount = col("amount_rp")
    left, right = (array(f"{side}_slips", f"{side}_revenue") for side in filters)
    return (
        slips.groupBy("site_id", _sale_day())
        .agg(
            *(count_if(filters[side]).alias(f"{side}_slips") for side in filters),
            *(
                _revenue(when(filters[side], amount)).alias(f"{side}_revenue")
                for side in filters
            ),
        )
        .withColumn("balanced", left == right)
    )


def _sale_day() -> Column:
    return calendar_day("start_date").alias("sale_day")


def _revenue(amount: Column) -> Column:
    return zeroifnull(F.sum(amount)).cast(REVENUE_TYPE)
