"""Sizing estimates from mergeable sketches, which are built without shuffling change log rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
)

from changeflow.functions.clock import calendar_day, whole_seconds_between
from changeflow.functions.names import quoted
from changeflow.functions.ranges import range_index
from changeflow.spec import INGESTION_TIME

# 2**14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_LAG_PERCENTILES = (50, 90, 99)


def approx_distinct_keys_per_day(changes: DataFrame, key_col: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct key counts per ingestion day.

    The windows merge one sketch per day, so their input is bounded by the number of days.
    """
    daily_sketches = changes.groupBy(
        calendar_day(INGESTION_TIME).alias("ingestion_day")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(key_col, _SKETCH_BITS).alias("sketch"),
    )
    day_window = Window.orderBy(unix_date("ingestion_day"))
    frame_starts = {
        "day_keys": 0,
        "week_keys": -6,
        "total_keys": Window.unboundedPreceding,
    }
    merged = {
        name: hll_union_agg("sketch").over(day_window.rangeBetween(start, 0))
        for name, start in frame_starts.items()
    }
    estimates = [
        hll_sketch_estimate(sketch).alias(name) for name, sketch in merged.items()
    ]
    return daily_sketches.select("ingestion_day", "row_count", *estimates)


def arrival_lag_percentiles(
    changes: DataFrame, created_col: str, group_col: str
) -> DataFrame:
    """Compute percentiles and the maximum of creation-to-ingestion lag per group, in seconds."""
    lag = whole_seconds_between(col(created_col), col(INGESTION_TIME))
    quantiles = percentile_approx(
        "lag", [p / 100 for p in _LAG_PERCENTILES], _RANK_ACCURACY
    )
    return (
        changes.filter(col(created_col).isNotNull())
        .withColumn("lag", lag)
        .groupBy(group_col)
        .agg(
            count("*").alias("change_count"),
            *(
                quantiles[index].alias(f"p{p}_lag")
                for index, p in enumerate(_LAG_PERCENTILES)
            ),
            F.max("lag").alias("max_lag"),
        )
    )


def find_hot_keys(
    changes: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values in each column that account for at least ``min_share`` of all rows.

    All such values are reported, and none below half of ``min_share``. The sketch tracks enough
    items to keep its error well below a quarter of ``min_share``, and the cutoff is set at three
    quarters of it.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(30 / min_share)
    top_k = [
        expr(f"approx_top_k({quoted(c)}, {k}, {max_tracked})").alias(c) for c in columns
    ]
    return (
        changes.agg(count("*").alias("_total"), *top_k)
        .unpivot("_total", list(columns), "key_column", "top")
        .select(
            "_total", "key_column", inline("top").alias("key_value", "estimated_rows")
        )
        .filter(col("key_value").isNotNull())
        .filter(col("estimated_rows") >= col("_total") * min_share * 0.75)
        .drop("_total")
    )


def count_changes_by_key_range(
    stored: DataFrame, pending: DataFrame, key_col: str, num_ranges: int
) -> DataFrame:
    """Split a table's unique keys into nearly equal ranges and count keys with pending changes.

    The range boundaries are approximate, but the counts within each range are exact.
    """
    total = stored.count()
    num_ranges = min(num_ranges, total)
    boundaries = []
    if num_ranges > 1:
        # Target the midpoint of each rank to keep boundaries distinct even in a tiny table.
        quantiles = [
            (index * total // num_ranges + 0.5) / total
            for index in range(1, num_ranges)
        ]
        accuracy = max(_RANK_ACCURACY, 100 * num_ranges)
        boundaries = stored.select(
            percentile_approx(key_col, quantiles, accuracy)
        ).first()[0]
    changed_keys = (
        pending.select(key_col).distinct().withColumn("is_touched", lit(True))
    )
    range_no = range_index(col(key_col), boundaries, dict(stored.dtypes)[key_col]) + 1
    return (
        stored.join(changed_keys, key_col, "left")
        .groupBy(range_no.alias("range_no"))
        .agg(
            F.min(key_col).alias("low_key"),
            F.max(key_col).alias("high_key"),
            count("*").alias("stored_rows"),
            count("is_touched").alias("touched_rows"),
        )
    )
