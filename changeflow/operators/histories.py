"""Skew-resistant window functions over each key's ordered history.

A window partitioned by key sends all rows for a key to one task, so it is used only for short
histories. Hot keys are split into slices: the window runs within each slice, and each slice is
joined to a one-row summary of the key's other slices. Sampling only determines slice boundaries;
every row is processed, and the result is identical to that of a regular window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    from_json,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from changeflow.functions.ranges import search_sorted
from changeflow.session import required_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.changeflow.minSliceRows"
_MIN_SLICE_ROWS = 20_000
# Approximate maximum number of rows grouped and sorted per task. Larger inputs use more tasks.
TASK_ROWS_SETTING = "spark.changeflow.historyRowsPerTask"
_TASK_ROWS = 500_000
# Caps the number of collected boundaries and broadcast summaries, regardless of the input.
_MAX_SLICES = 10_000
_SLICES_PER_TASK = 3
_SAMPLES_PER_SLICE = 20
_SLICE_COLUMN = "_slice"
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


class SlicedWindowFunction(NamedTuple):
    """A window function that can be computed slice by slice.

    Attributes:
        value: The input expression.
        over: The window function, applied to the rows of each slice and to the slice summaries.
        summarize: Aggregates a slice's values, given their sort keys.
        combine: Merges the within-slice result with the result from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column) -> SlicedWindowFunction:
    """The value of the row before, or null for the first row. The value must not be null."""
    return SlicedWindowFunction(
        value, lambda col, window: lag(col).over(window), max_by, coalesce
    )


def lead_value(value: Column) -> SlicedWindowFunction:
    """The value of the row after, or null for the last row. The value must not be null."""
    return SlicedWindowFunction(
        value, lambda col, window: lead(col).over(window), min_by, coalesce
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Compute the maximum over preceding rows, or null if they have no non-null values."""
    return _running_aggregate(value, F.max, greatest)


def sum_before(value: Column) -> SlicedWindowFunction:
    """Compute the sum over preceding rows, or null if they have no non-null values."""
    return _running_aggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def max_overall(value: Column) -> SlicedWindowFunction:
    """Compute the maximum over the key's entire history, or null if all values are null."""

    def over(col: Column, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.max(col).over(unbounded_window)

    return SlicedWindowFunction(
        value, over, lambda col, _sort_key: F.max(col), greatest
    )


def _running_aggregate(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    def over(col: Column, window: WindowSpec) -> Column:
        return aggregate(col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return SlicedWindowFunction(
        value, over, lambda col, _sort_key: aggregate(col), combine
    )


def annotate_histories(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_fns: Mapping[str, SlicedWindowFunction],
    reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add one column per window function, computed over each key's history.

    Rows are sorted ascending by ``order_by`` with nulls first, and must be unique on those columns
    within each key. If they aren't, ``reduce`` must aggregate the ties first; short histories then
    need only one shuffle for both the aggregation and the window.

    This call eagerly counts and samples ``df``, so it should be cheap to read.
    """

    def apply_unsliced_windows(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        partitioned_df = (
            input_df.repartition(tasks, *keys) if tasks else input_df.repartition(*keys)
        )
        return reduce(partitioned_df).withColumns(_window_columns(window_fns, window))

    spark = df.sparkSession
    sort_keys_df = df.select(*keys, *order_by)
    row_count = sort_keys_df.count()
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))
    tasks = required_shuffle_partitions(spark, math.ceil(row_count / rows_per_task))
    boundaries = _find_slice_boundaries(sort_keys_df, keys, order_by, row_count, tasks)
    if not boundaries:
        return apply_unsliced_windows(df)

    is_hot_key = xxhash64(*keys).isin(
        sorted({boundary.key_hash for boundary in boundaries})
    )
    boundaries_json = lit(
        "[" + ",".join(boundary.position for boundary in boundaries) + "]"
    )
    sorted_boundaries = sort_array(
        from_json(
            boundaries_json, ArrayType(sort_keys_df.schema), _LOSSLESS_JSON_OPTIONS
        )
    )
    slice_index = search_sorted(
        struct(*keys, *order_by), sorted_boundaries, len(boundaries)
    )
    slice_id = struct(struct(*keys).alias("key"), slice_index.alias("number"))
    sliced_df = reduce(df.filter(is_hot_key)).withColumn(_SLICE_COLUMN, slice_id)
    hot_key_df = _apply_sliced_windows(
        sliced_df, order_by, window_fns, tasks=2 * len(boundaries)
    )
    return hot_key_df.unionByName(apply_unsliced_windows(df.filter(~is_hot_key)))


class _SliceBoundary(NamedTuple):
    key_hash: int
    position: str


def _find_slice_boundaries(
    sort_keys_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int,
    tasks: int | None,
) -> list[_SliceBoundary]:
    """Select every nth sampled row of each key as a boundary, with its sort key encoded as JSON."""
    conf = sort_keys_df.sparkSession.conf
    tasks = max(tasks or 0, int(conf.get("spark.sql.shuffle.partitions")))
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    rows_per_slice = max(
        row_count // min(_SLICES_PER_TASK * tasks, _MAX_SLICES), min_rows
    )
    if row_count <= 2 * rows_per_slice:
        return []
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries_df = (
        sort_keys_df.sample(stride / rows_per_slice, seed=0)
        .withColumn(
            "_place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(F.col("_place") % stride == 0)
        .select(
            xxhash64(*keys),
            to_json(struct(*sort_keys_df.columns), _LOSSLESS_JSON_OPTIONS),
        )
    )
    return [_SliceBoundary(*row) for row in boundaries_df.collect()]


def _apply_sliced_windows(
    sliced_df: DataFrame,
    order_by: Sequence[str],
    window_fns: Mapping[str, SlicedWindowFunction],
    tasks: int,
) -> DataFrame:
    """Evaluate each window function within and across slices, then combine the results."""
    sort_key = struct(*order_by)
    cross_slice_window = Window.partitionBy(f"{_SLICE_COLUMN}.key").orderBy(
        f"{_SLICE_COLUMN}.number"
    )
    cross_slice_columns = [
        fn.over(F.col(name), cross_slice_window).alias(name)
        for name, fn in window_fns.items()
    ]
    summaries = (
        sliced_df.groupBy(_SLICE_COLUMN)
        .agg(
            *(
                fn.summarize(fn.value, sort_key).alias(name)
                for name, fn in window_fns.items()
            )
        )
        .select(_SLICE_COLUMN, struct(*cross_slice_columns).alias("_far"))
    )
    combined_columns = {
        name: fn.combine(F.col(name), F.col("_far")[name])
        for name, fn in window_fns.items()
    }
    return (
        sliced_df.repartition(tasks, _SLICE_COLUMN)
        .withColumns(
            _window_columns(
                window_fns, Window.partitionBy(_SLICE_COLUMN).orderBy(*order_by)
            )
        )
        .join(broadcast(summaries), _SLICE_COLUMN, "left")
        .withColumns(combined_columns)
        .drop(_SLICE_COLUMN, "_far")
    )


def _window_columns(
    window_fns: Mapping[str, SlicedWindowFunction], window: WindowSpec
) -> dict[str, Column]:
    return {name: fn.over(fn.value, window) for name, fn in window_fns.items()}
