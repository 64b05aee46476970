"""Tests that sliced windows match a standard window while distributing hot keys across tasks."""

import math
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, spark_partition_id

from changeflow.analytics.protocol import find_late_changes
from changeflow.feeds import SALES
from changeflow.operators.copies import fold_copies, explode_duplicates
from changeflow.operators.histories import (
    TASK_ROWS_SETTING,
    annotate_histories,
    lead_value,
    max_before,
    max_overall,
    lag_value,
    sum_before,
)
from tests.support import (
    collect_multiset,
    make_change,
    to_normalized_multiset,
    make_df,
    hour,
    get_physical_plan,
    setting,
)

COLUMNS = {
    "key": "int",
    "at": "timestamp_ntz",
    "tie": "double",
    "step": "int",
    "value": "int",
}
ORDER = ["at", "tie", "step"]


def build_window_expressions():
    return {
        "before": lag_value(col("step")),
        "after": lead_value(col("step")),
        "record": max_before(col("value")),
        "total": sum_before(col("value")),
        "peak": max_overall(col("value")),
    }


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with two hot keys (one null) and many keys with short histories."""
    rng = random.Random(5)
    records = [
        (
            rng.choice([0, 0, None, rng.randrange(1, 200)]),
            hour(rng.choice([None, 2.5, 2.500001, 7])),
            rng.choice([None, -math.inf, 0.1 + 0.2, math.nan]),
            step,
            rng.choice([None] * 5 + [rng.randrange(1_000)]),
        )
        for step in range(2_000)
    ]
    return make_df(spark, records, COLUMNS)


@pytest.mark.usefixtures("short_slices")
def test_sliced_window_matches_standard_window(rows):
    window = Window.partitionBy("key").orderBy(*ORDER)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        lag("step").over(window).alias("before"),
        lead("step").over(window).alias("after"),
        F.max("value").over(preceding_window).alias("record"),
        F.sum("value").over(preceding_window).alias("total"),
        F.max("value").over(Window.partitionBy("key")).alias("peak"),
    )
    sliced_df = annotate_histories(rows, ["key"], ORDER, build_window_expressions())
    assert "_slice" in get_physical_plan(sliced_df)
    assert to_normalized_multiset(sliced_df.toArrow()) == to_normalized_multiset(
        expected_df.toArrow()
    )


@pytest.mark.usefixtures("short_slices")
def test_hot_key_is_distributed_across_partitions(rows):
    sliced_df = annotate_histories(rows, ["key"], ORDER, build_window_expressions())
    rows_with_partition = sliced_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows_with_partition if row.key == 0}) > 2


@pytest.mark.usefixtures("short_slices")
def test_duplicates_are_removed_before_windowing(spark):
    duplicates_df = make_df(
        spark, [(1, hour(1), 0.0, step, 1) for step in [1] * 500 + [0, 2]], COLUMNS
    )
    annotated_df = annotate_histories(
        duplicates_df,
        ["key"],
        ORDER,
        build_window_expressions(),
        lambda df: df.distinct(),
    )
    actual = annotated_df.select("step", "before", "after").orderBy("step").collect()
    assert list(map(tuple, actual)) == [(0, None, 1), (1, 0, 2), (2, 1, None)]


def test_explode_duplicates_restores_rows_across_partitions(spark):
    df = make_df(spark, [(None,)] * 50_001 + [(1,)] * 10_000 + [(2,)], {"key": "int"})
    deduplicated_df = fold_copies(df)
    assert (
        deduplicated_df.count(),
        collect_multiset(explode_duplicates(deduplicated_df)),
    ) == (3, collect_multiset(df))
    key_partition_counts = collect_multiset(
        explode_duplicates(deduplicated_df).withColumn("task", spark_partition_id())
    )
    assert max(key_partition_counts.values()) < 50_000


def test_partition_count_scales_with_row_count(spark):
    steps_df = spark.range(8_000).selectExpr("id div 4 AS key", "id % 2 AS step")
    with setting(spark, TASK_ROWS_SETTING, "400"):
        window_exprs = {"before": lag_value(col("step"))}
        annotated_df = annotate_histories(
            steps_df, ["key"], ["step"], window_exprs, lambda df: df.distinct()
        )
    assert max(collect_multiset(annotated_df, spark_partition_id()).values()) < 400
    assert collect_multiset(annotated_df, "step", "before") == {
        (0, None): 2_000,
        (1, 0): 2_000,
    }


def test_find_late_changes_keeps_partition_count_regardless_of_compression(spark):
    changes = [
        make_change(key, "U", 9 - batch, ingested=batch)
        for key in range(1_000)
        for batch in (1, 2)
    ]
    with (
        setting(spark, TASK_ROWS_SETTING, "100"),
        setting(spark, "spark.sql.shuffle.partitions", "200"),
    ):
        late_df = find_late_changes(make_df(spark, changes), SALES)
        assert re.search(
            r"\(slip_seq_id#\w+, 20\), REPARTITION_BY_NUM", get_physical_plan(late_df)
        )
        assert collect_multiset(late_df, "behind_seconds") == {(3_600,): 1_000}
