"""Tests that a large batch is never collected to the driver and needs only one balanced shuffle."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, concat, lit, sha2

from changeflow.feeds import SALES
from changeflow.operators.merge import (
    MergeRule,
    addition_rule,
    merge_by_range,
    build_merge_parts,
    upsert_rule,
)
from changeflow.sources.keyed import FileSizing
from tests.support import (
    BRONZE,
    SILVER,
    collect_multiset,
    measure_result_bytes,
    make_change,
    make_df,
    setting,
    count_shuffled_rows,
)

NUM_ROWS = 12_000
MAX_RESULT_BYTES = 2**20


def load(spark, operation, version):
    """Build a change for each of ``NUM_ROWS`` slips, with ``version`` as its amount and hour offsets."""
    template_df = make_df(
        spark, [make_change(0, operation, version, float(version), version)]
    ).drop("slip_seq_id")
    return spark.range(NUM_ROWS).toDF("slip_seq_id").crossJoin(template_df)


def pad_rows(df):
    """Pad each row with a synthetic 2 kB source file name that resists compression."""
    digests = (sha2(concat(lit(f"{salt}:"), "slip_seq_id"), 512) for salt in range(16))
    return df.withColumn("_source_file", concat(*digests))


def assert_merged_without_collecting(pipeline, job, updates_df):
    pipeline.lake.log(BRONZE).append(pad_rows(updates_df))
    assert (
        measure_result_bytes(pipeline.lake.spark, lambda: pipeline.refresh(job))
        < MAX_RESULT_BYTES
    )
    assert collect_multiset(pipeline.read(job), "amount_rp") == {(2,): NUM_ROWS}


def test_merge_shuffles_target_and_large_batch_once(spark, lake):
    table = replace(lake, sizing=FileSizing(max_broadcast_bytes=0)).keyed(
        SILVER, SALES.keys
    )
    table.seed(load(spark, "I", 1))
    changes_df = load(spark, "U", 2).withColumn("slip_seq_id", 2 * col("slip_seq_id"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            count_shuffled_rows(spark, lambda: table.merge(changes_df, upsert_rule()))
            < 2 * NUM_ROWS + 10
        )
    assert collect_multiset(table.read(), "amount_rp") == {
        (1,): NUM_ROWS // 2,
        (2,): NUM_ROWS,
    }


@pytest.mark.parametrize("null_safe", [False, True])
def test_range_merge_matches_join_merge(spark, null_safe):
    columns = {"key": "bigint", "new": "string", "n": "bigint"}
    keys = ["key", "new"]
    target_rows = [
        (1, "a", 5),
        (1, "a", 9),
        (1, "b", 1),
        (2, "a", 4),
        (None, "a", 1),
        (3, None, None),
    ]
    change_rows = [
        (1, "a", 7),
        (2, "a", -4),
        (None, "a", 2),
        (3, None, 3),
        (4, "a", 0),
        (5, "a", None),
    ]
    target_df = make_df(spark, target_rows, columns)
    changes_df = make_df(spark, change_rows, columns)
    for rule in (
        upsert_rule(),
        upsert_rule(["n"]),
        addition_rule(["n"]),
        MergeRule(update=False),
    ):
        updated_df, inserted_df = build_merge_parts(
            target_df, changes_df, keys, rule, null_safe=null_safe
        )
        merged_df = merge_by_range(target_df, changes_df, keys, rule, 3, null_safe)
        assert collect_multiset(merged_df) == collect_multiset(
            updated_df.union(inserted_df)
        )
