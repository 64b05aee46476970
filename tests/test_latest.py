"""Tests for deduplicating a batch to the latest change per key."""

import pytest
from pyspark.sql.functions import col, create_map, lit

from changeflow.feeds import SALES
from changeflow.operators.latest import latest_changes, latest_per_key
from tests.support import collect_multiset, make_change, make_df

# Each case is (input changes, indices of the changes expected after deduplication).
CASES = {
    "the newer change wins": ([make_change(1, "I", 10), make_change(1, "U", 12)], [1]),
    "a winning delete stays": (
        [make_change(7, "I", 8), make_change(7, "D", 10), make_change(7, "U", 9)],
        [1],
    ),
    "keys are independent": (
        [make_change(1, "I", 10), make_change(1, "U", 11), make_change(2, "I", 9)],
        [1, 2],
    ),
    "unique keys pass": ([make_change(key, "I", 10) for key in range(3)], [0, 1, 2]),
    "many versions": ([make_change(5, "U", created) for created in range(40)], [39]),
    "no changes": ([], []),
    "null keys are one group": (
        [make_change(None, "I", 1), make_change(None, "U", 2)],
        [1],
    ),
    "a null sequence loses": (
        [make_change(1, "U", None, ingested=200), make_change(1, "I", 1)],
        [1],
    ),
    "a null sequence wins alone": ([make_change(1, "U", None)], [0]),
    "copies collapse": ([make_change(1, "I", 1)] * 3, [0]),
    "arrival breaks ties": (
        [make_change(1, "D", 1, ingested=101), make_change(1, "U", 1, 9.0)],
        [0],
    ),
    "the payload breaks ties last": (
        [make_change(1, "U", 1, 1.001), make_change(1, "D", 1, 1.002)],
        [1],
    ),
    "text compares by code point": (
        [
            make_change(1, "U", 1, _source_file=name)
            for name in ("\U0001f9fe", "\uff5e", "z")
        ],
        [0],
    ),
}


@pytest.mark.parametrize(("changes", "kept"), CASES.values(), ids=CASES)
def test_latest_per_key(spark, changes, kept):
    df = make_df(spark, changes)
    latest_df = latest_per_key(df, ["slip_seq_id"], "creation_date")
    assert latest_df.dtypes == df.dtypes
    assert collect_multiset(latest_df) == collect_multiset(
        make_df(spark, [changes[index] for index in kept])
    )


def test_deduplicates_on_all_composite_key_columns(spark):
    changes = [
        make_change(1, "U", version, version, site_id=site)
        for site in (1, 2, None)
        for version in (1, 2)
    ]
    latest_df = latest_per_key(
        make_df(spark, changes), ["site_id", "slip_seq_id"], "creation_date"
    )
    assert collect_multiset(latest_df, "site_id", "amount_rp") == {
        (1, 2): 1,
        (2, 2): 1,
        (None, 2): 1,
    }


def test_resolves_names_case_insensitively_and_preserves_unorderable_columns(spark):
    df = spark.range(4).select(
        (col("id") % 2).alias("KEY"),
        col("id").alias("Seq"),
        create_map(lit("n"), "id").alias("odd.name"),
    )
    latest_df = latest_per_key(df, ["key"], "SEQ")
    assert latest_df.columns == df.columns
    assert sorted(map(tuple, latest_df.collect())) == [
        (0, 2, {"n": 2}),
        (1, 3, {"n": 3}),
    ]


def test_latest_changes_drops_null_keys(spark):
    changes_df = make_df(spark, [make_change(None, "I", 1), make_change(1, "I", 1)])
    assert collect_multiset(latest_changes(changes_df, SALES), "slip_seq_id") == {
        (1,): 1
    }
