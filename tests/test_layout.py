"""Tests that clustering, compaction and sampling preserve row contents in any file layout."""

import math
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from changeflow.feeds import SALES
from changeflow.plans.maintenance import compact_by_day, recluster, sample_histories
from changeflow.queries import upkeep
from changeflow.queries.inputs import read_changes
from tests.support import (
    BRONZE,
    SILVER,
    assert_matches_sql,
    collect_multiset,
    make_change,
    make_df,
    fetch_sql_rows,
)


def read_data_files(table):
    return [pq.read_table(uri) for uri in table.read().inputFiles()]


def test_clustered_silver_has_balanced_files_in_key_order(spark, any_dir):
    clustered_df = upkeep.clustered_silver_write(spark, any_dir)
    assert_matches_sql(clustered_df.drop("file_no"), any_dir, "FROM slip_state")
    file_numbers = [
        file_no
        for _, file_no in sorted(
            collect_multiset(clustered_df, "slip_seq_id", "file_no")
        )
    ]
    row_counts = Counter(file_numbers)
    assert file_numbers == sorted(file_numbers)
    assert list(row_counts) == [1, 2, 3, 4][: len(row_counts)]
    assert all(
        count <= math.ceil(2 * len(file_numbers) / 4) for count in row_counts.values()
    )


def test_reclustered_files_are_sorted_and_disjoint(spark, lake):
    table = lake.keyed(SILVER, ["key"])
    table.seed(spark.range(1_000).selectExpr("hash(id) AS key"))
    recluster(table, rows_per_file=100)
    keys_per_file = sorted(file["key"].to_pylist() for file in read_data_files(table))
    assert len(keys_per_file) == 10
    assert all(keys == sorted(keys) and len(keys) <= 200 for keys in keys_per_file)
    assert all(lower[-1] < upper[0] for lower, upper in pairwise(keys_per_file))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_compaction_preserves_all_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    compacted_df = upkeep.compact_small_files(spark, data_dir)
    assert_matches_sql(
        compacted_df, data_dir, "SELECT *, 1 AS file_no FROM slip_changes"
    )


def test_compaction_splits_large_partition_of_identical_rows(spark, lake):
    log = lake.log(BRONZE)
    log.append(
        make_df(
            spark, [make_change(1, "I", 1, ingested=1)] * 950 + [make_change(2, "I", 1)]
        )
    )
    compact_by_day(log, rows_per_file=100)
    small_day_count, *large_day_counts = sorted(map(len, read_data_files(log)))
    assert (small_day_count, len(large_day_counts), sum(large_day_counts)) == (
        1,
        10,
        950,
    )
    assert max(large_day_counts) <= 100


def test_recompaction_combines_day_partition_into_one_file(spark, lake):
    log = lake.log(BRONZE)
    for key in (1, 2):
        log.append(make_df(spark, [make_change(key, "I", 1, ingested=key)]))
        compact_by_day(log)
    assert list(map(len, read_data_files(log))) == [2]
    assert collect_multiset(log.read(), "slip_seq_id") == {(1,): 1, (2,): 1}


def test_sampling_is_uniform_and_keeps_full_key_histories(spark, any_dir):
    sample_df = upkeep.sample_slip_histories(spark, any_dir)
    sampled_keys = {key for (key,) in collect_multiset(sample_df, "slip_seq_id")}
    assert None not in sampled_keys
    assert_matches_sql(
        sample_df,
        any_dir,
        f"FROM slip_changes WHERE slip_seq_id IN {list(sampled_keys)}",
    )

    distinct_keys_sql = (
        "SELECT DISTINCT slip_seq_id FROM slip_changes WHERE slip_seq_id IS NOT NULL"
    )
    keys = sorted(key for (key,) in fetch_sql_rows(any_dir, distinct_keys_sql))
    for subset in (keys, keys[: len(keys) // 2], keys[len(keys) // 2 :]):
        assert abs(
            len(sampled_keys.intersection(subset)) - 0.05 * len(subset)
        ) <= 1 + math.sqrt(len(subset))


def test_larger_sample_is_superset_of_smaller_sample(spark, odd_dir):
    changes_df = read_changes(spark, odd_dir)
    empty_sample, small_sample, large_sample, full_sample = (
        collect_multiset(sample_histories(changes_df, SALES, fraction), "slip_seq_id")
        for fraction in (0, 0.1, 0.5, 1)
    )
    assert Counter() == empty_sample < small_sample < large_sample < full_sample
    assert full_sample == collect_multiset(
        changes_df.filter("slip_seq_id IS NOT NULL"), "slip_seq_id"
    )
