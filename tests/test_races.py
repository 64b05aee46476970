"""Tests that table maintenance never overwrites changes committed by a concurrent writer."""

import pytest
from pyspark.sql.functions import col

from changeflow.feeds import SALES, SLIP_COLUMNS
from changeflow.functions.clock import timestamp_ntz_literal
from changeflow.operators.sequenced import cast_changes
from changeflow.plans.extracts import insert_missing
from changeflow.plans.maintenance import compact_by_day, purge_tombstones, recluster
from changeflow.plans.rebuild import rebuild_silver, roll_back
from changeflow.plans.targets import SequencedTarget
from changeflow.sources.logs import TimeRange
from changeflow.sources.versions import ConcurrentWriteError
from tests.support import (
    BRONZE,
    SILVER,
    get_amounts_by_slip,
    collect_multiset,
    make_change,
    make_df,
    hour,
)


@pytest.fixture
def bronze(spark, lake):
    log = lake.log(BRONZE)
    log.append(make_df(spark, [make_change(1, "D", 1, ingested=1)]))
    return log


@pytest.fixture
def silver(spark, lake, bronze, overtake):
    """Return a target with a deleted slip that is concurrently reinserted during the next write."""
    target = SequencedTarget(lake, SILVER, SALES)
    target.create()
    target.apply(cast_changes(bronze.read(), SALES))
    overtake(
        lambda: target.apply(
            cast_changes(make_df(spark, [make_change(1, "I", 5, 5.0)]), SALES)
        )
    )
    return target


def test_recluster_preserves_concurrent_write(silver):
    recluster(silver.table)
    assert get_amounts_by_slip(silver.read()) == {1: 5.0}


def test_purge_tombstones_preserves_concurrent_write(silver):
    purge_tombstones(silver.table, ingested_before=hour(4))
    assert get_amounts_by_slip(silver.read()) == {1: 5.0}


def test_rollback_preserves_concurrent_write(bronze, silver):
    roll_back(bronze, silver, col("_ingestion_time") == timestamp_ntz_literal(hour(1)))
    assert get_amounts_by_slip(silver.read()) == {1: 5.0}


def test_rebuild_fails_on_concurrent_write(lake, silver):
    with pytest.raises(ConcurrentWriteError):
        rebuild_silver(lake, BRONZE, SILVER, SALES)
    assert get_amounts_by_slip(silver.read()) == {1: 5.0}


def test_insert_missing_preserves_concurrent_write(spark, lake, overtake):
    def insert_slip(amount):
        insert_missing(
            table,
            make_df(spark, [make_change(1, None, 1, amount)], SLIP_COLUMNS),
            SALES,
        )

    table = lake.keyed(SILVER, SALES.keys)
    table.create(SALES.target_columns)
    overtake(lambda: insert_slip(5.0))
    insert_slip(1.0)
    assert get_amounts_by_slip(table.read()) == {1: 5.0}


def test_compaction_defers_concurrent_append_to_next_run(spark, bronze, overtake):
    overtake(
        lambda: bronze.append(make_df(spark, [make_change(2, "I", 1, ingested=4)]))
    )
    compact_by_day(bronze)
    assert collect_multiset(bronze.read(), "slip_seq_id") == {(1,): 1, (2,): 1}
    assert collect_multiset(bronze.read(TimeRange(after=hour(1))), "slip_seq_id") == {
        (2,): 1
    }
    assert len(bronze.read().inputFiles()) == 2
    compact_by_day(bronze)
    assert all("compacted" in file for file in bronze.read().inputFiles())
    assert bronze.read().count() == bronze.count() == 2


def test_only_one_concurrent_compaction_commits(bronze, overtake):
    overtake(lambda: compact_by_day(bronze))
    with pytest.raises(ConcurrentWriteError):
        compact_by_day(bronze)
    assert bronze.read().count() == 1
