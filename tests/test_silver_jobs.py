"""Tests for the jobs that update and repair the silver table."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from changeflow.feeds import SALES, SLIP_COLUMNS
from changeflow.functions.clock import timestamp_ntz_literal
from changeflow.operators.conform import MissingColumnsError
from changeflow.plans.extracts import insert_missing, upsert_from_extract
from changeflow.plans.maintenance import purge_tombstones
from changeflow.plans.rebuild import rebuild_silver, roll_back, plan_rollback_repairs
from changeflow.plans.targets import (
    StrictTarget,
)
from changeflow.queries import batches, streams
from tests.support import (
    BRONZE,
    SILVER,
    get_amounts_by_slip,
    collect_multiset,
    make_change,
    make_df,
    hour,
    make_silver_df,
)


@pytest.fixture
def deliver(spark, lake):
    """Return a function that appends changes to the bronze table as a single batch."""
    lake.log(BRONZE).create(SALES.columns)
    return lambda *changes: lake.log(BRONZE).append(make_df(spark, changes))


@pytest.mark.parametrize(
    ("load", "second"), [(upsert_from_extract, 20.0), (insert_missing, 2.0)]
)
def test_extract_load_is_idempotent(spark, lake, load, second):
    silver = lake.keyed(SILVER, SALES.keys)
    silver.seed(
        make_silver_df(
            spark, [make_change(1, "I", 9, 1.0), make_change(2, "I", 9, 2.0)]
        )
    )
    versions = [(2, 1, 20.0), (3, 1, 0.0), (3, 2, 3.0), (None, 1, 0.0)]
    rows = [
        make_change(key, None, sequence, amount) for key, sequence, amount in versions
    ]
    for _ in range(2):
        load(silver, make_df(spark, rows, SLIP_COLUMNS), SALES)
        assert get_amounts_by_slip(silver.read()) == {1: 1.0, 2: second, 3: 3.0}


def test_upsert_reports_current_run_merge_actions_without_storing_them(spark, lake):
    silver = StrictTarget(lake, SILVER, SALES)
    silver.create()
    for keys in ([1, 2], [2, 3]):
        extract_df = make_df(
            spark, [make_change(key, None, 1) for key in keys], SLIP_COLUMNS
        )
        result_df = upsert_from_extract(silver.table, extract_df, SALES)
    actions = collect_multiset(result_df, "slip_seq_id", "merge_action")
    assert actions.keys() == {(1, "kept"), (2, "updated"), (3, "inserted")}
    assert dict(silver.read().dtypes) == SALES.target_columns


@pytest.mark.parametrize(
    "query", [streams.conform_change_view, batches.silver_watermark_batch]
)
def test_query_accepts_extra_and_uppercase_columns_but_rejects_missing(
    spark, empty_dir, tmp_path, query
):
    def run_query(dir_name, df):
        df.write.parquet(str(tmp_path / dir_name / "slip_changes.parquet"))
        for table in ("slip_state.parquet", "cdc_watermarks.parquet"):
            (tmp_path / dir_name / table).symlink_to(Path(empty_dir, table))
        return query(spark, str(tmp_path / dir_name))

    changes_df = make_df(spark, [make_change(1, "I", 1, 5.0)])
    uppercase_df = changes_df.toDF(*map(str.upper, changes_df.columns)).withColumn(
        "EXTRA", lit(1)
    )
    assert get_amounts_by_slip(run_query("wider", uppercase_df)) == {1: 5.0}
    with pytest.raises(MissingColumnsError, match="amount_rp"):
        run_query("narrower", changes_df.drop("amount_rp"))
