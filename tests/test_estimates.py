"""Tests for approximate queries against exact results, and for the void model on holdout slips."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col

from changeflow.analytics.models import VoidRiskModel, build_void_training_data
from changeflow.functions.clock import timestamp_ntz_literal
from changeflow.queries import estimates
from changeflow.queries.inputs import read_changes
from changeflow.queries.shared_sql import (
    PAYLOAD_COLUMNS,
    WATERMARK,
    order_by_list,
    seconds,
)
from tests.support import run_sql, fetch_sql_rows

FIRST_INSERTS_SQL = f"""
SELECT slip_seq_id, _ingestion_time >= TIMESTAMP '2025-03-24' AS held_out,
       EXISTS (FROM slip_changes d WHERE d.slip_seq_id = i.slip_seq_id AND d.operation_type = 'D')
           AS voided,
       COALESCE(amount_rp / NULLIF(item_count, 0), '-inf') AS unit_price
FROM slip_changes i WHERE operation_type = 'I' AND slip_seq_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY slip_seq_id ORDER BY
    {order_by_list(f"_ingestion_time, creation_date, {PAYLOAD_COLUMNS}", "NULLS FIRST")}) = 1"""


def test_approx_distinct_keys_are_within_five_percent(spark, any_dir):
    exact_sql = """
        WITH dated AS (SELECT _ingestion_time::DATE AS seen, slip_seq_id AS slip FROM slip_changes)
        SELECT today, COUNT(*) FILTER (seen = today), COUNT(DISTINCT slip) FILTER (seen = today),
               COUNT(DISTINCT slip) FILTER (seen > today - 7), COUNT(DISTINCT slip)
        FROM (SELECT DISTINCT seen AS today FROM dated) JOIN dated ON seen <= today
        GROUP BY today ORDER BY today"""
    actual = sorted(estimates.approx_keys_per_day(spark, any_dir).collect())
    for row, expected in zip(actual, fetch_sql_rows(any_dir, exact_sql), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, any_dir):
    exact_sql = f"""
        SELECT site_id, LIST_SORT(LIST({seconds("creation_date", "_ingestion_time")}))
        FROM slip_changes WHERE creation_date IS NOT NULL GROUP BY site_id"""
    lags_by_site = dict(fetch_sql_rows(any_dir, exact_sql))
    for row in estimates.approx_arrival_lag(spark, any_dir).collect():
        lags = lags_by_site.pop(row.site_id)
        assert (row.change_count, row.max_lag) == (len(lags), lags[-1])
        for quantile, lag in {
            0.5: row.p50_lag,
            0.9: row.p90_lag,
            0.99: row.p99_lag,
        }.items():
            assert lag in lags
            assert bisect_right(lags, lag) >= (quantile - 0.005) * len(lags)
            assert bisect_left(lags, lag) <= (quantile + 0.005) * len(lags)
    assert not lags_by_site


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, any_dir):
    exact_sql = """
        SELECT name, value, COUNT(*) FROM (
            UNPIVOT (SELECT slip_seq_id, site_id::BIGINT AS site_id FROM slip_changes)
            ON slip_seq_id, site_id)
        GROUP BY ALL"""
    exact_counts = {
        (name, value): count
        for name, value, count in fetch_sql_rows(any_dir, exact_sql)
    }
    ((total,),) = fetch_sql_rows(any_dir, "SELECT COUNT(*) FROM slip_changes")
    approx_counts = {
        row[:2]: row[2] for row in estimates.approx_hot_keys(spark, any_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.005 * total
        assert abs(estimate - exact_counts[key]) <= 0.005 * total


def test_key_ranges_are_balanced_and_have_exact_counts(spark, any_dir):
    exact_sql = f"""
        SELECT slip_seq_id, EXISTS (FROM slip_changes c WHERE c.slip_seq_id = s.slip_seq_id
                                    AND c._ingestion_time > {WATERMARK})
        FROM slip_state s ORDER BY slip_seq_id"""
    keys = fetch_sql_rows(any_dir, exact_sql)
    ranges = sorted(estimates.approx_touched_key_ranges(spark, any_dir).collect())
    assert [key_range.range_no for key_range in ranges] == list(
        range(1, min(16, len(keys)) + 1)
    )
    start = 0
    for key_range in ranges:
        keys_in_range, touched_flags = zip(*keys[start : start + key_range.stored_rows])
        assert key_range[1:] == (
            keys_in_range[0],
            keys_in_range[-1],
            len(keys_in_range),
            sum(touched_flags),
        )
        assert len(keys_in_range) == pytest.approx(
            len(keys) / len(ranges), rel=0.2, abs=2
        )
        start += len(keys_in_range)
    assert start == len(keys)


def test_void_model_scores_every_inserted_slip(spark, any_dir):
    scored = estimates.void_risk_model(spark, any_dir).collect()
    expected = fetch_sql_rows(any_dir, FIRST_INSERTS_SQL)
    assert sorted(row[:3] for row in scored) == sorted(row[:3] for row in expected)
    assert all(0 < row.void_probability < 1 for row in scored)


def roc_auc(scores, is_positive):
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (num_positives + 1) / 2) / num_negatives


def log_loss(probabilities, is_positive):
    return -np.log(np.where(is_positive, probabilities, 1 - probabilities)).mean()


def test_void_model_generalizes_to_holdout_slips(spark, large_dir):
    prices = (
        run_sql(large_dir, FIRST_INSERTS_SQL)
        .select(["slip_seq_id", "unit_price"])
        .to_pandas()
    )
    slips = (
        estimates.void_risk_model(spark, large_dir).toArrow().to_pandas().merge(prices)
    )
    holdout = slips[slips.held_out]
    assert holdout.voided.sum() >= 100
    price_baseline_auc = roc_auc(holdout.unit_price, holdout.voided)
    assert (
        roc_auc(holdout.void_probability, holdout.voided) >= price_baseline_auc - 0.05
    )
    constant_baseline_loss = log_loss(holdout.voided.mean(), holdout.voided)
    assert log_loss(holdout.void_probability, holdout.voided) < constant_baseline_loss


def test_void_model_has_no_leakage_from_holdout_changes(spark, medium_dir):
    changes_df = read_changes(spark, medium_dir)
    cutoff = estimates.HOLDOUT_START
    pre_cutoff_df = changes_df.where(
        col("_ingestion_time") < timestamp_ntz_literal(cutoff)
    )
    full_model, pre_cutoff_model = (
        VoidRiskModel.fit(build_void_training_data(df), cutoff)
        for df in (changes_df, pre_cutoff_df)
    )
    assert full_model == pre_cutoff_model
