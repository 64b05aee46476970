"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from changeflow.queries import audits, batches, estimates, landing, merges, upkeep
from tests.support import get_physical_plan

# Maximum number of shuffles allowed for each read-only query.
SHUFFLE_BUDGETS = {
    merges.latest_change_per_key: 1,
    merges.site_revenue_after_merge: 3,
    merges.merge_outcome_counts: 3,
    merges.operation_counts_per_batch: 3,
    merges.strict_vs_sequenced: 2,
    merges.reconcile_extract_totals: 2,
    batches.watermark_missed_changes: 2,
    landing.landing_header_drift: 0,
    upkeep.rollback_bad_ingestion: 3,
    audits.out_of_order_changes: 2,
    audits.sequence_tie_conflicts: 1,
    audits.operation_transitions: 2,
    audits.update_column_changes: 2,
    audits.bronze_column_profile: 2,
    audits.revenue_restatements: 3,
    estimates.approx_arrival_lag: 1,
    estimates.approx_hot_keys: 1,
    estimates.checkout_time_model: 2,
}


def parse_operators(plan):
    """Return the operator names in a physical plan, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize("query", SHUFFLE_BUDGETS, ids=lambda query: query.__name__)
def test_query_runs_in_jvm_within_shuffle_budget(spark, small_dir, query):
    operators = parse_operators(get_physical_plan(query(spark, small_dir)))
    assert "Scan" in operators
    assert operators.count("Exchange") <= SHUFFLE_BUDGETS[query]
    assert not [
        name
        for name in operators
        if re.search("Python|Arrow|Cartesian|NestedLoop", name)
    ]


def test_hot_keys_are_partially_aggregated_before_shuffle(spark, small_dir):
    plan = get_physical_plan(merges.latest_change_per_key(spark, small_dir))
    assert plan.index("partial_max") < plan.index("hashpartitioning(slip_seq_id")
    assert "Window" not in parse_operators(plan)


def test_scans_use_watermark_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(merges.merge_outcome_counts(spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(_ingestion_time,", plan)
    assert "ReadSchema: struct<slip_seq_id:bigint,creation_date:timestamp_ntz>" in plan
