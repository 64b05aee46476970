"""Tests for strict and sequenced merge rules, using explicit cases and Python reference models."""

import itertools
import random

import pytest
from pyspark.sql.functions import col

from changeflow.feeds import SALES
from changeflow.operators import sequenced, strict
from changeflow.operators.merge import build_merge_parts, upsert_rule
from changeflow.plans.targets import SequencedTarget, StrictTarget
from tests.support import (
    SILVER,
    get_amounts_by_slip,
    collect_multiset,
    make_change,
    make_df,
    make_silver_df,
)

STORED, GONE = 0, None

# Each case lists the stored row's sequence (empty if there is no row), the batch as (operation,
# sequence) pairs, and the expected strict and sequenced results. A result is STORED (row
# unchanged), GONE (no row), or the 1-based index of the winning change.
CASES = {
    "no change": ([5], [], STORED, STORED),
    "insert": ([], [("I", 5)], 1, 1),
    "newer second insert": ([5], [("I", 6)], STORED, 1),
    "older second insert": ([5], [("I", 4)], STORED, STORED),
    "update without a row": ([], [("U", 5)], GONE, 1),
    "newer update": ([5], [("U", 6)], 1, 1),
    "update of equal sequence": ([5], [("U", 5)], 1, 1),
    "stale update": ([5], [("U", 4)], STORED, STORED),
    "update without a sequence": ([5], [("U", None)], STORED, STORED),
    "update of a row without a sequence": ([None], [("U", 5)], STORED, 1),
    "newer delete": ([5], [("D", 6)], GONE, GONE),
    "delete of equal sequence": ([5], [("D", 5)], GONE, GONE),
    "stale delete": ([5], [("D", 4)], GONE, STORED),
    "delete without a row": ([], [("D", 5)], GONE, GONE),
    "insert and update together": ([], [("I", 5), ("U", 6)], GONE, 2),
    "delete and insert together": ([5], [("D", 6), ("I", 7)], STORED, 2),
    "an unknown code hides an update": ([5], [("U", 6), ("X", 7)], STORED, 2),
    "lower-case delete": ([5], [("d", 6)], STORED, 1),
    "padded delete": ([5], [("D ", 6)], STORED, 1),
    "no code": ([5], [(None, 6)], STORED, 1),
}


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        make_change(key, "I", sequence, STORED, ingested=50)
        for key, (stored_sequences, *_) in enumerate(CASES.values())
        for sequence in stored_sequences
    ]
    return make_silver_df(spark, rows)


@pytest.fixture(scope="module")
def batch(spark):
    rows = [
        make_change(key, operation, sequence, change_index)
        for key, (_, changes, *_) in enumerate(CASES.values())
        for change_index, (operation, sequence) in enumerate(changes, start=1)
    ]
    return make_df(spark, [*rows, make_change(None, "I", 5)])


@pytest.fixture(scope="module")
def merged(stored, batch):
    state_df = sequenced.merge_sequenced(
        sequenced.snapshot_to_state(stored, SALES), batch, SALES
    )
    return get_amounts_by_slip(
        strict.merge_strict(stored, batch, SALES)
    ), get_amounts_by_slip(sequenced.get_active_rows(state_df))


@pytest.mark.parametrize(("key", "case"), list(enumerate(CASES.values())), ids=CASES)
def test_merge_rules_produce_expected_results(merged, key, case):
    assert tuple(amounts.get(key) for amounts in merged) == case[2:]


def test_merge_drops_null_keys(merged):
    assert all(None not in amounts for amounts in merged)


def test_strict_merge_is_idempotent(stored, batch):
    merged_df = strict.merge_strict(stored, batch, SALES)
    assert collect_multiset(
        strict.merge_strict(merged_df, batch, SALES)
    ) == collect_multiset(merged_df)


def test_applying_change_feed_reproduces_merge_result(stored, batch):
    change_feed_df = strict.compute_change_feed(stored, batch, SALES)
    is_added = col("change_type").isin("insert", "update_postimage")
    added, removed = (
        collect_multiset(change_feed_df.filter(condition), *stored.columns)
        for condition in (is_added, ~is_added)
    )
    assert collect_multiset(stored) - removed + added == collect_multiset(
        strict.merge_strict(stored, batch, SALES)
    )


def test_outcome_counts_cover_every_change(stored, batch):
    outcomes = dict(map(tuple, strict.count_outcomes(stored, batch, SALES).collect()))
    assert sum(outcomes.values()) == batch.count()
    assert (outcomes["superseded"], outcomes["null_key"], outcomes["stale_update"]) == (
        3,
        1,
        3,
    )


def test_update_overwrites_values_with_null(spark):
    target_df = make_silver_df(spark, [make_change(1, "I", 1, 5.0)])
    merged_df = strict.merge_strict(
        target_df, make_df(spark, [make_change(1, "U", 2, None)]), SALES
    )
    assert get_amounts_by_slip(merged_df) == {1: None}


def test_upsert_overwrites_target_even_if_source_is_older(spark):
    target_df = make_silver_df(
        spark, [make_change(1, "I", 9, 1.0), make_change(2, "I", 9, 2.0)]
    )
    source_df = make_silver_df(
        spark, [make_change(2, "I", 1, 20.0), make_change(3, "I", 1, 30.0)]
    )
    updated_target_df, inserted_df = build_merge_parts(
        target_df, source_df, SALES.keys, upsert_rule()
    )
    assert (
        get_amounts_by_slip(updated_target_df),
        get_amounts_by_slip(inserted_df),
    ) == ({1: 1.0, 2: 20.0}, {3: 30.0})


@pytest.fixture(scope="module")
def every_history():
    """Return four batches covering every history of at most one change per batch, one key each."""
    change_options = [None, ("X", 2), ("D", 1), *itertools.product("IU", [None, 1, 2])]
    histories = list(itertools.product(change_options, repeat=4))
    return [
        [
            make_change(
                key,
                *history[batch_index],
                amount=batch_index,
                ingested=100 + batch_index
            )
            for key, history in enumerate(histories)
            if history[batch_index]
        ]
        for batch_index in range(4)
    ]


def strict_model(batches):
    rows_by_key = {}
    for row in itertools.chain(*batches):
        key, operation, sequence = (
            row["slip_seq_id"],
            row["operation_type"],
            row["creation_date"],
        )
        stored_sequence = rows_by_key.get(key, {}).get("creation_date")
        if operation == "D":
            rows_by_key.pop(key, None)
        elif operation == "I":
            rows_by_key.setdefault(key, row)
        elif (
            operation == "U"
            and sequence
            and stored_sequence
            and sequence >= stored_sequence
        ):
            rows_by_key[key] = row
    return {key: row["amount_rp"] for key, row in rows_by_key.items()}


def sequenced_model(batches):
    def version_sort_key(row):
        return (
            row["creation_date"] is not None,
            row["creation_date"],
            row["_ingestion_time"],
        )

    latest_by_key = {
        row["slip_seq_id"]: row
        for row in sorted(itertools.chain(*batches), key=version_sort_key)
    }
    return {
        key: row["amount_rp"]
        for key, row in latest_by_key.items()
        if row["operation_type"] != "D"
    }


def test_strict_merges_match_reference_model(spark, lake, every_history):
    silver = StrictTarget(lake, SILVER, SALES)
    silver.create()
    for changes in every_history:
        silver.apply(make_df(spark, changes))
    assert get_amounts_by_slip(silver.read()) == strict_model(every_history)


@pytest.mark.parametrize("merged_before", [0, 1])
def test_single_replay_matches_per_batch_merges(
    spark, lake, every_history, merged_before
):
    silver = StrictTarget(lake, SILVER, SALES)
    silver.create()
    for changes in every_history[:merged_before]:
        silver.apply(make_df(spark, changes))
    remaining_changes = list(itertools.chain(*every_history[merged_before:]))
    silver.replay(make_df(spark, remaining_changes), col("_ingestion_time"))
    assert get_amounts_by_slip(silver.read()) == strict_model(every_history)


@pytest.mark.parametrize("batch_count", [1, 3])
def test_sequenced_merges_handle_out_of_order_and_duplicate_changes(
    spark, lake, every_history, batch_count
):
    changes = list(itertools.chain(*every_history, every_history[0]))
    random.Random(batch_count).shuffle(changes)
    silver = SequencedTarget(lake, SILVER, SALES)
    silver.create()
    for batch_index in range(batch_count):
        silver.apply(
            sequenced.cast_changes(
                make_df(spark, changes[batch_index::batch_count]), SALES
            )
        )
    assert get_amounts_by_slip(silver.read()) == sequenced_model(every_history)
