"""Tests that shuffle volume for a small batch scales with batch size rather than table size."""

import shutil
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from changeflow.analytics.sales import site_day_totals
from changeflow.feeds import SALES
from changeflow.operators.sequenced import cast_changes
from changeflow.plans.targets import SequencedTarget, StrictTarget
from changeflow.sources.keyed import FileSizing
from changeflow.streaming import derived, tallies
from changeflow.streaming.drain import Subscription
from tests.support import (
    BRONZE,
    SILVER,
    get_amounts_by_slip,
    make_change,
    list_data_files,
    make_df,
    count_shuffled_rows,
)

NUM_STORED_ROWS = 20_000
STATEFUL_JOBS = {
    "redeliveries": derived.drop_redeliveries,
    "effects": partial(derived.publish_effects, tracked=["amount_rp"]),
    "quick_deletes": partial(derived.match_quick_deletes, within=timedelta(days=1)),
    "totals": partial(
        tallies.tally_current_rows,
        groups=["sale_day", "site_id"],
        summarize=site_day_totals,
    ),
}


def make_inserts_df(spark, keys, ingested=100):
    template_df = make_df(spark, [make_change(0, "I", 1, ingested=ingested)])
    key_array = sequence(lit(keys.start), lit(keys.stop - 1)).cast("array<bigint>")
    return template_df.withColumn("slip_seq_id", explode(key_array))


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0])
@pytest.mark.parametrize("target", [StrictTarget, SequencedTarget])
def test_broadcast_merge_does_not_shuffle_target_rows(
    spark, lake, target, max_broadcast_bytes
):
    def apply_changes(changes_df):
        silver.apply(
            cast_changes(changes_df, SALES) if target is SequencedTarget else changes_df
        )

    sizing = FileSizing(max_rows=1_000, max_broadcast_bytes=max_broadcast_bytes)
    silver = target(replace(lake, sizing=sizing), SILVER, SALES)
    silver.create()
    apply_changes(make_inserts_df(spark, range(NUM_STORED_ROWS)))

    updates = dict.fromkeys(range(500, NUM_STORED_ROWS, 1_000), 2.0)
    batch = [
        make_change(0, "D", 2),
        make_change(NUM_STORED_ROWS, "I", 2),
        *(make_change(k, "U", 2, 2.0) for k in updates),
    ]
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: apply_changes(make_df(spark, batch))
    )

    assert (
        shuffled_row_count < 5 * len(batch)
        if max_broadcast_bytes
        else shuffled_row_count > NUM_STORED_ROWS
    )
    assert (
        get_amounts_by_slip(silver.read())
        == dict.fromkeys(range(1, NUM_STORED_ROWS + 1), 1.0) | updates
    )
    paths = silver.read().inputFiles()
    keys_per_file = sorted(
        pq.read_table(path)["slip_seq_id"].to_pylist() for path in paths
    )
    assert len(keys_per_file) >= 20 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert all(lower[-1] < upper[0] for lower, upper in pairwise(keys_per_file))


@pytest.mark.parametrize("job", STATEFUL_JOBS.values(), ids=STATEFUL_JOBS)
def test_stream_shuffle_volume_does_not_grow_with_history(spark, lake, job):
    shuffled_row_counts = []
    for batch_index in range(10):
        lake.log(BRONZE).append(
            make_inserts_df(
                spark, range(450 * batch_index, 450 * batch_index + 500), batch_index
            )
        )
        shuffled_row_counts.append(
            count_shuffled_rows(spark, lambda: job(lake, BRONZE, SILVER, SALES))
        )
    assert 500 <= shuffled_row_counts[-1] <= 1.1 * shuffled_row_counts[1]


def test_stream_lists_only_batches_appended_since_last_run(spark, lake):
    def append_and_count_streamed_rows(batch_count):
        for _ in range(batch_count):
            lake.log(BRONZE).append(make_inserts_df(spark, range(10)))
        subscription = Subscription(lake, BRONZE, SILVER)
        return sum(
            subscription.drain(
                subscription.changes, lambda batch_df, _: batch_df.count()
            )
        )

    assert append_and_count_streamed_rows(3) == 30
    oldest_file = min(list_data_files(lake.log(BRONZE)))
    shutil.copy(
        oldest_file,
        oldest_file.with_name("part-that-a-full-listing-would-find.parquet"),
    )
    assert [append_and_count_streamed_rows(2), append_and_count_streamed_rows(0)] == [
        20,
        0,
    ]
