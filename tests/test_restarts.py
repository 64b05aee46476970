"""Tests that streaming queries match their reference SQL after incremental loads and crashes."""

import random
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from changeflow.queries import inputs, streams, streams_sql
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.logs import LogTable
from tests.support import assert_matches_sql, dying_after

APPEND = (LogTable, "append")
MERGE = (KeyedTable, "merge")


def in_any_order(rows):
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    return [rows.take(shuffled_indices[batch_index::3]) for batch_index in range(3)]


def run_by_run(rows):
    ingestion_times = sorted(set(rows["_ingestion_time"].to_pylist()))
    times_per_batch = ingestion_times[:4], ingestion_times[4:8], ingestion_times[8:]
    return [
        rows.filter(pc.field("_ingestion_time").isin(times))
        for times in times_per_batch
    ]


# Maps each query to the function that splits its log into batches in a supported arrival order,
# and to the writes after which a crash is injected in the second and third batches.
SCENARIOS = {
    "silver_declarative_flow": (in_any_order, MERGE, None),
    "events_current_state": (in_any_order, MERGE, None),
    "bootstrap_then_stream": (in_any_order, MERGE, None),
    "conform_change_view": (in_any_order, APPEND, None),
    "expectation_metrics": (in_any_order, MERGE, None),
    "stream_hourly_change_counts": (in_any_order, MERGE, None),
    "stream_site_day_totals": (in_any_order, MERGE, None),
    "stream_quick_voids": (in_any_order, MERGE, None),
    "stream_drop_redeliveries": (run_by_run, APPEND, APPEND),
    "stream_applied_changes": (run_by_run, APPEND, MERGE),
}


@pytest.mark.usefixtures("short_slices")
@pytest.mark.parametrize("name", SCENARIOS)
def test_stream_matches_sql_after_incremental_loads_and_crashes(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    query, (split_log, *crash_points) = getattr(streams, name), SCENARIOS[name]
    monkeypatch.setattr(
        inputs, "scratch_folder", lambda _: str(tmp_path / "same_lakehouse")
    )
    log_path = Path(
        inputs.table_path(odd_dir, "events" if "events" in name else "slip_changes")
    )
    stream_input_dir = tmp_path / log_path.name
    stream_input_dir.mkdir()
    for table_path in set(Path(odd_dir).iterdir()) - {log_path}:
        (tmp_path / table_path.name).symlink_to(table_path)

    for batch_index, (batch, crash_point) in enumerate(
        zip(split_log(pq.read_table(log_path)), [None, *crash_points])
    ):
        pq.write_table(batch, stream_input_dir / f"{batch_index}.parquet")
        if crash_point:
            with dying_after(*crash_point):
                query(spark, str(tmp_path))
        result_df = query(spark, str(tmp_path))

    assert_matches_sql(result_df, odd_dir, getattr(streams_sql, name.upper()))
