"""Tests for strict replay of keys that span many batches, e.g. when a source timestamps each row."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from changeflow.feeds import SALES
from changeflow.operators import strict
from changeflow.operators.latest import max_row_per_key
from changeflow.operators.merge import IS_CHANGE
from tests.support import make_df, hour

COLUMNS = {
    "slip_seq_id": "bigint",
    strict.BATCH: "int",
    "operation_type": "string",
    "creation_date": "timestamp_ntz",
}
KEYS, BATCHES = 3, 600


def replay_sequentially(changes):
    """Apply changes one at a time and return the batch that last wrote each remaining key."""
    state = {}
    for key, batch, operation, sequence in changes:
        if operation == "D":
            state.pop(key, None)
        elif operation == "I":
            state.setdefault(key, (sequence, batch))
        elif (
            operation == "U"
            and key in state
            and sequence
            and state[key][0]
            and sequence >= state[key][0]
        ):
            state[key] = sequence, batch
    return {key: batch for key, (_, batch) in state.items()}


@pytest.mark.usefixtures("short_slices")
def test_hot_key_replay_spans_partitions_and_matches_sequential_replay(spark):
    rng = random.Random(3)
    # After their last delete, key 0 is reinserted with a sequence value, key 1 is reinserted
    # with a null sequence, and key 2 stays deleted.
    fixed_changes = {(key, 200): ("D", hour(1)) for key in range(KEYS)} | {
        (0, 201): ("I", hour(5)),
        (1, 201): ("I", None),
        (2, BATCHES - 1): ("D", None),
    }

    def generate_change(key, batch):
        random_change = rng.choice(["I", "U", "U", "X", None]), hour(
            rng.choice([None, *range(9)])
        )
        return key, batch, *fixed_changes.get((key, batch), random_change)

    changes = [
        generate_change(key, batch) for batch in range(BATCHES) for key in range(KEYS)
    ]
    changes_df = make_df(spark, changes, COLUMNS).withColumn(IS_CHANGE, lit(True))
    marked_df = strict.mark_write_candidates(changes_df, SALES)
    candidates_df = marked_df.filter(col(strict.MAY_WRITE))
    latest_df = max_row_per_key(
        candidates_df, SALES.keys, strict.write_precedence(SALES)
    )
    assert dict(
        latest_df.select("slip_seq_id", strict.BATCH).collect()
    ) == replay_sequentially(changes)
    key_partitions = marked_df.select("slip_seq_id", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1
