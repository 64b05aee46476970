"""Tests for recovery from executor loss, which causes task retries and drops cached blocks."""

from dataclasses import replace

import pytest
from pyspark import TaskContext
from tests.support import BRONZE, collect_multiset, make_change, make_df

KEYS = range(1_000)


@pytest.fixture
def flaky(spark):
    """Return an always-true SQL predicate that raises on the last key in a task's first attempt."""

    def fail_first_attempt(key):
        if key == KEYS[-1] and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return True

    spark.udf.register("survives", fail_first_attempt, "boolean")
    return "survives(slip_seq_id)"


def test_retried_task_writes_each_row_exactly_once(spark, lake, flaky):
    bronze = lake.log(BRONZE)
    bronze.append(
        make_df(spark, [make_change(key, "I", 1) for key in KEYS]).filter(flaky)
    )
    assert bronze.count() == len(KEYS)
    assert collect_multiset(bronze.read(), "slip_seq_id") == dict.fromkeys(zip(KEYS), 1)
