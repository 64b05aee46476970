"""Tests for intermediate result storage, cleanup and temporary Spark config overrides."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from changeflow.session import (
    CHECKPOINT_SETTING,
    cached,
    driver_side_listing,
    materialize,
    size_based_file_packing,
    scratch_folder,
    temporary,
    materialize_and_clean_up,
)
from tests.support import SimulatedCrash, setting

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
DISCOVERY_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file
    assert scratch_folder(spark) != scratch_folder(spark)


def test_cleanup_keeps_only_result_and_preexisting_data(spark):
    existing_df = materialize(spark.range(3))
    scratch_root = Path(spark.conf.get(CHECKPOINT_SETTING), "changeflow")
    dirs_before = set(scratch_root.iterdir())
    with temporary(existing_df) as temp_df:
        result_df = materialize_and_clean_up(
            spark, lambda: materialize(materialize(temp_df))
        )
    assert (existing_df.count(), result_df.count()) == (3, 3)
    assert len(set(scratch_root.iterdir()) ^ dirs_before) == 1


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cached_df_is_unpersisted_on_failure(spark):
    with pytest.raises(SimulatedCrash), cached(spark.range(3)) as df:
        assert df.is_cached
        raise SimulatedCrash
    assert not df.is_cached


def test_config_override_is_reverted_and_respects_session_value(spark):
    with size_based_file_packing(spark):
        assert spark.conf.get(OPEN_COST_KEY, None) is not None
    assert spark.conf.get(OPEN_COST_KEY, None) is None
    with setting(spark, OPEN_COST_KEY, "1m"), size_based_file_packing(spark):
        assert spark.conf.get(OPEN_COST_KEY) == "1m"


def test_driver_side_listing_applies_only_to_local_paths(spark, tmp_path):
    # This is a dummy URI; the test never connects to it.
    with driver_side_listing(spark, "hdfs://localhost/landing"):
        assert spark.conf.get(DISCOVERY_THRESHOLD_KEY, None) is None
    with driver_side_listing(spark, str(tmp_path)):
        assert spark.conf.get(DISCOVERY_THRESHOLD_KEY, None) is not None
    assert spark.conf.get(DISCOVERY_THRESHOLD_KEY, None) is None
