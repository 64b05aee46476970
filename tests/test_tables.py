"""Tests for table storage: atomic writes, schema evolution and catalog registration."""

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from changeflow.feeds import SALES
from changeflow.operators.merge import addition_rule, upsert_rule
from changeflow.operators.sequenced import cast_changes
from changeflow.plans.maintenance import compact_by_day
from changeflow.plans.targets import SequencedTarget, StrictTarget
from changeflow.plans.watermarks import WatermarkStore, create_targets_df
from changeflow.sources.keyed import FileSizing
from changeflow.sources.logs import TimeRange
from changeflow.sources.versions import (
    SchemaConflictError,
    StreamBatch,
    TableNotFoundError,
)
from changeflow.streaming.drain import drain
from tests.support import (
    BRONZE,
    CONTROL,
    SILVER,
    get_amounts_by_slip,
    collect_multiset,
    make_change,
    list_data_files,
    make_df,
    hour,
    get_physical_plan,
    make_silver_df,
)

KEY_VALUE_COLUMNS = {"key": "bigint", "n": "bigint"}
UPSERT = upsert_rule()


def make_key_value_df(spark, values, columns=KEY_VALUE_COLUMNS):
    return make_df(spark, list(values.items()), columns)


def content(table, version=None):
    return dict(map(tuple, table.read(version).collect()))


@pytest.fixture
def table(spark, lake):
    keyed_table = lake.keyed(SILVER, ["key"])
    keyed_table.seed(make_key_value_df(spark, {1: 10, 2: 20}))
    return keyed_table


class TestKeyedTable:
    def test_reading_missing_table_raises(self, lake):
        with pytest.raises(TableNotFoundError):
            lake.keyed(SILVER, ["key"]).read()

    def test_create_and_seed_preserve_existing_rows(self, spark, table):
        table.create(KEY_VALUE_COLUMNS)
        table.seed(make_key_value_df(spark, {3: 30}))
        assert content(table) == {1: 10, 2: 20}

    def test_rejects_conflicting_schema_or_table_type(self, spark, lake, table):
        with pytest.raises(SchemaConflictError):
            table.create({"key": "string"})
        with pytest.raises(SchemaConflictError):
            lake.log(SILVER).append(make_key_value_df(spark, {3: 30}))
        with pytest.raises(SchemaConflictError):
            lake.source(SILVER).read()

    def test_null_key_aborts_entire_write(self, spark, table):
        with pytest.raises(Exception, match="must not be null"):
            table.merge(make_key_value_df(spark, {1: 11, None: 0}), UPSERT)
        assert (table.version().number, content(table)) == (0, {1: 10, 2: 20})

    def test_readers_have_snapshot_isolation(self, spark, table):
        snapshot_df = table.read()
        table.merge(make_key_value_df(spark, {2: 21}), UPSERT)
        assert (
            dict(map(tuple, snapshot_df.collect()))
            == content(table, 0)
            == {1: 10, 2: 20}
        )
        assert content(table) == {1: 10, 2: 21}

    def test_empty_table_preserves_schema(self, table):
        table.merge(table.read().selectExpr("key", "-n AS n"), addition_rule(["n"]))
        assert (content(table), dict(table.read().dtypes)) == ({}, KEY_VALUE_COLUMNS)

    def test_micro_batch_is_applied_exactly_once_per_stream(self, spark, table):
        for batch in (StreamBatch("a", 0), StreamBatch("a", 0), StreamBatch("b", 0)):
            table.merge(
                make_key_value_df(spark, {1: 1, 2: -10}), addition_rule(["n"]), batch
            )
        assert content(table) == {1: 12}

    def test_small_file_count_stays_bounded(self, spark, lake):
        table = replace(lake, sizing=FileSizing(spare_files=8)).keyed(SILVER, ["key"])
        table.create(KEY_VALUE_COLUMNS)
        for key in range(12):
            table.merge(make_key_value_df(spark, {key: 0}), UPSERT)
            assert len(table.read().inputFiles()) <= 8
        assert len(content(table)) == 12

    @pytest.mark.parametrize(
        ("sql_type", "key"),
        [
            ("bigint", lambda n: n - 50),
            ("string", "é{:03}".format),
            ("timestamp_ntz", hour),
        ],
    )
    def test_merge_preserves_key_clustering(self, spark, lake, sql_type, key):
        table = replace(lake, sizing=FileSizing(max_rows=25, file_count=1)).keyed(
            SILVER, ["key"]
        )
        rows = {key(n): n for n in range(100)}
        columns = KEY_VALUE_COLUMNS | {"key": sql_type}
        table.seed(make_key_value_df(spark, rows, columns))

        changes = {key(25): 26, key(99): 98, key(500): 500}
        table.merge(make_key_value_df(spark, changes, columns), UPSERT)

        assert collect_multiset(table.read()) == dict.fromkeys(
            (rows | changes).items(), 1
        )
        counts_by_file_and_range = collect_multiset(
            table.read().selectExpr("_metadata.file_name", "n div 25")
        )
        assert sorted(counts_by_file_and_range.values()) == [1, 25, 25, 25, 25]
        assert len(table.read().inputFiles()) == 5

    def test_add_columns_does_not_rewrite_files(self, table):
        files_before = list_data_files(table)
        for _ in range(2):
            table.add_columns({"note": "string"})
        assert collect_multiset(table.read()) == {(1, 10, None): 1, (2, 20, None): 1}
        assert (list_data_files(table), table.version().number) == (files_before, 1)

    def test_merge_does_not_modify_adopted_external_files(self, spark, lake, tmp_path):
        path = str(tmp_path / "existing")
        make_key_value_df(spark, {1: 10}).write.parquet(path)
        table = lake.keyed(SILVER, ["key"])
        table.adopt(path, KEY_VALUE_COLUMNS)
        table.merge(make_key_value_df(spark, {1: 11}), UPSERT)
        assert (content(table), collect_multiset(spark.read.parquet(path))) == (
            {1: 11},
            {(1, 10): 1},
        )

    def test_merge_retries_on_latest_version_after_write_conflict(
        self, spark, table, overtake
    ):
        overtake(lambda: table.merge(make_key_value_df(spark, {3: 30}), UPSERT))
        table.merge(make_key_value_df(spark, {4: 40}), UPSERT)
        assert content(table) == {1: 10, 2: 20, 3: 30, 4: 40}


class TestControlTable:
    def test_watermark_is_monotonic(self, spark, lake):
        watermarks = WatermarkStore(lake, CONTROL)
        watermarks.create()
        for timestamp in (hour(2.5), hour(1)):
            watermarks.advance(create_targets_df(spark, "a"), timestamp)
        assert (watermarks.get("a"), watermarks.get("A").year) == (hour(2.5), 1970)

    def test_supports_concurrent_watermark_updates(self, spark, lake):
        def advance_watermark(job_index):
            watermarks = WatermarkStore(lake, CONTROL)
            watermarks.create()
            watermarks.advance(
                create_targets_df(spark, str(job_index)), hour(job_index)
            )

        with ThreadPoolExecutor(4) as pool:
            list(pool.map(advance_watermark, range(4)))
        assert collect_multiset(WatermarkStore(lake, CONTROL).read()) == {
            (str(n), hour(n)): 1 for n in range(4)
        }


class TestLogTable:
    @pytest.fixture
    def log(self, spark, lake):
        bronze = lake.log(BRONZE)
        for key in (1, 2, 3):
            bronze.append(make_df(spark, [make_change(key, "I", 1, ingested=key)]))
        return bronze

    def test_new_columns_are_null_in_older_rows(self, spark, log):
        files_before = list_data_files(log)
        evolved_columns = SALES.columns | {"till_no": "int"}
        log.append(make_df(spark, [make_change(4, "I", 1, till_no=7)], evolved_columns))
        assert collect_multiset(log.read(), "till_no") == {(None,): 3, (7,): 1}
        assert files_before < list_data_files(log)

    def test_append_rejects_column_type_change(self, spark, log):
        with pytest.raises(SchemaConflictError, match="SITE_ID"):
            log.append(make_df(spark, [("x",)], {"SITE_ID": "string"}))
        assert log.count() == 3

    @pytest.mark.parametrize("compacted", [False, True])
    def test_time_range_read_prunes_day_partitions(self, spark, log, compacted):
        log.append(make_df(spark, [make_change(4, "I", 1, ingested=48)]))
        if compacted:
            compact_by_day(log)
        # Corrupt the other day's files so the read fails unless that partition is pruned.
        for file in list_data_files(log):
            if file.parent.name != "_ingestion_day=2025-03-09":
                file.write_bytes(b"not Parquet")
        filtered_df = log.read(TimeRange(after=hour(1), until=hour(2)))
        assert re.search(
            r"PartitionFilters: .*_ingestion_day#\d+ >= 2025-03-09",
            get_physical_plan(filtered_df),
        )
        assert collect_multiset(filtered_df, "slip_seq_id") == {(2,): 1}

    def test_time_range_read_handles_out_of_order_appends(self, spark, log):
        log.append(make_df(spark, [make_change(4, "I", 1, ingested=0)]))
        assert collect_multiset(log.read(TimeRange(after=hour(2))), "slip_seq_id") == {
            (3,): 1
        }
        assert collect_multiset(log.read(TimeRange.before(hour(1))), "slip_seq_id") == {
            (4,): 1
        }

    def test_compacted_files_are_visible_to_batch_reads_but_not_streams(
        self, spark, lake, log
    ):
        def count_new_stream_rows():
            checkpoint = lake.checkpoint_path(SILVER)
            return sum(
                drain(
                    log.read_stream(), checkpoint, lambda batch_df, _: batch_df.count()
                )
            )

        rows_before = collect_multiset(log.read())
        files_before = list_data_files(log)
        assert count_new_stream_rows() == 3
        compact_by_day(log)
        compact_by_day(log)
        assert (collect_multiset(log.read()), len(log.read().inputFiles())) == (
            rows_before,
            1,
        )
        assert files_before < list_data_files(log)

        log.append(make_df(spark, [make_change(4, "I", 1, ingested=4)]))
        compact_by_day(log)
        assert (count_new_stream_rows(), log.count(), log.read().count()) == (1, 4, 4)
        assert collect_multiset(log.read(TimeRange(after=hour(2))), "slip_seq_id") == {
            (3,): 1,
            (4,): 1,
        }


class TestCatalog:
    def test_catalog_reflects_appended_rows_and_columns(self, spark, lake):
        lake.log(BRONZE).append(make_df(spark, [make_change(1, "I", 1)]))
        assert spark.table("dev_bronze_sales.sales_fact").count() == 1
        evolved_columns = SALES.columns | {"till_no": "int"}
        lake.log(BRONZE).append(
            make_df(spark, [make_change(2, "I", 1, till_no=7)], evolved_columns)
        )
        assert collect_multiset(
            spark.table("dev_bronze_sales.sales_fact"), "till_no"
        ) == {(None,): 1, (7,): 1}

    @pytest.mark.parametrize("target", [StrictTarget, SequencedTarget])
    def test_catalog_reflects_active_rows_after_each_merge(self, spark, lake, target):
        silver = target(lake, SILVER, SALES)
        table_name = lake.catalog_name(SILVER)
        silver.create()
        assert spark.table(table_name).count() == 0
        for changes in (
            [make_change(key, "I", 1) for key in range(60)],
            [make_change(0, "D", 2)],
        ):
            batch_df = make_df(spark, changes)
            silver.apply(
                cast_changes(batch_df, SALES) if target is SequencedTarget else batch_df
            )
            assert collect_multiset(spark.table(table_name)) == collect_multiset(
                silver.read()
            )
        assert get_amounts_by_slip(spark.table(table_name)) == dict.fromkeys(
            range(1, 60), 1.0
        )
        silver.add_columns({"till_no": "int"})
        assert spark.table(table_name).columns == [*SALES.target_columns, "till_no"]

    def test_externally_created_target_preserves_existing_rows(self, spark, lake):
        lake = replace(lake, catalog_prefix="inherited_")
        table_name = lake.catalog_name(SILVER)
        spark.sql(f"CREATE DATABASE {table_name.split('.')[0]}")
        make_silver_df(spark, [make_change(1, "I", 1)]).write.saveAsTable(table_name)
        for key in (2, 3):
            silver = StrictTarget(lake, SILVER, SALES)
            silver.create()
            silver.apply(make_df(spark, [make_change(key, "I", 1)]))
        assert get_amounts_by_slip(spark.table(table_name)).keys() == {1, 2, 3}

    def test_incompatible_table_with_same_name_is_not_overwritten(self, spark, lake):
        lake = replace(lake, catalog_prefix="occupied_")
        table_name = lake.catalog_name(SILVER)
        spark.sql(f"CREATE DATABASE {table_name.split('.')[0]}")
        spark.range(3).write.saveAsTable(table_name, format="json")
        with pytest.raises(SchemaConflictError):
            StrictTarget(lake, SILVER, SALES).create()
        assert spark.table(table_name).count() == 3
