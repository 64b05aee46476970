"""Tests for table settings, table names, schema conformance and data quality expectations."""

import math
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import NumberFormatException

from changeflow.feeds import SALES, USER_EVENTS
from changeflow.operators.conform import MissingColumnsError, as_insert_feed, conform
from changeflow.operators.expectations import expect_or_drop, get_quarantined_rows
from changeflow.plans.quarantine import quarantine_invalid_rows
from changeflow.sources.lakehouse import TableName
from tests.support import BRONZE, SILVER, collect_multiset, make_df

RULES = {"small": "n < 10", "even": "n % 2 = 0"}


def test_versions_are_ordered_by_sequence_then_lineage_then_column_order():
    assert SALES.order[:4] == [
        "creation_date",
        "_ingestion_time",
        "_source_file",
        "site_id",
    ]
    assert SALES.order[-1] == "operation_type"
    assert USER_EVENTS.order == ["ts", "event_id", "event_type", "value"]


def test_target_schema_applies_spec_casts_and_exclusions():
    assert len(SALES.target_columns) == 11
    assert SALES.target_columns["amount_rp"] == "decimal(18,2)"
    assert list(SALES.view_columns) == [*SALES.target_columns, "operation_type"]


def test_spec_normalizes_spark_type_names():
    columns = {**SALES.columns, "slip_seq_id": "LONG", "site_id": "Integer"}
    assert (
        replace(SALES, columns=columns, casts={"amount_rp": "DECIMAL(18, 2)"}) == SALES
    )


@pytest.mark.parametrize(
    "mistake",
    [
        {"keys": ()},
        {"keys": ("till",)},
        {"tie_breakers": ("till",)},
        {"casts": {"creation_date": "date"}},
        {"except_columns": ("slip_seq_id",)},
        {"columns": {**SALES.columns, "TILL": "int"}},
    ],
    ids=str,
)
def test_spec_rejects_invalid_settings(mistake):
    with pytest.raises(ValueError):
        replace(SALES, **mistake)


def test_table_names_and_paths_are_derived_from_environment(lake):
    name = TableName.in_environment("dev", "bronze", "sales", "sales_fact")
    assert name == TableName.parse("dev_bronze.sales.sales_fact")
    assert (
        lake.checkpoint_path(name) == f"{lake.checkpoints}/dev_bronze/sales/sales_fact"
    )
    assert lake.landing_path(name) == f"{lake.landing}/sales_fact"
    custom_lake = replace(lake, layers={"dev_bronze": "/raw"})
    assert custom_lake.table_path(name) == "/raw/sales/sales_fact"


@pytest.mark.parametrize("text", ["a.b", "a..c", "a.b.../c", "a.b._hidden", "a.*.c"])
def test_rejects_malformed_or_unsafe_table_names(text):
    with pytest.raises(ValueError):
        TableName.parse(text)


def test_conform_is_case_insensitive_and_drops_extra_columns(spark):
    df = make_df(spark, [("7", "x")], {"SITE_ID": "string", "extra": "string"})
    conformed_df = conform(df, {"site_id": "int"})
    assert (conformed_df.dtypes, collect_multiset(conformed_df)) == (
        [("site_id", "int")],
        {(7,): 1},
    )


def test_conform_raises_on_missing_column(spark):
    with pytest.raises(MissingColumnsError, match="site_id"):
        conform(spark.range(1), {"id": "bigint", "site_id": "int"})


def test_invalid_cast_returns_null_if_lenient_and_raises_otherwise(spark):
    df = make_df(spark, [("n/a",)], {"n": "string"})
    assert collect_multiset(conform(df, {"n": "int"})) == {(None,): 1}
    with pytest.raises(NumberFormatException):
        conform(df, {"n": "int"}, lenient=False).collect()


def test_decimal_cast_rounds_printed_value_half_up(spark):
    raw_amounts = [1.005, -2.675, 0.1 + 0.2, 1e15, 1e16, math.inf, math.nan]
    df = make_df(spark, [(amount,) for amount in raw_amounts], {"amount": "double"})
    rounded_amounts = [
        amount for (amount,) in conform(df, {"amount": "decimal(18,2)"}).collect()
    ]
    assert rounded_amounts == [
        *map(Decimal, ["1.01", "-2.68", "0.30", "1e15"]),
        None,
        None,
        None,
    ]


def test_rows_are_marked_as_inserts_only_if_operation_column_is_missing(spark):
    assert collect_multiset(as_insert_feed(spark.range(1))) == {(0, "I"): 1}
    changes_df = make_df(spark, [(None,), ("D",)], {"OPERATION_TYPE": "string"})
    assert collect_multiset(as_insert_feed(changes_df)) == collect_multiset(changes_df)


def test_null_rule_result_counts_as_failure(spark):
    df = make_df(spark, [(2,), (3,), (11,), (None,)], {"n": "int"})
    assert collect_multiset(expect_or_drop(df, RULES)) == {(2,): 1}
    failed_rules = dict(collect_multiset(get_quarantined_rows(df, RULES)).keys())
    assert failed_rules == {3: "even", 11: "even,small", None: "even,small"}


def test_all_rows_pass_without_rules(spark):
    assert expect_or_drop(spark.range(3), {}).count() == 3


def test_clean_and_quarantine_tables_add_up_to_input(spark, lake):
    df = make_df(spark, [(2,), (2,), (3,), (3,), (None,)], {"n": "int"})
    clean_table = lake.snapshot(SILVER)
    quarantine_table = lake.snapshot(BRONZE)
    quarantine_invalid_rows(df, RULES, clean_table, quarantine_table)
    assert collect_multiset(clean_table.read()) == {(2,): 2}
    assert collect_multiset(clean_table.read()) + collect_multiset(
        quarantine_table.read(), "n"
    ) == collect_multiset(df)
