"""Tests that every query expressible in SQL matches its reference statement run in DuckDB."""

import importlib
import inspect
import pkgutil

import pytest

from changeflow import queries
from tests.support import assert_matches_sql

# Model queries sum doubles, so summation order affects the least significant digits.
MODEL_DIGITS = 8


def get_query_sql_pairs():
    """Yield each query with the SQL constant of the same name in its sibling `_sql` module."""
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "shared_sql"
        ):
            statements = vars(importlib.import_module(module_info.name))
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(module, inspect.isfunction):
                if query.__module__ == module.__name__ and name.upper() in statements:
                    yield pytest.param(query, statements[name.upper()], id=name)


def assert_query_matches_sql(spark, data_dir, query, statement):
    precision_kwargs = (
        {"digits": MODEL_DIGITS} if query.__name__.endswith("_model") else {}
    )
    assert_matches_sql(query(spark, data_dir), data_dir, statement, **precision_kwargs)


@pytest.mark.parametrize(("query", "statement"), list(get_query_sql_pairs()))
class TestAgainstSql:
    @pytest.mark.usefixtures("short_slices")
    def test_edge_case_tables(self, spark, odd_dir, query, statement):
        assert_query_matches_sql(spark, odd_dir, query, statement)

    def test_sales_tables(self, spark, small_dir, query, statement):
        assert_query_matches_sql(spark, small_dir, query, statement)

    def test_empty_tables(self, spark, empty_dir, query, statement):
        assert_query_matches_sql(spark, empty_dir, query, statement)
