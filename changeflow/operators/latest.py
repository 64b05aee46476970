"""Deduplicate changes to one row per key.

Rows are selected by aggregation, so each map task reduces its input to one row per key before the
shuffle. This avoids skew even when a single key accounts for most of the table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, min_by, struct

from changeflow.functions.names import quoted
from changeflow.spec import TableSpec, version_order


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def latest_per_key(
    changes: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the change with the highest sequence value for each key, preserving the schema.

    No operation type takes priority, null is a valid key value, and a null sequence sorts as the
    oldest. Ties are broken by the lineage columns and then by the remaining columns.
    """
    sortable_columns = [
        name for name, sql_type in changes.dtypes if "map<" not in sql_type
    ]
    return max_row_per_key(
        changes, keys, version_order(sortable_columns, keys, sequence_column)
    )


def latest_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest change for each key, dropping rows with a null in any key column."""
    return max_row_per_key(
        changes.filter(has_non_null_key(spec.keys)), spec.keys, spec.order
    )


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, with nulls sorting lowest.

    If ``count_as`` is set, add each key's row count as a column with that name.
    """
    return _extreme_per_key(df, keys, order_by, F.max, max_by, count_as)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by ``order_by``, with nulls sorting lowest."""
    return _extreme_per_key(df, keys, order_by, F.min, min_by, None)


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregate: Callable[[Column], Column],
    aggregate_by: Callable[[Column, Column], Column],
    count_as: str | None,
) -> DataFrame:
    order_by = [name for name in order_by if name not in keys]
    key_and_order_columns = {name.lower() for name in (*keys, *order_by)}
    payload_columns = [
        name for name in df.columns if name.lower() not in key_and_order_columns
    ]
    sort_key = struct(*map(quoted, order_by))
    struct_aggs = {"_rank": aggregate(sort_key)}
    if payload_columns:
        struct_aggs["_payload"] = aggregate_by(
            struct(*map(quoted, payload_columns)), sort_key
        )
    count_aggs = {count_as: count("*")} if count_as else {}
    return (
        df.groupBy(*map(quoted, keys))
        .agg(*(value.alias(name) for name, value in (struct_aggs | count_aggs).items()))
        .selectExpr(
            *map(quoted, [*keys, *count_aggs]), *(f"{name}.*" for name in struct_aggs)
        )
        .selectExpr(*map(quoted, [*df.columns, *count_aggs]))
    )
