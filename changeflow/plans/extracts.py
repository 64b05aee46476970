"""Refresh silver from a full extract of the source system.

Extracts carry no lineage, so rows written from them have null lineage columns. Both jobs return
the merged table with each row's ``merge_action`` for this run. That column is not persisted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from changeflow.operators.conform import add_missing_columns
from changeflow.operators.merge import MergeRule
from changeflow.operators.snapshots import deduplicate_extract
from changeflow.session import cached
from changeflow.sources.keyed import KeyedTable
from changeflow.spec import TableSpec

MERGE_ACTION = "merge_action"


def upsert_from_extract(
    silver: KeyedTable, extract: DataFrame, spec: TableSpec
) -> DataFrame:
    """Upsert the extract, overwriting matched rows even if they are newer. Other rows are kept."""
    return _load(silver, extract, spec, replaces=True)


def insert_missing(
    silver: KeyedTable, extract: DataFrame, spec: TableSpec
) -> DataFrame:
    """Insert the extract rows whose keys are not in silver, leaving existing rows unchanged."""
    return _load(silver, extract, spec, replaces=False)


def _load(
    silver: KeyedTable, extract: DataFrame, spec: TableSpec, replaces: bool
) -> DataFrame:
    keys = list(spec.keys)
    existing = silver.read()
    deduplicated = deduplicate_extract(extract, spec)
    with cached(add_missing_columns(deduplicated, dict(existing.dtypes))) as incoming:
        silver.merge(incoming, MergeRule(update=replaces))

    was_replaced = col("_offered") & lit(replaces)
    action = (
        when(isnull("_stored"), "inserted")
        .when(was_replaced, "updated")
        .otherwise("kept")
    )
    return (
        silver.read()
        .join(existing.select(*keys, lit(True).alias("_stored")), keys, "left")
        .join(
            extract.select(*keys, lit(True).alias("_offered")).distinct(), keys, "left"
        )
        .select(*existing.columns, action.alias(MERGE_ACTION))
    )
