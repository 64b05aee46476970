"""Spark catalog integration: register this library's tables and look up those created elsewhere."""

import json
import posixpath
import re
from threading import Lock

from pyspark.sql import SparkSession

from changeflow.functions.names import to_ddl, quoted
from changeflow.operators.conform import empty_dataframe
from changeflow.operators.sequenced import DELETED, get_active_rows
from changeflow.sources.logs import LogTable
from changeflow.sources.versions import UNTYPED, SchemaConflictError, SnapshotTable

# Marks catalog entries owned by this library and stores the path of the underlying table.
_OWNER_PROPERTY = "changeflow.path"
# Prevents jobs in concurrent threads from leaving a catalog entry at a stale version.
_CATALOG_LOCK = Lock()


def sanitize_identifier(name: str) -> str:
    """Replace unsupported characters; the catalog allows only letters, digits and underscores."""
    return re.sub(r"\W", "_", name, flags=re.ASCII)


def describe_foreign_table(spark: SparkSession, name: str) -> dict | None:
    """Return a table's catalog metadata, or None if it is missing or owned by this library."""
    entry = _describe_table(spark, name)
    return entry if entry and not _get_owner_path(entry) else None


def show(name: str, table: LogTable | SnapshotTable) -> None:
    """Register ``database.table`` as an external table pointing to the latest version.

    A table with tombstones is registered as ``<table>_state``, and the base name is a view that
    filters them out. Dropping these entries does not delete any data.
    """
    with _CATALOG_LOCK:
        spark, version = table.spark, table.version()
        if DELETED not in version.columns:
            _register_location(name, table)
            return
        _register_location(f"{name}_state", table)
        view_columns = get_active_rows(empty_dataframe(spark, version.columns)).columns
        entry = _resolve_owned_entry(name, table)
        if not entry or _column_names(entry) != view_columns:
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({_owner_property_sql(table)}) AS SELECT "
                f"{', '.join(map(quoted, view_columns))} FROM {name}_state WHERE {DELETED} IS NOT TRUE"
            )


def adopt_existing_table(name: str, table: SnapshotTable) -> None:
    """Initialize a new table from the existing Parquet table of the same name, if there is one."""
    spark = table.spark
    with _CATALOG_LOCK:
        if not (entry := describe_foreign_table(spark, name)):
            return
        if entry.get("provider") != "parquet" or entry.get("partition_columns"):
            raise SchemaConflictError(
                f"{name} exists and is not an unpartitioned Parquet table"
            )
        table.adopt(entry["location"], dict(spark.table(name).dtypes))
        if table.version(0).data != entry["location"].replace("file:///", "file:/"):
            raise SchemaConflictError(
                f"{name} exists and is not the table at {table.path}"
            )
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ({_owner_property_sql(table)})"
        )


def _register_location(name: str, table: LogTable | SnapshotTable) -> None:
    spark = table.spark
    version = table.version()
    location = _sql_string_literal(table.location())
    columns = {
        column: dtype for column, dtype in version.columns.items() if dtype != UNTYPED
    }
    if entry := _resolve_owned_entry(name, table):
        existing_columns = set(_column_names(entry))
        if new_columns := {
            column: dtype
            for column, dtype in columns.items()
            if column not in existing_columns
        }:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(new_columns)})")
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        return
    database_location = _sql_string_literal(f"{posixpath.dirname(table.path)}/_catalog")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]} LOCATION {database_location}"
    )
    spark.sql(
        f"CREATE TABLE {name} ({to_ddl(columns)}) USING parquet OPTIONS (recursiveFileLookup true) "
        f"COMMENT {_sql_string_literal(version.comment)} LOCATION {location} TBLPROPERTIES ({_owner_property_sql(table)})"
    )


def _resolve_owned_entry(name: str, table: LogTable | SnapshotTable) -> dict | None:
    """Return the table's catalog entry, if any, dropping a library-owned entry for another path."""
    entry = _describe_table(table.spark, name)
    if not entry or _get_owner_path(entry) == table.path:
        return entry
    if not _get_owner_path(entry) or entry["type"] == "MANAGED":
        raise SchemaConflictError(f"{name} exists and is not the table at {table.path}")
    table.spark.sql(f"DROP {'VIEW' if entry['type'] == 'VIEW' else 'TABLE'} {name}")
    return None


def _describe_table(spark: SparkSession, name: str) -> dict | None:
    if not spark.catalog.tableExists(name):
        return None
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )


def _get_owner_path(entry: dict) -> str | None:
    return entry.get("table_properties", {}).get(_OWNER_PROPERTY)


def _column_names(entry: dict) -> list[str]:
    return [column["name"] for column in entry["columns"]]


def _owner_property_sql(table: LogTable | SnapshotTable) -> str:
    return f"{_sql_string_literal(_OWNER_PROPERTY)} = {_sql_string_literal(table.path)}"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
