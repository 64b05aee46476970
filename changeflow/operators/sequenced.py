"""Sequence-based CDC merge that keeps the change with the highest sequence value per key.

A predicate identifies deletes, and all other changes are upserts. Deletes are retained as
tombstones, so the result is independent of delivery order, batch boundaries and duplicates.

A table's *state* consists of its active rows and tombstones. In addition to the target columns, it
stores ``_deleted`` and a ``_tie_<name>`` copy of each tie-breaker column that the target casts or
excludes, so that later batches can be compared against the exact source values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from changeflow.functions.names import quoted
from changeflow.operators.conform import conform, add_missing_columns
from changeflow.operators.expectations import expect_or_drop
from changeflow.operators.latest import (
    max_row_per_key,
    has_non_null_key,
    latest_changes,
)
from changeflow.operators.records import conform_bronze
from changeflow.spec import TableSpec

DELETED = "_deleted"
_TIE_PREFIX = "_tie_"


def is_delete(spec: TableSpec) -> Column:
    """Return whether a change is a delete. A null predicate result is treated as false."""
    return expr(f"({spec.delete_predicate}) IS TRUE")


def is_live() -> Column:
    """Return whether a state row is active rather than a tombstone.

    Rows of an adopted table have a null delete flag and count as active.
    """
    return expr(f"{DELETED} IS NOT TRUE")


def current_rows(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Build the current table snapshot from a complete change log."""
    latest_df = latest_changes(conform_bronze(changes, spec.columns), spec)
    return conform(latest_df.filter(~is_delete(spec)), spec.target_columns)


def merge_sequenced(state: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge changes into the state, dropping those that have a null key or fail an expectation."""
    incoming_df = to_valid_state_rows(cast_changes(changes, spec), spec)
    return max_row_per_key(state.unionByName(incoming_df), spec.keys, state_order(spec))


def cast_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast changes to the target types, keeping excluded columns and adding tie-breaker columns."""
    tie_aliases = _tie_columns(spec)
    tie_values = {alias: col(name) for name, alias in tie_aliases.items()}
    tie_types = {alias: spec.columns[name] for name, alias in tie_aliases.items()}
    source_df = conform_bronze(changes, spec.columns).withColumns(tie_values)
    return conform(source_df, spec.view_columns | tie_types)


def to_state_rows(
    typed_changes: DataFrame, spec: TableSpec, *extra_columns: str
) -> DataFrame:
    """Convert typed changes to candidate state rows, keeping any ``extra_columns``."""
    flagged_changes = typed_changes.withColumn(DELETED, is_delete(spec))
    return flagged_changes.selectExpr(
        *map(quoted, [*state_columns(spec), *extra_columns])
    )


def to_valid_state_rows(typed_changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply ``to_state_rows`` to changes that have a non-null key and pass all expectations."""
    return to_state_rows(
        expect_or_drop(typed_changes, spec.expectations).filter(
            has_non_null_key(spec.keys)
        ),
        spec,
    )


def snapshot_to_state(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert a snapshot to state rows, filling missing lineage and tie-breaker columns with null."""
    columns = state_columns(spec)
    return conform(
        add_missing_columns(snapshot.withColumn(DELETED, lit(False)), columns), columns
    )


def get_active_rows(state: DataFrame) -> DataFrame:
    """Return the reader-facing view of the state, without tombstones or internal columns."""
    tie_columns = [name for name in state.columns if name.startswith(_TIE_PREFIX)]
    return state.filter(is_live()).drop(DELETED, *tie_columns)


def state_columns(spec: TableSpec) -> dict[str, str]:
    """Return the state schema."""
    tie_types = {
        alias: spec.columns[name] for name, alias in _tie_columns(spec).items()
    }
    return spec.target_columns | tie_types | {DELETED: "boolean"}


def state_order(spec: TableSpec) -> list[str]:
    """Map ``spec.order`` to the corresponding state column names."""
    tie_aliases = _tie_columns(spec)
    return [tie_aliases.get(name, name) for name in spec.order]


def _tie_columns(spec: TableSpec) -> dict[str, str]:
    cast_or_excluded = {*spec.casts, *spec.except_columns}
    return {name: _TIE_PREFIX + name for name in spec.order if name in cast_or_excluded}
