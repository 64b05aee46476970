"""Strict CDC merge, which applies each operation code literally.

Each batch is deduplicated to the latest change per key, which is applied as follows:

======  ==========================================  ==============
Code    Matched                                     Not matched
======  ==========================================  ==============
``I``   ignored                                     inserted
``U``   updated, unless stale or sequence is null   ignored
``D``   deleted, regardless of sequence             ignored
======  ==========================================  ==============

Deletes leave no tombstones, and the result depends on batch boundaries: an insert followed by an
update of a new key in the same batch produces no row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, stack, struct, when

from changeflow.operators.conform import conform
from changeflow.operators.histories import annotate_histories, max_before, max_overall
from changeflow.operators.latest import (
    max_row_per_key,
    has_non_null_key,
    latest_changes,
)
from changeflow.operators.merge import (
    IS_CHANGE,
    MergeRule,
    new,
    old,
    union_stored_and_changes,
)
from changeflow.operators.records import conform_bronze
from changeflow.spec import DELETE, INSERT, OPERATION_CODES, UPDATE, TableSpec

BATCH = "_batch"
MAY_WRITE = "_may_write"
OTHER = "other"

_UNSEQUENCED = "_unsequenced"
_OUTCOME = "_outcome"
_WRITE_OUTCOMES = ("inserted", "updated")


def classify_operation(spec: TableSpec) -> Column:
    """Return the operation code if it is exactly I, U or D, otherwise ``other``."""
    code = col(spec.operation)
    return when(code.isin(*OPERATION_CODES), code).otherwise(OTHER)


def cast_to_target_types(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the columns in ``spec.casts`` to their target types, leaving the rest unchanged."""
    return conform(
        changes, {name: spec.casts.get(name, dtype) for name, dtype in changes.dtypes}
    )


def merge_strict(stored: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge one batch of changes into the stored rows and return the result."""
    outcome = col(_OUTCOME)
    merged_columns = [
        when(outcome.isin(*_WRITE_OUTCOMES), new(name)).otherwise(old(name)).alias(name)
        for name in stored.columns
    ]
    return (
        _join_to_stored(_offered(changes, spec), stored, spec, "full")
        .filter(outcome != "deleted")
        .select(*merged_columns)
        .filter(has_non_null_key(spec.keys))
    )


def compute_change_feed(
    stored: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the change data feed for a batch, with a ``change_type`` for each row image."""

    def row_image(side: Callable[[str], Column], change_type: str) -> Column:
        return struct(*map(side, stored.columns), lit(change_type).alias("change_type"))

    outcome = col(_OUTCOME)
    update_images = array(
        row_image(old, "update_preimage"), row_image(new, "update_postimage")
    )
    images = (
        when(outcome == "inserted", array(row_image(new, "insert")))
        .when(outcome == "deleted", array(row_image(old, "delete")))
        .when(outcome == "updated", update_images)
    )
    return _join_to_stored(_offered(changes, spec), stored, spec, "left").select(
        inline(images)
    )


def count_outcomes(stored: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Dry-run the merge and return ``change_count`` per ``outcome``, counting each change once."""
    latest = max_row_per_key(changes, spec.keys, spec.order, count_as="offered")
    is_null_key = col("keyless")
    row_count = col("offered")
    latest_outcome = when(is_null_key, "null_key").otherwise(col(_OUTCOME))
    older_outcome = when(is_null_key, "null_key").otherwise("superseded")
    return (
        _join_to_stored(
            latest.withColumn("keyless", ~has_non_null_key(spec.keys)),
            stored,
            spec,
            "left",
        )
        .select(
            stack(
                lit(2),
                latest_outcome,
                lit(1).cast("bigint"),
                older_outcome,
                row_count - 1,
            )
        )
        .toDF("outcome", "changes")
        .groupBy("outcome")
        .agg(F.sum("changes").alias("change_count"))
        .filter(col("change_count") > 0)
    )


def strict_rule(spec: TableSpec) -> MergeRule:
    """Return the merge rule equivalent to ``merge_strict``. Requires at most one change per key."""
    code = new(spec.operation)
    return MergeRule(
        delete=code == DELETE,
        update=(code == UPDATE) & (new(spec.sequence) >= old(spec.sequence)),
        insert=code == INSERT,
    )


def latest_per_batch(changes: DataFrame, spec: TableSpec, batch: Column) -> DataFrame:
    """Return the latest change per non-null key and batch, adding the batch as ``_batch``."""
    keyed = (
        conform_bronze(changes, spec.columns)
        .filter(has_non_null_key(spec.keys))
        .withColumn(BATCH, batch)
    )
    return max_row_per_key(keyed, [*spec.keys, BATCH], spec.order)


def compute_net_changes(
    stored: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Collapse multiple batches into one net change per key.

    Requires at most one change per key and ``_batch``. ``_may_write`` is true only for keys that
    exist after the last batch.
    """
    marked = mark_write_candidates(union_stored_and_changes(stored, changes), spec)
    return max_row_per_key(marked, spec.keys, [MAY_WRITE, *write_precedence(spec)])


def net_change_rule() -> MergeRule:
    """Return the merge rule for the output of ``compute_net_changes``."""
    return MergeRule(delete=~new(MAY_WRITE).eqNullSafe(True), insert=new(MAY_WRITE))


def mark_write_candidates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the ``_may_write`` flag to a union of stored rows and multiple batches of changes.

    Rows before a key's last delete have no effect. The first insert after it creates the row, and
    later inserts are ignored. That insert and any later updates with a non-null sequence are
    flagged. Updates never lower the sequence, so the flagged row that ranks highest by
    ``write_precedence`` is the final row. A stored row is treated as an insert before all batches.
    A hot key that appears in many batches is split across several tasks.
    """
    code = when(col(IS_CHANGE), col(spec.operation)).otherwise(INSERT)
    position = struct(IS_CHANGE, BATCH)
    is_unsequenced = col(spec.sequence).isNull()
    annotations = {
        "_last_delete": max_overall(when(code == DELETE, position)),
        "_insert_before": max_before(when(code == INSERT, position)),
    }

    def is_after_last_delete(pos: Column) -> Column:
        return pos.isNotNull() & coalesce(pos > col("_last_delete"), lit(True))

    row_exists = is_after_last_delete(col("_insert_before"))
    is_write = when(row_exists, (code == UPDATE) & ~is_unsequenced).otherwise(
        code == INSERT
    )
    return (
        annotate_histories(df, spec.keys, [IS_CHANGE, BATCH], annotations)
        .withColumns(
            {
                MAY_WRITE: is_after_last_delete(position) & is_write,
                _UNSEQUENCED: is_unsequenced,
            }
        )
        .drop(*annotations)
    )


def write_precedence(spec: TableSpec) -> list[str]:
    """Return the columns that order a key's write candidates, with the final write highest.

    A row with a null sequence ranks highest, because no update can replace it.
    """
    return [_UNSEQUENCED, spec.sequence, IS_CHANGE, BATCH]


def _outcome(code: Column, is_stored: Column, is_current: Column) -> Column:
    """Return the merge outcome of a key's latest change, as listed in the module docstring."""
    matched = (
        when(code == INSERT, "insert_ignored")
        .when(code == DELETE, "deleted")
        .when(code == UPDATE, when(is_current, "updated").otherwise("stale_update"))
    )
    unmatched = (
        when(code == INSERT, "inserted")
        .when(code == DELETE, "delete_without_row")
        .when(code == UPDATE, "update_without_row")
    )
    return coalesce(when(is_stored, matched).otherwise(unmatched), lit("unknown_code"))


def _offered(changes: DataFrame, spec: TableSpec) -> DataFrame:
    return cast_to_target_types(
        latest_changes(conform_bronze(changes, spec.columns), spec), spec
    )


def _join_to_stored(
    latest: DataFrame, stored: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    """Join each key's change to its stored row, reusing the shuffle from deduplication."""
    outcome = _outcome(
        code=new(spec.operation),
        is_stored=old(spec.keys[0]).isNotNull(),
        is_current=new(spec.sequence) >= old(spec.sequence),
    )
    join_condition = [new(key) == old(key) for key in spec.keys]
    joined = latest.alias("new").join(stored.alias("old"), join_condition, how)
    return joined.withColumn(_OUTCOME, outcome)
