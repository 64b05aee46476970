"""Audits of merge inputs, unapplied changes and differences between merge strategies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from changeflow.operators.latest import (
    max_row_per_key,
    has_non_null_key,
    latest_changes,
)
from changeflow.operators.merge import IS_CHANGE
from changeflow.operators.sequenced import is_delete
from changeflow.operators.strict import (
    MAY_WRITE,
    latest_per_batch,
    mark_write_candidates,
    write_precedence,
)
from changeflow.spec import (
    DELETE,
    INSERT,
    LINEAGE,
    OPERATION_CODES,
    SOURCE_FILE,
    TableSpec,
)


def operation_counts(changes: DataFrame, spec: TableSpec, batch_col: str) -> DataFrame:
    """Count changes by batch and operation code after deduplicating each batch."""
    return (
        max_row_per_key(changes, [batch_col, *spec.keys], spec.order)
        .groupBy(batch_col, spec.operation)
        .agg(count("*").alias("change_count"))
        .withColumn(
            "batch_total", F.sum("change_count").over(Window.partitionBy(batch_col))
        )
    )


def flag_null_key_batches(
    changes: DataFrame, spec: TableSpec, batch_col: str
) -> DataFrame:
    """Flag the batches that a merge enforcing non-null keys would reject.

    Null-key changes are deduplicated like any others, and only an insert violates the constraint.
    """
    has_null_key = ~has_non_null_key(spec.keys)
    operation = col(spec.operation)
    batch_counts = changes.groupBy(batch_col).agg(
        count("*").alias("row_count"), count_if(has_null_key).alias("null_key_rows")
    )
    null_key_operations = (
        max_row_per_key(
            changes.filter(has_null_key), [batch_col, *spec.keys], spec.order
        )
        .groupBy(batch_col)
        .agg(
            max_by(operation, struct(*spec.order)).alias("offered_operation"),
            bool_or(operation == INSERT).alias("refused"),
        )
    )
    return batch_counts.join(null_key_operations, batch_col, "left").fillna(
        {"refused": False}
    )


def find_unapplied_changes(
    stored: DataFrame, processed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Find keys whose latest change in ``processed`` isn't reflected in ``stored``.

    The ``finding`` is ``missing`` or ``stale`` for an insert or update, and ``undeleted`` for a
    delete. Changes with a null sequence or an unknown operation code can never be applied and
    are excluded.
    """
    operation = col(spec.operation)
    sequence = col(spec.sequence)
    valid_changes = processed.filter(
        sequence.isNotNull() & operation.isin(*OPERATION_CODES)
    )
    stored_name = f"stored_{spec.sequence}"
    target = stored.select(
        *spec.keys, sequence.alias(stored_name), lit(True).alias("is_stored")
    )

    stored_sequence = col(stored_name)
    is_stored = col("is_stored").isNotNull()
    is_undeleted = is_stored & (
        stored_sequence.isNull() | (stored_sequence <= sequence)
    )
    finding = (
        when(operation == DELETE, when(is_undeleted, "undeleted"))
        .when(~is_stored, "missing")
        .when(stored_sequence.isNull() | (stored_sequence < sequence), "stale")
    )
    return (
        latest_changes(valid_changes, spec)
        .join(target, list(spec.keys), "left")
        .select(
            *spec.keys,
            finding.alias("finding"),
            operation,
            sequence,
            *LINEAGE,
            stored_sequence,
        )
        .filter(col("finding").isNotNull())
    )


def compare_merge_strategies(
    changes: DataFrame, spec: TableSpec, batch: Column
) -> DataFrame:
    """Find keys whose final state differs between per-``batch`` strict merges and a sequenced merge.

    Both outcomes are derived from the latest change per key and batch, so the change log is read
    once and no join is needed.
    """
    version = struct(spec.sequence, *LINEAGE)
    outcomes = {
        "strict": max_by(
            version, when(col(MAY_WRITE), struct(*write_precedence(spec)))
        ),
        "sequenced": max_by(when(~is_delete(spec), version), struct(*spec.order)),
    }
    strict, sequenced = map(col, outcomes)
    difference = (
        when(sequenced.isNull(), "strict_only")
        .when(strict.isNull(), "sequenced_only")
        .otherwise("other_version")
    )
    details = [
        col(strategy)[name].alias(f"{strategy}_{name.lstrip('_')}")
        for strategy in outcomes
        for name in (spec.sequence, SOURCE_FILE)
    ]
    deduplicated = latest_per_batch(changes, spec, batch).withColumn(
        IS_CHANGE, lit(True)
    )
    return (
        mark_write_candidates(deduplicated, spec)
        .groupBy(*spec.keys)
        .agg(*(outcome.alias(strategy) for strategy, outcome in outcomes.items()))
        .filter(~strict.eqNullSafe(sequenced))
        .select(*spec.keys, difference.alias("difference"), *details)
    )
