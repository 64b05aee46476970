"""Checks that each key's change history conforms to the feed's CDC protocol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
)

from changeflow.functions.clock import (
    EPOCH,
    timestamp_ntz_literal,
    whole_seconds_between,
)
from changeflow.operators.copies import fold_copies, explode_duplicates
from changeflow.operators.histories import (
    annotate_histories,
    lead_value,
    max_before,
    lag_value,
)
from changeflow.operators.latest import has_non_null_key
from changeflow.operators.strict import classify_operation
from changeflow.spec import (
    DELETE,
    INGESTION_TIME,
    LINEAGE,
    SOURCE_FILE,
    UPDATE,
    TableSpec,
)

START = "start"

# Valid transitions between consecutive operations on a key.
EXPECTED_TRANSITIONS = ("start>I", "I>U", "I>D", "U>U", "U>D", "D>I")


def find_late_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Find changes that arrived after a newer version of their key, and how far behind they were.

    Rows with the same ingestion time are ordered by ascending sequence, so they are never late
    relative to each other.
    """
    sequence = col(spec.sequence)
    max_seen = col("newest_known")
    version_key = [*spec.keys, spec.sequence]
    annotated = annotate_histories(
        changes.filter(has_non_null_key(version_key)).select(
            *version_key, spec.operation, *LINEAGE
        ),
        spec.keys,
        [INGESTION_TIME, spec.sequence, spec.operation, SOURCE_FILE],
        {"newest_known": max_before(sequence)},
        reduce=fold_copies,
    )
    late_changes = explode_duplicates(annotated.filter(sequence < max_seen))
    return late_changes.withColumn(
        "behind_seconds", whole_seconds_between(sequence, max_seen)
    )


def find_sequence_conflicts(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys with conflicting changes for the same sequence value.

    ``decides_state`` flags conflicts at the key's highest sequence. ``settled_by_arrival`` flags
    conflicts with a single variant at their latest ingestion time.
    """
    version_key = [*spec.keys, spec.sequence]
    groups = annotate_histories(
        changes.filter(has_non_null_key(spec.keys)),
        spec.keys,
        [spec.sequence],
        {"next_group": lead_value(lit(True))},
        reduce=lambda df: _count_variants(df, version_key, spec),
    )
    is_latest = col("next_group").isNull().alias("decides_state")
    return groups.filter(col("variant_count") > 1).select(
        *version_key,
        "change_count",
        "variant_count",
        "has_delete",
        is_latest,
        "settled_by_arrival",
    )


def _count_variants(
    changes: DataFrame, version_key: list[str], spec: TableSpec
) -> DataFrame:
    variant_cols = [*_payload(spec), spec.operation]
    variant = struct(*variant_cols)
    arrival = col("arrival")
    # The max and min variants at the latest ingestion time are equal only if there is just one.
    max_variant = F.max(struct(arrival, variant.alias("variant")))["variant"]
    min_variant = F.min(
        struct(timestamp_ntz_literal(EPOCH) - arrival, variant.alias("variant"))
    )["variant"]
    return (
        changes.groupBy(*version_key, *variant_cols)
        .agg(count("*").alias("changes"), F.max(INGESTION_TIME).alias("arrival"))
        .groupBy(*version_key)
        .agg(
            F.sum("changes").alias("change_count"),
            count("*").alias("variant_count"),
            bool_or(col(spec.operation).eqNullSafe(DELETE)).alias("has_delete"),
            (max_variant == min_variant).alias("settled_by_arrival"),
        )
    )


def transition_counts(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Count occurrences and distinct keys for each transition between operation types."""
    operation_type = classify_operation(spec)
    transitions = _with_previous_value(changes, spec, operation_type).select(
        *spec.keys,
        coalesce("predecessor", lit(START)).alias("previous_kind"),
        operation_type.alias("next_kind"),
    )
    is_expected = concat_ws(">", "previous_kind", "next_kind").isin(
        *EXPECTED_TRANSITIONS
    )
    return (
        transitions.groupBy("previous_kind", "next_kind", *spec.keys)
        .count()
        .groupBy("previous_kind", "next_kind")
        .agg(F.sum("count").alias("transition_count"), count("*").alias("key_count"))
        .withColumn("is_expected", is_expected)
    )


def count_updates_by_changed_columns(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Count updates per set of ``changed_columns``, and how many overwrite a value with null."""
    payload_cols = _payload(spec)
    previous = col("predecessor")
    changed_cols = [
        when(~previous[name].eqNullSafe(col(name)), name) for name in payload_cols
    ]
    nulled_flags = [
        previous[name].isNotNull() & col(name).isNull() for name in payload_cols
    ]
    return (
        _with_previous_value(changes, spec, struct(*payload_cols))
        .filter((col(spec.operation) == UPDATE) & previous.isNotNull())
        .groupBy(concat_ws(",", *changed_cols).alias("changed_columns"), *spec.keys)
        .agg(
            count("*").alias("updates"),
            count_if(array_contains(array(*nulled_flags), True)).alias("nulling"),
        )
        .groupBy("changed_columns")
        .agg(
            F.sum("updates").alias("update_count"),
            count("*").alias("key_count"),
            F.sum("nulling").alias("nulling_updates"),
        )
    )


def _payload(spec: TableSpec) -> list[str]:
    excluded_cols = {*spec.keys, spec.sequence, spec.operation, *LINEAGE}
    return [name for name in spec.columns if name not in excluded_cols]


def _with_previous_value(
    changes: DataFrame, spec: TableSpec, value: Column
) -> DataFrame:
    """Deduplicate changes and add ``value`` from the key's previous change as ``predecessor``."""
    keyed = changes.filter(has_non_null_key(spec.keys)).select(*spec.keys, *spec.order)
    annotations = {"predecessor": lag_value(value)}
    return annotate_histories(
        keyed, spec.keys, spec.order, annotations, lambda df: df.distinct()
    )
