"""Key-based merges, and merge rules that don't depend on operation codes.

When the change batch is broadcast, the target is never shuffled, regardless of its size. Larger
batches require one shuffle of the target, which also clusters it by key.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, first, lit, struct, when

from changeflow.functions.names import quoted
from changeflow.functions.sizes import estimate_size_bytes
from changeflow.operators.latest import has_non_null_key

IS_CHANGE = "_is_change"
# Spark collects each broadcast on the driver and retains it for a while. A merge creates several
# broadcasts, and concurrent jobs share the driver's memory.
MAX_BROADCAST_BYTES = 16 * 2**20


class MergeRule(NamedTuple):
    """SQL MERGE clauses as conditions on ``old`` and ``new`` columns. Null is treated as false.

    Attributes:
        delete: Condition for deleting a matched target row.
        update: Condition for updating a matched target row that isn't deleted.
        insert: Condition for inserting a change that matches no target row.
        values: Per-column update expressions that override the change's values.
    """

    delete: Column | bool = False
    update: Column | bool = True
    insert: Column | bool = True
    values: Mapping[str, Column] = {}


def old(name: str) -> Column:
    """Reference a column of the target row."""
    return col(f"old.{quoted(name)}")


def new(name: str) -> Column:
    """Reference a column of the incoming change."""
    return col(f"new.{quoted(name)}")


def upsert_rule(precedence: Sequence[str] = ()) -> MergeRule:
    """Build a rule that upserts each change unless the target row ranks higher by ``precedence``."""
    if not precedence:
        return MergeRule()
    return MergeRule(
        update=struct(*map(new, precedence)) >= struct(*map(old, precedence))
    )


def addition_rule(measures: Sequence[str]) -> MergeRule:
    """Build a rule that adds incoming measures to the target's and drops all-zero results."""
    sums = {
        name: coalesce(old(name) + new(name), old(name), new(name)) for name in measures
    }
    return MergeRule(
        delete=~reduce(or_, (total != 0 for total in sums.values())).eqNullSafe(True),
        insert=reduce(or_, (new(name) != 0 for name in measures)),
        values=sums,
    )


def build_merge_parts(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    rule: MergeRule,
    broadcast: bool = False,
    null_safe: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the target rows after updates and deletes, and the rows to insert.

    ``changes`` must have at most one row per key. Set ``broadcast`` only after measuring its size.
    With ``null_safe``, null keys match each other.
    """
    maybe_broadcast = F.broadcast if broadcast else lambda df: df
    join_condition = _join_condition(keys, null_safe)
    flagged_changes = maybe_broadcast(changes.withColumn(IS_CHANGE, lit(True))).alias(
        "new"
    )
    is_matched = new(IS_CHANGE).isNotNull()
    merged_columns = [
        _merged_column(name, is_matched, rule).alias(name) for name in target.columns
    ]
    updated_target = (
        target.alias("old")
        .join(flagged_changes, join_condition, "left")
        .filter(~(is_matched & rule.delete).eqNullSafe(True))
        .select(*merged_columns)
    )
    matched_keys = _join_old_new(
        target.select(*map(quoted, keys)),
        maybe_broadcast(changes),
        join_condition,
        "left_semi",
    )
    insert_candidates = changes.alias("new").filter(lit(rule.insert))
    inserts = _join_old_new(
        insert_candidates, maybe_broadcast(matched_keys), join_condition, "left_anti"
    )
    return updated_target, inserts.select(*map(quoted, target.columns))


def merge_by_range(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    rule: MergeRule,
    num_partitions: int | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Merge changes into the target, producing partitions that are disjoint, sorted key ranges.

    The result contains the rows of both ``build_merge_parts`` outputs. A join would need a hash
    shuffle followed by a range shuffle; here the range shuffle alone co-locates each change with
    its target row. Without ``num_partitions``, adaptive query execution sizes the partitions.
    """
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    key_columns = list(key_aliases.values())

    def pack_rows(df: DataFrame, side: str) -> DataFrame:
        return df.select(*map(quoted, keys), struct("*")).toDF(*key_columns, side)

    combined_df = pack_rows(target, "old").unionByName(
        pack_rows(changes, "new"), allowMissingColumns=True
    )
    partitioned_df = (
        combined_df.repartitionByRange(num_partitions, *key_columns)
        if num_partitions
        else combined_df.repartitionByRange(*key_columns)
    )
    key_window = Window.partitionBy(*key_columns)
    is_target = col("old").isNotNull()
    change = coalesce("new", first("new", ignorenulls=True).over(key_window))
    paired_df = partitioned_df.withColumns(
        {"new": change, "_known": bool_or(is_target).over(key_window)}
    )
    is_matched = (
        col("_known")
        & col("new").isNotNull()
        & (has_non_null_key(key_columns) | null_safe)
    )
    is_retained = ~(is_matched & rule.delete).eqNullSafe(True)

    def build_output_column(name: str) -> Column:
        if name in key_aliases and name not in rule.values:
            return col(key_aliases[name])
        return when(is_target, _merged_column(name, is_matched, rule)).otherwise(
            new(name)
        )

    retained_df = paired_df.filter(
        when(is_target, is_retained).otherwise(~is_matched & rule.insert)
    )
    return retained_df.select(
        *(build_output_column(name).alias(name) for name in target.columns)
    )


def filter_matching_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose keys appear in a cached batch, using a null-safe semi join.

    If the batch keys are small enough to broadcast, unmatched rows are dropped during the scan.
    """
    batch_keys = batch.select(*map(quoted, keys))
    can_broadcast = estimate_size_bytes(batch_keys) <= MAX_BROADCAST_BYTES
    batch_keys = F.broadcast(batch_keys) if can_broadcast else batch_keys.distinct()
    return _join_old_new(
        target, batch_keys, _join_condition(keys, null_safe=True), "left_semi"
    )


def filter_new_keys(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of a cached batch whose keys aren't in the target, using a null-safe anti join."""
    return _join_old_new(
        batch,
        filter_matching_keys(target, batch, keys),
        _join_condition(keys, null_safe=True),
        "left_anti",
    )


def union_stored_and_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Union target rows and changes, adding an ``_is_change`` flag to distinguish them."""
    return target.withColumn(IS_CHANGE, lit(False)).unionByName(
        changes.withColumn(IS_CHANGE, lit(True)), allowMissingColumns=True
    )


def _merged_column(name: str, is_matched: Column, rule: MergeRule) -> Column:
    return when(is_matched & rule.update, rule.values.get(name, new(name))).otherwise(
        old(name)
    )


def _join_condition(keys: Sequence[str], null_safe: bool) -> Column:
    equality_op = "<=>" if null_safe else "="
    return expr(
        " AND ".join(f"old.{key} {equality_op} new.{key}" for key in map(quoted, keys))
    )


def _join_old_new(
    left_df: DataFrame, right_df: DataFrame, join_condition: Column, how: str
) -> DataFrame:
    return left_df.alias("old").join(right_df.alias("new"), join_condition, how)
