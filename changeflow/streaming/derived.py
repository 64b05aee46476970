"""Cleaned feeds derived from the raw change stream.

Each job stores its state in a table, which is filtered to the micro-batch's keys at scan time.
Shuffle size therefore scales with the batch rather than the full history. State never expires, so
late-arriving changes are never dropped. Output is committed before state and both record the batch
ID, so a crash at any point neither loses nor duplicates rows.

"First" and "previous" refer to ingestion order, so the source must deliver each ingestion run in
full and in order, as a bronze table does.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from changeflow.functions.clock import whole_seconds_between
from changeflow.operators import sequenced
from changeflow.operators.histories import annotate_histories, max_before
from changeflow.operators.latest import (
    max_row_per_key,
    has_non_null_key,
    min_row_per_key,
)
from changeflow.operators.merge import (
    IS_CHANGE,
    filter_matching_keys,
    union_stored_and_changes,
    filter_new_keys,
    upsert_rule,
)
from changeflow.operators.records import conform_bronze
from changeflow.plans.targets import SequencedTarget
from changeflow.session import cached
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.lakehouse import Lakehouse, TableName
from changeflow.sources.logs import LogTable
from changeflow.sources.versions import StreamBatch
from changeflow.spec import DELETE, INGESTION_TIME, INSERT, LINEAGE, TableSpec
from changeflow.streaming.drain import Subscription


def drop_redeliveries(
    lake: Lakehouse, source: TableName, target: TableName, spec: TableSpec
) -> LogTable:
    """Append deduplicated changes, keeping the lineage of each change's first delivery.

    The output table also serves as the deduplication state.
    """
    dedup_columns = [name for name in spec.columns if name not in LINEAGE]
    subscription = Subscription(lake, source, target)
    output = lake.log(target)
    output.create(spec.columns)

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        with cached(
            min_row_per_key(batch_df, dedup_columns, list(LINEAGE))
        ) as deduplicated_df:
            output.append(
                filter_new_keys(deduplicated_df, output.read(), dedup_columns), batch
            )

    subscription.drain(
        conform_bronze(subscription.changes, spec.columns), process_batch
    )
    return output


def publish_effects(
    lake: Lakehouse,
    source: TableName,
    target: TableName,
    spec: TableSpec,
    tracked: Sequence[str],
) -> LogTable:
    """Append the net change per key and ingestion run, using sequenced merge semantics.

    Each row has the key, the run's ``_ingestion_time``, the ``effect`` (insert, update or delete),
    the latest sequence value, and ``old_<name>`` and ``new_<name>`` for each ``tracked`` column.
    """
    target_schema = spec.target_columns
    output = lake.log(target)
    output.create(
        {name: target_schema[name] for name in (*spec.keys, INGESTION_TIME)}
        | {"effect": "string", spec.sequence: target_schema[spec.sequence]}
        | {
            f"{prefix}_{name}": target_schema[name]
            for name in tracked
            for prefix in ("old", "new")
        }
    )
    state = SequencedTarget(lake, target.companion("state"), spec)
    state.create()
    order_columns = sequenced.state_order(spec)

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        with cached(
            max_row_per_key(batch_df, [*spec.keys, INGESTION_TIME], order_columns)
        ) as per_run_df:
            history_df = union_stored_and_changes(
                filter_matching_keys(state.table.read(), per_run_df, spec.keys),
                per_run_df,
            )
            output.append(_compute_merge_effects(history_df, spec, tracked), batch)
            with cached(
                max_row_per_key(per_run_df, spec.keys, order_columns)
            ) as latest_df:
                state.table.merge(latest_df, upsert_rule(order_columns), batch)

    subscription = Subscription(lake, source, target)
    subscription.drain(
        sequenced.to_valid_state_rows(
            sequenced.cast_changes(subscription.changes, spec), spec
        ),
        process_batch,
    )
    return output


def _compute_merge_effects(
    history_df: DataFrame, spec: TableSpec, tracked: Sequence[str]
) -> DataFrame:
    """Compare each run's latest change with the top-ranked previous version, stored or incoming."""
    rank = struct(*sequenced.state_order(spec))
    is_live = sequenced.is_live()
    version = struct(rank.alias("rank"), is_live.alias("live"), *tracked)
    history_df = annotate_histories(
        history_df,
        spec.keys,
        [IS_CHANGE, INGESTION_TIME],
        {"_best": max_before(version)},
    )
    previous = col("_best")
    was_live = previous["live"].eqNullSafe(True)
    effect = when(~was_live, "insert").when(is_live, "update").otherwise("delete")
    value_columns = []
    for name in tracked:
        value_columns.append(when(was_live, previous[name]).alias(f"old_{name}"))
        value_columns.append(when(is_live, col(name)).alias(f"new_{name}"))
    is_newer_change = col(IS_CHANGE) & (previous.isNull() | (rank > previous["rank"]))
    return history_df.filter(is_newer_change & (was_live | is_live)).select(
        *spec.keys,
        INGESTION_TIME,
        effect.alias("effect"),
        spec.sequence,
        *value_columns,
    )


def match_quick_deletes(
    lake: Lakehouse,
    source: TableName,
    target: TableName,
    spec: TableSpec,
    within: timedelta,
) -> KeyedTable:
    """Match each delete to its key's latest preceding insert, if the gap is at most ``within``.

    Events may arrive out of order. A late-arriving insert closer to the delete updates the match.
    """
    subscription = Subscription(lake, source, target)
    operation = col(spec.operation)
    events_df = (
        conform_bronze(subscription.changes, spec.columns)
        .filter(
            has_non_null_key([*spec.keys, spec.sequence])
            & operation.isin(INSERT, DELETE)
        )
        .select(
            *spec.keys,
            col(spec.sequence).alias("at"),
            (operation == DELETE).alias("is_delete"),
        )
    )
    events_table = lake.keyed(target.companion("marks"), events_df.columns)
    events_table.create(dict(events_df.dtypes))
    matches_table = lake.keyed(target, [*spec.keys, "deleted_at"])
    time_columns = dict.fromkeys(
        ["deleted_at", "inserted_at"], spec.columns[spec.sequence]
    )
    matches_table.create(
        {k: spec.columns[k] for k in spec.keys}
        | time_columns
        | {"seconds_alive": "bigint"}
    )

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        with cached(batch_df.distinct()) as new_events_df:
            history_df = union_stored_and_changes(
                filter_matching_keys(events_table.read(), new_events_df, spec.keys),
                new_events_df,
            )
            with cached(
                _find_new_as_of_matches(history_df, spec, within).distinct()
            ) as matches_df:
                matches_table.merge(matches_df, upsert_rule(["inserted_at"]), batch)
            events_table.merge(new_events_df, upsert_rule(), batch)

    subscription.drain(events_df, process_batch)
    return matches_table


def _find_new_as_of_matches(
    events_df: DataFrame, spec: TableSpec, within: timedelta
) -> DataFrame:
    """Run an as-of join of deletes to inserts, using a running maximum to avoid building pairs."""
    insert_event = when(~col("is_delete"), struct("at", IS_CHANGE))
    order_columns = ["at", "is_delete", IS_CHANGE]
    deleted_at = col("at")
    inserted_at = col("last_insert.at")
    return (
        annotate_histories(
            events_df,
            spec.keys,
            order_columns,
            {"last_insert": max_before(insert_event)},
        )
        .filter(col("is_delete") & (deleted_at - inserted_at <= lit(within)))
        .filter(col(IS_CHANGE) | col(f"last_insert.{IS_CHANGE}"))
        .select(
            *spec.keys,
            deleted_at.alias("deleted_at"),
            inserted_at.alias("inserted_at"),
            whole_seconds_between(inserted_at, deleted_at).alias("seconds_alive"),
        )
    )
