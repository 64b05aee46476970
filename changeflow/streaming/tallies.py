"""Aggregates maintained incrementally from the change stream.

Each micro-batch is reduced to partial aggregates, which are merged into a table along with the
batch ID so that no batch is counted twice. All state is stored in tables: late-arriving rows are
never dropped, and old bronze rows are never reread.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from changeflow.functions.clock import calendar_day
from changeflow.operators import sequenced
from changeflow.operators.expectations import Rules, rule_metrics
from changeflow.operators.latest import max_row_per_key
from changeflow.operators.merge import addition_rule, filter_matching_keys, upsert_rule
from changeflow.plans.targets import SequencedTarget
from changeflow.session import cached
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.lakehouse import Lakehouse, TableName
from changeflow.sources.versions import StreamBatch
from changeflow.spec import INGESTION_TIME, TableSpec
from changeflow.streaming.drain import Subscription

_WEIGHT = "_weight"


def aggregate_changes(
    lake: Lakehouse,
    source: TableName,
    target: TableName,
    groups: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> KeyedTable:
    """Aggregate new bronze rows, add the results to the target, then stop.

    ``summarize`` must group rows by ``groups`` and return additive aggregates.
    """
    subscription = Subscription(lake, source, target)
    table = lake.keyed(target, groups, nullable_keys=True)
    table.create(dict(summarize(subscription.changes).dtypes))

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        _merge_aggregates(table, summarize(batch_df), batch)

    subscription.drain(subscription.changes, process_batch)
    return table


def track_expectations(
    lake: Lakehouse, source: TableName, target: TableName, rules: Rules
) -> KeyedTable:
    """Count how many rows pass and fail each rule per ``ingestion_day``."""

    def compute_daily_metrics(df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("ingestion_day", calendar_day(INGESTION_TIME))
        return rule_metrics(dated_df, rules, "ingestion_day")

    return aggregate_changes(
        lake, source, target, ["ingestion_day", "rule_name"], compute_daily_metrics
    )


def tally_current_rows(
    lake: Lakehouse,
    source: TableName,
    target: TableName,
    spec: TableSpec,
    groups: Sequence[str],
    summarize: Callable[[DataFrame, str], DataFrame],
) -> KeyedTable:
    """Maintain aggregates over a feed's current rows, retracting updated and deleted values.

    ``summarize`` receives target rows and the name of a weight column, which is 1 for newly
    current rows and -1 for retracted rows. Groups with no remaining rows are removed.
    """
    subscription = Subscription(lake, source, target)
    changes_df = sequenced.cast_changes(subscription.changes, spec)
    totals_table = lake.keyed(target, groups, nullable_keys=True)
    totals_table.create(
        dict(summarize(changes_df.withColumn(_WEIGHT, lit(1)), _WEIGHT).dtypes)
    )
    state = SequencedTarget(lake, target.companion("state"), spec)
    state.create()
    order_columns = sequenced.state_order(spec)

    def process_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        versions_df = sequenced.to_valid_state_rows(batch_df, spec)
        with cached(
            max_row_per_key(versions_df, spec.keys, order_columns)
        ) as latest_df:
            # Update the totals first, because retractions are computed from the previous state.
            deltas_df = _compute_weighted_deltas(
                filter_matching_keys(state.table.read(), latest_df, spec.keys),
                latest_df,
                spec,
            )
            _merge_aggregates(totals_table, summarize(deltas_df, _WEIGHT), batch)
            state.table.merge(latest_df, upsert_rule(order_columns), batch)

    subscription.drain(changes_df, process_batch)
    return totals_table


def _merge_aggregates(
    table: KeyedTable, aggregates_df: DataFrame, batch: StreamBatch
) -> None:
    with cached(aggregates_df):
        table.merge(
            aggregates_df, addition_rule(aggregates_df.drop(*table.keys).columns), batch
        )


def _compute_weighted_deltas(
    state_df: DataFrame, latest_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return newly current rows with weight 1, and replaced or deleted rows with weight -1."""

    def prepare_join_side(df: DataFrame, alias: str, weight: int) -> DataFrame:
        row_image = struct(
            *spec.target_columns, sequenced.DELETED, lit(weight).alias(_WEIGHT)
        )
        rank = struct(*sequenced.state_order(spec))
        return df.select(
            *spec.keys, row_image.alias(alias), rank.alias(f"{alias}_rank")
        )

    return (
        prepare_join_side(latest_df, "new", 1)
        .join(prepare_join_side(state_df, "old", -1), list(spec.keys), "left")
        .filter(col("old").isNull() | (col("new_rank") > col("old_rank")))
        .select(inline(array("new", "old")))
        .filter(~col(sequenced.DELETED))
    )
