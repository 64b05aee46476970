"""Point-in-time rebuilds, rollbacks and full version history, recomputed from bronze."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, when, zeroifnull

from changeflow.operators import sequenced
from changeflow.operators.conform import conform
from changeflow.operators.histories import annotate_histories, lead_value, sum_before
from changeflow.operators.latest import (
    max_row_per_key,
    has_non_null_key,
    latest_changes,
)
from changeflow.operators.merge import MergeRule, new, old, upsert_rule
from changeflow.operators.records import conform_bronze
from changeflow.operators.sequenced import is_delete
from changeflow.operators.snapshots import business_columns
from changeflow.plans.targets import SequencedTarget, StrictTarget
from changeflow.session import cached
from changeflow.sources.lakehouse import Lakehouse, TableName
from changeflow.sources.logs import ChangeLog, TimeRange
from changeflow.spec import TableSpec

MAX_BROADCAST_KEYS = 2_000_000

_TAINTED, _FOUND = "_tainted", "_found"


class LaterChangesError(ValueError):
    """Raised when a restore would discard changes that the table's job will not reprocess."""


def rebuild_silver(
    lake: Lakehouse,
    source: TableName,
    target: TableName,
    spec: TableSpec,
    as_of: datetime | None = None,
    *,
    discard_later: bool = False,
) -> None:
    """Rebuild the target from bronze, optionally up to ``as_of``, and commit it as a new version.

    A sequenced target retains its seed rows and tombstones, and excludes withdrawn deliveries.

    An existing table's job never reprocesses bronze. A past state must therefore be restored to a
    new target, unless ``discard_later`` allows losing the changes processed since ``as_of``.
    """
    bronze = lake.source(source)
    table = lake.keyed(target, spec.keys)
    check_later_changes = as_of and table.exists() and not discard_later
    if check_later_changes and (bronze.last_ingestion() or as_of) > as_of:
        raise LaterChangesError(
            f"{target} would lose the changes after {as_of} for good"
        )
    changes = bronze.read(TimeRange(until=as_of))
    if table.exists() and sequenced.DELETED in table.version().columns:
        silver = SequencedTarget(lake, target, spec)
        valid = silver.without_withdrawn(silver.completed(changes))
        table.overwrite(
            sequenced.merge_sequenced(silver.read_seed(), valid, silver.spec)
        )
    else:
        silver = StrictTarget(lake, target, spec)
        table.overwrite(sequenced.current_rows(silver.completed(changes), silver.spec))


def plan_rollback_repairs(
    changes: DataFrame,
    spec: TableSpec,
    is_withdrawn: Column,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the repairs that roll back the changes matching ``is_withdrawn`` in a sequenced table.

    Each affected key gets one row, with a ``repair`` action (``remove``, ``restore`` or
    ``replace``) and its values after the rollback. Reads only the log and writes nothing.
    """
    keys = list(spec.keys)
    keyed = conform_bronze(changes, spec.columns).filter(has_non_null_key(keys))
    withdrawn = keyed.filter(is_withdrawn)
    retained = keyed.filter(~is_withdrawn.eqNullSafe(True))
    retained = _prefilter_by_keys(retained, withdrawn.select(*keys), max_broadcast_keys)

    def get_latest_as_struct(df: DataFrame, alias: str) -> DataFrame:
        row = when(~is_delete(spec), struct(*spec.target_columns).dropFields(*keys))
        ranked_row = struct(struct(*spec.order).alias("rank"), row.alias("row"))
        return latest_changes(df, spec).select(*keys, ranked_row.alias(alias))

    before = col("bad.row")
    after = col("good.row")
    repair = (
        when(after.isNull(), "remove")
        .when(before.isNull(), "restore")
        .otherwise("replace")
    )
    repairs = (
        get_latest_as_struct(withdrawn, "bad")
        .join(get_latest_as_struct(retained, "good"), keys, "left")
        .filter(col("good").isNull() | (col("bad.rank") > col("good.rank")))
        .filter(before.isNotNull() | after.isNotNull())
        .select(*keys, "good.row.*", repair.alias("repair"))
    )
    return conform(repairs, spec.target_columns | {"repair": "string"})


def roll_back(
    bronze: ChangeLog,
    silver: SequencedTarget,
    is_withdrawn: Column,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> None:
    """Atomically roll back the changes in silver whose lineage matches ``is_withdrawn``.

    Each row or tombstone written by such a change reverts to the key's latest remaining change or
    its seed row, and is deleted if neither exists. The withdrawn deliveries are recorded first, so
    that neither the flow nor a rebuild reapplies them. Bronze is not modified.
    """
    silver.create()
    spec = silver.spec
    keys = list(spec.keys)
    order = sequenced.state_order(spec)
    changes = sequenced.cast_changes(silver.completed(bronze.read()), spec)
    all_rows = changes.unionByName(silver.read_seed(), allowMissingColumns=True)
    with cached(
        all_rows.filter(is_withdrawn).select(*silver.withdrawn.keys).distinct()
    ) as deliveries:
        silver.withdrawn.create(dict(deliveries.dtypes))
        silver.withdrawn.merge(deliveries, upsert_rule())

    affected = (
        silver.table.read()
        .filter(is_withdrawn)
        .select(*keys, struct(*order).alias(_TAINTED))
    )
    valid = sequenced.to_valid_state_rows(silver.without_withdrawn(changes), spec)
    retained = valid.unionByName(silver.read_seed())
    candidates = _prefilter_by_keys(
        retained, affected.select(*keys), max_broadcast_keys
    )
    replacements = max_row_per_key(candidates, keys, order)
    # The flow may concurrently update an affected row before this merge commits.
    is_unchanged = struct(*map(old, order)) == new(_TAINTED)
    rule = MergeRule(
        delete=is_unchanged & new(_FOUND).isNull(), update=is_unchanged, insert=False
    )
    with cached(
        affected.join(replacements.withColumn(_FOUND, lit(True)), keys, "left")
    ) as repairs:
        silver.table.merge(repairs, rule)


def _prefilter_by_keys(
    changes: DataFrame, keys_df: DataFrame, max_broadcast_keys: int
) -> DataFrame:
    """Filter changes to the given keys with a broadcast semi join, if there are few enough keys.

    Otherwise return the changes unfiltered. The caller deduplicates them by key before joining, so
    a hot key cannot skew a shuffle join.
    """
    if keys_df.count() > max_broadcast_keys:
        return changes
    return changes.join(broadcast(keys_df.distinct()), keys_df.columns, "left_semi")


def build_version_history(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Build an SCD Type 2 history of every key, with validity intervals based on the sequence.

    A delete closes the previous version without opening a new one. Changes with the same key and
    sequence are deduplicated to the latest.
    """
    version_keys = [*spec.keys, spec.sequence]
    versions = annotate_histories(
        conform_bronze(changes, spec.columns).filter(has_non_null_key(version_keys)),
        spec.keys,
        [spec.sequence],
        {
            "valid_to": lead_value(col(spec.sequence)),
            "earlier_versions": sum_before((~is_delete(spec)).cast("int")),
        },
        reduce=lambda df: max_row_per_key(df, version_keys, spec.order),
    )
    payload = {
        name: sql_type
        for name, sql_type in business_columns(spec).items()
        if name not in version_keys
    }
    return versions.filter(~is_delete(spec)).select(
        *spec.keys,
        col(spec.sequence).alias("valid_from"),
        "valid_to",
        (zeroifnull("earlier_versions") + 1).alias("version_no"),
        col("valid_to").isNull().alias("is_current"),
        *(col(name).try_cast(sql_type) for name, sql_type in payload.items()),
    )
