"""Silver target tables, with one class per merge strategy.

Each batch is read once. Its latest changes are cached and used for both the report and the merge,
so counts are exact even when tasks are retried.
"""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changeflow.functions.names import Columns, normalize_schema
from changeflow.functions.sizes import estimate_row_bytes
from changeflow.operators import sequenced, strict
from changeflow.operators.conform import add_missing_columns
from changeflow.operators.expectations import FAILED_RULES, failed_rules
from changeflow.operators.latest import max_row_per_key, has_non_null_key
from changeflow.operators.merge import filter_matching_keys, upsert_rule
from changeflow.operators.records import conform_bronze
from changeflow.session import cached
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.lakehouse import Lakehouse, TableName
from changeflow.sources.versions import SchemaConflictError, StreamBatch
from changeflow.spec import INGESTION_TIME, INSERT, LINEAGE, OPERATION_CODES, TableSpec

logger = logging.getLogger(__name__)

_ROW_COUNT = "_rows"


class NullKeyError(ValueError):
    """Raised when a batch would insert a row with a null key."""


@dataclass(frozen=True)
class StrictOptions:
    """Options for the strict merge.

    Attributes:
        refuse_null_keys: Fail a batch, leaving the target unchanged, if its latest change with a
            null key is an insert. Otherwise null-key changes are reported and skipped.
        load_by_load: Treat each ingestion time as a separate batch, so that the result doesn't
            depend on the job's schedule. This still takes a single pass over the target.
    """

    refuse_null_keys: bool = False
    load_by_load: bool = False


class MergeReport(NamedTuple):
    """Input metrics for one batch of a strict merge.

    Attributes:
        row_count: Total number of changes in the batch.
        null_key_rows: Number of changes skipped because of a null key.
        operations: Number of deduplicated changes per raw operation code.
    """

    row_count: int
    null_key_rows: int
    operations: dict[str | None, int]


class FlowReport(NamedTuple):
    """Input metrics for one batch of a sequenced merge.

    Attributes:
        row_count: Total number of changes in the batch.
        dropped_rows: Number of changes dropped for failing an expectation.
        failures: Number of failing rows per expectation.
    """

    row_count: int
    dropped_rows: int
    failures: dict[str, int]


class _BaseTarget:
    """Base class that pairs a stored table with a spec that tracks its schema evolution."""

    def __init__(
        self, lake: Lakehouse, name: TableName, spec: TableSpec, columns: Columns
    ) -> None:
        self.name = name
        self.table = lake.keyed(name, spec.keys)
        self._declared, self._columns = spec, columns

    @property
    def spec(self) -> TableSpec:
        """The current table spec, including any added columns."""
        return self._declared.with_columns(self._added())

    def create(self) -> None:
        """Create the table with the target schema if it does not exist."""
        self.table.create(self._columns, self._declared.comment)
        if sequenced.DELETED in self._added():
            raise SchemaConflictError(f"{self.name} is kept under the sequenced rules")

    def adopt(self, path: str) -> None:
        """Initialize the target from a Parquet table with the same schema, unless already created."""
        self.table.adopt(path, self._columns, self._declared.comment)

    def add_columns(self, columns: Columns) -> None:
        """Add columns to the table between runs. Subsequent merges populate them by name."""
        self.create()
        self.table.add_columns(
            normalize_schema(
                {name.lower(): sql_type for name, sql_type in columns.items()}
            )
        )

    def completed(self, df: DataFrame) -> DataFrame:
        """Add any of the table's added columns that ``df`` lacks, filled with nulls."""
        return add_missing_columns(df, self._added())

    def _added(self) -> dict[str, str]:
        stored_columns = self.table.version().columns if self.table.exists() else {}
        return {
            name: sql_type
            for name, sql_type in stored_columns.items()
            if name not in self._columns
        }


class StrictTarget(_BaseTarget):
    """A silver table maintained by the strict merge."""

    def __init__(
        self,
        lake: Lakehouse,
        name: TableName,
        spec: TableSpec,
        options: StrictOptions | None = None,
    ) -> None:
        super().__init__(lake, name, spec, spec.target_columns)
        self._options = options or StrictOptions()

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(
        self, changes: DataFrame, batch: StreamBatch | None = None
    ) -> MergeReport:
        """Merge one batch atomically, skipping the write if it has no applicable changes."""
        if self._options.load_by_load:
            return self.replay(changes, col(INGESTION_TIME), batch)
        spec = self.spec

        def write_changes(latest: DataFrame, size_bytes: int) -> None:
            self.table.merge(latest, strict.strict_rule(spec), batch, size_bytes)

        return self._merge(
            conform_bronze(self.completed(changes), spec.columns),
            spec.keys,
            write_changes,
        )

    def replay(
        self, changes: DataFrame, period: Column, batch: StreamBatch | None = None
    ) -> MergeReport:
        """Apply changes as if each ``period`` were merged separately, in ascending order.

        The table is written once, regardless of the number of periods.
        """
        spec = self.spec

        def write_changes(latest: DataFrame, size_bytes: int) -> None:
            with (
                cached(
                    filter_matching_keys(self.table.read(), latest, spec.keys)
                ) as affected,
                cached(
                    strict.compute_net_changes(affected, latest, spec)
                ) as net_changes,
            ):
                self.table.merge(
                    net_changes, strict.net_change_rule(), batch, size_bytes
                )

        batched = conform_bronze(self.completed(changes), spec.columns).withColumn(
            strict.BATCH, period
        )
        return self._merge(batched, [*spec.keys, strict.BATCH], write_changes)

    def _merge(
        self,
        changes: DataFrame,
        groups: Sequence[str],
        write_changes: Callable[[DataFrame, int], None],
    ) -> MergeReport:
        spec = self.spec
        with cached(
            max_row_per_key(changes, groups, spec.order, count_as=_ROW_COUNT)
        ) as latest:
            report, size_bytes = self._inspect(latest)
            if report.operations.keys() & OPERATION_CODES:
                keyed = latest.filter(has_non_null_key(spec.keys)).drop(_ROW_COUNT)
                write_changes(strict.cast_to_target_types(keyed, spec), size_bytes)
        logger.info("%s: %s", self.name, report)
        return report

    def _inspect(self, latest: DataFrame) -> tuple[MergeReport, int]:
        operation = col(self._declared.operation).alias("kind")
        stats = _collect_batch_stats(
            latest, has_non_null_key(self.table.keys).alias("keyed"), operation
        )
        null_key_stats = [group for group in stats if not group.keyed]
        if self._options.refuse_null_keys and any(
            group.kind == INSERT for group in null_key_stats
        ):
            raise NullKeyError(f"the batch would insert a null key into {self.name}")
        report = MergeReport(
            row_count=sum(group.rows for group in stats),
            null_key_rows=sum(group.rows for group in null_key_stats),
            operations={group.kind: group.changes for group in stats if group.keyed},
        )
        if null_key_stats:
            logger.warning(
                "%s: skipped %d changes without a key", self.name, report.null_key_rows
            )
        return report, sum(group.size for group in stats)


class SequencedTarget(_BaseTarget):
    """A silver table that keeps the highest sequence per key and stores deletes as tombstones.

    ``withdrawn`` holds the lineage of rolled-back deliveries and is created on the first rollback.
    """

    def __init__(self, lake: Lakehouse, name: TableName, spec: TableSpec) -> None:
        super().__init__(lake, name, spec, sequenced.state_columns(spec))
        lineage_columns = [name for name in LINEAGE if name in spec.target_columns]
        path = f"{self.table.path}/_withdrawn"
        self.withdrawn = KeyedTable(
            lake.spark, path, lineage_columns, nullable_keys=True
        )

    def seed(self, snapshot: DataFrame) -> None:
        """Create the table from a snapshot with one row per key. An existing table is unchanged."""
        self.table.seed(
            sequenced.snapshot_to_state(snapshot, self.spec), self.spec.comment
        )

    def read(self) -> DataFrame:
        """Return the active rows, excluding tombstones."""
        return sequenced.get_active_rows(self.table.read())

    def read_seed(self) -> DataFrame:
        """Return the table's initial seeded or adopted state, excluding withdrawn rows."""
        initial_state = self.completed(self.table.read(0))
        return self.without_withdrawn(
            initial_state.select(*sequenced.state_columns(self.spec))
        )

    def without_withdrawn(self, df: DataFrame) -> DataFrame:
        """Filter out rows from rolled-back deliveries."""
        if not self.withdrawn.exists():
            return df
        deliveries = self.withdrawn.read()
        join_condition = [
            df[name].eqNullSafe(deliveries[name]) for name in self.withdrawn.keys
        ]
        return df.join(deliveries, join_condition, "left_anti")

    def read_with_tombstones(self) -> DataFrame:
        """Return the last known version of every key, with an ``is_deleted`` flag."""
        is_deleted = (~sequenced.is_live()).alias("is_deleted")
        return self.table.read().select(*self.spec.target_columns, is_deleted)

    def apply(
        self,
        changes: DataFrame,
        batch: StreamBatch | None = None,
        precedence: Sequence[str] | None = None,
    ) -> FlowReport:
        """Atomically merge one batch of ``cast_changes`` output, dropping rows that fail expectations.

        A key's latest change is applied unless the stored row ranks higher by ``precedence``, which
        defaults to the full version ordering. Pass fewer columns if the table was seeded with rows
        whose tie-breakers are unknown. A change with a null key fails the batch, unless an
        expectation drops it.
        """
        spec = self.spec
        changes = self.without_withdrawn(changes)
        order = sequenced.state_order(spec)
        checked = changes.withColumn(FAILED_RULES, failed_rules(spec.expectations))
        versions = sequenced.to_state_rows(checked, spec, FAILED_RULES)
        groups = [*spec.keys, FAILED_RULES]
        with cached(
            max_row_per_key(versions, groups, order, count_as=_ROW_COUNT)
        ) as latest:
            report, size_bytes = self._inspect(latest)
            if report.row_count > report.dropped_rows:
                valid = latest.filter(col(FAILED_RULES) == "").drop(
                    FAILED_RULES, _ROW_COUNT
                )
                self.table.merge(
                    valid, upsert_rule(precedence or order), batch, size_bytes
                )
        logger.info("%s: %s", self.name, report)
        return report

    def _inspect(self, latest: DataFrame) -> tuple[FlowReport, int]:
        stats = _collect_batch_stats(latest, col(FAILED_RULES))
        row_counts = Counter({group[FAILED_RULES]: group.rows for group in stats})
        failures = {
            rule: sum(
                count
                for failed, count in row_counts.items()
                if rule in failed.split(",")
            )
            for rule in self._declared.expectations
        }
        report = FlowReport(
            row_counts.total(), row_counts.total() - row_counts[""], failures
        )
        return report, sum(group.size for group in stats)


def _collect_batch_stats(latest: DataFrame, *groups: Column) -> list[Row]:
    """Collect each group's deduplicated ``changes`` count, their ``size`` in bytes and input ``rows``."""
    with_size = latest.withColumn("_size", estimate_row_bytes(latest))
    aggregates = {
        "changes": F.count("*"),
        "rows": F.sum(_ROW_COUNT),
        "size": F.sum("_size"),
    }
    return (
        with_size.groupBy(*groups)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .collect()
    )
