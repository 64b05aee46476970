"""Table identifiers and their storage locations."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import SparkSession

from changeflow.sources import catalog
from changeflow.sources.keyed import FileSizing, KeyedTable
from changeflow.sources.logs import CatalogLog, ChangeLog, LogTable, ExternalLog
from changeflow.sources.versions import SnapshotTable, VersionedTable

# Name parts become directory names, so reject glob characters and prefixes Spark treats as hidden.
_NAME_PART = re.compile(r"(?![._])[^/\\:*?\[\]{}]+")


@dataclass(frozen=True)
class TableName:
    """A case-sensitive ``layer.schema.table`` name, such as ``prod_silver.sales.sales_fact``."""

    layer: str
    schema: str
    table: str

    def __post_init__(self) -> None:
        if not all(
            _NAME_PART.fullmatch(part) for part in (self.layer, self.schema, self.table)
        ):
            raise ValueError(f"not a usable table name: {self}")

    def __str__(self) -> str:
        return f"{self.layer}.{self.schema}.{self.table}"

    @classmethod
    def parse(cls, qualified_name: str) -> Self:
        parts = qualified_name.split(".", 2)
        if len(parts) != 3:
            raise ValueError(f"expected layer.schema.table, got {qualified_name}")
        return cls(*parts)

    @classmethod
    def in_environment(
        cls, environment: str, layer: str, schema: str, table: str
    ) -> Self:
        """Build a name whose layer is prefixed with the environment, such as ``dev_bronze``."""
        return cls(f"{environment}_{layer}", schema, table)

    @property
    def folder(self) -> str:
        return f"{self.layer}/{self.schema}/{self.table}"

    def companion(self, suffix: str) -> Self:
        """Return the name of an auxiliary table, ``<table>_<suffix>``, in the same schema."""
        return replace(self, table=f"{self.table}_{suffix}")


@dataclass(frozen=True)
class Lakehouse:
    """The storage layout of a deployment. Tables are identified by path; no metastore is required.

    Every write also updates the table's Spark catalog entry, ``layer_schema.table``.

    Attributes:
        tables: Root directory for tables, each stored at ``layer/schema/table``.
        checkpoints: Root directory for streaming checkpoints, laid out like the target tables.
        landing: Landing zone with one CSV directory per feed, named after the feed's bronze table.
        layers: Path overrides for layers stored elsewhere, such as in a separate storage container.
        external: Plain Parquet change logs that jobs can read by table name.
        sizing: File sizing settings for keyed tables.
        catalog_prefix: Prefix for database names. None disables catalog integration.
    """

    spark: SparkSession
    tables: str
    checkpoints: str
    landing: str
    layers: Mapping[str, str] = field(default_factory=dict)
    external: Mapping[TableName, ExternalLog] = field(default_factory=dict)
    sizing: FileSizing = field(default_factory=FileSizing)
    catalog_prefix: str | None = ""

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Self:
        """Create a lakehouse with all storage under a single root directory."""
        return cls(spark, f"{root}/tables", f"{root}/checkpoints", f"{root}/landing")

    def table_path(self, name: TableName) -> str:
        layer_path = self.layers.get(name.layer, f"{self.tables}/{name.layer}")
        return f"{layer_path}/{name.schema}/{name.table}"

    def checkpoint_path(self, name: TableName) -> str:
        return f"{self.checkpoints}/{name.folder}"

    def landing_path(self, name: TableName) -> str:
        return f"{self.landing}/{name.table}"

    def catalog_name(self, name: TableName) -> str:
        """Return the catalog identifier used to query the table in SQL."""
        database = f"{self.catalog_prefix or ''}{name.layer}_{name.schema}"
        return f"{catalog.sanitize_identifier(database)}.{catalog.sanitize_identifier(name.table)}"

    def open(self, name: TableName) -> LogTable | KeyedTable | SnapshotTable:
        """Open an existing table for reading, detecting its type from its metadata."""
        match VersionedTable(self.spark, self.table_path(name)).version().kind:
            case LogTable.kind:
                return self.log(name)
            case KeyedTable.kind:
                return self.keyed(name, keys=())
            case _:
                return self.snapshot(name)

    def source(self, name: TableName) -> ChangeLog:
        """Resolve a source to an external log, a foreign catalog table, or else a ``LogTable``."""
        if name in self.external:
            return self.external[name]
        catalog_name = self.catalog_name(name)
        if self.catalog_prefix is not None and catalog.describe_foreign_table(
            self.spark, catalog_name
        ):
            return CatalogLog(self.spark, catalog_name)
        return self.log(name)

    def log(self, name: TableName) -> LogTable:
        return LogTable(self.spark, self.table_path(name), self._show(name))

    def keyed(
        self, name: TableName, keys: Sequence[str], *, nullable_keys: bool = False
    ) -> KeyedTable:
        """Return a current-state table, adopting any existing Parquet table of the same name."""
        table_factory = partial(KeyedTable, self.spark, self.table_path(name), keys)
        if self.catalog_prefix is not None:
            catalog.adopt_existing_table(self.catalog_name(name), table_factory())
        return table_factory(
            nullable_keys=nullable_keys, sizing=self.sizing, on_publish=self._show(name)
        )

    def snapshot(self, name: TableName) -> SnapshotTable:
        return SnapshotTable(self.spark, self.table_path(name), self._show(name))

    def _show(
        self, name: TableName
    ) -> Callable[[LogTable | SnapshotTable], None] | None:
        if self.catalog_prefix is None:
            return None
        return partial(catalog.show, self.catalog_name(name))
