"""Atomic, versioned writes on plain Parquet.

Spark writes to a hidden staging directory, and a single rename commits it as the table's next
numbered version. Readers therefore never see partial writes or the output of failed jobs.
Like a streaming checkpoint, this requires a file system with atomic rename.
Committed files are never modified or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from changeflow.functions.names import Columns, to_ddl
from changeflow.operators.conform import empty_dataframe
from changeflow.sources.files import FileSystemClient

VERSION = "_version"
# Placeholder type for a column that has never contained a value.
UNTYPED = "void"

_METADATA_FILE = "_table.json"
_MAX_ATTEMPTS = 20


class TableNotFoundError(LookupError):
    """No table exists at the given location."""


class SchemaConflictError(ValueError):
    """A stored table's schema or type doesn't match what the job expects."""


class ConcurrentWriteError(RuntimeError):
    """A write was aborted because another writer committed first."""


class StreamBatch(NamedTuple):
    """A micro-batch identifier: the stream ID and batch number."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class Version:
    """Metadata committed with each table version. Its size is independent of the table's size.

    Attributes:
        kind: The table type.
        number: The version number, starting at 0.
        columns: The table schema.
        comment: The table description.
        batches: The last committed micro-batch number for each stream ID.
        data: For a snapshot, the version number or external path of its data files, if any.
        row_count: For a log, the cumulative row count.
        last_ingestion: For a log, the latest ingestion time so far, in ISO format.
    """

    kind: str
    number: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    comment: str = ""
    batches: dict[str, int] = field(default_factory=dict)
    data: int | str | None = None
    row_count: int = 0
    last_ingestion: str = ""

    def reflects(self, batch: StreamBatch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return (
            batch is not None and self.batches.get(batch.stream_id, -1) >= batch.number
        )

    def readable_columns(self) -> dict[str, str]:
        """Return the read schema, treating untyped columns as strings."""
        return {
            name: "string" if sql_type == UNTYPED else sql_type
            for name, sql_type in self.columns.items()
        }

    def widened(self, columns: Columns) -> Self:
        """Return a copy with ``columns`` merged in, ignoring name case. Reject type conflicts."""
        names_by_lowercase = {name.lower(): name for name in self.columns}
        merged_schema = dict(self.columns)
        for name, sql_type in columns.items():
            stored_name = names_by_lowercase.get(name.lower(), name)
            if merged_schema.get(stored_name, UNTYPED) == UNTYPED:
                merged_schema[stored_name] = sql_type
            elif sql_type not in (UNTYPED, merged_schema[stored_name]):
                raise SchemaConflictError(
                    f"{name} is stored as {merged_schema[stored_name]}, not as {sql_type}"
                )
        return replace(self, columns=merged_schema)


class VersionedTable:
    """A table stored as numbered versions. ``on_publish`` is called after every write."""

    kind: ClassVar[str | None] = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_publish: Callable[[Self], None] | None = None,
    ) -> None:
        self.spark = spark
        self._files = FileSystemClient(spark, path)
        self._on_publish = on_publish
        self.path = self._files.qualified(path)

    def exists(self) -> bool:
        return self._files.exists(self._folder(0))

    def version(self, number: int | None = None) -> Version:
        """Return the metadata for the given version, defaulting to the latest."""
        metadata = self._newest() if number is None else self._load(number)
        if metadata is None:
            raise TableNotFoundError(f"there is no table at {self.path}")
        return metadata

    def create(self, columns: Columns, comment: str = "") -> None:
        """Create an empty table if it doesn't already exist."""
        initial_version = Version(self.kind, columns=dict(columns), comment=comment)
        self._write(lambda *_: initial_version, only_first=True)

    def staging_folder(self) -> str:
        """Return a unique staging path in the table directory, hidden from readers."""
        return f"{self.path}/_staging-{uuid.uuid4().hex}"

    def _write(
        self,
        stage_version: Callable[[Version, str], Version],
        batch: StreamBatch | None = None,
        *,
        only_first: bool = False,
        staged: str | None = None,
        attempts: int = _MAX_ATTEMPTS,
    ) -> None:
        """Commit the next version, unless ``batch`` has already been committed.

        ``stage_version`` receives pending metadata based on the latest version, and a staging
        directory to write to. If another writer commits first, it is retried against the updated
        table, so it must read the table through the pending metadata.
        """
        for _ in range(attempts):
            latest = self._newest()
            if latest and (only_first or latest.reflects(batch)):
                break
            pending = (
                replace(latest, number=latest.number + 1)
                if latest
                else Version(self.kind)
            )
            if batch:
                pending = replace(
                    pending, batches=pending.batches | {batch.stream_id: batch.number}
                )
            staging_dir = staged or self.staging_folder()
            version = stage_version(pending, staging_dir)
            self._files.write_text(
                f"{staging_dir}/{_METADATA_FILE}", json.dumps(vars(version))
            )
            if self._files.claim(staging_dir, self._folder(version.number)):
                break
        else:
            raise ConcurrentWriteError(f"another writer changed {self.path} first")
        if self._on_publish:
            self._on_publish(self)

    def _newest(self) -> Version | None:
        """Binary search for the latest version. Numbers are contiguous, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._folder(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version_count = bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return self._load(version_count - 1) if version_count else None

    def _load(self, number: int) -> Version:
        metadata = Version(
            **json.loads(
                self._files.read_text(f"{self._folder(number)}/{_METADATA_FILE}")
            )
        )
        if self.kind not in (None, metadata.kind):
            raise SchemaConflictError(f"{self.path} is a {metadata.kind} table")
        return metadata

    def _folder(self, number: int) -> str:
        return f"{self.path}/{VERSION}={number}"


class SnapshotTable(VersionedTable):
    """A table where each version is a full snapshot in a single plain Parquet directory."""

    kind = "snapshot"

    def read(self, version: int | None = None) -> DataFrame:
        return self._rows(self.version(version))

    def location(self) -> str:
        """Return the path of the current snapshot for plain Parquet readers."""
        return self._location(self.version())

    def adopt(self, path: str, columns: Columns, comment: str = "") -> None:
        """Create the table from existing Parquet data without copying or modifying it."""
        data_path = FileSystemClient(self.spark, path).qualified(path)
        initial_version = Version(self.kind, 0, dict(columns), comment, data=data_path)
        self._write(lambda *_: initial_version, only_first=True)

    def add_columns(self, columns: Columns) -> None:
        """Add columns without rewriting data. The new columns are null for existing rows."""
        if (latest := self.version()).widened(columns) != latest:
            self._write(lambda pending, _: pending.widened(columns))

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows, failing rather than overwriting a concurrent commit."""

        def stage_version(pending: Version, staging_dir: str) -> Version:
            return self._store(
                df, replace(pending, columns=dict(df.dtypes)), staging_dir
            )

        self._write(stage_version, attempts=1)

    def _store(self, df: DataFrame, pending: Version, staging_dir: str) -> Version:
        df.write.parquet(staging_dir)
        return replace(pending, data=pending.number)

    def _rows(self, version: Version) -> DataFrame:
        if version.data is None:
            return empty_dataframe(self.spark, version.columns)
        return self.spark.read.schema(to_ddl(version.columns)).parquet(
            self._location(version)
        )

    def _location(self, version: Version) -> str:
        return (
            version.data
            if isinstance(version.data, str)
            else self._folder(version.data or 0)
        )
