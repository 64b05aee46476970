"""Tables with one row per key, stored in files that are clustered by key."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error

from changeflow.functions.names import Columns, to_ddl, quoted
from changeflow.functions.sizes import estimate_size_bytes
from changeflow.operators.conform import conform
from changeflow.operators.merge import (
    MAX_BROADCAST_BYTES,
    MergeRule,
    merge_by_range,
    build_merge_parts,
)
from changeflow.session import required_shuffle_partitions, one_file_per_task
from changeflow.sources.files import FileSystemClient
from changeflow.sources.versions import (
    SchemaConflictError,
    SnapshotTable,
    StreamBatch,
    Version,
)

# Approximate ratio of in-memory size to Parquet file size.
_DECOMPRESSION_FACTOR = 8


@dataclass(frozen=True)
class FileSizing:
    """File layout settings for a keyed table. They do not affect its contents.

    Attributes:
        max_rows: Maximum number of rows per file.
        file_count: Number of files produced by clustering. By default adaptive execution decides.
        spare_files: Number of extra files allowed beyond one per ``bytes_per_file``. Every merge
            adds files for its new keys; above this limit, the next merge reclusters the table.
        bytes_per_file: See ``spare_files``.
        max_broadcast_bytes: Maximum batch size to broadcast. Larger batches shuffle the table.
        bytes_per_task: Approximate maximum that one task of that shuffle sorts in memory.
    """

    max_rows: int = 8_000_000
    file_count: int | None = None
    spare_files: int = 64
    bytes_per_file: int = 4 * 2**20
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    bytes_per_task: int = 256 * 2**20


class KeyedTable(SnapshotTable):
    """A current-state table.

    A merge broadcast-joins a small batch to each existing file to write the next version, so no
    existing row is shuffled and each file keeps its key range. A large batch and the table are
    repartitioned together into new key ranges in a single shuffle.
    """

    kind = "keyed"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        nullable_keys: bool = False,
        sizing: FileSizing | None = None,
        on_publish: Callable[[Self], None] | None = None,
    ) -> None:
        super().__init__(spark, path, on_publish)
        self.keys = list(keys)
        self._nullable_keys = nullable_keys
        self._sizing = sizing or FileSizing()

    def create(self, columns: Columns, comment: str = "") -> None:
        """Create an empty table. An existing table keeps its rows, but must have these columns."""
        super().create(columns, comment)
        if not columns.items() <= (existing_columns := self.version().columns).items():
            raise SchemaConflictError(
                f"{self.path} has other columns: {to_ddl(existing_columns)}"
            )

    def seed(self, df: DataFrame, comment: str = "") -> None:
        """Create the table from ``df``. An existing table is left unchanged."""
        initial_version = Version(self.kind, columns=dict(df.dtypes), comment=comment)
        self._write(
            lambda _, folder: self._store(self._cluster(df), initial_version, folder),
            only_first=True,
        )

    def overwrite(self, df: DataFrame) -> None:
        super().overwrite(self._cluster(df))

    def rewrite(self, file_count: int) -> None:
        """Rewrite the table into ``file_count`` files with disjoint key ranges."""
        self._revise(lambda draft: self._cluster(self._rows(draft), file_count))

    def delete(self, condition: Column) -> None:
        """Remove the rows for which the condition is true."""
        self._revise(
            lambda draft: self._rows(draft).filter(~condition.eqNullSafe(True))
        )

    def merge(
        self,
        changes: DataFrame,
        rule: MergeRule,
        batch: StreamBatch | None = None,
        size_bytes: int | None = None,
    ) -> None:
        """Merge at most one change per key. Cache costly ``changes``; they are read more than once.

        ``size_bytes`` is the result of ``estimate_size_bytes(changes)``, if already computed.
        """
        get_batch_bytes = cache(lambda: size_bytes or estimate_size_bytes(changes))

        def apply_changes(draft: Version) -> DataFrame:
            broadcast_threshold = (
                0 if draft.data is None else self._sizing.max_broadcast_bytes
            )
            can_broadcast = (
                broadcast_threshold > 0 and get_batch_bytes() <= broadcast_threshold
            )
            merge_args = self._rows(draft), changes, self.keys, rule
            if can_broadcast and not self._is_fragmented(draft):
                updated, inserted = build_merge_parts(
                    *merge_args, can_broadcast, self._nullable_keys
                )
                return updated.union(self._cluster(inserted))
            num_partitions = self._sizing.file_count or self._ranges(
                draft, get_batch_bytes()
            )
            return merge_by_range(*merge_args, num_partitions, self._nullable_keys)

        self._revise(apply_changes, batch)

    def _revise(
        self,
        build_rows: Callable[[Version], DataFrame],
        batch: StreamBatch | None = None,
    ) -> None:
        with one_file_per_task(self.spark):
            self._write(
                lambda draft, folder: self._store(build_rows(draft), draft, folder),
                batch,
            )

    def _usage(self, version: Version) -> tuple[int, int]:
        """Return a version's file count and bytes. Adopted data may be on another file system."""
        location = self._location(version)
        return FileSystemClient(self.spark, location).usage(location)

    def _is_fragmented(self, version: Version) -> bool:
        file_count, table_bytes = self._usage(version)
        return (
            file_count
            > self._sizing.spare_files + table_bytes // self._sizing.bytes_per_file
        )

    def _ranges(self, version: Version, batch_bytes: int) -> int | None:
        _, table_bytes = self._usage(version)
        min_partitions = math.ceil(
            (_DECOMPRESSION_FACTOR * table_bytes + batch_bytes)
            / self._sizing.bytes_per_task
        )
        return required_shuffle_partitions(self.spark, min_partitions)

    def _cluster(self, df: DataFrame, file_count: int | None = None) -> DataFrame:
        if file_count := file_count or self._sizing.file_count:
            return df.repartitionByRange(file_count, *self.keys)
        return df.repartitionByRange(*self.keys)

    def _store(self, df: DataFrame, draft: Version, folder: str) -> Version:
        sorted_df = conform(
            df.sortWithinPartitions(*self.keys), draft.columns, lenient=False
        )
        if not self._nullable_keys:
            sorted_df = sorted_df.withColumns(
                {key: _require_non_null_key(key) for key in self.keys}
            )
        sorted_df.write.option("maxRecordsPerFile", self._sizing.max_rows).parquet(
            folder
        )
        return replace(draft, data=draft.number)


def _require_non_null_key(key: str) -> Column:
    return coalesce(
        quoted(key), raise_error(lit(f"the key column {key} must not be null"))
    )
