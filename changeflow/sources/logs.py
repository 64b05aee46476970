"""Append-only change logs: bronze tables and the feeds derived by streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from changeflow.functions.clock import calendar_day, timestamp_ntz_literal
from changeflow.functions.names import Columns, to_ddl, quoted
from changeflow.session import batched_listing
from changeflow.sources.files import FileSystemClient
from changeflow.sources.versions import (
    UNTYPED,
    VERSION,
    ConcurrentWriteError,
    StreamBatch,
    TableNotFoundError,
    Version,
    VersionedTable,
)
from changeflow.spec import INGESTION_TIME

INGESTION_DAY = "_ingestion_day"

_COMPACTED = "_compacted"
_MAX_NAMED_LOADS = 1_000


class TimeRange(NamedTuple):
    """A range from ``after`` (exclusive) to ``until`` (inclusive). None means unbounded."""

    after: datetime | None = None
    until: datetime | None = None

    @classmethod
    def before(cls, end: datetime) -> Self:
        """Return the range of timestamps strictly before ``end``."""
        return cls(until=end - datetime.resolution)

    def holds(self, name: str) -> Column:
        """Return a predicate that checks whether the column ``name`` is within the range."""
        condition = (
            lit(True)
            if self.after is None
            else col(name) > timestamp_ntz_literal(self.after)
        )
        return (
            condition
            if self.until is None
            else condition & (col(name) <= timestamp_ntz_literal(self.until))
        )

    def filter(self, df: DataFrame, name: str) -> DataFrame:
        """Return the rows whose column ``name`` is within the range."""
        return df.filter(self.holds(name))

    def ingested(self, df: DataFrame) -> DataFrame:
        """Filter by ingestion time, with partition pruning if the data is partitioned by day."""
        if INGESTION_DAY in df.columns:
            start = self.after or datetime.min
            end = self.until or datetime.max
            partition_filter = col(INGESTION_DAY).between(
                *(timestamp_ntz_literal(ts).cast("date") for ts in (start, end))
            )
            df = df.filter(partition_filter) if any(self) else df
        return self.filter(df, INGESTION_TIME)


ALL_TIME = TimeRange()


class LoadStats(NamedTuple):
    """A load's row count and its latest ingestion time, if any."""

    row_count: int
    last_ingestion: datetime | None


class LogTable(VersionedTable):
    """A plain Parquet table partitioned as ``_version=<load>/_ingestion_day=<day>``.

    Each version appends one load and may add columns to the schema.
    """

    kind = "log"

    def read(self, ingestion_range: TimeRange = ALL_TIME) -> DataFrame:
        """Read the rows ingested within a time range, as of the latest version."""
        latest = self.version()
        scans = self._scans(latest, self._last_compacted(latest))
        dfs = (
            ingestion_range.ingested(scan).selectExpr(*map(quoted, latest.columns))
            for scan in scans
        )
        return reduce(lambda acc, df: acc.union(df), dfs)

    def read_stream(self, first_load: int = 0, **options: str | int) -> DataFrame:
        """Read the table as a stream, passing ``options`` to Spark's file source.

        A consumer that has processed all loads before ``first_load`` can avoid listing them. In
        that case, the stream may not pick up loads committed after this call.
        """
        latest, path = self.version(), self.path
        loads = range(first_load, latest.number + 1)
        if first_load and 0 < len(loads) <= _MAX_NAMED_LOADS:
            partition_globs = ",".join(
                f"{VERSION}={number}/{INGESTION_DAY}=*" for number in loads
            )
            path = f"{path}/{{{partition_globs}}}"
        reader = create_file_stream_reader(self.spark, options).schema(
            to_ddl(latest.readable_columns())
        )
        return reader.option("recursiveFileLookup", True).parquet(path)

    def read_compacted(self) -> DataFrame:
        """Read only the compacted rows, with the ``_metadata`` column available."""
        latest = self.version()
        if (last_compacted := self._last_compacted(latest)) < 0:
            raise TableNotFoundError(f"{self.path} has not been compacted")
        return self._scans(latest, last_compacted)[0].drop(VERSION, INGESTION_DAY)

    def location(self) -> str:
        """Return the path where a plain Parquet reader sees each row exactly once."""
        return self.path

    def count(self) -> int:
        return self.version().row_count

    def last_ingestion(self) -> datetime | None:
        """Return the latest ingestion time in the table."""
        iso_timestamp = self.version().last_ingestion
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def append(self, df: DataFrame, batch: StreamBatch | None = None) -> None:
        """Append one load, counting rows during the write. Skip already committed micro-batches."""

        def stage_version(pending: Version, staging_dir: str) -> Version:
            return _add_load_stats(
                pending.widened(dict(df.dtypes)), _write_by_day(df, staging_dir)
            )

        self._write(stage_version, batch)

    def append_folder(
        self, staging_dir: str, columns: Columns, stats: LoadStats
    ) -> None:
        """Commit day partitions under a ``staging_folder`` as one load, without copying them."""
        self._write(
            lambda pending, _: _add_load_stats(pending.widened(columns), stats),
            staged=staging_dir,
        )

    def compact(self, apply_layout: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite all rows into a new directory, using ``apply_layout`` to set the file layout.

        Once complete, the directory is renamed after the last load it contains, and batch readers
        start from it. Streams never read it, so they see no duplicates. Ingestion can run
        concurrently.
        """
        latest = self.version()
        if (last_compacted := self._last_compacted(latest)) == latest.number:
            return
        dfs = (
            scan.select("*", "_metadata")
            for scan in self._scans(latest, last_compacted)
        )
        compacted_df = apply_layout(reduce(lambda acc, df: acc.unionByName(df), dfs))
        untyped_columns = (
            name for name, sql_type in latest.columns.items() if sql_type == UNTYPED
        )
        staging_dir = self.staging_folder()
        _write_by_day(
            compacted_df.drop(VERSION, "_metadata", *untyped_columns), staging_dir
        )
        self._files.make_folder(f"{self.path}/{_COMPACTED}")
        if not self._files.claim(staging_dir, self._copy(latest.number)):
            raise ConcurrentWriteError(f"another job compacted {self.path} first")

    def _copy(self, last_load: int) -> str:
        return f"{self.path}/{_COMPACTED}/{VERSION}={last_load}"

    def _last_compacted(self, latest: Version) -> int:
        """Return the number of the last compacted load, or -1 if there is none."""
        if not self._files.exists(f"{self.path}/{_COMPACTED}"):
            return -1
        loads = range(latest.number, -1, -1)
        return next(
            (load for load in loads if self._files.exists(self._copy(load))), -1
        )

    def _scans(self, latest: Version, last_compacted: int) -> list[DataFrame]:
        """Return scans of the compacted data, then the later loads, omitting either if absent."""
        schema = to_ddl(
            {**latest.readable_columns(), VERSION: "bigint", INGESTION_DAY: "date"}
        )
        paths_by_base = {
            f"{self.path}/{_COMPACTED}": (
                [self._copy(last_compacted)] if last_compacted >= 0 else []
            ),
            self.path: [
                self._folder(load)
                for load in range(last_compacted + 1, latest.number + 1)
            ],
        }
        with batched_listing(self.spark):
            return [
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
                for base_path, paths in paths_by_base.items()
                if paths
            ]


class ExternalLog(ABC):
    """An externally written change log, read in place with its existing schema."""

    @abstractmethod
    def read(self, ingestion_range: TimeRange = ALL_TIME) -> DataFrame:
        """Read the rows ingested within a time range, as of this call."""

    @abstractmethod
    def read_stream(self, **options: str | int) -> DataFrame:
        """Read the log as a stream, passing ``options`` to Spark's file source."""

    def count(self) -> int:
        return self.read().count()

    def last_ingestion(self) -> datetime | None:
        return (
            self.read().select(F.max(INGESTION_TIME).cast("timestamp_ntz")).first()[0]
        )


class ParquetLog(ExternalLog):
    """An external change log stored as a Parquet file or directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._schema = None

    def read(self, ingestion_range: TimeRange = ALL_TIME) -> DataFrame:
        df = self.spark.read.load(self.path, "parquet", self._schema)
        self._schema = df.schema
        return ingestion_range.ingested(df)

    def read_stream(self, **options: str | int) -> DataFrame:
        fs = FileSystemClient(self.spark, self.path)
        path = fs.qualified(self.path)
        if fs.is_file(path):
            # The file source only accepts a single file if its path is a glob.
            parent_dir, _, filename = path.rpartition("/")
            path = f"{parent_dir}/{{{filename}}}"
        return (
            create_file_stream_reader(self.spark, options)
            .schema(self.read().schema)
            .parquet(path)
        )


class CatalogLog(ExternalLog):
    """An external change log accessed by its table name in the Spark catalog."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name = spark, name

    def read(self, ingestion_range: TimeRange = ALL_TIME) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return ingestion_range.ingested(self.spark.table(self.name))

    def read_stream(self, **options: str | int) -> DataFrame:
        return create_file_stream_reader(self.spark, options).table(self.name)


type ChangeLog = LogTable | ExternalLog


def create_file_stream_reader(spark: SparkSession, options: dict) -> DataStreamReader:
    """Create a file stream reader that never skips old files (Spark's default limit is a week)."""
    return spark.readStream.options(**{"maxFileAge": "36500d"} | options)


def with_ingestion_day(df: DataFrame) -> DataFrame:
    """Add the ingestion day partition column."""
    return df.withColumn(INGESTION_DAY, calendar_day(INGESTION_TIME))


def _write_by_day(df: DataFrame, path: str) -> LoadStats:
    observation = Observation()
    last_ingestion = F.max(INGESTION_TIME).cast("timestamp_ntz").cast("string")
    typed_df = df.drop(*(name for name, sql_type in df.dtypes if sql_type == UNTYPED))
    observed_df = typed_df.observe(
        observation, F.count("*").alias("rows"), last_ingestion.alias("last")
    )
    with_ingestion_day(observed_df).write.partitionBy(INGESTION_DAY).parquet(path)
    metrics = observation.get
    return LoadStats(
        metrics["rows"], metrics["last"] and datetime.fromisoformat(metrics["last"])
    )


def _add_load_stats(pending: Version, stats: LoadStats) -> Version:
    last_ingestion = max(
        pending.last_ingestion,
        stats.last_ingestion.isoformat() if stats.last_ingestion else "",
    )
    return replace(
        pending,
        row_count=pending.row_count + stats.row_count,
        last_ingestion=last_ingestion,
    )
