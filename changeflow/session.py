"""Spark session helpers and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from changeflow.sources.files import FileSystemClient

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Parent of the scratch folders created while ``materialize_and_clean_up`` runs a job.
_WORKSPACE: ContextVar[str | None] = ContextVar("workspace", default=None)

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression takes longer than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A chain of jobs cycles through more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for frequent merges. No job's result depends on these settings."""
    options = _DEFAULTS | dict(settings or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def create_local_session(
    app_name: str, cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # On a local disk, the default manager starts several processes for every rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
    }
    return build_session(app_name, local_settings | dict(settings or {}))


def scratch_folder(spark: SparkSession, *, lasting: bool = False) -> str:
    """Return a unique scratch path under ``spark.checkpoint.dir``, accessible to all executors.

    Only a local session may omit that setting; it then falls back to a temporary folder. A
    ``lasting`` folder isn't removed by ``materialize_and_clean_up``.
    """
    if not lasting and (workspace := _WORKSPACE.get()):
        return f"{workspace}/{uuid.uuid4().hex}"
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/changeflow/{uuid.uuid4().hex}"
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    return tempfile.mkdtemp(prefix="changeflow-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage and read them back, so they survive executor loss."""
    return _store(rows, scratch_folder(rows.sparkSession), compression=None)


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large DataFrame with zstd compression and delete its files on exit."""
    folder = scratch_folder(rows.sparkSession)
    try:
        yield _store(rows, folder, compression="zstd")
    finally:
        FileSystemClient(rows.sparkSession, folder).remove(folder)


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a job's result and remove the scratch folders that the job created."""
    result_folder = scratch_folder(spark)
    workspace = scratch_folder(spark)
    token = _WORKSPACE.set(workspace)
    try:
        return _store(job(), result_folder, compression=None)
    finally:
        _WORKSPACE.reset(token)
        FileSystemClient(spark, workspace).remove(workspace)


def _store(rows: DataFrame, folder: str, compression: str | None) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    # This job's shuffle files are never reused, so delete them without waiting for garbage collection.
    with _temporary_conf_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    *,
    compressed: bool = False,
) -> Iterator[DataFrame]:
    """Cache rows until the context exits. Lineage is preserved, so lost blocks are recomputed.

    Columnar compression isn't worth its cost for a few reads, unless long values repeat.
    """
    cache_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        "spark.sql.inMemoryColumnarStorage.compressed": str(compressed),
    }
    with _temporary_conf_defaults(rows.sparkSession, cache_settings):
        try:
            yield rows.persist(level)
        finally:
            rows.unpersist()


def required_shuffle_partitions(spark: SparkSession, min_partitions: int) -> int | None:
    """Return ``min_partitions`` if a default shuffle might use fewer partitions, otherwise None.

    Adaptive execution never splits the partitions of a sort or a window. It coalesces them, down to
    one per core, based on their compressed size, which is a poor indicator of memory usage.
    """
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min_partitions
        if min_partitions
        > min(configured_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark list files with one task per core instead of one per file."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return _temporary_conf_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def driver_side_listing(
    spark: SparkSession, folder: str
) -> AbstractContextManager[None]:
    """Temporarily make Spark list files on the driver if ``folder`` is on a locally mounted disk.

    A file stream lists its folder, looks up every new file again, and repeats that on restart. Each
    time, a listing job would return about 0.5 kB per file. On a disk, a lookup costs about as much
    as listing the file. On remote storage each lookup is a request, so those stay distributed.
    """
    is_local = FileSystemClient(spark, folder).qualified(folder).startswith("file:")
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)
    }
    return _temporary_conf_defaults(spark, listing_settings if is_local else {})


def size_based_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark pack files into partitions by their actual size.

    By default every file counts as at least 4 MB, so many small files take up most of the tasks
    and leave few for the large ones.
    """
    return _temporary_conf_defaults(spark, {"spark.sql.files.openCostInBytes": "64k"})


def one_file_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each task to one input file, so a rewrite doesn't mix key ranges."""
    return _temporary_conf_defaults(spark, {"spark.sql.files.openCostInBytes": "1t"})


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    The changes are visible to jobs in other threads, so these settings must not affect results.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
