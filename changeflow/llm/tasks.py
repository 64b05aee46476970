"""Spark helpers for corpus operators: Arrow UDFs, materialization and size-checked broadcasts."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from changeflow.functions.sizes import estimate_size_bytes
from changeflow.llm.arrays import run_starts
from changeflow.session import materialize, scratch_folder
from changeflow.sources.files import FileSystemClient

# Target size of a text batch. The array code needs about 50x this much memory to process one.
BATCH_BYTES = 2 * 2**20
OUTPUT_ROWS = 10_000
MAX_BROADCAST_BYTES = 32 * 2**20

type Arrays = Mapping[str, Any]


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to zero or more column mappings that match ``schema``."""
    arrow_schema = _arrow_schema(rows.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()
        _release_memory()

    return rows.mapInArrow(run, schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Arrays]], schema: str
) -> DataFrame:
    """Apply ``func`` to chunks with about ``BATCH_BYTES`` of ``text``, which must be non-null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in batches:
            for batch_slice in _batch_slices(batch["text"]):
                yield from func(batch[batch_slice])

    return map_partitions(rows, run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Arrays],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that each group fits in memory."""
    arrow_schema = _arrow_schema(rows.sparkSession, schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema=arrow_schema)

    return rows.groupBy(*keys).applyInArrow(run, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Arrays],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two cogrouped DataFrames. Either side may be empty."""
    arrow_schema = _arrow_schema(left.sparkSession, schema)

    def run(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(func(left_group, right_group), schema=arrow_schema)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def apply_text_udf(
    text: Column, func: Callable[..., pa.Array], sql_type: str, *extra_cols: Column
) -> Column:
    """Apply an Arrow UDF to non-null ``text`` and ``extra_cols``, in ``BATCH_BYTES`` chunks."""
    ship_library(SparkSession.active().sparkContext)
    arrow_type = to_arrow_type(DataType.fromDDL(sql_type))

    def run(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[batch_slice] for column in columns]
            for batch_slice in _batch_slices(columns[0])
        )
        results = (func(*chunk).cast(arrow_type) for chunk in chunks)
        result = pa.chunked_array(results, arrow_type).combine_chunks()
        _release_memory()
        return result

    return arrow_udf(run, sql_type)(text, *extra_cols)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_columns(names: Iterable[str], rows: Sequence[tuple]) -> Arrays:
    """Transpose row tuples into a mapping of column name to values."""
    return dict(zip(names, zip(*rows, strict=True), strict=True))


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    Materializing helps even without a broadcast: Spark splits a skewed key of a shuffle join across
    tasks, but not when the other side is an aggregate on the same shuffle.
    """
    return broadcast_if_small(materialize(rows))


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame is at most ``MAX_BROADCAST_BYTES``."""
    return (
        broadcast(stored)
        if estimate_size_bytes(stored) <= MAX_BROADCAST_BYTES
        else stored
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def ship_library(context: SparkContext) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not package.is_dir():
        return  # Imported from an archive, which Spark already distributes to the executors.
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{scratch_folder(spark, lasting=True)}/{package.name}-sources.zip"
    FileSystemClient(spark, path).write_bytes(path, archive.getvalue())
    context.addPyFile(path)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark.sparkContext)
    return to_arrow_schema(DataType.fromDDL(schema))


def _release_memory() -> None:
    """Release unused Arrow and NumPy memory to the OS, because Spark keeps idle workers alive."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BATCH_BYTES
    )
    for start, end in pairwise([*run_starts(batch_ids).tolist(), len(texts)]):
        yield slice(start, end)
