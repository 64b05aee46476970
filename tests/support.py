"""Shared test data builders and assertion helpers."""

import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from changeflow.feeds import SALES
from changeflow.functions.names import to_ddl
from changeflow.operators.conform import conform
from changeflow.queries.inputs import TABLES, table_path
from changeflow.sources.lakehouse import TableName

BRONZE = TableName("dev_bronze", "sales", "sales_fact")
SILVER = TableName("dev_silver", "sales", "sales_fact")
CONTROL = TableName("dev_checkpoints", "sales", "cdc_watermarks")

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def hour(number):
    """Return the timestamp ``number`` hours after the start of 2025-03-09, or None for None.

    On that day, DST moves the test session's time zone from 02:00 to 03:00.
    """
    return None if number is None else datetime(2025, 3, 9) + timedelta(hours=number)


def make_change(key, operation, created, amount=1.0, ingested=100, **overrides):
    """Build a bronze sales row; ``created`` and ``ingested`` are offsets passed to ``hour``."""
    return {
        "slip_seq_id": key,
        "operation_type": operation,
        "creation_date": hour(created),
        "amount_rp": amount,
        "_ingestion_time": hour(ingested),
        "_source_file": "a.csv",
        **overrides,
    }


def make_arrow_table(rows, columns):
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, columns=SALES.columns):
    return spark.createDataFrame(make_arrow_table(rows, columns), to_ddl(columns))


def make_silver_df(spark, changes):
    return conform(make_df(spark, changes), SALES.target_columns)


def collect_multiset(rows, *columns):
    """Collect a DataFrame, or the given columns of it, as a multiset of tuples."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def get_amounts_by_slip(silver_df):
    """Map each slip ID in a silver table to its amount, asserting that IDs are unique."""
    rows = silver_df.selectExpr("slip_seq_id", "double(amount_rp)").collect()
    assert len({key for key, _ in rows}) == len(rows), "a key is stored twice"
    return dict(map(tuple, rows))


def write_landing_file(lake, name, text, table=BRONZE):
    path = Path(lake.landing_path(table), name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def list_data_files(table):
    return set(Path(table.path.removeprefix("file:")).glob("**/_version=*/**/part-*"))


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir, query):
    """Return the result of ``run_sql`` as a list of tuples."""
    columns = run_sql(data_dir, query).columns
    return list(zip(*(values.to_pylist() for values in columns)))


def get_physical_plan(rows):
    """Return the DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(spark, job):
    """Run ``job`` and return the number of shuffle records written."""
    return _total(spark, job, "shuffleWriteRecords")


def measure_result_bytes(spark, job):
    """Run ``job`` and return the bytes that tasks send to the driver, including for broadcasts."""
    return _total(spark, job, "resultSize")


def _total(spark, job, metric):
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        _get_stage_metric(context.statusStore(), stage_id, metric)
        for stage_id in stage_ids
    )


def _get_stage_metric(status_store, stage_id, metric):
    try:
        return getattr(status_store.lastStageAttempt(stage_id), metric)()
    except Py4JJavaError as error:
        # In a long session, the status store evicts skipped stages first, even recent ones.
        # They wrote nothing, so count them as zero.
        if error.java_exception.getClass().getSimpleName() != "NoSuchElementException":
            raise
        return 0


def to_normalized_multiset(table, digits=17):
    """Convert an Arrow table to a multiset, rounding doubles to ``digits`` and making NaNs equal."""

    def normalize_value(value):
        if not isinstance(value, float):
            return value
        return (
            "NaN" if math.isnan(value) else float(f"{round(value, digits):.{digits}g}")
        )

    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )


def assert_matches_sql(rows, data_dir, query, digits=17):
    actual, expected = rows.toArrow(), run_sql(data_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual, expected = to_normalized_multiset(actual, digits), to_normalized_multiset(
        expected, digits
    )
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


@contextmanager
def dying_after(owner, method):
    """Patch ``method`` to raise ``SimulatedCrash`` after it runs, and expect the block to raise it."""
    original = getattr(owner, method)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, call_then_crash)
        yield


@contextmanager
def setting(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
