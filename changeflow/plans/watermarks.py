"""The control table in which batch jobs record each target's ingestion watermark."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    zeroifnull,
)

from changeflow.functions.clock import EPOCH, timestamp_ntz_literal
from changeflow.functions.ranges import range_index
from changeflow.operators.latest import has_non_null_key
from changeflow.operators.merge import upsert_rule
from changeflow.sources.keyed import FileSizing
from changeflow.sources.lakehouse import Lakehouse, TableName
from changeflow.spec import INGESTION_TIME

CONTROL_TABLE = "cdc_watermarks"
CONTROL_COLUMNS = {"target_table": "string", "watermark": "timestamp_ntz"}


class WatermarkStore:
    """A control table with one watermark per target. Multiple jobs may write to it concurrently."""

    def __init__(self, lake: Lakehouse, name: TableName) -> None:
        single_file_sizing = FileSizing(file_count=1, max_broadcast_bytes=0)
        self.table = replace(lake, sizing=single_file_sizing).keyed(
            name, ["target_table"]
        )

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.table.create(CONTROL_COLUMNS)

    def adopt(self, path: str) -> None:
        """Initialize the store from an existing Parquet control table, unless already created."""
        self.table.adopt(path, CONTROL_COLUMNS)

    def read(self) -> DataFrame:
        return self.table.read()

    def get(self, target: str) -> datetime:
        return get_watermark(self.read(), target)

    def advance(self, targets: DataFrame, watermark: datetime) -> None:
        """Advance each ``target_table`` to ``watermark``. Watermarks never decrease."""
        updates = targets.select(
            "target_table", timestamp_ntz_literal(watermark).alias("watermark")
        )
        self.table.merge(updates.distinct(), upsert_rule(precedence=["watermark"]))


def get_watermark(control: DataFrame, target: str) -> datetime:
    """Return the watermark for an exact target name, or the epoch if the target has never run."""
    row = control.filter(col("target_table") == target).first()
    return row["watermark"] if row else EPOCH


def create_targets_df(spark: SparkSession, *names: str) -> DataFrame:
    """Create a DataFrame with the given names in a ``target_table`` column."""
    return spark.range(1, numPartitions=1).select(
        explode(lit([*names])).alias("target_table")
    )


def add_missing_targets(control: DataFrame, *names: str) -> DataFrame:
    """Return the control table with any missing targets added, using the epoch as the watermark."""
    return (
        control.unionByName(
            create_targets_df(control.sparkSession, *names), allowMissingColumns=True
        )
        .groupBy("target_table")
        .agg(
            coalesce(F.max("watermark"), timestamp_ntz_literal(EPOCH)).alias(
                "watermark"
            )
        )
    )


def backlog_per_target(
    changes: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the rows and keys ingested after the ``watermark`` of each ``target_table``.

    The watermarks, one per job, divide time into buckets. The log is aggregated to one row per
    bucket before the join, so the cost doesn't grow with the number of targets. A key is pending
    if its last ingestion is after the watermark, so each key is counted in only one bucket.
    """
    watermarks = sorted(
        watermark for (watermark,) in targets.select("watermark").distinct().collect()
    )
    just_before_arrival = col("arrival") - expr("INTERVAL 1 MICROSECOND")
    bucket = range_index(just_before_arrival, watermarks, "timestamp_ntz").alias(
        "marks_passed"
    )

    row_counts = changes.groupBy(col(INGESTION_TIME).alias("arrival")).agg(
        count("*").alias("rows")
    )
    key_counts = (
        changes.filter(has_non_null_key(keys))
        .groupBy(*keys)
        .agg(F.max(INGESTION_TIME).alias("arrival"))
        .groupBy("arrival")
        .agg(count("*").alias("keys"))
    )
    totals = [F.sum("rows").alias("rows"), F.sum("keys").alias("keys")]
    backlog_by_watermark = (
        row_counts.unionByName(key_counts, allowMissingColumns=True)
        .groupBy(bucket)
        .agg(*totals, F.max("arrival").alias("arrival"))
        .withColumn("mark", explode(sequence(lit(0), "marks_passed")))
        .groupBy("mark")
        .agg(*totals, F.max("arrival").alias("next_watermark"))
    )
    return (
        targets.withColumn(
            "mark", range_index(col("watermark"), watermarks, "timestamp_ntz")
        )
        .join(backlog_by_watermark, "mark", "left")
        .select(
            "target_table",
            "watermark",
            row_counts.select(zeroifnull(F.sum("rows"))).scalar().alias("total_rows"),
            zeroifnull("rows").alias("new_rows"),
            zeroifnull("keys").alias("new_keys"),
            "next_watermark",
        )
    )
