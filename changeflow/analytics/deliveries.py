"""Bronze ingestion metrics by file, day and source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    from_json,
    inline,
    lead,
    lit,
    struct,
    when,
)

from changeflow.functions.clock import calendar_day
from changeflow.functions.names import column
from changeflow.operators.latest import has_non_null_key, latest_changes
from changeflow.operators.records import ORIGINAL_TEXT
from changeflow.operators.sequenced import is_delete
from changeflow.spec import INGESTION_TIME, SOURCE_FILE, TableSpec


def file_lineage(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each source file's rows, keys and rows that are still current (``current_rows``).

    ``min_key`` and ``max_key`` refer to the leading key column.
    """
    has_key = has_non_null_key(spec.keys)
    leading_key = spec.keys[0]
    file_stats = (
        changes.groupBy(SOURCE_FILE, *spec.keys)
        .agg(F.min(INGESTION_TIME).alias("ingested"), count("*").alias("rows"))
        .groupBy(SOURCE_FILE)
        .agg(
            F.min("ingested").alias("first_ingested"),
            F.sum("rows").alias("row_count"),
            F.sum(when(has_key, 0).otherwise(col("rows"))).alias("null_key_rows"),
            count_if(has_key).alias("key_count"),
            F.min(leading_key).alias("min_key"),
            F.max(leading_key).alias("max_key"),
        )
    )
    current_counts = (
        latest_changes(changes, spec)
        .filter(~is_delete(spec))
        .groupBy(SOURCE_FILE)
        .agg(count("*").alias("current_rows"))
    )
    return file_stats.join(current_counts, SOURCE_FILE, "left").fillna(
        {"current_rows": 0}
    )


def column_profile(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null, distinct and most-frequent-value counts per ingestion day and column.

    All columns are profiled in one scan and two aggregations. Values are unpivoted into one slot
    per data type, so they can be compared without casting to string.
    """
    dtypes = dict(changes.select(*map(column, columns)).dtypes)
    slots = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }

    def build_value_struct(index: int, name: str) -> Column:
        values = [
            (column(name) if dtype == dtypes[name] else lit(None).cast(dtype)).alias(
                slot
            )
            for dtype, slot in slots.items()
        ]
        return struct(lit(index).alias("place"), *values)

    unpivoted = changes.select(
        calendar_day(INGESTION_TIME).alias("ingestion_day"),
        inline(
            array(
                *(build_value_struct(index, name) for index, name in enumerate(columns))
            )
        ),
    )
    is_null = expr(" AND ".join(f"{slot} IS NULL" for slot in slots.values()))
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("ingestion_day", "place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(col("count"))).alias("top_count"),
        )
        .withColumn("place", lit(list(columns))[col("place")])
        .withColumnRenamed("place", "column_name")
    )


def count_parse_failures(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values per column that were ingested as null because type conversion failed."""
    raw_values = from_json(ORIGINAL_TEXT, "map<string,string>")
    null_cols = array(*(when(column(name).isNull(), name) for name in columns))
    return (
        bronze.filter(col(ORIGINAL_TEXT).isNotNull())
        .select(
            SOURCE_FILE,
            null_cols.alias("nulls"),
            explode(raw_values).alias("column_name", "text"),
        )
        .filter(array_contains("nulls", col("column_name")))
        .groupBy("column_name")
        .agg(
            count("*").alias("unfit_rows"),
            count_distinct(SOURCE_FILE).alias("file_count"),
            F.min("text").alias("example"),
        )
    )


def daily_row_counts(changes: DataFrame, source_col: str) -> DataFrame:
    """Count ``rows`` by ``source_col`` and ``ingestion_day``."""
    day = calendar_day(INGESTION_TIME).alias("ingestion_day")
    return changes.groupBy(source_col, day).agg(count("*").alias("rows"))


def delivery_gaps(changes: DataFrame, source_col: str) -> DataFrame:
    """Find date ranges in which a source delivered no rows, up to the change log's last day."""
    daily_counts = daily_row_counts(changes, source_col)
    day = col("ingestion_day")
    last_day = daily_counts.select(F.max(day)).scalar()
    next_delivery = lead(struct(day, "rows")).over(
        Window.partitionBy(source_col).orderBy(day)
    )
    gap_end = coalesce(date_sub("comeback.ingestion_day", 1), last_day)
    return (
        daily_counts.filter(col(source_col).isNotNull())
        .withColumn("comeback", next_delivery)
        .withColumn("gap_end", gap_end)
        .filter(col("gap_end") > day)
        .select(
            source_col,
            date_add(day, 1).alias("gap_start"),
            "gap_end",
            datediff("gap_end", day).alias("gap_days"),
            col("comeback").isNull().alias("still_open"),
            col("comeback.rows").alias("rows_on_return"),
        )
    )
