"""Pre-ingestion data quality checks for CSV files in the landing zone.

Each check takes a DataFrame with one row per file and the columns ``file_path``, ``feed``,
``arrived_at`` and ``csv_text``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_and,
    bool_or,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    sha2,
    size,
    struct,
    when,
)

from changeflow.functions.clock import calendar_day, whole_seconds_between
from changeflow.functions.csv import field_indices, narrowest_type
from changeflow.functions.names import Columns
from changeflow.operators.records import (
    infer_field_types,
    header_of,
    split_lines,
    explode_file_records,
    with_parsed_fields,
)
from changeflow.session import materialize

_SALT_BUCKETS = 256
_TYPE_LABELS = {"timestamp_ntz": "timestamp"}


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer each feed's column types from its first day's files and from all of its files.

    If ``first_type`` and ``overall_type`` differ, later files no longer match the schema saved by
    ingestion. For a column added later, ``first_type`` is null and ``first_seen`` gives the date.
    """
    dated = files.select(
        "feed", calendar_day("arrived_at").alias("day"), "file_path", "csv_text"
    )
    field_types = infer_field_types(
        explode_file_records(dated, "csv_text"), "feed", "day"
    )
    column_name = explode(header_of(col("csv_text")))
    header_columns = dated.select(
        "feed", "day", column_name.alias("column_name")
    ).distinct()
    first_day = F.min("day").over(Window.partitionBy("feed"))
    daily_types = (
        field_types.unionByName(header_columns, allowMissingColumns=True)
        .unionByName(dated.select("feed", "day").distinct(), allowMissingColumns=True)
        .withColumn("is_first", col("day") == first_day)
        .filter(col("column_name").isNotNull())
    )
    first_types = bit_and(when(col("is_first"), col("types")))
    return daily_types.groupBy("feed", "column_name").agg(
        when(bool_or("is_first"), _type_label(first_types)).alias("first_type"),
        _type_label(bit_and("types")).alias("overall_type"),
        F.min("day").alias("first_seen"),
    )


def get_feed_schema(schemas: DataFrame, feed: str) -> dict[str, str]:
    """Extract one feed's ingestion schema from the result of ``infer_schemas``."""
    columns = schemas.filter(col("feed") == feed).select("column_name", "overall_type")
    sql_types = {label: sql_type for sql_type, label in _TYPE_LABELS.items()}
    return {
        name: sql_types.get(label, label) for name, label in sorted(columns.collect())
    }


def _type_label(type_mask: Column) -> Column:
    return narrowest_type(type_mask, _TYPE_LABELS)


def detect_header_drift(
    files: DataFrame, expected_cols: Sequence[str], required_cols: Sequence[str]
) -> DataFrame:
    """Compare each file's header with the expected columns and flag whether it can be merged."""
    actual = col("names")
    expected = lit(list(expected_cols))
    return files.withColumn("names", header_of(col("csv_text"))).select(
        "file_path",
        array_join(array_except(expected, actual), ",").alias("missing_columns"),
        array_join(array_except(actual, expected), ",").alias("added_columns"),
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "reordered"
        ),
        (size(array_except(lit(list(required_cols)), actual)) == 0).alias("mergeable"),
    )


def bad_records(files: DataFrame, columns: Columns) -> DataFrame:
    """Find lines with too few fields (``short``), too many (``long``) or a ``type`` mismatch."""
    indices = field_indices(header_of(col("csv_text")), columns).alias("places")
    records = explode_file_records(
        files.select("file_path", indices, "csv_text"), "csv_text"
    )
    rows, fields = with_parsed_fields(records, columns)
    bad_cols = concat_ws(
        ",", *(when(fields[name].is_unfit, name) for name in sorted(fields))
    )
    size_diff = size("fields") - size("names")
    reason = (
        when(size_diff < 0, "short")
        .when(size_diff > 0, "long")
        .when(bad_cols != "", "type")
    )
    # Drop valid rows with explode. A filter would be pushed down below the parsing step and
    # re-split each line for every field.
    exploded_reason = explode(when(col("verdict").isNotNull(), array("verdict")))
    return (
        rows.select(
            "file_path",
            "line_no",
            "line",
            reason.alias("verdict"),
            bad_cols.alias("unfit"),
        )
        .withColumn("reason", exploded_reason)
        .select(
            "file_path",
            "line_no",
            "reason",
            when(col("reason") == "type", col("unfit")).alias("bad_columns"),
            col("line").alias("raw_line"),
        )
    )


def find_redelivered_files(files: DataFrame) -> DataFrame:
    """Find duplicates of earlier files in the same feed, ignoring files without records.

    File contents are read once and compared by SHA-256 digest, so they are never shuffled.
    Duplicate groups are salted to avoid skew, even if a file was sent millions of times.
    """
    text = col("csv_text")
    header_lines = (~text.rlike(r"^(\r?\n|\z)")).cast("int")
    record_count = size(array_remove(split_lines(text), "")) - header_lines
    fingerprints = materialize(
        files.select(
            struct("feed", sha2(text, 256).alias("digest")).alias("content"),
            pmod(F.hash("file_path"), lit(_SALT_BUCKETS)).alias("salt"),
            struct("arrived_at", "file_path").alias("file"),
            record_count.cast("bigint").alias("record_count"),
        )
    ).filter(col("record_count") > 0)
    originals = (
        fingerprints.groupBy("content", "salt")
        .agg(F.min("file").alias("first"))
        .withColumn("original", F.min("first").over(Window.partitionBy("content")))
    )
    delay = whole_seconds_between(col("original.arrived_at"), col("file.arrived_at"))
    return (
        fingerprints.join(originals, ["content", "salt"])
        .filter(col("file") != col("original"))
        .select(
            "file.file_path",
            col("original.file_path").alias("original_path"),
            delay.alias("delay_seconds"),
            "record_count",
        )
    )
