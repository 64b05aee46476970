"""Conform DataFrames to a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from changeflow.functions.names import Columns, to_ddl, quoted
from changeflow.spec import INSERT, OPERATION


class MissingColumnsError(ValueError):
    """Raised when the source is missing columns declared in the target schema."""


def conform(df: DataFrame, columns: Columns, *, lenient: bool = True) -> DataFrame:
    """Select and cast the declared columns, matching names case-insensitively.

    Extra source columns are ignored, and missing columns raise an error. Values that can't be cast
    become null; with ``lenient=False`` they fail the job if ANSI mode is enabled.
    """
    source_names = {name.lower(): name for name in df.columns}
    if missing := [name for name in columns if name.lower() not in source_names]:
        raise MissingColumnsError(f"the source has no column {', '.join(missing)}")
    cast = "try_cast" if lenient else "cast"
    return df.selectExpr(
        *(
            f"{cast}({quoted(source_names[name.lower()])} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in columns.items()
        )
    )


def add_missing_columns(df: DataFrame, columns: Columns) -> DataFrame:
    """Add any missing ``columns`` as typed nulls."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing]
    return df.withColumns({name: lit(None).cast(columns[name]) for name in missing})


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    return spark.createDataFrame([], to_ddl(columns)).limit(0)


def as_insert_feed(df: DataFrame, operation_column: str = OPERATION) -> DataFrame:
    """Mark snapshot rows as inserts. An existing operation column is preserved, including nulls."""
    if operation_column.lower() in (name.lower() for name in df.columns):
        return df
    return df.withColumn(operation_column, lit(INSERT))
