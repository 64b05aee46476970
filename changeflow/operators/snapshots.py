"""Deduplicate and diff full source extracts, which have no operation codes or lineage columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from changeflow.operators.conform import conform
from changeflow.operators.latest import has_non_null_key, latest_per_key
from changeflow.spec import DELETE, INSERT, LINEAGE, UPDATE, TableSpec


def business_columns(spec: TableSpec) -> dict[str, str]:
    """Return the target schema without the lineage columns."""
    return {
        name: sql_type
        for name, sql_type in spec.target_columns.items()
        if name not in LINEAGE
    }


def deduplicate_extract(extract: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest row for each fully non-null key, cast to the target types."""
    columns = business_columns(spec)
    source_df = conform(extract, {name: spec.columns[name] for name in columns})
    latest_df = latest_per_key(
        source_df.filter(has_non_null_key(spec.keys)), spec.keys, spec.sequence
    )
    return conform(latest_df, columns)


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the inserts, updates and deletes that transform ``old_df`` into ``new_df``.

    Both snapshots must have unique keys. Only business columns are compared, using null-safe
    equality.
    """
    row_image = struct(*business_columns(spec))
    joined_df = old_df.select(*spec.keys, row_image.alias("_old")).join(
        new_df.select(*spec.keys, row_image.alias("_new")), list(spec.keys), "full"
    )
    before, after = col("_old"), col("_new")
    operation = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        joined_df.filter(~before.eqNullSafe(after))
        .select(
            coalesce(after, before).alias("_image"), operation.alias(spec.operation)
        )
        .select("_image.*", spec.operation)
    )
