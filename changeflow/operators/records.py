"""Parse CSV lines into typed rows.

The first line of a file is its header, and each subsequent non-empty line is a *record*. A records
DataFrame has the columns ``line`` and ``names`` (the source file's lowercased header). Parsing also
requires ``places``, the ``field_indices`` of the requested columns, which the caller computes once
per file rather than once per line.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_and,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from changeflow.functions import csv
from changeflow.functions.names import Columns, column
from changeflow.functions.ranges import array_literal
from changeflow.operators.conform import conform

ORIGINAL_TEXT = "_original_text"

_LINES_PER_BLOCK = 2_000
_LOSSLESS_TYPES = ("string", "timestamp_ntz")


class Field(NamedTuple):
    """A CSV field's raw text and parsed value."""

    text: Column
    value: Column
    sql_type: str

    @property
    def is_unfit(self) -> Column:
        return self.text.isNotNull() & self.value.isNull()

    @property
    def lost_text(self) -> Column:
        """The raw text if the parsed value doesn't round-trip to it, otherwise null."""
        if self.sql_type in _LOSSLESS_TYPES:
            return when(self.value.isNull(), self.text)
        return when(~self.value.cast("string").eqNullSafe(self.text), self.text)


def header_of(content: Column) -> Column:
    """Extract the lowercased column names from the first line of a file's content."""
    return csv.parse_header(
        csv.strip_carriage_return(substring_index(content, "\n", 1))
    )


def split_lines(content: Column) -> Column:
    """Split a file's content into lines, removing the line endings."""
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def explode_file_records(files: DataFrame, content_column: str) -> DataFrame:
    """Explode the whole-file text in ``content_column`` into records, each with its ``line_no``.

    Files are repartitioned in blocks of lines so that a very large file isn't parsed by a single
    task.
    """
    passthrough_columns = [name for name in files.columns if name != content_column]
    block_starts = sequence(lit(1), size("lines"), lit(_LINES_PER_BLOCK))
    block = F.slice("lines", col("start"), _LINES_PER_BLOCK)
    return (
        files.withColumns(
            {
                "names": header_of(col(content_column)),
                "lines": split_lines(col(content_column)),
            }
        )
        .select(
            *passthrough_columns, "names", "lines", explode(block_starts).alias("start")
        )
        .select(*passthrough_columns, "names", "start", block.alias("block"))
        .repartition(*passthrough_columns, "start")
        .select(
            *passthrough_columns,
            "names",
            "start",
            posexplode("block").alias("offset", "line"),
        )
        .select(
            *passthrough_columns,
            "names",
            (col("start") + col("offset")).alias("line_no"),
            "line",
        )
        .filter((col("line_no") > 1) & (col("line") != ""))
    )


def with_parsed_fields(
    records: DataFrame, columns: Columns, timestamp_format: str = csv.TIMESTAMP_FORMAT
) -> tuple[DataFrame, dict[str, Field]]:
    """Split records into ``fields`` and parse the columns at the indices in ``places``.

    Each step is a separate projection, so lines are split and fields parsed only once, however
    often the caller references them.
    """
    text_columns = {}
    value_columns = {}
    parsed_fields = {}
    fields, indices = col("fields"), col("places")
    for i, (name, sql_type) in enumerate(columns.items()):
        text_alias = f"_text_{i}"
        value_alias = f"_value_{i}"
        parsed_fields[name] = Field(col(text_alias), col(value_alias), sql_type)
        text_columns[text_alias] = csv.field_at(fields, indices[i])
        value_columns[value_alias] = csv.parse_field(
            parsed_fields[name].text, sql_type, timestamp_format
        )
    split_df = records.withColumn("fields", csv.split_fields(col("line")))
    return split_df.withColumns(text_columns).withColumns(value_columns), parsed_fields


def infer_field_types(records: DataFrame, *groups: str) -> DataFrame:
    """Compute the bitmask of ``types`` compatible with all values, per group and ``column_name``."""
    split_df = records.withColumn("fields", csv.split_fields(col("line")))
    return _aggregate_compatible_types(split_df, groups, csv.TIMESTAMP_FORMAT)


def infer_column_types(
    records: DataFrame,
    column_names: Sequence[str],
    timestamp_format: str = csv.TIMESTAMP_FORMAT,
) -> dict[str, str]:
    """Infer the narrowest compatible type for each requested column that has at least one value.

    The ``places`` column must hold the field indices of ``column_names``. Other fields are ignored.
    """
    selected_df = (
        records.filter(array_max("places") >= 0)
        # Explode a single-element array so each line is split once rather than once per index.
        .select("places", explode(array(csv.split_fields(col("line")))).alias("all"))
        .withColumn("fields", transform("places", lambda index: get("all", index)))
        .withColumn("names", array_literal(list(column_names), "string"))
    )
    types_df = _aggregate_compatible_types(selected_df, (), timestamp_format).dropna()
    return dict(
        types_df.select("column_name", csv.narrowest_type(col("types"))).collect()
    )


def _aggregate_compatible_types(
    split_df: DataFrame, groups: Sequence[str], timestamp_format: str
) -> DataFrame:
    fields = posexplode("fields").alias("place", "text")
    name = get("names", col("place"))
    type_mask = csv.compatible_types_mask(col("text"), timestamp_format)
    # Project the mask first; passing it directly to bit_and would evaluate it twice per field.
    return (
        split_df.select(*groups, "names", fields)
        .select(*groups, name.alias("column_name"), type_mask.alias("types"))
        .distinct()
        .groupBy(*groups, "column_name")
        .agg(bit_and("types").alias("types"))
        .filter(col("column_name").isNotNull())
    )


def parse_records(
    records: DataFrame,
    columns: Columns,
    *passthrough_columns: str,
    timestamp_format: str = csv.TIMESTAMP_FORMAT,
) -> DataFrame:
    """Parse each record into a typed row. Empty, missing and unparseable fields become null.

    To avoid data loss, ``_original_text`` stores, as JSON, the raw text of every field that can't
    be reproduced from its parsed value.
    """
    parsed_df, fields = with_parsed_fields(records, columns, timestamp_format)
    lost_texts = {name: field.lost_text for name, field in fields.items()}
    original_text = lit(None).cast("string")
    if lost_texts:
        as_json = to_json(
            struct(*(text.alias(name) for name, text in lost_texts.items()))
        )
        original_text = when(coalesce(*lost_texts.values()).isNotNull(), as_json)
    values = [field.value.alias(name) for name, field in fields.items()]
    return parsed_df.select(
        *values, *passthrough_columns, original_text.alias(ORIGINAL_TEXT)
    )


def conform_bronze(bronze: DataFrame, columns: Columns) -> DataFrame:
    """Apply ``conform`` to bronze rows, whose inferred types may differ from the declared types.

    Mismatched columns are reparsed from their original text. For example, if a column was inferred
    as ``int`` and later received ``12.5``, declaring it as ``double`` recovers that value.
    """
    bronze_types = {name.lower(): sql_type for name, sql_type in bronze.dtypes}
    mismatched_columns = [
        name
        for name, sql_type in columns.items()
        if bronze_types.get(name, sql_type) != sql_type
    ]
    if mismatched_columns and ORIGINAL_TEXT in bronze_types:
        original_texts = from_json(ORIGINAL_TEXT, "map<string,string>")
        texts = {
            name: coalesce(original_texts[name], column(name).cast("string"))
            for name in mismatched_columns
        }
        bronze = bronze.withColumns(
            {n: csv.parse_field(texts[n], columns[n]) for n in mismatched_columns}
        )
    return conform(bronze, columns)
