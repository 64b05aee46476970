"""Column expressions for CSV parsing and type inference.

Spark's CSV reader maps fields by position, so a file with a reordered header would silently swap
values. Parsing lines with these expressions resolves columns against each file's own header.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    timestamp_add,
    transform,
    try_to_timestamp,
    unix_micros,
    when,
)

from changeflow.functions.clock import EPOCH, timestamp_ntz_literal
from changeflow.functions.ranges import array_literal

# Matches a field and its trailing comma: either quoted, with inner quotes doubled, or unquoted.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD = r'(?s)^".*"\z'

# Validation patterns for each type. A cast alone would also accept whitespace-padded values.
_INTEGER = r"^[+-]?[0-9]++\z"
_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIMESTAMP = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _NUMBER,
    "timestamp_ntz": _TIMESTAMP,
}

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Candidate types for schema inference, narrowest first, mapped to their bit flags.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp_ntz": 8}


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF-terminated lines on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields. Only lines with quotes use the slower regex path."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(_QUOTED_FIELD), unquoted).otherwise(field)


def parse_header(header: Column) -> Column:
    """Parse a header into lowercase column names, replacing repeat occurrences with null.

    An empty header returns an empty array.
    """
    names = when(header != "", split_fields(lower(header))).otherwise(array())
    # Wrap in a single-element array so the header is split once rather than once per name.
    return transform(array(names), _nullify_duplicates)[0]


def _nullify_duplicates(names: Column) -> Column:
    return transform(names, lambda name, i: when(array_position(names, name) > i, name))


def field_indices(names: Column, target_columns: Iterable[str]) -> Column:
    """Return each target column's zero-based index in the header, or -1 if it is missing."""
    target_names = array_literal(list(target_columns), "string")
    return transform(
        target_names, lambda name: array_position(names, name).cast("int") - 1
    )


def field_at(fields: Column, index: Column) -> Column:
    """Return the field at ``index``, or null if it is missing or empty."""
    return nullif(get(fields, index), lit(""))


def parse_field(
    text: Column, sql_type: str, timestamp_format: str = TIMESTAMP_FORMAT
) -> Column:
    """Parse a field as ``sql_type``, returning null for invalid values."""
    if sql_type == "timestamp_ntz" and timestamp_format != TIMESTAMP_FORMAT:
        return _utc_time(text, timestamp_format)
    if sql_type in _TYPE_PATTERNS:
        return when(text.rlike(_TYPE_PATTERNS[sql_type]), text.try_cast(sql_type))
    return text.try_cast(sql_type)


def _utc_time(text: Column, pattern: str) -> Column:
    """Parse a timestamp to UTC, ignoring the session time zone. Assume UTC if no zone is given."""
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        text = concat(text, lit("Z"))
        pattern = f"{pattern}X"
    instant = try_to_timestamp(text, lit(pattern))
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(EPOCH)
    )


def compatible_types_mask(
    text: Column, timestamp_format: str = TIMESTAMP_FORMAT
) -> Column:
    """Return a bitmask of a field's compatible types, to aggregate per column with ``bit_and``."""
    is_timestamp = parse_field(text, "timestamp_ntz", timestamp_format).isNotNull()
    double_mask = _TYPE_BITS["double"]
    bigint_mask = double_mask | _TYPE_BITS["bigint"]
    bigint_value = text.try_cast("bigint")
    integer_mask = (
        when(bigint_value.between(-(2**31), 2**31 - 1), bigint_mask | _TYPE_BITS["int"])
        .when(bigint_value.isNotNull(), bigint_mask)
        .otherwise(double_mask)
    )
    return (
        when(is_timestamp, _TYPE_BITS["timestamp_ntz"])
        .when(text.rlike(_INTEGER), integer_mask)
        .when(text.rlike(_NUMBER), double_mask)
        .when(text != "", 0)
    )


def narrowest_type(
    type_mask: Column, labels: Mapping[str, str] | None = None
) -> Column:
    """Return the SQL name or label of the narrowest type in a bitmask, defaulting to ``string``."""
    candidates = [
        when(type_mask.bitwiseAND(bit) != 0, (labels or {}).get(name, name))
        for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))
