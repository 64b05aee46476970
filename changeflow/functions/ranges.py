"""Expressions that bucket values by sorted bounds without a range join."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def search_sorted(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the elements of the ascending array ``bounds`` that are at or below ``value``.

    Uses binary search over the ``num_bounds`` elements to scale to long arrays. Returns 0 for a
    null value.
    """
    if num_bounds == 0:
        return lit(0)
    steps = [2**power for power in reversed(range(num_bounds.bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return aggregate(lit(steps), lit(0), advance)


def range_index(value: Column, bounds: Sequence, sql_type: str) -> Column:
    """Apply ``search_sorted`` with bounds given as a Python sequence."""
    return search_sorted(value, array_literal(bounds, sql_type), len(bounds))


def array_literal(values: Sequence, sql_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    string_array = from_json(
        lit(json.dumps([str(value) for value in values])), "array<string>"
    )
    return string_array.cast(f"array<{sql_type}>")
