"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` apply a time zone conversion that shifts
values around DST transitions. These expressions are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    floor,
    hour,
    lit,
    minute,
    timestamp_add,
    weekday,
)

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_day(col_name: str) -> Column:
    """Extract the date from a timestamp column."""
    return col(col_name).cast("date")


def truncate_to_week(col_name: str) -> Column:
    """Truncate a timestamp column to the Monday of its week, as a date."""
    return date_sub(calendar_day(col_name), weekday(calendar_day(col_name)))


def truncate_to_period(col_name: str, minutes: int) -> Column:
    """Truncate a timestamp column to a multiple of ``minutes`` since midnight."""
    minute_of_day = hour(col_name) * 60 + minute(col_name)
    midnight = calendar_day(col_name).cast("timestamp_ntz")
    return timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)


def truncate_to_hour(col_name: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return truncate_to_period(col_name, 60)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole seconds, rounded toward negative infinity."""
    return floor(seconds_between(start, end)).cast("bigint")
