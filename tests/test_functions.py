"""Tests for column expressions: CSV parsing, timestamp arithmetic and range lookup.

The field values are synthetic, and some are intentionally malformed.
"""

import csv as python_csv
import io
from bisect import bisect_right
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import bit_and, col, struct

from changeflow.functions import clock, csv
from changeflow.functions.ranges import range_index
from tests.support import make_df


def value():
    return col("value")


def evaluate_expression(spark, expression, values, sql_type="string"):
    df = make_df(spark, zip(values), {"value": sql_type})
    return [result for (result,) in df.select(expression).collect()]


def as_line(fields):
    buffer = io.StringIO()
    python_csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\券', max_size=5), min_size=1, max_size=4), min_size=20
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    assert (
        evaluate_expression(spark, csv.split_fields(value()), map(as_line, records))
        == records
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    record = ["1", 'a "b", ' * 100_000]
    assert evaluate_expression(spark, csv.split_fields(value()), [as_line(record)]) == [
        record
    ]


def test_parse_header_deduplicates_column_names(spark):
    column_names = csv.parse_header(value())
    assert evaluate_expression(spark, column_names, ["B,a,b, c", ""]) == [
        ["b", "a", None, " c"],
        [],
    ]
    assert evaluate_expression(
        spark, csv.field_indices(column_names, "abc"), ["B,a,b, c"]
    ) == [[1, 0, -1]]


@pytest.mark.parametrize(
    ("sql_type", "fitting", "unfit"),
    [
        (
            "int",
            {"+4": 4, "05": 5, "-2147483648": -(2**31)},
            [" 6", "6.0", "2147483648", "1e3"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9" * 20, "1L", "-"]),
        (
            "double",
            {"25": 25, ".5": 0.5, "1e+2": 100},
            ["NaN", "inf", "1d", "1,5", "1.5 "],
        ),
        (
            "timestamp_ntz",
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-02-29 00:00:00",
                "2025-03-09",
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
            ],
        ),
    ],
)
def test_parse_field_requires_strict_format(spark, sql_type, fitting, unfit):
    parsed = evaluate_expression(
        spark, csv.parse_field(value(), sql_type), [*fitting, *unfit]
    )
    assert parsed == [*fitting.values(), *[None] * len(unfit)]


@pytest.mark.parametrize(
    ("texts", "sql_type"),
    [
        (["1", "", "-2"], "int"),
        (["1", "7100000000"], "bigint"),
        (["1", "9" * 20], "double"),
        (["7100000000", "1.5"], "double"),
        (["2025-01-08 01:00:00", ""], "timestamp_ntz"),
        (["2025-01-08 01:00:00", "1"], "string"),
        ([""], "string"),
    ],
)
def test_infers_narrowest_type_compatible_with_all_values(spark, texts, sql_type):
    inferred_type = csv.narrowest_type(bit_and(csv.compatible_types_mask(value())))
    assert evaluate_expression(spark, inferred_type, texts) == [sql_type]


def test_timestamp_truncation_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 44, 59, 999_999),
        datetime(1969, 12, 31, 23, 45),
    ]
    period_starts = struct(
        clock.truncate_to_period("value", 15),
        clock.truncate_to_hour("value"),
        clock.truncate_to_week("value"),
    )
    assert list(
        map(
            tuple,
            evaluate_expression(spark, period_starts, timestamps, "timestamp_ntz"),
        )
    ) == [
        (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2), date(2025, 3, 3)),
        (
            datetime(1969, 12, 31, 23, 45),
            datetime(1969, 12, 31, 23),
            date(1969, 12, 29),
        ),
    ]


def test_whole_seconds_between_rounds_toward_negative_infinity(spark):
    start = datetime(2025, 3, 9, 1)
    end_times = [
        start + timedelta(seconds=seconds) for seconds in (-0.5, 0.999999, 7_200)
    ]
    elapsed = clock.whole_seconds_between(clock.timestamp_ntz_literal(start), value())
    assert evaluate_expression(spark, elapsed, end_times, "timestamp_ntz") == [
        -1,
        0,
        7_200,
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 100])
def test_range_index_matches_bisect_right(spark, size):
    bounds = list(range(0, 3 * size, 3))
    values = range(-2, 3 * size + 2)
    actual = evaluate_expression(
        spark, range_index(value(), bounds, "bigint"), values, "bigint"
    )
    assert actual == [bisect_right(bounds, value) for value in values]
