"""Generators for small tables that cover the edge cases the schemas allow.

All data is synthetic, and the CSV text is intentionally malformed. Values are sampled from short
lists so that row versions tie on every column, and one hot slip ID has a third of the rows.
"""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from changeflow.feeds import SLIP_FEED_COLUMNS
from changeflow.queries.inputs import TABLES, table_path
from tests.support import make_arrow_table

_HOT_SLIP_ID = 7
_SLIP_IDS = [-(2**63), *range(150), 2**63 - 1]
_MICROSECOND = timedelta(microseconds=1)
_DST_GAP = datetime(2025, 3, 9, 2, 30)
_INGESTION_TIMES = [
    datetime(2025, 3, 3),
    datetime(2025, 3, 5, 23),
    _DST_GAP,
    _DST_GAP + timedelta(minutes=15) - _MICROSECOND,
    _DST_GAP + timedelta(minutes=15),
    datetime(2025, 3, 10) - _MICROSECOND,
    _DST_GAP + timedelta(hours=120),
    datetime(2025, 3, 17),
    datetime(2025, 3, 19, 8),
    datetime(2025, 3, 20, 12),
    datetime(2025, 3, 20, 12) + _MICROSECOND,
    datetime(2025, 3, 24),
    datetime(2025, 3, 27, 12),
]
_CREATION_DATES = [
    None,
    datetime.min,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    _DST_GAP - timedelta(hours=24),
    _DST_GAP,
    _DST_GAP + _MICROSECOND,
    datetime(2025, 3, 19, 1),
    datetime(2035, 1, 1),
    datetime.max,
]
_AMOUNTS = [
    None,
    0.0,
    -0.0,
    1.001,
    1.002,
    1.005,
    -2.675,
    0.1 + 0.2,
    1e16,
    math.inf,
    math.nan,
]
_OPERATION_CODES = [*"IIIIUUUDD", "d", "D ", "X", "", None, 'a,"b"\n']
_SOURCE_FILES = ["a.csv", "B.csv", "é 券.csv", "～.csv", "\U0001f9fe.csv"]

_FIELD_VALUES = {
    "slip_seq_id": [
        *"123",
        "+4",
        "05",
        "6",
        "6.0",
        " 6",
        "7100000000",
        "9" * 20,
        "#REF!",
        "",
    ],
    "creation_date": [
        "2025-03-09 02:30:00",
        "2025-04-07 01:00:00",
        "2025-04-31 01:00:00",
        "",
    ],
    "start_date": ["2025-04-07 10:00:00", "2025-04-07", "2025-04-07T10:00:00", ""],
    "end_date": ["2025-04-07 10:00:09", "2025-04-07 24:00:00", "2025-04-07 10:00:60"],
    "amount_rp": [
        "1.001",
        "1.002",
        "1.005",
        "25",
        ".5",
        "1e+18",
        '"149,90"',
        "NaN",
        "1d",
        "",
    ],
    "operation_type": [*"IIIUUD", '"D"', "D ", "u", '""', ""],
    "tender_type": ["CASH", "CARD", ""],
    "cashier_note": ['"a, ""b"" 券"', "007", " padded ", 'in"side', "back\\slash", ""],
}
_INTEGER_FIELD_VALUES = ["1", "1", "2", "2", "-3", '"2"', "2147483648", "n/a", ""]
_VALID_RECORD_TEMPLATE = "{},2025-03-09 02:30:00,1,2025-04-07 10:00:00,,1,1,25,1,I"


def write_edge_case_tables(data_dir):
    rng = random.Random(11)
    changes = [_random_change(rng) for _ in range(900)]
    state = [
        _random_slip(rng)
        | _random_lineage(rng)
        | {"slip_seq_id": key, "amount_rp": Decimal("1.00")}
        for key in range(-5, 120, 2)
    ]
    extract = [_random_slip(rng) for _ in range(150)] + [
        row | {"amount_rp": 1.001} for row in state[:30]
    ]
    tables = {
        "slip_changes": changes
        + rng.choices(changes, k=60)
        + _make_redelivered_changes(rng, changes),
        "slip_state": state,
        "slip_extract": extract + extract[:10],
        "landing_files": _random_landing_files(rng),
        "cdc_watermarks": [
            ("prod_silver.sales.sales_fact_batch", _INGESTION_TIMES[1]),
            ("PROD_SILVER.sales.sales_fact_batch", _INGESTION_TIMES[5]),
            ("prod_silver.sales.twin", _INGESTION_TIMES[5]),
            ("prod_silver.sales.done", _INGESTION_TIMES[-1]),
            ("prod_silver.sales.parked", datetime(2099, 1, 1)),
            ("prodXsilver.sales.ancient", datetime(1960, 1, 1)),
        ],
        "events": [_random_event(rng) for _ in range(300)],
    }
    return _write(data_dir, tables)


def write_empty_tables(data_dir):
    return _write(data_dir, dict.fromkeys(TABLES, ()))


def _write(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, TABLES[name]), table_path(data_dir, name))
    return str(data_dir)


def _random_slip(rng):
    start = rng.choice([None, _DST_GAP, _DST_GAP, datetime(2025, 3, 19, 23, 59, 59)])
    elapsed = timedelta(seconds=rng.choice([-5, 0.5, 1, 20.5, 60, 3_600, 3_601]))
    return {
        "slip_seq_id": rng.choices(
            [_HOT_SLIP_ID, None, rng.choice(_SLIP_IDS)], [6, 1, 11]
        )[0],
        "creation_date": rng.choice(_CREATION_DATES),
        "site_id": rng.choices([1, 2, 3, None], [30, 8, 1, 4])[0],
        "start_date": start,
        "end_date": start and start + elapsed,
        "duration": rng.choice([1, 1, 1, None]),
        "item_count": rng.choice([None, -1, 0, 1, 2, 9]),
        "amount_rp": rng.choice(_AMOUNTS),
        "line_count": rng.choice([None, 1, 2**31 - 1]),
    }


def _random_lineage(rng):
    return {
        "_ingestion_time": rng.choice(_INGESTION_TIMES),
        "_source_file": rng.choice(_SOURCE_FILES),
    }


def _random_change(rng):
    return (
        _random_slip(rng)
        | _random_lineage(rng)
        | {"operation_type": rng.choice(_OPERATION_CODES)}
    )


def _make_redelivered_changes(rng, changes):
    """Return near-duplicates that differ only in lineage or only in the final tie-breaker columns."""
    tie_breakers = {"amount_rp": 1.002, "line_count": None, "operation_type": "U"}
    return [
        row | overrides
        for row in changes[:80]
        for overrides in (_random_lineage(rng), tie_breakers)
    ]


def _random_event(rng):
    return {
        "user_id": rng.choice([None, 1, rng.randrange(60), rng.randrange(60)]),
        "event_id": rng.randrange(2),
        "ts": rng.choice(_CREATION_DATES[:4]),
        "event_type": rng.choice(["error", "Error", "click", "view", None]),
        "value": rng.choice(_AMOUNTS),
        "props": "{}",
    }


def _random_landing_files(rng):
    sales_columns = list(SLIP_FEED_COLUMNS)
    header = ",".join(sales_columns).upper()
    layouts = [
        sales_columns,
        sorted(sales_columns),
        sales_columns[1:],
        [*sales_columns, "till_no"],
        ["cashier_note", *sales_columns, "site_id", "odd.name `x`"],
    ]
    tender_columns = [
        "slip_seq_id",
        "tender_no",
        "creation_date",
        "tender_type",
        *sales_columns[-3::2],
    ]
    duplicate_csv = _random_csv_text(rng, sales_columns)
    texts_by_feed_day = {
        ("sales_fact", 7): [
            "\n".join([header, *map(_VALID_RECORD_TEMPLATE.format, range(1, 5))])
        ],
        ("sales_fact", 8): [
            *(_random_csv_text(rng, columns) for columns in layouts),
            duplicate_csv,
            duplicate_csv,
        ],
        ("sales_fact", 10): [
            *(_random_csv_text(rng, columns) for columns in layouts),
            duplicate_csv,
            "",
            "",
            header,
            f"\n{header}\n1",
            f"{header}\n{header}\n \n,\n",
        ],
        ("tender_fact", 7): [_random_csv_text(rng, tender_columns)],
        ("tender_fact", 9): [_random_csv_text(rng, tender_columns), duplicate_csv],
        ("quiet-feed", 7): [""],
        ("quiet-feed", 8): ["A,B\n1,\n"],
    }
    misplaced_file = (
        "tender_fact/stray",
        "sales_fact",
        datetime(2025, 4, 8),
        _random_csv_text(rng, sales_columns),
    )
    return [misplaced_file] + [
        (
            f"{feed}/{day} é+%20#{index}.csv",
            feed,
            datetime(2025, 4, day) + index % 2 * _MICROSECOND,
            text,
        )
        for (feed, day), texts in texts_by_feed_day.items()
        for index, text in enumerate(texts)
    ]


def _random_csv_text(rng, columns):
    lines = [rng.choice([str.upper, str.lower])(",".join(columns))]
    for _ in range(20):
        fields = [
            rng.choice(_FIELD_VALUES.get(name, _INTEGER_FIELD_VALUES))
            for name in columns
        ]
        lines.append(
            ",".join(rng.choice([fields] * 7 + [fields[:-2], [*fields, "x"], []]))
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])
