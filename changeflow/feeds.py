"""Built-in feed definitions. To add a feed, define another ``TableSpec``."""

from changeflow.spec import LINEAGE, OPERATION, TableSpec

MONEY_TYPE = "decimal(18,2)"

# Business columns of a sales slip, as sent by the point-of-sale system.
SLIP_COLUMNS = {
    "slip_seq_id": "bigint",
    "creation_date": "timestamp_ntz",
    "site_id": "int",
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "duration": "int",
    "item_count": "int",
    "amount_rp": "double",
    "line_count": "int",
}
SLIP_FEED_COLUMNS = SLIP_COLUMNS | {OPERATION: "string"}

SLIP_QUALITY_RULES = {
    "valid_key": "slip_seq_id IS NOT NULL",
    "has_sequence": "creation_date IS NOT NULL",
    "known_operation": "operation_type IN ('I', 'U', 'D')",
}

SALES = TableSpec(
    columns=SLIP_FEED_COLUMNS | LINEAGE,
    keys=("slip_seq_id",),
    sequence="creation_date",
    casts={"amount_rp": MONEY_TYPE},
    except_columns=(OPERATION,),
    delete_when="operation_type = 'D'",
    expectations={"valid_key": SLIP_QUALITY_RULES["valid_key"]},
    comment="Current sales slips, one row per till receipt.",
)

TENDERS = TableSpec(
    columns={
        "slip_seq_id": "bigint",
        "tender_no": "int",
        "creation_date": "timestamp_ntz",
        "tender_type": "string",
        "amount_rp": "double",
        OPERATION: "string",
        **LINEAGE,
    },
    keys=("slip_seq_id", "tender_no"),
    sequence="creation_date",
    casts={"amount_rp": MONEY_TYPE},
    except_columns=(OPERATION,),
    expectations={"valid_key": "slip_seq_id IS NOT NULL AND tender_no IS NOT NULL"},
    comment="Current payments of split slips.",
)

USER_EVENTS = TableSpec(
    columns={
        "user_id": "bigint",
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
    keys=("user_id",),
    sequence="ts",
    tie_breakers=("event_id", "event_type", "value"),
    except_columns=("event_type", "props"),
    delete_when="event_type = 'error'",
    expectations={"valid_key": "user_id IS NOT NULL"},
    comment="The latest event of each user, unless it was an error.",
)

FEEDS = {"sales_fact": SALES, "tender_fact": TENDERS, "events": USER_EVENTS}
