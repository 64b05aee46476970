"""DuckDB SQL fragments shared by several reference queries.

The queries compute each result in the simplest way, batch by batch and with full window functions,
so that they validate the Spark plans independently.
"""

PAYLOAD_COLUMNS = (
    "site_id, start_date, end_date, duration, item_count, amount_rp, line_count"
)
BUSINESS_COLUMNS = f"slip_seq_id, creation_date, {PAYLOAD_COLUMNS}"
SILVER_COLUMNS = f"{BUSINESS_COLUMNS}, _ingestion_time, _source_file"
VERSION_ORDER = (
    f"creation_date, _ingestion_time, _source_file, {PAYLOAD_COLUMNS}, operation_type"
)

DECIMAL_AMOUNT = "TRY_CAST(CAST(amount_rp AS VARCHAR) AS DECIMAL(18, 2))"
NOT_DELETE = "operation_type IS DISTINCT FROM 'D'"
WATERMARK = """COALESCE(
    (SELECT watermark FROM cdc_watermarks
     WHERE target_table = 'prod_silver.sales.sales_fact_batch'),
    TIMESTAMP '1970-01-01')"""


def order_by_list(columns: str, direction: str) -> str:
    return ", ".join(f"{name} {direction}" for name in columns.split(", "))


def rank(keys: str = "slip_seq_id", order: str = VERSION_ORDER) -> str:
    """Build a row number expression per key, in descending order with nulls last."""
    return f"ROW_NUMBER() OVER (PARTITION BY {keys} ORDER BY {order_by_list(order, 'DESC NULLS LAST')})"


def latest_per_key(
    where: str = "TRUE", table: str = "slip_changes", order: str = VERSION_ORDER
) -> str:
    """Build a subquery for the latest row per slip among the rows matching ``where``."""
    return f"""(SELECT * FROM {table} WHERE slip_seq_id IS NOT NULL AND {where}
                QUALIFY {rank(order=order)} = 1)"""


def with_decimal_amount(relation: str) -> str:
    return f"(SELECT * REPLACE ({DECIMAL_AMOUNT} AS amount_rp) FROM {relation})"


def current_rows(where: str = "TRUE", table: str = "slip_changes") -> str:
    """Build a subquery for the slips whose latest change matching ``where`` is not a delete."""
    return f"(SELECT {SILVER_COLUMNS} FROM {with_decimal_amount(latest_per_key(where, table))} WHERE {NOT_DELETE})"


def strict_merge(
    stored: str, latest_changes: str, columns: str = SILVER_COLUMNS
) -> str:
    """Build a subquery for ``stored`` after a strict merge of at most one change per slip."""
    key_match = "c.slip_seq_id = s.slip_seq_id"
    update_condition = (
        f"{key_match} AND c.operation_type = 'U' AND c.creation_date >= s.creation_date"
    )
    return f"""(
        SELECT {columns} FROM {stored} s
        WHERE NOT EXISTS (FROM {latest_changes} c WHERE {key_match} AND c.operation_type = 'D')
          AND NOT EXISTS (FROM {latest_changes} c WHERE {update_condition})
        UNION ALL
        SELECT {columns} FROM {with_decimal_amount(latest_changes)} c
        WHERE EXISTS (FROM {stored} s WHERE {update_condition})
           OR c.operation_type = 'I' AND NOT EXISTS (FROM {stored} s WHERE {key_match}))"""


def strict_merge_batches(
    changes: str,
    batch_expr: str,
    stored: str = "(FROM slip_state LIMIT 0)",
    added: str = "",
) -> str:
    """Build a subquery for ``stored`` after one strict merge per value of ``batch_expr``.

    A recursive CTE applies each slip's batches in ascending order, carrying its current row
    forward. ``added`` lists extra columns, each preceded by a comma.
    """
    row_struct = f"STRUCT_PACK({SILVER_COLUMNS}{added})"
    return f"""(
        WITH RECURSIVE winners AS (
            SELECT *, {batch_expr} AS batch_key FROM {changes} WHERE slip_seq_id IS NOT NULL
            QUALIFY {rank("slip_seq_id, batch_key", VERSION_ORDER + added)} = 1),
        steps AS MATERIALIZED (
            SELECT slip_seq_id AS slip, operation_type AS code, {row_struct} AS offered,
                   ROW_NUMBER() OVER (PARTITION BY slip_seq_id ORDER BY batch_key) AS step
            FROM {with_decimal_amount("winners")}),
        start AS (SELECT slip_seq_id AS slip, {row_struct} AS held FROM {stored}),
        folded AS (
            SELECT slip, 0::BIGINT AS step, held
            FROM start FULL JOIN (SELECT DISTINCT slip FROM steps) USING (slip)
            UNION ALL
            SELECT f.slip, s.step, CASE
                WHEN code = 'D' THEN NULL
                WHEN code = 'I' AND held IS NULL THEN offered
                WHEN code = 'U' AND offered.creation_date >= held.creation_date THEN offered
                ELSE held END
            FROM folded f JOIN steps s ON s.slip = f.slip AND s.step = f.step + 1)
        SELECT held.* FROM (FROM folded QUALIFY step = MAX(step) OVER (PARTITION BY slip))
        WHERE held IS NOT NULL)"""


def totals(slips: str, prefix: str) -> str:
    """Build a subquery for ``<prefix>_slips`` and ``<prefix>_revenue`` per site and sale day."""
    return f"""(SELECT site_id, start_date::DATE AS sale_day, COUNT(*) AS {prefix}_slips,
                       SUM(amount_rp) AS {prefix}_revenue FROM {slips} GROUP BY ALL)"""


def revenue(amount: str) -> str:
    return f"CAST(COALESCE(SUM({amount}), 0) AS DECIMAL(28, 2))"


def seconds(start: str, end: str) -> str:
    """Build an expression for the seconds from ``start`` to ``end``, floored to an integer."""
    micros = f"(EPOCH_US({end}) - EPOCH_US({start}))"
    return f"({micros} // 1000000 - ({micros} % 1000000 < 0)::INT)"


DEDUPLICATED_EXTRACT = with_decimal_amount(
    latest_per_key(table="slip_extract", order=f"creation_date, {PAYLOAD_COLUMNS}")
)
