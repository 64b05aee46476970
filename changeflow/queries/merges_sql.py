"""DuckDB SQL equivalents of the queries in ``merges``."""

from changeflow.queries.shared_sql import (
    BUSINESS_COLUMNS,
    DEDUPLICATED_EXTRACT,
    SILVER_COLUMNS,
    WATERMARK,
    current_rows,
    with_decimal_amount,
    latest_per_key,
    rank,
    revenue,
    strict_merge,
    strict_merge_batches,
    totals,
)

_PENDING = f"_ingestion_time > {WATERMARK}"
_HOURLY_BATCHES = (
    "(SELECT *, DATE_TRUNC('hour', _ingestion_time) AS batch_hour FROM slip_changes)"
)
_IS_STORED = "slip_seq_id IN (SELECT slip_seq_id FROM slip_state)"

LATEST_CHANGE_PER_KEY = f"SELECT * FROM slip_changes QUALIFY {rank()} = 1"

LATEST_CHANGE_COMPOSITE_KEY = f"""
SELECT * FROM slip_changes QUALIFY {rank("site_id, slip_seq_id")} = 1"""

SITE_REVENUE_AFTER_MERGE = f"""
WITH loaded AS {DEDUPLICATED_EXTRACT}, winners AS {latest_per_key()}
SELECT site_id, COUNT(*) AS slip_count, {revenue("amount_rp")} AS revenue
FROM {strict_merge("loaded", "winners", BUSINESS_COLUMNS)} GROUP BY site_id"""

MERGE_OUTCOME_COUNTS = f"""
WITH batch AS (SELECT *, {rank()} AS place FROM slip_changes WHERE {_PENDING})
SELECT CASE WHEN c.slip_seq_id IS NULL THEN 'null_key'
            WHEN place > 1 THEN 'superseded'
            WHEN (operation_type IN ('I', 'U', 'D')) IS NOT TRUE THEN 'unknown_code'
            WHEN s.slip_seq_id IS NULL AND operation_type = 'I' THEN 'inserted'
            WHEN s.slip_seq_id IS NULL AND operation_type = 'U' THEN 'update_without_row'
            WHEN s.slip_seq_id IS NULL THEN 'delete_without_row'
            WHEN operation_type = 'I' THEN 'insert_ignored'
            WHEN operation_type = 'D' THEN 'deleted'
            WHEN c.creation_date >= s.creation_date THEN 'updated'
            ELSE 'stale_update' END AS outcome,
       COUNT(*) AS change_count
FROM batch c LEFT JOIN slip_state s ON s.slip_seq_id = c.slip_seq_id GROUP BY outcome"""

MERGE_CHANGE_FEED = f"""
WITH winners AS {with_decimal_amount(latest_per_key(_PENDING))},
replaced AS (
    SELECT slip_seq_id FROM winners c JOIN slip_state s USING (slip_seq_id)
    WHERE operation_type = 'U' AND c.creation_date >= s.creation_date)
SELECT {BUSINESS_COLUMNS}, 'insert' AS change_type FROM winners
WHERE operation_type = 'I' AND NOT {_IS_STORED}
UNION ALL
SELECT {BUSINESS_COLUMNS}, 'delete' FROM slip_state
WHERE slip_seq_id IN (SELECT slip_seq_id FROM winners WHERE operation_type = 'D')
UNION ALL
SELECT {BUSINESS_COLUMNS}, 'update_preimage' FROM slip_state SEMI JOIN replaced USING (slip_seq_id)
UNION ALL
SELECT {BUSINESS_COLUMNS}, 'update_postimage' FROM winners SEMI JOIN replaced USING (slip_seq_id)"""

OPERATION_COUNTS_PER_BATCH = f"""
SELECT batch_hour, operation_type, COUNT(*) AS change_count,
       (SUM(COUNT(*)) OVER (PARTITION BY batch_hour))::BIGINT AS batch_total
FROM (FROM {_HOURLY_BATCHES} QUALIFY {rank("batch_hour, slip_seq_id")} = 1)
GROUP BY batch_hour, operation_type"""

NOT_NULL_KEY_GUARD = f"""
WITH sizes AS (
    SELECT batch_hour, COUNT(*) AS row_count, COUNT(*) - COUNT(slip_seq_id) AS null_key_rows
    FROM {_HOURLY_BATCHES} GROUP BY batch_hour),
offered AS (FROM {_HOURLY_BATCHES} WHERE slip_seq_id IS NULL QUALIFY {rank("batch_hour")} = 1)
SELECT sizes.*, operation_type AS offered_operation, (operation_type = 'I') IS TRUE AS refused
FROM sizes LEFT JOIN offered USING (batch_hour)"""

STRICT_REPLAY_ON_SCHEDULE = f"""
SELECT * FROM {strict_merge_batches("slip_changes", "TIME_BUCKET(INTERVAL 15 MINUTE, _ingestion_time)")}"""

STRICT_VS_SEQUENCED = f"""
SELECT slip_seq_id,
       CASE WHEN b.slip_seq_id IS NULL THEN 'strict_only'
            WHEN a.slip_seq_id IS NULL THEN 'sequenced_only' ELSE 'other_version' END AS difference,
       a.creation_date AS strict_creation_date, a._source_file AS strict_source_file,
       b.creation_date AS sequenced_creation_date, b._source_file AS sequenced_source_file
FROM {strict_merge_batches("slip_changes", "DATE_TRUNC('week', _ingestion_time)")} a
FULL JOIN {current_rows()} b USING (slip_seq_id)
WHERE a.creation_date IS DISTINCT FROM b.creation_date
   OR a._ingestion_time IS DISTINCT FROM b._ingestion_time
   OR a._source_file IS DISTINCT FROM b._source_file"""

SEQUENCED_MERGE_INTO_STATE = f"""
SELECT {SILVER_COLUMNS}, is_deleted FROM (
    SELECT {SILVER_COLUMNS}, FALSE AS is_deleted, 0 AS side FROM slip_state
    UNION ALL
    SELECT {SILVER_COLUMNS}, (operation_type = 'D') IS TRUE, 1 FROM {with_decimal_amount(latest_per_key())})
QUALIFY {rank(order="creation_date, _ingestion_time, side")} = 1"""

UPSERT_EXTRACT = f"""
WITH source AS {DEDUPLICATED_EXTRACT}
SELECT {BUSINESS_COLUMNS}, IF({_IS_STORED}, 'updated', 'inserted') AS merge_action FROM source
UNION ALL
SELECT {BUSINESS_COLUMNS}, 'kept' FROM slip_state ANTI JOIN source USING (slip_seq_id)"""

LOAD_MISSING_FROM_EXTRACT = f"""
SELECT {BUSINESS_COLUMNS}, FALSE AS was_inserted FROM slip_state
UNION ALL
SELECT {BUSINESS_COLUMNS}, TRUE FROM {DEDUPLICATED_EXTRACT} WHERE NOT {_IS_STORED}"""

SNAPSHOT_DIFF_FEED = f"""
WITH source AS {DEDUPLICATED_EXTRACT}
SELECT *, IF({_IS_STORED}, 'U', 'I') AS operation_type
FROM (SELECT {BUSINESS_COLUMNS} FROM source EXCEPT SELECT {BUSINESS_COLUMNS} FROM slip_state)
UNION ALL
SELECT {BUSINESS_COLUMNS}, 'D' FROM slip_state ANTI JOIN source USING (slip_seq_id)"""

RECONCILE_EXTRACT_TOTALS = f"""
SELECT *, state_slips = extract_slips AND state_revenue = extract_revenue AS balanced FROM (
    SELECT site_id, sale_day,
           COALESCE(MAX(state_slips), 0) AS state_slips,
           COALESCE(MAX(extract_slips), 0) AS extract_slips,
           {revenue("state_revenue")} AS state_revenue,
           {revenue("extract_revenue")} AS extract_revenue
    FROM ({totals("slip_state", "state")} UNION ALL BY NAME {totals(DEDUPLICATED_EXTRACT, "extract")})
    GROUP BY site_id, sale_day)"""
