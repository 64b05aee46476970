"""DuckDB reference SQL for the queries in ``streams``."""

from changeflow.queries.shared_sql import (
    BUSINESS_COLUMNS,
    DECIMAL_AMOUNT,
    DEDUPLICATED_EXTRACT,
    NOT_DELETE,
    SILVER_COLUMNS,
    current_rows,
    with_decimal_amount,
    latest_per_key,
    rank,
    revenue,
    seconds,
    strict_merge_batches,
)

SILVER_STREAMING_MERGE = f"""
SELECT * FROM {strict_merge_batches("slip_changes", "DATE_TRUNC('week', _ingestion_time)")}"""

SILVER_DECLARATIVE_FLOW = f"SELECT * FROM {current_rows()}"

EVENTS_CURRENT_STATE = f"""
SELECT user_id, event_id, ts, value FROM events WHERE user_id IS NOT NULL
QUALIFY {rank("user_id", "ts, event_id, event_type, value")} = 1
    AND event_type IS DISTINCT FROM 'error'"""

BOOTSTRAP_THEN_STREAM = f"""
SELECT {BUSINESS_COLUMNS}, origin FROM (
    SELECT {BUSINESS_COLUMNS}, 'I' AS operation_type, 'extract' AS origin FROM {DEDUPLICATED_EXTRACT}
    UNION ALL
    SELECT {BUSINESS_COLUMNS}, operation_type, 'stream' FROM {with_decimal_amount(latest_per_key())})
QUALIFY {rank(order="creation_date, origin = 'stream'")} = 1 AND {NOT_DELETE}"""

CONFORM_CHANGE_VIEW = f"SELECT {SILVER_COLUMNS}, operation_type FROM {with_decimal_amount('slip_changes')}"

EXPECTATION_METRICS = """
WITH checked AS (
    SELECT _ingestion_time::DATE AS ingestion_day,
           slip_seq_id IS NOT NULL AS valid_key,
           creation_date IS NOT NULL AS has_sequence,
           (operation_type IN ('I', 'U', 'D')) IS TRUE AS known_operation,
           valid_key::INT + has_sequence::INT + known_operation::INT AS rules_passed
    FROM slip_changes)
SELECT ingestion_day, rule_name,
       COUNT(*) FILTER (passed) AS passed_rows, COUNT(*) FILTER (NOT passed) AS failed_rows,
       COUNT(*) FILTER (NOT passed AND rules_passed = 2) AS only_failure_rows
FROM checked UNPIVOT (passed FOR rule_name IN (valid_key, has_sequence, known_operation))
GROUP BY ingestion_day, rule_name"""

STREAM_HOURLY_CHANGE_COUNTS = """
SELECT site_id, DATE_TRUNC('hour', creation_date) AS window_start,
       COUNT(*) FILTER (operation_type = 'I') AS insert_count,
       COUNT(*) FILTER (operation_type = 'U') AS update_count,
       COUNT(*) FILTER (operation_type = 'D') AS delete_count,
       COUNT(*) FILTER ((operation_type IN ('I', 'U', 'D')) IS NOT TRUE) AS other_count,
       COUNT(*) FILTER (_ingestion_time > creation_date + INTERVAL 24 HOUR) AS late_count
FROM slip_changes WHERE creation_date IS NOT NULL GROUP BY site_id, window_start"""

STREAM_SITE_DAY_TOTALS = f"""
SELECT site_id, start_date::DATE AS sale_day, COUNT(*) AS slip_count,
       COALESCE(SUM(item_count), 0)::BIGINT AS item_total, {revenue("amount_rp")} AS revenue
FROM {current_rows()} GROUP BY site_id, sale_day"""

STREAM_DROP_REDELIVERIES = f"""
SELECT * FROM slip_changes
QUALIFY ROW_NUMBER() OVER (PARTITION BY {BUSINESS_COLUMNS}, operation_type
                           ORDER BY _ingestion_time, _source_file) = 1"""

STREAM_APPLIED_CHANGES = f"""
WITH ranked AS (SELECT *, {rank()} AS place FROM slip_changes WHERE slip_seq_id IS NOT NULL),
winners AS (
    SELECT *, {NOT_DELETE} AS is_live, IF(is_live, {DECIMAL_AMOUNT}, NULL) AS new_amount FROM ranked
    QUALIFY place = MIN(place) OVER (PARTITION BY slip_seq_id ORDER BY _ingestion_time)),
steps AS (
    SELECT *, LAG(is_live, 1, FALSE) OVER runs AS was_live, LAG(new_amount) OVER runs AS old_amount
    FROM winners WINDOW runs AS (PARTITION BY slip_seq_id ORDER BY _ingestion_time))
SELECT slip_seq_id, _ingestion_time,
       CASE WHEN NOT was_live THEN 'insert' WHEN is_live THEN 'update' ELSE 'delete' END AS effect,
       creation_date, old_amount, new_amount
FROM steps WHERE was_live OR is_live"""

STREAM_QUICK_VOIDS = f"""
WITH marks AS (SELECT DISTINCT slip_seq_id, creation_date, operation_type FROM slip_changes)
SELECT d.slip_seq_id, d.creation_date AS deleted_at, MAX(i.creation_date) AS inserted_at,
       {seconds("inserted_at", "deleted_at")} AS seconds_alive
FROM marks d JOIN marks i ON i.slip_seq_id = d.slip_seq_id
 AND i.creation_date BETWEEN d.creation_date - INTERVAL 24 HOUR AND d.creation_date
WHERE d.operation_type = 'D' AND i.operation_type = 'I'
GROUP BY d.slip_seq_id, d.creation_date"""
