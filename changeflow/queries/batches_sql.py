"""DuckDB SQL equivalents of the queries in ``batches``."""

from changeflow.queries.shared_sql import (
    WATERMARK,
    latest_per_key,
    revenue,
    strict_merge,
    strict_merge_batches,
)

_PENDING = f"_ingestion_time > {WATERMARK}"
_TARGETS = """(
    SELECT target_table, COALESCE(watermark, TIMESTAMP '1970-01-01') AS watermark,
           watermark IS NOT NULL AS is_stored
    FROM cdc_watermarks
    FULL JOIN (SELECT 'prod_silver.sales.sales_fact_new' AS target_table) USING (target_table))"""

SILVER_WATERMARK_BATCH = (
    f"SELECT * FROM {strict_merge('slip_state', latest_per_key(_PENDING))}"
)

BATCH_CUSTOM_WATERMARK_COLUMN = f"""
SELECT * FROM {strict_merge("slip_state", latest_per_key(f"creation_date > {WATERMARK}"))}"""

BATCH_CRASH_RECOVERY = f"""
WITH first_batch AS {latest_per_key(f"{_PENDING} AND _ingestion_time < TIMESTAMP '2025-03-17'")},
crashed AS MATERIALIZED {strict_merge("slip_state", "first_batch")}
SELECT * FROM {strict_merge("crashed", latest_per_key(_PENDING))}"""

BACKLOG_CATCH_UP = f"""
WITH RECURSIVE pending AS (FROM slip_changes WHERE {_PENDING}),
starts AS (
    SELECT MIN(_ingestion_time) AS batch_start FROM pending
    UNION ALL
    SELECT (SELECT MIN(_ingestion_time) FROM pending
            WHERE _ingestion_time >= batch_start + INTERVAL 120 HOUR)
    FROM starts WHERE batch_start IS NOT NULL),
batched AS (
    SELECT *, (SELECT MAX(batch_start) FROM starts WHERE batch_start <= _ingestion_time) AS opened
    FROM pending)
SELECT * FROM {strict_merge_batches("batched", "opened", stored="slip_state")}"""

BATCH_LOAD_BY_LOAD = f"""
WITH pending AS (FROM slip_changes WHERE {_PENDING})
SELECT * FROM {strict_merge_batches("pending", "_ingestion_time", stored="slip_state")}"""

CATALOG_SITE_SUMMARY = f"""
SELECT site_id, COUNT(*) AS slip_count, {revenue("amount_rp")} AS revenue
FROM ({SILVER_WATERMARK_BATCH}) GROUP BY site_id"""

WATERMARK_BACKLOG = f"""
SELECT target_table, watermark, (SELECT COUNT(*) FROM slip_changes) AS total_rows,
       COUNT(_ingestion_time) AS new_rows, COUNT(DISTINCT slip_seq_id) AS new_keys,
       MAX(_ingestion_time) AS next_watermark
FROM {_TARGETS} LEFT JOIN slip_changes ON _ingestion_time > watermark
GROUP BY target_table, watermark"""

WATERMARK_ADVANCE = f"""
WITH judged AS (
    SELECT *, (SELECT MAX(_ingestion_time) FROM slip_changes) AS newest FROM {_TARGETS}),
moved AS (SELECT *, STARTS_WITH(target_table, 'prod_') AND newest > watermark AS moves FROM judged)
SELECT target_table, IF(moves, newest, watermark) AS watermark
FROM moved WHERE is_stored OR moves"""

_PROCESSED = f"""creation_date IS NOT NULL AND operation_type IN ('I', 'U', 'D')
                 AND _ingestion_time <= {WATERMARK}"""

WATERMARK_MISSED_CHANGES = f"""
SELECT c.slip_seq_id,
       CASE WHEN operation_type <> 'D' AND s.slip_seq_id IS NULL THEN 'missing'
            WHEN operation_type <> 'D' AND (s.creation_date >= c.creation_date) IS NOT TRUE
                THEN 'stale'
            WHEN operation_type = 'D' AND s.slip_seq_id IS NOT NULL
                 AND (s.creation_date > c.creation_date) IS NOT TRUE THEN 'undeleted'
       END AS finding,
       operation_type, c.creation_date, c._ingestion_time, c._source_file,
       s.creation_date AS stored_creation_date
FROM {latest_per_key(_PROCESSED)} c LEFT JOIN slip_state s ON s.slip_seq_id = c.slip_seq_id
WHERE finding IS NOT NULL"""
