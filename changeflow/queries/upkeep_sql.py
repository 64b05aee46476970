"""DuckDB reference SQL for the queries in ``upkeep`` that have exactly one correct result."""

from changeflow.queries.shared_sql import (
    NOT_DELETE,
    PAYLOAD_COLUMNS,
    SILVER_COLUMNS,
    current_rows,
    with_decimal_amount,
    latest_per_key,
    rank,
)

_CUTOFF = "(SELECT MAX(_ingestion_time) - INTERVAL 168 HOUR FROM slip_changes)"
_ROLLED_BACK = "_ingestion_time::DATE = DATE '2025-03-19'"

BRONZE_LOG_RETENTION = f"""
SELECT * FROM slip_changes WHERE _ingestion_time >= {_CUTOFF}
UNION ALL
SELECT * FROM {latest_per_key(f"_ingestion_time < {_CUTOFF}")}"""

EXPECTATIONS_QUARANTINE = """
SELECT *, CONCAT_WS(',', IF(creation_date IS NULL, 'has_sequence', NULL),
                         IF(operation_type IN ('I', 'U', 'D'), NULL, 'known_operation'),
                         IF(slip_seq_id IS NULL, 'valid_key', NULL)) AS failed_rules
FROM slip_changes WHERE failed_rules <> ''"""

SILVER_REBUILD_AS_OF = f"""
SELECT * FROM {current_rows("_ingestion_time <= TIMESTAMP '2025-03-20 12:00:00'")}"""

ROLLBACK_BAD_INGESTION = f"""
WITH affected AS (
    SELECT slip_seq_id, {NOT_DELETE} AS was_current FROM {latest_per_key()} WHERE {_ROLLED_BACK})
SELECT affected.slip_seq_id, repaired.* EXCLUDE (slip_seq_id),
       CASE WHEN repaired.slip_seq_id IS NULL THEN 'remove'
            WHEN was_current THEN 'replace' ELSE 'restore' END AS repair
FROM affected LEFT JOIN {current_rows(f"NOT {_ROLLED_BACK}")} repaired
  ON repaired.slip_seq_id = affected.slip_seq_id
WHERE was_current OR repaired.slip_seq_id IS NOT NULL"""

SILVER_AFTER_ROLLBACK = f"SELECT * FROM {current_rows(f'NOT {_ROLLED_BACK}')}"

SILVER_TOMBSTONE_PURGE = f"""
SELECT {SILVER_COLUMNS}, NOT ({NOT_DELETE}) AS is_deleted FROM {with_decimal_amount(latest_per_key())}
WHERE NOT is_deleted
   OR _ingestion_time >= (SELECT MAX(_ingestion_time) - INTERVAL 14 DAY FROM slip_changes)"""

SLIP_VERSION_HISTORY = f"""
WITH kept AS (
    FROM slip_changes WHERE slip_seq_id IS NOT NULL AND creation_date IS NOT NULL
    QUALIFY {rank("slip_seq_id, creation_date")} = 1),
ended AS (
    SELECT *, LEAD(creation_date) OVER (PARTITION BY slip_seq_id ORDER BY creation_date) AS valid_to
    FROM {with_decimal_amount("kept")})
SELECT slip_seq_id, creation_date AS valid_from, valid_to,
       ROW_NUMBER() OVER (PARTITION BY slip_seq_id ORDER BY creation_date) AS version_no,
       valid_to IS NULL AS is_current, {PAYLOAD_COLUMNS}
FROM ended WHERE {NOT_DELETE}"""
