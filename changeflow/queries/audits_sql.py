"""DuckDB reference SQL for the queries in ``audits``."""

from changeflow.queries.shared_sql import (
    BUSINESS_COLUMNS,
    NOT_DELETE,
    PAYLOAD_COLUMNS,
    VERSION_ORDER,
    current_rows,
    with_decimal_amount,
    order_by_list,
    rank,
    revenue,
    seconds,
    totals,
)

_HISTORY_WINDOW = f"""FROM (SELECT DISTINCT * FROM slip_changes WHERE slip_seq_id IS NOT NULL)
    WINDOW history AS (PARTITION BY slip_seq_id ORDER BY {order_by_list(VERSION_ORDER, "ASC NULLS FIRST")})"""

OUT_OF_ORDER_CHANGES = f"""
SELECT *, {seconds("creation_date", "newest_known")} AS behind_seconds FROM (
    SELECT slip_seq_id, creation_date, operation_type, _ingestion_time, _source_file,
           MAX(creation_date) OVER (
               PARTITION BY slip_seq_id ORDER BY _ingestion_time
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS newest_known
    FROM slip_changes WHERE slip_seq_id IS NOT NULL)
WHERE creation_date < newest_known"""

SEQUENCE_TIE_CONFLICTS = f"""
WITH marked AS (
    SELECT *, STRUCT_PACK({PAYLOAD_COLUMNS}, operation_type) AS variant,
           MAX(creation_date) OVER (PARTITION BY slip_seq_id) AS newest,
           MAX(_ingestion_time) OVER (PARTITION BY slip_seq_id, creation_date) AS last_arrival
    FROM slip_changes WHERE slip_seq_id IS NOT NULL)
SELECT slip_seq_id, creation_date, COUNT(*) AS change_count,
       COUNT(DISTINCT variant) AS variant_count,
       BOOL_OR((operation_type = 'D') IS TRUE) AS has_delete,
       creation_date IS NOT DISTINCT FROM MAX(newest) AS decides_state,
       COUNT(DISTINCT variant) FILTER (_ingestion_time = last_arrival) = 1 AS settled_by_arrival
FROM marked GROUP BY slip_seq_id, creation_date HAVING variant_count > 1"""

OPERATION_TRANSITIONS = f"""
WITH steps AS (
    SELECT slip_seq_id, IF(operation_type IN ('I', 'U', 'D'), operation_type, 'other') AS next_kind,
           LAG(next_kind, 1, 'start') OVER history AS previous_kind
    {_HISTORY_WINDOW})
SELECT previous_kind, next_kind, COUNT(*) AS transition_count,
       COUNT(DISTINCT slip_seq_id) AS slip_count,
       previous_kind IN ('start', 'D') AND next_kind = 'I'
           OR previous_kind IN ('I', 'U') AND next_kind IN ('U', 'D') AS is_expected
FROM steps GROUP BY previous_kind, next_kind"""

_CHANGED_COLUMNS = ", ".join(
    f"IF(was.{n} IS DISTINCT FROM {n}, '{n}', NULL)"
    for n in PAYLOAD_COLUMNS.split(", ")
)
_ANY_COLUMN_NULLED = " OR ".join(
    f"was.{n} IS NOT NULL AND {n} IS NULL" for n in PAYLOAD_COLUMNS.split(", ")
)

UPDATE_COLUMN_CHANGES = f"""
WITH steps AS (SELECT *, LAG(STRUCT_PACK({PAYLOAD_COLUMNS})) OVER history AS was {_HISTORY_WINDOW})
SELECT CONCAT_WS(',', {_CHANGED_COLUMNS}) AS changed_columns, COUNT(*) AS update_count,
       COUNT(DISTINCT slip_seq_id) AS slip_count, COUNT(*) FILTER ({_ANY_COLUMN_NULLED}) AS nulling_updates
FROM steps WHERE operation_type = 'U' AND was IS NOT NULL GROUP BY changed_columns"""

SOURCE_FILE_LINEAGE = f"""
WITH brought AS (
    SELECT _source_file, MIN(_ingestion_time) AS first_ingested, COUNT(*) AS row_count,
           COUNT(*) - COUNT(slip_seq_id) AS null_key_rows, COUNT(DISTINCT slip_seq_id) AS key_count,
           MIN(slip_seq_id) AS min_key, MAX(slip_seq_id) AS max_key
    FROM slip_changes GROUP BY _source_file),
surviving AS (SELECT _source_file, COUNT(*) AS slips FROM {current_rows()} GROUP BY _source_file)
SELECT brought.*, COALESCE(slips, 0) AS current_slips
FROM brought LEFT JOIN surviving USING (_source_file)"""

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT ingestion_day, '{name}' AS column_name, SUM(n)::BIGINT AS row_count,
           SUM(IF({name} IS NULL, n, 0))::BIGINT AS null_count, COUNT({name}) AS distinct_count,
           MAX(IF({name} IS NULL, 0, n)) AS top_count
    FROM (SELECT _ingestion_time::DATE AS ingestion_day, {name}, COUNT(*) AS n
          FROM slip_changes GROUP BY ALL)
    GROUP BY ingestion_day"""
    for name in f"{BUSINESS_COLUMNS}, operation_type".split(", ")
)

SITE_DELIVERY_GAPS = """
WITH daily AS (
    SELECT site_id, _ingestion_time::DATE AS delivered, COUNT(*) AS n
    FROM slip_changes GROUP BY ALL),
gaps AS (
    SELECT site_id, delivered + 1 AS gap_start,
           COALESCE(LEAD(delivered) OVER site - 1, (SELECT MAX(delivered) FROM daily)) AS gap_end,
           LEAD(n) OVER site AS rows_on_return
    FROM daily WHERE site_id IS NOT NULL WINDOW site AS (PARTITION BY site_id ORDER BY delivered))
SELECT site_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days,
       rows_on_return IS NULL AS still_open, rows_on_return
FROM gaps WHERE gap_start <= gap_end"""

REVENUE_RESTATEMENTS = f"""
WITH sale_days AS (
    SELECT DISTINCT slip_seq_id, start_date::DATE AS closed FROM slip_changes),
at_closing AS (
    FROM slip_changes JOIN sale_days USING (slip_seq_id) WHERE _ingestion_time::DATE <= closed
    QUALIFY {rank("slip_seq_id, closed")} = 1 AND {NOT_DELETE} AND start_date::DATE = closed)
SELECT * FROM (
    SELECT site_id, sale_day,
           COALESCE(MAX(closing_slips), 0) AS closing_slips,
           COALESCE(MAX(final_slips), 0) AS final_slips,
           {revenue("closing_revenue")} AS closing_revenue,
           {revenue("final_revenue")} AS final_revenue
    FROM ({totals(with_decimal_amount("at_closing"), "closing")}
      UNION ALL BY NAME {totals(current_rows(), "final")})
    WHERE sale_day IS NOT NULL GROUP BY site_id, sale_day)
WHERE closing_slips <> final_slips OR closing_revenue <> final_revenue"""
