"""DuckDB SQL equivalents of the queries in ``landing``."""

from changeflow.queries.shared_sql import (
    BUSINESS_COLUMNS,
    DECIMAL_AMOUNT,
    NOT_DELETE,
    current_rows,
    rank,
    seconds,
    strict_merge_batches,
)

_SLIP_TYPES = {
    "slip_seq_id": "BIGINT",
    "creation_date": "TIMESTAMP",
    "site_id": "INT",
    "start_date": "TIMESTAMP",
    "end_date": "TIMESTAMP",
    "duration": "INT",
    "item_count": "INT",
    "amount_rp": "DOUBLE",
    "line_count": "INT",
    "operation_type": "VARCHAR",
}
_OTHER_TYPES = {
    "till_no": "INT",
    "cashier_note": "VARCHAR",
    "tender_no": "INT",
    "tender_type": "VARCHAR",
}
_TYPE_PATTERNS = {
    "INT": r"[+-]?\d+",
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "VARCHAR": r"(?s).+",
}


def _try_cast(expr: str, sql_type: str) -> str:
    matches_pattern = f"REGEXP_FULL_MATCH({expr}, '{_TYPE_PATTERNS[sql_type]}')"
    return f"IF({matches_pattern}, TRY_CAST({expr} AS {sql_type}), NULL)"


def _field(name: str) -> str:
    return f"fields[LIST_POSITION(names, '{name}')]"


def _is_malformed(name: str) -> str:
    return (
        f"{_field(name)} <> '' AND {_try_cast(_field(name), _SLIP_TYPES[name])} IS NULL"
    )


def _infer_type(condition: str) -> str:
    when_clauses = " ".join(
        f"WHEN BOOL_AND({_try_cast('text', sql_type)} IS NOT NULL) FILTER (text <> '' AND {condition}) "
        f"THEN '{sql_type.lower()}'"
        for sql_type in ("INT", "BIGINT", "DOUBLE", "TIMESTAMP")
    )
    return f"CASE {when_clauses} ELSE 'string' END"


_TYPED_COLUMNS = ", ".join(
    f"{_try_cast(_field(name), sql_type)} AS {name}"
    for name, sql_type in (_SLIP_TYPES | _OTHER_TYPES).items()
)

_PARSED_CTES = rf"""
WITH files AS (
    SELECT *, REGEXP_SPLIT_TO_ARRAY(csv_text, '\r?\n') AS lines,
           IF(lines[1] = '', [], STRING_SPLIT(LOWER(lines[1]), ',')) AS names
    FROM landing_files),
numbered AS (
    SELECT file_path, feed, arrived_at, names, UNNEST(lines) AS line,
           GENERATE_SUBSCRIPTS(lines, 1)::INT AS line_no
    FROM files),
records AS (
    SELECT *, [IF(REGEXP_FULL_MATCH(f, '".*"'), REPLACE(f[2:-2], '""', '"'), f)
               FOR f IN REGEXP_EXTRACT_ALL(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM numbered WHERE line_no > 1 AND line <> ''),
bronze AS (
    SELECT feed, {_TYPED_COLUMNS}, arrived_at::DATE::TIMESTAMP AS _ingestion_time,
           file_path AS _source_file
    FROM records),
sales AS (FROM bronze WHERE feed = 'sales_fact')"""

_STRICT_SILVER = f"SELECT {BUSINESS_COLUMNS}, _source_file FROM {strict_merge_batches('sales', '_ingestion_time')}"
_SEQUENCED_SILVER = (
    f"SELECT {BUSINESS_COLUMNS}, _source_file FROM {current_rows(table='sales')}"
)

INGEST_LANDING_TO_BRONZE = (
    f"{_PARSED_CTES} SELECT {BUSINESS_COLUMNS}, operation_type, _source_file FROM sales"
)

BRONZE_SCHEMA_EVOLUTION = f"""{_PARSED_CTES}
SELECT _source_file, slip_seq_id, creation_date, duration, operation_type, till_no, cashier_note
FROM sales"""

INGEST_ALL_FEEDS = f"""{_PARSED_CTES}
SELECT _source_file AS file_path, feed, COUNT(*) AS row_count,
       COUNT(DISTINCT slip_seq_id) AS distinct_slips,
       COUNT(*) FILTER (operation_type = 'D') AS delete_rows
FROM bronze GROUP BY _source_file, feed"""

BRONZE_UNFIT_VALUES = _PARSED_CTES + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, COUNT(*) AS unfit_rows,
           COUNT(DISTINCT file_path) AS file_count, MIN({_field(name)}) AS example
    FROM records WHERE feed = 'sales_fact' AND {_is_malformed(name)} HAVING unfit_rows > 0"""
    for name in _SLIP_TYPES
)

LANDING_TO_SILVER_STREAMING = f"{_PARSED_CTES} {_STRICT_SILVER}"

LANDING_TO_SILVER_BATCH = f"{_PARSED_CTES} {_STRICT_SILVER}"

LANDING_TO_SILVER_DECLARATIVE = f"{_PARSED_CTES} {_SEQUENCED_SILVER}"

_SILVER_WITH_TILL_NO = strict_merge_batches(
    "(SELECT * REPLACE (IF(_ingestion_time >= '2025-04-10', till_no, NULL) AS till_no) FROM sales)",
    "_ingestion_time",
    stored="(SELECT *, NULL::INT AS till_no FROM slip_state LIMIT 0)",
    added=", till_no",
)

SILVER_ADD_COLUMN = f"{_PARSED_CTES} SELECT {BUSINESS_COLUMNS}, _source_file, till_no FROM {_SILVER_WITH_TILL_NO}"

CONCURRENT_INGEST_AND_MERGE = f"""{_PARSED_CTES}
SELECT UNNEST(['streaming', 'batch']) AS job, * FROM ({_STRICT_SILVER})
UNION ALL
SELECT 'declarative', * FROM ({_SEQUENCED_SILVER})"""

_TENDER_VERSION_ORDER = "creation_date, _ingestion_time, _source_file, tender_type, amount_rp, operation_type"

COMPOSITE_KEY_FEED_TO_SILVER = f"""{_PARSED_CTES}
SELECT slip_seq_id, tender_no, creation_date, tender_type, {DECIMAL_AMOUNT} AS amount_rp, _source_file FROM (
    FROM bronze WHERE feed = 'tender_fact' AND slip_seq_id IS NOT NULL AND tender_no IS NOT NULL
    QUALIFY {rank("slip_seq_id, tender_no", _TENDER_VERSION_ORDER)} = 1 AND {NOT_DELETE})"""

REFRESH_EXPORTED_FEEDS = """
SELECT export_no, dataset, operation_type, COUNT(*) AS row_count,
       COUNT(DISTINCT slip_seq_id) AS slip_count, COALESCE(SUM(item_count), 0)::BIGINT AS item_total
FROM (SELECT 1 AS export_no, 'slips' AS dataset, 'I' AS operation_type, slip_seq_id, item_count
      FROM slip_state
      UNION ALL
      SELECT UNNEST([2, 3]), 'slips', 'I', slip_seq_id, item_count FROM slip_extract
      UNION ALL
      SELECT UNNEST([1, 2, 3]), 'changes', NULLIF(operation_type, ''), slip_seq_id, item_count
      FROM slip_changes)
GROUP BY ALL"""

EXPORT_CSV_FEED = f"""
SELECT * REPLACE (DATE_TRUNC('second', creation_date) AS creation_date,
                  DATE_TRUNC('second', start_date) AS start_date,
                  DATE_TRUNC('second', end_date) AS end_date)
FROM (SELECT 'slip_extract' AS dataset, {BUSINESS_COLUMNS}, 'I' AS operation_type FROM slip_extract
      UNION ALL
      SELECT 'slip_changes', {BUSINESS_COLUMNS}, NULLIF(operation_type, '') FROM slip_changes)"""

EXPORTED_FEED_TO_SILVER = f"""
WITH exported AS (
    SELECT * REPLACE ({_try_cast("amount_rp::VARCHAR", "DOUBLE")} AS amount_rp),
           NULL::TIMESTAMP AS _ingestion_time, dataset AS _source_file
    FROM ({EXPORT_CSV_FEED}))
SELECT {BUSINESS_COLUMNS} FROM {strict_merge_batches("exported", "dataset = 'slip_changes'")}"""

INFER_LANDING_SCHEMA = f"""{_PARSED_CTES},
headers AS (
    SELECT file_path, feed, arrived_at::DATE AS arrival,
           arrival = MIN(arrival) OVER (PARTITION BY feed) AS is_first, UNNEST(names) AS column_name
    FROM files),
cells AS (
    SELECT headers.*, fields[LIST_POSITION(names, column_name)] AS text
    FROM headers LEFT JOIN records USING (file_path))
SELECT feed, column_name, IF(BOOL_OR(is_first), {_infer_type("is_first")}, NULL) AS first_type,
       {_infer_type("TRUE")} AS overall_type, MIN(arrival) AS first_seen
FROM cells GROUP BY feed, column_name"""

LANDING_HEADER_DRIFT = f"""{_PARSED_CTES},
headers AS (
    SELECT file_path, [n FOR n, place IN names IF LIST_POSITION(names, n) = place] AS found,
           {list(_SLIP_TYPES)} AS expected
    FROM files WHERE feed = 'sales_fact')
SELECT file_path,
       COALESCE(ARRAY_TO_STRING([n FOR n IN expected IF n NOT IN found], ','), '')
           AS missing_columns,
       COALESCE(ARRAY_TO_STRING([n FOR n IN found IF n NOT IN expected], ','), '') AS added_columns,
       [n FOR n IN found IF n IN expected] <> [n FOR n IN expected IF n IN found] AS reordered,
       LIST_HAS_ALL(found, ['slip_seq_id', 'creation_date', 'operation_type']) AS mergeable
FROM headers"""

_MALFORMED_COLUMNS = ", ".join(
    f"IF({_is_malformed(name)}, '{name}', NULL)" for name in sorted(_SLIP_TYPES)
)

LANDING_BAD_RECORDS = f"""{_PARSED_CTES}
SELECT file_path, line_no,
       CASE WHEN LEN(fields) < LEN(names) THEN 'short' WHEN LEN(fields) > LEN(names) THEN 'long'
            WHEN unfit <> '' THEN 'type' END AS reason,
       IF(reason = 'type', unfit, NULL) AS bad_columns, line AS raw_line
FROM (SELECT *, CONCAT_WS(',', {_MALFORMED_COLUMNS}) AS unfit FROM records WHERE feed = 'sales_fact')
WHERE reason IS NOT NULL"""

LANDING_REDELIVERED_FILES = f"""{_PARSED_CTES},
sized AS (SELECT file_path, COUNT(*) AS record_count FROM records GROUP BY file_path)
SELECT file_path, FIRST(file_path) OVER copies AS original_path,
       {seconds("FIRST(arrived_at) OVER copies", "arrived_at")} AS delay_seconds, record_count
FROM landing_files JOIN sized USING (file_path)
WINDOW copies AS (PARTITION BY feed, csv_text ORDER BY arrived_at, file_path)
QUALIFY file_path <> original_path"""
