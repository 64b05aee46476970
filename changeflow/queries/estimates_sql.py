"""DuckDB SQL equivalents of the queries in ``estimates`` that have a closed-form solution."""

from changeflow.queries.shared_sql import current_rows

FEED_VOLUME_MODEL = """
WITH daily AS (
    SELECT site_id, _ingestion_time::DATE AS ingestion_day, COUNT(*) AS n
    FROM slip_changes WHERE site_id IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT ingestion_day, ingestion_day > MAX(ingestion_day) OVER () - 7 AS is_scored FROM (
        SELECT UNNEST(GENERATE_SERIES(MIN(ingestion_day), MAX(ingestion_day), INTERVAL 1 DAY))::DATE
               AS ingestion_day
        FROM daily)),
training AS (FROM calendar LEFT JOIN daily USING (ingestion_day) WHERE NOT is_scored),
levels AS (
    SELECT ISODOW(ingestion_day) AS weekday,
           COALESCE(SUM(n), 0) / COUNT(DISTINCT ingestion_day) AS mean_rows
    FROM training GROUP BY weekday),
shares AS (
    SELECT site_id, SUM(n) / (SELECT SUM(n) FROM training) AS site_share,
           UNNEST((SELECT LIST(ingestion_day) FROM calendar WHERE is_scored)) AS ingestion_day
    FROM training WHERE site_id IS NOT NULL GROUP BY site_id)
SELECT site_id, ingestion_day, COALESCE(n, 0) AS actual_rows,
       site_share * mean_rows AS expected_rows,
       actual_rows / NULLIF(expected_rows, 0) AS volume_ratio
FROM shares LEFT JOIN daily USING (site_id, ingestion_day)
LEFT JOIN levels ON weekday = ISODOW(ingestion_day)"""

CHECKOUT_TIME_MODEL = f"""
SELECT site_id, COUNT(*) AS slip_count, REGR_INTERCEPT(elapsed, item_count) AS base_seconds,
       REGR_SLOPE(elapsed, item_count) AS seconds_per_item,
       IF(COUNT(DISTINCT elapsed) > 1, REGR_R2(elapsed, item_count), NULL) AS r_squared
FROM (SELECT *, (EPOCH_US(end_date) - EPOCH_US(start_date)) / 1e6 AS elapsed FROM {current_rows()})
WHERE elapsed BETWEEN 1 AND 3600 AND item_count >= 1 AND site_id IS NOT NULL
GROUP BY site_id HAVING COUNT(DISTINCT item_count) > 1"""
