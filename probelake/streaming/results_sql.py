"""DuckDB reference queries for each streaming job's expected output after all input is processed."""

from probelake.sources.views_sql import (
    COUNTS,
    INDEX_NAME,
    LAKE_COLUMNS,
    LINES,
    catalog_entries_sql,
)

STREAM_INGEST = f"""
WITH {LINES}
SELECT test_folder, doc_id, {INDEX_NAME} AS index_name, {LAKE_COLUMNS} FROM once
"""

STREAM_CATALOG = f"""
SELECT day AS upload_day, test_folder, count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes,
    max(last_modified) AS newest_modified
FROM {catalog_entries_sql("object_listing")} GROUP BY ALL
"""

STREAM_HOURLY_BLOCKING = f"""
WITH {LINES}
SELECT date_trunc('hour', start_time) AS window_start, country, application, {COUNTS},
    count(*) FILTER (lower(dns_blocking) = 'true') AS dns_blocked,
    count(*) FILTER (lower(tcp_blocking) = 'true') AS tcp_blocked
FROM once GROUP BY ALL
"""

STREAM_BLOCKING_ALERTS = f"""
WITH {LINES},
windowed AS (
    SELECT country, application, is_blocked,
        time_bucket(INTERVAL 6 HOUR, start_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM once WHERE country IS NOT NULL AND application IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, country, application, {COUNTS}
FROM windowed GROUP BY window_start, country, application
HAVING measurements >= 5 AND 2 * blocked > measurements
"""

STREAM_NETWORK_STATE = f"""
WITH {LINES}
SELECT country, autonomous_system_number, application,
    CASE WHEN max(start_time) FILTER (is_blocked) = max(start_time) THEN 'blocked'
        ELSE 'accessible' END AS state,
    max(start_time) AS last_seen,
    max(start_time) FILTER (is_blocked) AS last_blocked,
    max(start_time) FILTER (NOT is_blocked) AS last_accessible
FROM valid GROUP BY country, autonomous_system_number, application
"""

STREAM_BLOCKING_SESSIONS = f"""
WITH {LINES},
moments AS (
    SELECT country, application, start_time, count(*) AS n,
        start_time - lag(start_time) OVER (PARTITION BY country, application ORDER BY start_time)
            > INTERVAL 6 HOUR AS opens
    FROM once WHERE is_blocked AND country IS NOT NULL AND application IS NOT NULL
    GROUP BY country, application, start_time
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY country, application ORDER BY start_time)
        AS session
    FROM moments
)
SELECT country, application, min(start_time) AS first_blocked, max(start_time) AS last_blocked,
    CAST(sum(n) AS BIGINT) AS blocked
FROM numbered GROUP BY country, application, session
"""
