"""DuckDB reference queries for the archive, delivery, data quality and index reports."""

from probelake.sources.views_sql import (
    DOCUMENTS,
    KEY_DAY,
    LAKE_COLUMNS,
    LINES,
    TESTS,
    catalog_entries_sql,
)

_DAYS = """days AS (
    SELECT CAST(range AS DATE) AS day
    FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
)"""

CATALOG_DAY_COVERAGE = f"""
WITH {_DAYS},
listed AS (
    SELECT left(object_key, 13) AS prefix, size,
        ends_with(object_key, '.jsonl.gz') AND regexp_matches(object_key,
            '/(whatsapp|telegram|facebookmessenger|webconnectivity|signal)/') AS catalogued
    FROM object_listing
)
SELECT day, prefix, count(size) AS objects, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
    count(*) FILTER (catalogued) AS catalogued_objects,
    CAST(coalesce(sum(size) FILTER (catalogued), 0) AS BIGINT) AS catalogued_bytes
FROM (SELECT day, strftime(day, 'raw/%Y%m%d/') AS prefix FROM days)
LEFT JOIN listed USING (prefix)
GROUP BY day, prefix
"""

CATALOG_GAPS = f"""
WITH {_DAYS},
entries AS {catalog_entries_sql("object_listing")},
missed AS (
    SELECT day, unnest({TESTS}) AS test_folder FROM days WHERE day <= (SELECT max(day) FROM entries)
    EXCEPT
    SELECT day, test_folder FROM entries
),
runs AS (
    SELECT *,
        day - CAST(row_number() OVER (PARTITION BY test_folder ORDER BY day) AS INTEGER) AS run
    FROM missed
)
SELECT test_folder, min(day) AS gap_start, max(day) AS gap_end,
    CAST(count(*) AS INTEGER) AS missing_days
FROM runs GROUP BY test_folder, run
"""

ARCHIVE_STORAGE_REPORT = f"""
WITH keyed AS (
    SELECT *, string_split(object_key, '/') AS pieces,
        CASE WHEN len(pieces) = 6 THEN {KEY_DAY} END AS day
    FROM object_listing
)
SELECT CAST(year(day) AS INTEGER) AS year,
    CASE WHEN day IS NOT NULL THEN pieces[5] END AS test_folder,
    CASE WHEN ends_with(object_key, '.jsonl.gz') THEN 'jsonl.gz'
        WHEN ends_with(object_key, '.tar.gz') THEN 'tar.gz' ELSE 'other' END AS file_type,
    count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes, max(size) AS largest_size,
    median(CAST(size AS DOUBLE)) AS median_size,
    count(*) FILTER (size < 1048576) AS small_objects,
    count(*) FILTER (size > 134217728) AS large_objects
FROM keyed GROUP BY 1, 2, 3
"""

DUPLICATE_LINES = f"""
WITH {LINES}
SELECT test_folder, doc_id, count(*) AS copies, count(DISTINCT object_key) AS files,
    min(upload_day) AS first_upload_day, max(upload_day) AS last_upload_day,
    min(object_key) AS first_object_key
FROM valid GROUP BY test_folder, doc_id HAVING copies > 1
"""

INGEST_RECONCILIATION = f"""
WITH {LINES},
firsts AS (SELECT upload_day, test_folder, count(*) AS n FROM once GROUP BY ALL)
SELECT upload_day, test_folder, count(DISTINCT object_key) AS files, count(*) AS lines,
    count(*) FILTER (is_blank) AS blank,
    count(*) FILTER (NOT is_blank AND start_time IS NULL) AS quarantined,
    count(start_time) - coalesce(max(n), 0) AS duplicates,
    coalesce(max(n), 0) AS loaded
FROM app LEFT JOIN firsts USING (upload_day, test_folder)
GROUP BY upload_day, test_folder
"""

LATE_ARRIVAL_REPORT = f"""
WITH {LINES},
banded AS (
    SELECT test_folder, CAST(date_trunc('month', upload_day) AS DATE) AS upload_month,
        CAST(upload_day - date AS INTEGER) AS delay,
        CASE WHEN delay < 0 THEN 'future' WHEN delay = 0 THEN 'same_day'
            WHEN delay = 1 THEN 'next_day' WHEN delay <= 7 THEN 'week'
            WHEN delay <= 30 THEN 'month' ELSE 'older' END AS delay_band
    FROM once
)
SELECT test_folder, upload_month, delay_band, count(*) AS measurements,
    max(delay) AS max_delay_days,
    count(*) / sum(count(*)) OVER (PARTITION BY test_folder, upload_month) AS share
FROM banded GROUP BY test_folder, upload_month, delay_band
"""

OVERWRITE_LOSS_AUDIT = f"""
WITH {LINES}
SELECT test_folder, date, country, application, count(DISTINCT upload_day) AS upload_days,
    min(upload_day) AS first_upload_day, max(upload_day) AS last_upload_day,
    count(DISTINCT line) AS measurements,
    count(DISTINCT line) FILTER (upload_day = latest) AS surviving,
    measurements - surviving AS lost
FROM (
    SELECT *, max(upload_day) OVER (PARTITION BY test_folder, date, country, application) AS latest
    FROM valid
)
GROUP BY test_folder, date, country, application HAVING upload_days > 1
"""

# Exact sorted delays, used to validate the approximate percentiles.
EXACT_UPLOAD_DELAYS = f"""
WITH {LINES}
SELECT test_folder, year(upload_day) AS year,
    list_sort(list(CAST(floor(epoch(last_modified)) - epoch(start_time) AS BIGINT))) AS delays
FROM valid JOIN object_listing USING (object_key) GROUP BY ALL
"""

RAW_FIELD_CENSUS = f"""
WITH {LINES},
outer_fields AS (
    SELECT test_folder, upload_day, object_key, line_no, e.key AS field, e.value, e.type
    FROM (SELECT * FROM app WHERE j IS NOT NULL) AS objects, json_each(objects.j) AS e
    QUALIFY row_number() OVER (PARTITION BY object_key, line_no, e.key ORDER BY e.id DESC) = 1
),
inner_fields AS (
    SELECT test_folder, upload_day, o.field || '.' || e.key AS field, e.type
    FROM (
        SELECT * FROM outer_fields WHERE field IN ('annotations', 'test_keys') AND type = 'OBJECT'
    ) AS o, json_each(o.value) AS e
    QUALIFY row_number() OVER (
        PARTITION BY object_key, line_no, o.field, e.key ORDER BY e.id DESC) = 1
)
SELECT test_folder, field,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    count(*) AS lines, min(upload_day) AS first_upload_day, max(upload_day) AS last_upload_day,
    field IN ('annotations', 'test_keys', 'annotations.platform', 'measurement_start_time',
        'probe_asn', 'probe_cc', 'probe_network_name', 'resolver_network_name', 'test_name')
    OR list_contains(CASE test_folder
        WHEN 'whatsapp' THEN ['dns_blocking', 'tcp_blocking', 'test_keys.whatsapp_web_failure',
            'test_keys.whatsapp_web_status']
        WHEN 'telegram' THEN ['test_keys.telegram_http_blocking', 'test_keys.telegram_tcp_blocking',
            'test_keys.telegram_web_failure', 'test_keys.telegram_web_status']
        WHEN 'signal' THEN ['dns_blocking', 'tcp_blocking', 'test_keys.signal_backend_failure',
            'test_keys.signal_backend_status']
        ELSE ['test_keys.facebook_dns_blocking', 'test_keys.facebook_tcp_blocking', 'failure',
            'status'] END, field) AS mapped
FROM (SELECT test_folder, upload_day, field, type FROM outer_fields UNION ALL FROM inner_fields)
GROUP BY 1, 2, 3
"""

NULL_RATES = """
SELECT application, column_name, count(*) AS measurements,
    count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (value = '') AS empty_values,
    count(DISTINCT value) AS distinct_values, null_values / measurements AS null_rate
FROM (SELECT * REPLACE (CAST(date AS VARCHAR) AS date) FROM lake_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (application))))
GROUP BY application, column_name
"""

LAKE_PARTITION_PROFILE = """
WITH sizes AS (
    SELECT date, nullif(country, '') AS country, nullif(application, '') AS application,
        count(*) AS size
    FROM lake_rows GROUP BY 1, 2, 3
)
SELECT application, CAST(year(date) AS INTEGER) AS year, count(*) AS partitions,
    CAST(sum(size) AS BIGINT) AS measurements, count(*) FILTER (size < 100) AS small_partitions,
    median(CAST(size AS DOUBLE)) AS median_rows, max(size) AS largest_rows,
    first(date ORDER BY size DESC, date, country NULLS LAST) AS largest_date,
    first(country ORDER BY size DESC, date, country NULLS LAST) AS largest_country
FROM sizes GROUP BY 1, 2
"""

INDEX_STATS = f"""
WITH {DOCUMENTS}
SELECT index_name, count(*) AS documents, CAST(sum(strlen(body)) AS BIGINT) AS body_bytes,
    count(*) FILTER (date IS NULL) AS undated, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT country) AS countries, count(DISTINCT application) AS applications,
    count(*) / sum(count(*)) OVER () AS share
FROM docs GROUP BY index_name
"""

LAKE_INDEX_RECONCILE = f"""
WITH {DOCUMENTS},
indexed AS (SELECT {LAKE_COLUMNS} FROM docs),
stored AS (SELECT {LAKE_COLUMNS} FROM lake_rows),
fates AS (
    SELECT *, 'matched' AS fate FROM (FROM stored INTERSECT ALL FROM indexed)
    UNION ALL SELECT *, 'missing' FROM (FROM stored EXCEPT ALL FROM indexed)
    UNION ALL SELECT *, 'surplus' FROM (FROM indexed EXCEPT ALL FROM stored)
)
SELECT application, CAST(date_trunc('month', date) AS DATE) AS month,
    count(*) FILTER (fate <> 'surplus') AS lake_count,
    count(*) FILTER (fate <> 'missing') AS index_count,
    count(*) FILTER (fate = 'matched') AS matched,
    count(*) FILTER (fate = 'missing') AS missing,
    count(*) FILTER (fate = 'surplus') AS surplus,
    bool_and(fate = 'matched') AS in_sync
FROM fates GROUP BY 1, 2
"""

INDEX_SEARCH = f"""
WITH {DOCUMENTS}
SELECT entry_id, CAST(row_number() OVER (ORDER BY date DESC, entry_id) AS INTEGER) AS hit_rank,
    index_name, date, country, telecommunication_company, failure, count(*) OVER () AS total_hits
FROM docs
WHERE application = 'signal' AND date BETWEEN '2024-01-01' AND '2025-12-31'
    AND list_contains(regexp_extract_all(
        lower(concat_ws(' ', failure, telecommunication_company, resolver_network)),
        '[\\p{{L}}\\p{{Nd}}]+'), 'timeout')
QUALIFY hit_rank <= 500
"""

UNLISTED_UPLOADS = f"""
WITH {LINES},
covered AS (SELECT test_folder || doc_id FROM valid SEMI JOIN object_listing USING (object_key))
SELECT object_key, upload_day, test_folder, count(*) AS lines,
    count(DISTINCT doc_id) FILTER (date IS NOT NULL) AS measurements,
    count(DISTINCT doc_id) FILTER (date IS NOT NULL AND NOT is_covered) AS missed
FROM (SELECT *, test_folder || doc_id IN (FROM covered) AS is_covered FROM app)
ANTI JOIN object_listing USING (object_key)
GROUP BY ALL
"""

DELIVERY_ANOMALIES = f"""
WITH accounts AS ({INGEST_RECONCILIATION}),
calendar AS (
    SELECT test_folder, CAST(unnest(
        generate_series(min(upload_day), (SELECT max(upload_day) FROM accounts), INTERVAL 1 DAY)
    ) AS DATE) AS upload_day
    FROM accounts GROUP BY test_folder
),
measured AS (
    SELECT upload_day, test_folder, coalesce(lines, 0) AS total,
        unnest(['lines', 'quarantined', 'duplicates']) AS measure,
        coalesce(unnest([lines, quarantined, duplicates]), 0) AS observed
    FROM calendar LEFT JOIN accounts USING (test_folder, upload_day)
)
SELECT day.upload_day, test_folder, measure, day.observed,
    CASE WHEN measure = 'lines' THEN sum(earlier.observed) / count(*)
        ELSE sum(earlier.observed) / nullif(sum(earlier.total), 0) * day.total END AS expected
FROM measured AS day JOIN measured AS earlier USING (test_folder, measure)
WHERE earlier.upload_day BETWEEN day.upload_day - 14 AND day.upload_day - 1
GROUP BY day.upload_day, test_folder, measure, day.observed, day.total
HAVING abs(day.observed - expected) >= 10
    AND (day.observed >= 3 * expected OR expected >= 3 * day.observed)
"""
