"""DuckDB reference queries that compute each batch job's expected output from a dataset."""

from probelake.sources.views_sql import (
    CATALOGUED_FILE,
    COUNTS,
    DOCUMENTS,
    INDEX_NAME,
    LAKE_COLUMNS,
    LINES,
    catalog_entries_sql,
)

CATALOG_BUILD = f"""
SELECT year, test_folder, path, size, last_modified FROM {catalog_entries_sql("object_listing")}
"""

CATALOG_REFRESH = f"""
SELECT year, test_folder, path,
    CASE WHEN earlier.size IS NULL THEN 'added'
        WHEN later.size IS NULL THEN 'removed'
        WHEN earlier.size <> later.size OR earlier.last_modified <> later.last_modified
            THEN 'changed'
        ELSE 'unchanged' END AS change,
    earlier.size AS old_size, earlier.last_modified AS old_last_modified,
    later.size, later.last_modified
FROM {catalog_entries_sql("earlier_listing")} AS earlier
FULL JOIN {catalog_entries_sql("object_listing")} AS later USING (year, test_folder, path)
"""

QUARANTINE_LINES = f"""
WITH {LINES}
SELECT object_key, line_no, test_folder,
    CASE WHEN j IS NULL THEN 'malformed' WHEN time_text IS NULL THEN 'missing_time'
        ELSE 'bad_time' END AS reason,
    line
FROM app WHERE NOT is_blank AND start_time IS NULL
"""

INGEST_CUSTOM_SOURCE = f"""
WITH {LINES}
SELECT DISTINCT doc_id, {LAKE_COLUMNS}, (j ->> '$.input') AS url
FROM mapped WHERE test_folder = 'webconnectivity' AND start_time IS NOT NULL
"""

RESUBMISSION_UPSERT = f"""
WITH {LINES}
SELECT test_folder, coalesce(nullif(j ->> '$.measurement_uid', ''), doc_id) AS measurement_id,
    upload_day, {LAKE_COLUMNS}
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY test_folder, measurement_id
    ORDER BY upload_day DESC, hour_folder DESC, country_folder DESC, file_name DESC, line_no DESC
) = 1
"""

LAKE_PARTITION_OVERWRITE = f"""
WITH {LINES},
sides AS (
    SELECT date, nullif(country, '') AS country, nullif(application, '') AS application, failure,
        false AS incoming
    FROM lake_rows
    UNION ALL
    SELECT date, country, application, failure, true FROM valid WHERE upload_day = '2025-04-10'
),
marked AS (
    SELECT *, incoming = bool_or(incoming) OVER (PARTITION BY date, country, application) AS stays
    FROM sides
)
SELECT date, country, application,
    CASE WHEN bool_and(incoming) THEN 'created' WHEN bool_or(incoming) THEN 'replaced'
        ELSE 'kept' END AS action,
    count(*) FILTER (NOT incoming) AS rows_before,
    count(*) FILTER (stays) AS rows_after,
    count(failure) FILTER (stays) AS failed_after
FROM marked GROUP BY date, country, application
"""

RAW_TO_DASHBOARD = f"""
WITH {LINES}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, country, application,
    {INDEX_NAME} AS index_name, {COUNTS},
    count(*) FILTER (lower(dns_blocking) = 'true') AS dns_blocked,
    count(*) FILTER (lower(tcp_blocking) = 'true') AS tcp_blocked,
    count(*) FILTER (NOT is_blocked) / count(*) AS accessibility
FROM (SELECT DISTINCT test_folder, line, is_blocked, {LAKE_COLUMNS} FROM valid
    WHERE {CATALOGUED_FILE})
GROUP BY ALL
"""

# Compaction also reports file and byte counts, which depend on the writer.
COMPACTED_FOLDER_CONTENTS = f"""
SELECT application, CAST(date_trunc('month', date) AS DATE) AS month,
    count(*) AS measurements, count(DISTINCT ({LAKE_COLUMNS})) AS distinct_rows,
    min(date) AS first_date, max(date) AS last_date
FROM (SELECT * REPLACE (nullif(application, '') AS application) FROM lake_rows)
GROUP BY ALL
"""

INDEX_LOAD = f"""
SELECT 'measurements-2025' AS index_name, {LAKE_COLUMNS}
FROM (SELECT * REPLACE (nullif(country, '') AS country) FROM lake_rows)
WHERE year(date) = 2025 AND application = 'whatsapp'
"""

# Document IDs are omitted because their format is an implementation detail of the loader.
YEARLY_INDEX_CONTENTS = f"""
SELECT {INDEX_NAME} AS index_name, {LAKE_COLUMNS} FROM lake_rows WHERE date IS NOT NULL
"""

INDEX_REROUTE = f"""
WITH {DOCUMENTS}
SELECT entry_id, date, index_name AS from_index,
    CASE WHEN date IS NULL THEN 'quarantine' ELSE 'move' END AS action, {INDEX_NAME} AS to_index
FROM docs WHERE index_name IS DISTINCT FROM {INDEX_NAME}
"""

INDEX_REPAIR = f"""
WITH {DOCUMENTS},
wanted AS (
    SELECT {INDEX_NAME} AS index_name, {LAKE_COLUMNS}, json_array({LAKE_COLUMNS}) AS value,
        row_number() OVER (PARTITION BY {LAKE_COLUMNS}) AS copy
    FROM lake_rows WHERE date IS NOT NULL
),
held AS (
    SELECT *, json_array({LAKE_COLUMNS}) AS value,
        row_number() OVER (PARTITION BY index_name, {LAKE_COLUMNS} ORDER BY entry_id) AS copy
    FROM docs
)
SELECT 'delete' AS action, entry_id, index_name, {LAKE_COLUMNS}
FROM held ANTI JOIN wanted USING (index_name, value, copy)
UNION ALL
SELECT 'insert', NULL, index_name, {LAKE_COLUMNS}
FROM wanted ANTI JOIN held USING (index_name, value, copy)
"""

CATALOG_CATCH_UP = f"""
WITH {LINES},
arrived AS (SELECT * FROM object_listing EXCEPT SELECT * FROM earlier_listing)
SELECT test_folder, doc_id, min(upload_day) AS first_upload_day, {LAKE_COLUMNS}
FROM valid WHERE {CATALOGUED_FILE} AND object_key IN (SELECT object_key FROM arrived)
GROUP BY ALL
"""

QUARANTINE_RECOVERY = f"""
WITH {LINES},
redated AS (
    SELECT * REPLACE (CAST(CASE
        WHEN regexp_full_match(time_text, '[0-9]{{10}}')
            THEN make_timestamp(TRY_CAST(time_text AS BIGINT) * 1000000)
        WHEN regexp_full_match(time_text, '[0-9]{{4}}-[0-9T:. -]*[0-9]Z?') AND time_text >= '0001'
            THEN try_strptime(regexp_replace(replace(time_text, 'T', ' '), '([.][0-9]+)?Z?$', ''),
                ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
        END AS DATE) AS date)
    FROM app WHERE start_time IS NULL
)
SELECT test_folder, doc_id, min(upload_day) AS first_upload_day, {LAKE_COLUMNS}
FROM redated WHERE date IS NOT NULL GROUP BY ALL
"""

# The export also reports file and byte counts, which depend on the writer.
DOCUMENTS_PER_INDEX = f"""
SELECT {INDEX_NAME} AS index_name, count(*) AS documents
FROM lake_rows WHERE date IS NOT NULL GROUP BY ALL
"""

WITHDRAWN_FILES_PURGE = f"""
WITH {LINES},
fates AS (
    SELECT date, country, application, is_blocked, bool_or(listed) AS stays,
        bool_or(NOT listed) AS touched
    FROM (SELECT *, object_key IN (SELECT object_key FROM object_listing) AS listed FROM valid)
    GROUP BY test_folder, line, date, country, application, is_blocked
)
SELECT date, country, application, count(*) AS measurements_before,
    count(*) FILTER (NOT stays) AS removed, count(*) FILTER (stays AND touched) AS spared,
    count(*) FILTER (stays) AS lake_after, lake_after AS index_after, lake_after AS dashboard_after,
    count(*) FILTER (stays AND is_blocked) AS blocked_after
FROM fates GROUP BY date, country, application
"""

MAPPING_UPGRADE = f"""
WITH {LINES},
upgraded AS (
    SELECT * REPLACE (CASE WHEN test_folder <> 'telegram' THEN dns_blocking END AS dns_blocking),
        CASE WHEN test_folder = 'telegram' THEN once.dns_blocking END AS http_blocking,
        CASE WHEN test_folder = 'whatsapp' THEN j ->> '$.test_keys.registration_server_status' END
            AS registration_status
    FROM once
)
SELECT test_folder, doc_id, {LAKE_COLUMNS}, http_blocking, registration_status,
    CASE WHEN test_folder IN ('telegram', 'whatsapp') THEN 2 ELSE 1 END AS mapping_version,
    coalesce(http_blocking, registration_status) IS NOT NULL AS changed
FROM upgraded
"""
