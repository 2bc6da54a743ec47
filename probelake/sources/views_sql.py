"""DuckDB views over a dataset's tables, shared by the reference queries for each job.

The ``*_sql`` modules define expected results in plain SQL, independently of the Spark code. They
are run only by the tests.
"""

LAKE_COLUMNS = """platform, date, autonomous_system_number, country, telecommunication_company,
    resolver_network, application, dns_blocking, tcp_blocking, failure, status"""

BLOCKED = """(coalesce(lower(dns_blocking) = 'true', false)
    OR coalesce(lower(tcp_blocking) = 'true', false)
    OR coalesce(status = 'blocked', false) OR failure IS NOT NULL)"""

INDEX_NAME = "('measurements-' || strftime(date, '%Y'))"

TESTS = "['whatsapp', 'telegram', 'facebookmessenger', 'webconnectivity', 'signal']"

# lake: lake rows plus the derived columns that most reports use.
LAKE = f"""
lake AS (
    SELECT *,
        CAST(year(date) AS INTEGER) AS year,
        CAST(date_trunc('month', date) AS DATE) AS month,
        nullif(autonomous_system_number, 'AS0') AS network,
        {BLOCKED} AS is_blocked,
        CASE WHEN failure IS NULL THEN 'none'
            WHEN failure = 'dns_nxdomain_error' THEN 'dns'
            WHEN failure = 'connection_reset' THEN 'tcp_reset'
            WHEN failure = 'ssl_unknown_authority' THEN 'tls_mitm'
            WHEN failure = 'connection_refused' OR contains(failure, 'timeout')
                THEN 'throttle_or_ip_filter'
            ELSE 'other' END AS failure_class
    FROM lake_rows
)"""

COUNTS = "count(*) AS measurements, count(*) FILTER (is_blocked) AS blocked"

# mapped: all lines from completed uploads, with lake columns; app: mapped lines for the four apps;
# valid: app lines with a valid start time; once: deduplicated valid lines.
LINES = f"""
parsed AS (
    SELECT *,
        concat_ws('/', 'raw', strftime(upload_day, '%Y%m%d'), hour_folder, country_folder,
            test_folder, file_name) AS object_key,
        sha256(line) AS doc_id,
        regexp_full_match(line, '[ \\t]*') AS is_blank,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{{]') THEN line END AS j
    FROM raw_lines
    WHERE ends_with(file_name, '.jsonl.gz')
),
timed AS (
    SELECT *,
        (j ->> '$.measurement_start_time') AS time_text,
        CASE WHEN strftime(try_strptime(time_text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            = time_text AND regexp_matches(time_text, '^[0-9]') AND time_text >= '0001'
            THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS start_time
    FROM parsed
),
mapped AS (
    SELECT *,
        (j ->> '$.annotations.platform') AS platform,
        CAST(start_time AS DATE) AS date,
        (j ->> '$.probe_asn') AS autonomous_system_number,
        nullif(j ->> '$.probe_cc', '') AS country,
        (j ->> '$.probe_network_name') AS telecommunication_company,
        (j ->> '$.resolver_network_name') AS resolver_network,
        nullif(j ->> '$.test_name', '') AS application,
        CASE test_folder
            WHEN 'telegram' THEN j ->> '$.test_keys.telegram_http_blocking'
            WHEN 'facebookmessenger' THEN j ->> '$.test_keys.facebook_dns_blocking'
            WHEN 'webconnectivity' THEN j ->> '$.test_keys.verdict.dns'
            ELSE j ->> '$.dns_blocking' END AS dns_blocking,
        CASE test_folder
            WHEN 'telegram' THEN j ->> '$.test_keys.telegram_tcp_blocking'
            WHEN 'facebookmessenger' THEN j ->> '$.test_keys.facebook_tcp_blocking'
            WHEN 'webconnectivity' THEN j ->> '$.test_keys.verdict.tcp'
            ELSE j ->> '$.tcp_blocking' END AS tcp_blocking,
        CASE test_folder
            WHEN 'whatsapp' THEN j ->> '$.test_keys.whatsapp_web_failure'
            WHEN 'telegram' THEN j ->> '$.test_keys.telegram_web_failure'
            WHEN 'signal' THEN j ->> '$.test_keys.signal_backend_failure'
            WHEN 'webconnectivity' THEN j ->> '$.test_keys.page_failure'
            ELSE j ->> '$.failure' END AS failure,
        CASE test_folder
            WHEN 'whatsapp' THEN j ->> '$.test_keys.whatsapp_web_status'
            WHEN 'telegram' THEN j ->> '$.test_keys.telegram_web_status'
            WHEN 'signal' THEN j ->> '$.test_keys.signal_backend_status'
            WHEN 'webconnectivity' THEN j ->> '$.test_keys.page_status'
            ELSE j ->> '$.status' END AS status
    FROM timed
),
app AS (
    SELECT *, {BLOCKED} AS is_blocked FROM mapped
    WHERE test_folder IN ('whatsapp', 'telegram', 'signal', 'facebookmessenger')
),
valid AS (SELECT * FROM app WHERE start_time IS NOT NULL),
once AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY test_folder, line ORDER BY upload_day) = 1
)"""

CATALOGUED_FILE = """object_key IN (SELECT object_key FROM object_listing)
    AND year(upload_day) BETWEEN 2020 AND 2025"""

KEY_DAY = """CAST(try_strptime(
    regexp_replace(regexp_extract(object_key, '^raw/([0-9]{8})/', 1),
        '(....)(..)(..)', '\\1-\\2-\\3'), '%Y-%m-%d') AS DATE)"""


def catalog_entries_sql(listing_table: str) -> str:
    """Return a subquery that selects the catalog entries from a listing table."""
    return f"""(
    SELECT CAST(year(day) AS INTEGER) AS year, test_folder, day, size,
        's3a://measurement-archive/' || object_key AS path,
        make_timestamp(epoch_us(last_modified)) AS last_modified
    FROM (SELECT *, {KEY_DAY} AS day, unnest({TESTS}) AS test_folder FROM {listing_table})
    WHERE year(day) BETWEEN 2020 AND 2025 AND ends_with(object_key, '.jsonl.gz')
        AND contains(object_key, '/' || test_folder || '/')
)"""


# docs: index documents with fields extracted from their JSON bodies.
DOCUMENTS = """
docs AS (
    SELECT entry_id, index_name, body,
        (j ->> '$.platform') AS platform,
        CASE WHEN regexp_full_match(j ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(j ->> '$.date' AS DATE) END AS date,
        (j ->> '$.autonomous_system_number') AS autonomous_system_number,
        (j ->> '$.country') AS country,
        (j ->> '$.telecommunication_company') AS telecommunication_company,
        (j ->> '$.resolver_network') AS resolver_network,
        (j ->> '$.application') AS application,
        (j ->> '$.dns_blocking') AS dns_blocking,
        (j ->> '$.tcp_blocking') AS tcp_blocking,
        (j ->> '$.failure') AS failure,
        (j ->> '$.status') AS status
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM index_docs)
)"""
