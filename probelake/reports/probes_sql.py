"""DuckDB SQL reference queries defining the expected output of the reports on raw records."""

from probelake.sources.views_sql import BLOCKED, COUNTS, LINES

ENDPOINT_BLOCKING = f"""
WITH {LINES},
attempts AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
        unnest(json_extract(j, '$.test_keys.tcp_connect[*]')) AS attempt
    FROM once
),
tried AS (
    SELECT test_folder, doc_id, country, application, month,
        (attempt ->> '$.ip') AS address, (attempt ->> '$.port') AS port,
        count(attempt ->> '$.status.failure') = count(*) AS never_connected
    FROM attempts GROUP BY ALL
),
endpoints AS (
    SELECT country, application, month, address, port, count(*) AS measurements,
        count(*) FILTER (never_connected) AS failed
    FROM tried WHERE address IS NOT NULL GROUP BY ALL
)
SELECT *, failed / measurements AS failure_rate,
    (sum(failed) OVER others) / (sum(measurements) OVER others) AS others_rate,
    measurements >= 5 AND failure_rate > 0.5 AND coalesce(others_rate < 0.5, false) AS singled_out
FROM endpoints
WINDOW others AS (PARTITION BY country, application, month
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""

PROBE_RELEASE_HEALTH = f"""
WITH {LINES},
rated AS (
    SELECT *, (j ->> '$.software_name') AS software_name,
        (j ->> '$.software_version') AS software_version,
        avg(CAST(is_blocked AS INTEGER))
            OVER (PARTITION BY country, application, date_trunc('month', date)) AS rate
    FROM once
)
SELECT application, software_name, software_version,
    min(date) AS first_date, max(date) AS last_date, {COUNTS}, fsum(rate) AS expected_blocked,
    (blocked - expected_blocked) / nullif(sqrt(fsum(rate * (1 - rate))), 0) AS z_score
FROM rated GROUP BY application, software_name, software_version
"""

MISFILED_LINES = f"""
WITH {LINES},
strays AS (
    SELECT upload_day, hour_folder, country_folder, file_name, line, test_folder AS found_in,
        replace(lower(application), '_', '') AS own_folder, is_blocked AS was_blocked
    FROM valid
    WHERE lower(application) IN ('whatsapp', 'telegram', 'signal', 'facebook_messenger')
),
read_again AS (
    WITH raw_lines AS (SELECT *, own_folder AS test_folder FROM strays), {LINES}
    SELECT * FROM valid WHERE own_folder <> found_in
)
SELECT found_in, own_folder AS belongs_in, count(*) AS lines,
    count(*) FILTER (was_blocked) AS blocked_as_filed,
    count(*) FILTER (is_blocked AND NOT was_blocked) AS hidden_blocks,
    min(upload_day) AS first_upload_day, max(upload_day) AS last_upload_day
FROM read_again GROUP BY ALL
"""

RESUBMISSION_CHANGES = f"""
WITH {LINES},
numbered AS (
    SELECT *, row_number() OVER same_id AS version, lead(true) OVER same_id IS NULL AS is_last
    FROM (SELECT *, nullif(j ->> '$.measurement_uid', '') AS uid FROM valid)
    WINDOW same_id AS (PARTITION BY test_folder, uid
        ORDER BY upload_day, hour_folder, country_folder, file_name, line_no)
)
SELECT test_folder, CAST(date_trunc('month', b.upload_day) AS DATE) AS upload_month,
    count(*) AS corrected,
    count(*) FILTER (b.is_blocked > a.is_blocked) AS became_blocked,
    count(*) FILTER (b.is_blocked < a.is_blocked) AS became_accessible,
    count(*) FILTER (a.date <> b.date OR a.country IS DISTINCT FROM b.country
        OR a.application IS DISTINCT FROM b.application) AS moved,
    CAST(max(b.upload_day - a.upload_day) AS INTEGER) AS longest_wait_days
FROM numbered AS a JOIN numbered AS b USING (test_folder, uid)
WHERE a.version = 1 AND b.is_last AND a.line <> b.line
GROUP BY ALL
"""

WEBSITE_BLOCKING = f"""
WITH {LINES},
tests AS (
    SELECT DISTINCT line, lower(regexp_extract(j ->> '$.input', '://([^/:?#]*)', 1)) AS site,
        country, CAST(date_trunc('month', date) AS DATE) AS month, {BLOCKED} AS is_blocked
    FROM mapped WHERE test_folder = 'webconnectivity' AND date IS NOT NULL
),
cells AS (
    SELECT site, country, month, {COUNTS}
    FROM tests WHERE site <> '' AND country IS NOT NULL GROUP BY site, country, month
),
compared AS (
    SELECT here.*, CAST(coalesce(sum(abroad.measurements), 0) AS BIGINT) AS abroad_measurements,
        CAST(coalesce(sum(abroad.blocked), 0) AS BIGINT) AS abroad_blocked
    FROM cells AS here LEFT JOIN cells AS abroad
        ON here.site = abroad.site AND here.month = abroad.month AND here.country <> abroad.country
    GROUP BY ALL
)
SELECT *, CASE WHEN 2 * blocked <= measurements THEN 'reachable'
    WHEN abroad_measurements = 0 THEN 'undetermined'
    WHEN 2 * abroad_blocked > abroad_measurements THEN 'failing_abroad_too'
    ELSE 'blocked_here' END AS verdict
FROM compared
"""
