"""DuckDB reference queries that define the expected output of the blocking reports."""

from probelake.sources.views_sql import COUNTS, LAKE

_PLACED = "date IS NOT NULL AND country IS NOT NULL AND application IS NOT NULL"

_DAILY = f"""{LAKE},
daily AS (
    SELECT country, application, date, {COUNTS}, 2 * blocked > measurements AS bad
    FROM lake WHERE {_PLACED} GROUP BY country, application, date
)"""

_FLAGS = f"""{LAKE},
flags AS (
    SELECT country, application, year, month, unnest(['dns', 'tcp']) AS mechanism,
        unnest([lower(dns_blocking), lower(tcp_blocking)]) AS flag
    FROM lake WHERE date IS NOT NULL
)"""

FAILURE_CLASSIFY = f"""
WITH {LAKE}
SELECT date, country, application, autonomous_system_number, failure, failure_class,
    is_blocked AS blocked
FROM lake
"""

FAILURE_BREAKDOWN = f"""
WITH {LAKE}
SELECT application, year, failure_class, count(*) AS measurements,
    count(DISTINCT country) AS countries,
    count(*) / sum(count(*)) OVER (PARTITION BY application, year) AS share
FROM lake GROUP BY application, year, failure_class
"""

FAILURE_SIGNATURES = """
SELECT regexp_replace(failure, '[0-9]+', '#', 'g') AS signature, count(*) AS measurements,
    count(DISTINCT failure) AS variants, count(DISTINCT country) AS countries,
    min(failure) AS example, min(date) AS first_date, max(date) AS last_date
FROM lake_rows WHERE failure IS NOT NULL GROUP BY signature
"""

TLS_INTERCEPTION_NETWORKS = f"""
WITH {LAKE},
cells AS (
    SELECT country, network AS autonomous_system_number, month, count(*) AS measurements,
        count(*) FILTER (failure = 'ssl_unknown_authority') AS intercepted,
        intercepted / measurements AS intercepted_rate,
        count(DISTINCT application) FILTER (failure = 'ssl_unknown_authority') AS affected_apps,
        min(date) FILTER (failure = 'ssl_unknown_authority') AS first_date,
        max(date) FILTER (failure = 'ssl_unknown_authority') AS last_date
    FROM lake WHERE date IS NOT NULL AND network IS NOT NULL AND country IS NOT NULL
    GROUP BY country, network, month
)
SELECT *, (
    SELECT sum(o.intercepted) / sum(o.measurements) FROM cells o
    WHERE o.country = c.country AND o.month = c.month
        AND o.autonomous_system_number <> c.autonomous_system_number) AS others_rate
FROM cells c WHERE intercepted > 0
"""

ACCESSIBILITY_TREND = f"""
WITH {LAKE}
SELECT application, month, count(*) AS measurements, count(*) FILTER (NOT is_blocked) AS accessible,
    accessible / measurements AS accessibility
FROM lake WHERE date IS NOT NULL GROUP BY application, month
"""

ACCESSIBILITY_CHANGE = f"""
SELECT application, month, measurements, accessibility, lag(month) OVER w AS previous_month,
    lag(accessibility) OVER w AS previous_accessibility,
    accessibility - lag(accessibility) OVER w AS change,
    coalesce(10 * (accessible * lag(measurements) OVER w - lag(accessible) OVER w * measurements)
        <= -measurements * lag(measurements) OVER w, false) AS sharp_drop
FROM ({ACCESSIBILITY_TREND})
WINDOW w AS (PARTITION BY application ORDER BY month)
"""

ACCESSIBILITY_BEFORE_AFTER = f"""
WITH {LAKE},
sides AS (
    SELECT country, application,
        count(*) FILTER (year <= 2023) AS measurements_before,
        count(*) FILTER (year > 2023) AS measurements_after,
        avg(CAST(NOT is_blocked AS DOUBLE)) FILTER (year <= 2023) AS accessibility_before,
        avg(CAST(NOT is_blocked AS DOUBLE)) FILTER (year > 2023) AS accessibility_after,
        accessibility_after - accessibility_before AS change,
        avg(CAST(NOT is_blocked AS DOUBLE)) AS p
    FROM lake WHERE date IS NOT NULL GROUP BY country, application
)
SELECT * EXCLUDE (p),
    CASE WHEN change IS NOT NULL AND p > 0 AND p < 1 THEN
        change / sqrt(p * (1 - p) * (1 / measurements_before + 1 / measurements_after))
    END AS z_score
FROM sides
"""

PLATFORM_ACCESSIBILITY = f"""
WITH {LAKE},
expected AS (
    SELECT application, is_blocked,
        coalesce(nullif(lower(trim(platform, ' ')), ''), 'unknown') AS platform,
        avg(CAST(is_blocked AS DOUBLE)) OVER (PARTITION BY country, application, year) AS chance
    FROM lake WHERE date IS NOT NULL
)
SELECT application, platform, {COUNTS}, (measurements - blocked) / measurements AS accessibility,
    fsum(chance) AS expected_blocked, blocked / nullif(expected_blocked, 0) AS blocked_ratio
FROM expected GROUP BY application, platform
"""

COUNTRY_HEATMAP = f"""
WITH {LAKE}
SELECT country, country_name, map_region, count(is_blocked) AS measurements,
    count(*) FILTER (is_blocked) AS blocked, avg(CAST(is_blocked AS DOUBLE)) AS blocked_rate,
    count(DISTINCT application) FILTER (is_blocked) AS blocked_apps
FROM lake FULL JOIN countries USING (country) GROUP BY 1, 2, 3
"""

COUNTRY_MONTH_HEATMAP = f"""
WITH {LAKE}
SELECT country, month, count(*) AS measurements, avg(hit) AS blocked_rate,
    avg(hit) FILTER (application = 'whatsapp') AS whatsapp_rate,
    avg(hit) FILTER (application = 'telegram') AS telegram_rate,
    avg(hit) FILTER (application = 'signal') AS signal_rate,
    avg(hit) FILTER (application = 'facebook_messenger') AS facebook_messenger_rate
FROM (SELECT *, CAST(is_blocked AS DOUBLE) AS hit FROM lake WHERE date IS NOT NULL)
GROUP BY country, month
"""

FACET_COUNTS = f"""
WITH {LAKE}
SELECT country, application, date, {COUNTS},
    count(*) FILTER (lower(dns_blocking) = 'true') AS dns_blocked,
    count(*) FILTER (lower(tcp_blocking) = 'true') AS tcp_blocked, count(failure) AS failed
FROM lake GROUP BY country, application, date
"""

FACET_ROLLUP = f"""
WITH {LAKE}
SELECT CAST(grouping(country, application, date) AS INTEGER) AS grouping_level,
    country, application, date, {COUNTS}, blocked / measurements AS blocked_rate
FROM lake GROUP BY CUBE (country, application, date) HAVING measurements > 0
"""

# Exact counts used to validate the approximate top-k facet values.
EXACT_FACET_VALUES = f"""
WITH {LAKE}
SELECT application, facet, facet_value, count(*) AS n,
    CAST(sum(count(*)) OVER (PARTITION BY application, facet) AS BIGINT) AS total
FROM (
    SELECT application,
        unnest(['telecommunication_company', 'resolver_network', 'failure']) AS facet,
        unnest([telecommunication_company, resolver_network, failure]) AS facet_value
    FROM lake WHERE is_blocked AND application IS NOT NULL
)
WHERE facet_value IS NOT NULL GROUP BY application, facet, facet_value
"""

BLOCKING_MECHANISM_TREND = f"""
WITH {LAKE}
SELECT month, count(*) AS measurements,
    count(*) FILTER (dns IN ('true', 'false')) AS dns_tested,
    count(*) FILTER (dns = 'true') AS dns_blocked,
    count(*) FILTER (tcp IN ('true', 'false')) AS tcp_tested,
    count(*) FILTER (tcp = 'true') AS tcp_blocked,
    count(*) FILTER (dns = 'true' AND tcp = 'true') AS both_blocked,
    dns_blocked / nullif(dns_tested, 0) AS dns_rate, tcp_blocked / nullif(tcp_tested, 0) AS tcp_rate
FROM (SELECT month, lower(dns_blocking) AS dns, lower(tcp_blocking) AS tcp FROM lake)
WHERE month IS NOT NULL GROUP BY month
"""

BLOCKING_PEAK = f"""
WITH {_FLAGS},
hits AS (SELECT * FROM flags WHERE flag = 'true'),
years AS (
    SELECT application, mechanism, year, count(*) AS n,
        CAST(sum(count(*)) OVER (PARTITION BY application, mechanism) AS BIGINT) AS total_hits
    FROM hits GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY application, mechanism ORDER BY n DESC, year) = 1
),
months AS (
    SELECT application, mechanism, month, count(*) AS n FROM hits GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY application, mechanism ORDER BY n DESC, month) = 1
)
SELECT y.application, y.mechanism, total_hits, year AS peak_year, y.n AS peak_year_hits,
    month AS peak_month, m.n AS peak_month_hits
FROM years y
JOIN months m ON y.application IS NOT DISTINCT FROM m.application AND y.mechanism = m.mechanism
"""

BLOCKING_PERSISTENCE = f"""
WITH {_FLAGS},
months AS (
    SELECT country, mechanism, month, 10 * count(*) FILTER (flag = 'true') >= count(*) AS active
    FROM flags WHERE flag IN ('true', 'false') GROUP BY 1, 2, 3
),
islands AS (
    SELECT *, 12 * year(month) + month(month)
        - row_number() OVER (PARTITION BY country, mechanism, active ORDER BY month) AS island
    FROM months
),
streaks AS (
    SELECT *, count(*) FILTER (active) OVER (PARTITION BY country, mechanism, active, island)
        AS streak
    FROM islands
)
SELECT country, mechanism, count(*) AS tested_months, count(*) FILTER (active) AS active_months,
    active_months / tested_months AS persistence, max(streak) AS longest_streak,
    first(month ORDER BY streak DESC, month) FILTER (active) AS streak_start
FROM streaks GROUP BY country, mechanism
"""

RESOLVER_DNS_BLOCKING = """
WITH cleaned AS (
    SELECT country, lower(dns_blocking) = 'true' AS hit,
        nullif(lower(trim(resolver_network, ' ')), '') AS resolver,
        nullif(lower(trim(telecommunication_company, ' ')), '') AS company
    FROM lake_rows
    WHERE lower(dns_blocking) IN ('true', 'false') AND application IS DISTINCT FROM 'telegram'
)
SELECT country,
    CASE WHEN resolver IS NULL OR company IS NULL THEN 'unknown'
        WHEN resolver = company THEN 'own' ELSE 'other' END AS resolver_kind,
    count(*) AS tested, count(*) FILTER (hit) AS dns_blocked, dns_blocked / tested AS dns_rate,
    count(DISTINCT resolver) AS resolvers
FROM cleaned GROUP BY 1, 2
"""

BLOCKING_EPISODES = f"""
WITH {_DAILY},
marked AS (
    SELECT *, coalesce(lag(bad) OVER w AND date - lag(date) OVER w <= 3, false) AS continues
    FROM daily WINDOW w AS (PARTITION BY country, application ORDER BY date)
),
numbered AS (
    SELECT *, max(date) FILTER (NOT continues)
        OVER (PARTITION BY country, application ORDER BY date) AS start_date
    FROM marked
),
found AS (
    SELECT country, application, start_date, max(date) AS end_date, count(*) AS bad_days,
        CAST(sum(measurements) AS BIGINT) AS measurements, CAST(sum(blocked) AS BIGINT) AS blocked
    FROM numbered WHERE bad GROUP BY 1, 2, 3 HAVING bad_days >= 2
)
SELECT *, (
    SELECT min(date) FROM daily d
    WHERE d.country = f.country AND d.application = f.application AND NOT bad AND date > end_date
) AS recovered_on
FROM found f
"""

BLOCKING_SPIKE_SCORES = f"""
WITH {_DAILY},
based AS (
    SELECT d.country, d.application, d.date, d.measurements, d.blocked,
        CAST(coalesce(sum(p.measurements), 0) AS BIGINT) AS baseline_measurements,
        CAST(coalesce(sum(p.blocked), 0) AS BIGINT) AS baseline_blocked
    FROM daily d
    LEFT JOIN daily p ON p.country = d.country AND p.application = d.application
        AND d.date - p.date BETWEEN 1 AND 28
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *,
    CASE WHEN baseline_measurements > 0
        THEN (baseline_blocked + 1) / (baseline_measurements + 2) END AS expected_rate,
    CASE WHEN baseline_measurements > 0
        THEN (blocked * (baseline_measurements + 2) - measurements * (baseline_blocked + 1))
            / sqrt(measurements * (baseline_blocked + 1)
                * (baseline_measurements - baseline_blocked + 1)) END AS z_score
FROM based
"""

GLOBAL_OUTAGE_DAYS = f"""
WITH {_DAILY}
SELECT application, date, count(*) AS countries, count(*) FILTER (bad) AS failing_countries,
    count(*) FILTER (bad) / count(*) AS failing_share,
    CAST(sum(measurements) AS BIGINT) AS measurements, CAST(sum(blocked) AS BIGINT) AS blocked
FROM daily GROUP BY application, date
HAVING count(*) >= 5 AND 5 * failing_countries >= 4 * count(*)
"""

MEASUREMENT_SILENCES = """
WITH days AS (
    SELECT country, date, count(*) AS n FROM lake_rows
    WHERE country IS NOT NULL AND year(date) BETWEEN 2019 AND 2025 GROUP BY ALL
),
gaps AS (
    SELECT country, date + 1 AS silence_start,
        lead(date) OVER (PARTITION BY country ORDER BY date) - 1 AS silence_end
    FROM days
),
after_busy_days AS (
    SELECT g.*, CAST(silence_end - silence_start + 1 AS INTEGER) AS silent_days,
        CAST(sum(n) AS BIGINT) AS measurements_before
    FROM gaps g JOIN days d ON d.country = g.country AND silence_start - d.date BETWEEN 1 AND 14
    WHERE silence_end - silence_start >= 2
    GROUP BY ALL HAVING sum(n) >= 28
)
SELECT *, (
    SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM days
    WHERE date BETWEEN silence_start AND silence_end) AS measurements_elsewhere
FROM after_busy_days
"""

TOP_BLOCKING_NETWORKS = f"""
WITH {LAKE},
known AS (SELECT * FROM lake WHERE network IS NOT NULL AND country IS NOT NULL),
usual AS (
    SELECT country, network, telecommunication_company FROM known
    WHERE telecommunication_company <> '' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY country, network ORDER BY count(*) DESC, telecommunication_company) = 1
),
counted AS (SELECT country, network, {COUNTS} FROM known GROUP BY 1, 2 HAVING blocked > 0)
SELECT country, network AS autonomous_system_number,
    CAST(row_number() OVER (PARTITION BY country ORDER BY blocked DESC, measurements, network)
        AS INTEGER) AS network_rank,
    telecommunication_company, measurements, blocked, blocked / measurements AS blocked_rate
FROM counted LEFT JOIN usual USING (country, network)
QUALIFY network_rank <= 5
"""

BLOCKING_SCOPE = f"""
WITH {LAKE},
cells AS (
    SELECT country, application, month, network, {COUNTS}
    FROM lake WHERE {_PLACED} AND network IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT country, application, month, count(*) AS networks,
    count(*) FILTER (2 * blocked > measurements) AS blocking_networks,
    CASE WHEN networks = 1 THEN 'undetermined'
        WHEN 5 * blocking_networks >= 4 * networks THEN 'nationwide'
        WHEN blocking_networks = 1 THEN 'single_network' ELSE 'several_networks' END AS scope
FROM cells GROUP BY 1, 2, 3 HAVING blocking_networks > 0
"""

CROSS_APP_BLOCKING = f"""
WITH {LAKE},
cells AS (
    SELECT country, network, date, application, bool_or(is_blocked) AS down
    FROM lake WHERE {_PLACED} AND network IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT country, a.application AS application_a, b.application AS application_b,
    count(*) AS network_days, count(*) FILTER (a.down AND b.down) AS both_down,
    count(*) FILTER (a.down AND NOT b.down) AS only_a,
    count(*) FILTER (b.down AND NOT a.down) AS only_b,
    both_down / nullif(both_down + only_a + only_b, 0) AS jaccard
FROM cells a JOIN cells b USING (country, network, date)
WHERE a.application < b.application GROUP BY 1, 2, 3
"""

NETWORK_NAME_HISTORY = f"""
WITH {LAKE},
days AS (
    SELECT network, date, trim(telecommunication_company, ' ') AS name
    FROM lake WHERE date IS NOT NULL AND network IS NOT NULL AND name <> '' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY network, date ORDER BY count(*) DESC, name) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY network ORDER BY date)
        - row_number() OVER (PARTITION BY network, name ORDER BY date) AS island
    FROM days
),
runs AS (
    SELECT network, name, min(date) AS valid_from, count(*) AS measured_days
    FROM islands GROUP BY network, name, island
)
SELECT network AS autonomous_system_number, CAST(row_number() OVER w AS INTEGER) AS version,
    name AS operator_name, valid_from, lead(valid_from) OVER w AS valid_to, measured_days
FROM runs WINDOW w AS (PARTITION BY network ORDER BY valid_from)
"""

# Exact distinct counts used to validate the sketch-based estimates.
EXACT_NETWORK_COVERAGE = f"""
WITH {LAKE}
SELECT ['country_year', 'country', 'year', 'all'][grouping(country, year) + 1] AS level,
    country, year, count(DISTINCT network) AS networks,
    count(DISTINCT network) FILTER (is_blocked) AS blocked_networks
FROM lake WHERE date IS NOT NULL AND network IS NOT NULL AND country IS NOT NULL
GROUP BY CUBE (country, year) HAVING networks > 0
"""

NETWORK_BALANCED_ACCESSIBILITY = f"""
WITH {LAKE},
networks AS (
    SELECT country, application, month, count(*) AS n, count(*) FILTER (NOT is_blocked) AS reached,
        n / sum(n) OVER (PARTITION BY country, application, month) AS share
    FROM lake WHERE {_PLACED} AND network IS NOT NULL GROUP BY country, application, month, network
)
SELECT country, application, month, CAST(sum(n) AS BIGINT) AS measurements, count(*) AS networks,
    1 / sum(share * share) AS effective_networks, sum(reached) / sum(n) AS accessibility,
    avg(reached / n) AS balanced_accessibility
FROM networks GROUP BY ALL
"""

BLOCKING_ROLLOUT = f"""
WITH {LAKE},
network_days AS (
    SELECT country, application, network, date, 2 * count(*) FILTER (is_blocked) > count(*) AS bad
    FROM lake WHERE network IS NOT NULL GROUP BY country, application, network, date
),
marked AS (
    SELECT *, CASE WHEN NOT lag(bad) OVER w THEN lag(date) OVER w END AS clear_before,
        coalesce(bad AND lag(bad) OVER w AND date - lag(date) OVER w <= 28, false) AS continues
    FROM network_days WHERE date IS NOT NULL
    WINDOW w AS (PARTITION BY country, application, network ORDER BY date)
),
stretches AS (
    SELECT *, max(date) FILTER (NOT continues) OVER w AS onset
    FROM marked WINDOW w AS (PARTITION BY country, application, network ORDER BY date)
),
firsts AS (
    SELECT country, application, start_date, end_date, network, min(onset) FILTER (bad) AS date
    FROM ({BLOCKING_EPISODES}) JOIN stretches USING (country, application)
    WHERE stretches.date BETWEEN start_date AND end_date
    GROUP BY country, application, start_date, end_date, network
),
onsets AS (
    SELECT *, min(date) OVER (PARTITION BY country, application, start_date) AS earliest,
        clear_before >= earliest AS late, NOT late AND date - clear_before <= 3 AS prompt
    FROM firsts LEFT JOIN marked USING (country, application, network, date)
)
SELECT country, application, start_date, end_date, min(date) AS first_onset, count(*) AS networks,
    count(date) AS blocking_networks, count(*) FILTER (prompt) AS prompt_networks,
    count(*) FILTER (late) AS late_networks,
    CAST(max(date - earliest) FILTER (late) AS INTEGER) AS longest_lag_days,
    CASE WHEN blocking_networks < 2 THEN 'undetermined'
        WHEN 3 * late_networks >= blocking_networks THEN 'staggered'
        WHEN 3 * prompt_networks > 2 * blocking_networks THEN 'simultaneous'
        ELSE 'undetermined' END AS rollout
FROM onsets GROUP BY country, application, start_date, end_date
"""

TECHNIQUE_SHIFTS = f"""
WITH {LAKE},
techniques AS (
    SELECT *, CASE WHEN failure_class NOT IN ('none', 'other') THEN failure_class
        WHEN lower(dns_blocking) = 'true' AND lower(trim(application, ' ')) <> 'telegram' THEN 'dns'
        WHEN lower(tcp_blocking) = 'true' THEN 'throttle_or_ip_filter'
        WHEN lower(dns_blocking) = 'true' THEN 'http_filter' END AS technique
    FROM lake
),
classes AS (
    SELECT country, application, month, technique, count(*) AS failures,
        CAST(sum(count(*)) OVER (PARTITION BY country, application, month) AS BIGINT)
            AS measurements
    FROM techniques WHERE {_PLACED} GROUP BY country, application, month, technique
),
leaders AS (
    SELECT * FROM classes
    WHERE technique IS NOT NULL AND failures >= 5 AND 10 * failures >= measurements
    QUALIFY row_number() OVER (
        PARTITION BY country, application, month ORDER BY failures DESC, technique) = 1
)
SELECT *, lag(month) OVER timeline AS previous_month,
    lag(technique) OVER timeline AS previous_technique
FROM leaders
WINDOW timeline AS (PARTITION BY country, application ORDER BY month)
QUALIFY technique <> previous_technique
"""
