"""DuckDB reference queries for the models that have a single correct result."""

from probelake.sources.views_sql import COUNTS, LAKE

OPERATOR_FAMILIES = f"""
WITH RECURSIVE {LAKE},
named AS (
    SELECT DISTINCT network, nullif(lower(trim(telecommunication_company, ' ')), '') AS name
    FROM lake WHERE network IS NOT NULL
),
links AS (SELECT DISTINCT x.network AS a, y.network AS b FROM named x JOIN named y USING (name)),
reach (network, other) AS (
    SELECT network, network FROM named
    UNION
    SELECT reach.network, links.b FROM reach JOIN links ON reach.other = links.a
),
members AS (SELECT network, min(other) AS family_id FROM reach GROUP BY network),
totals AS (
    SELECT family_id, count(DISTINCT network) AS family_networks,
        count(*) AS family_measurements, count(*) FILTER (is_blocked) AS family_blocked
    FROM lake JOIN members USING (network) GROUP BY family_id
)
SELECT network AS autonomous_system_number, totals.* FROM members JOIN totals USING (family_id)
"""

RESOLVER_DEPENDENCE_RANK = """
WITH RECURSIVE
edges AS (
    SELECT lower(trim(telecommunication_company, ' ')) AS source,
        lower(trim(resolver_network, ' ')) AS target, count(*) AS weight
    FROM lake_rows WHERE source <> '' AND target <> '' AND source <> target GROUP BY ALL
),
shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY source) AS share FROM edges),
nodes AS (
    SELECT name, count(*) OVER () AS n
    FROM (SELECT source AS name FROM edges UNION SELECT target FROM edges)
),
ranks (step, name, score) AS (
    SELECT 0, name, 1 / n FROM nodes
    UNION ALL
    SELECT ranks.step + 1, ranks.name, CAST(0.15 AS DOUBLE) / n + 0.85 * (
        coalesce(received.amount, 0)
        + (SELECT coalesce(sum(score), 0) FROM ranks WHERE name NOT IN (SELECT source FROM edges))
            / n)
    FROM ranks
    JOIN nodes USING (name)
    LEFT JOIN (
        SELECT target, sum(score * share) AS amount
        FROM ranks JOIN shares ON name = source GROUP BY target
    ) AS received ON received.target = ranks.name
    WHERE ranks.step < 20
)
SELECT name AS operator_name, (SELECT count(*) FROM edges WHERE target = name) AS dependants, score
FROM ranks WHERE step = 20
"""

BLOCKING_RULES = f"""
WITH {LAKE},
dated AS (SELECT * FROM lake WHERE date IS NOT NULL),
rules AS (
    SELECT country, application, autonomous_system_number, resolver_network, year, {COUNTS},
        5 - bit_count(grouping(country, application, autonomous_system_number, resolver_network,
            year)) AS conditions
    FROM dated
    GROUP BY CUBE (country, application, autonomous_system_number, resolver_network, year)
)
SELECT * EXCLUDE (conditions), blocked / measurements AS confidence,
    blocked / measurements / (SELECT count(*) FILTER (is_blocked) / count(*) FROM dated) AS lift
FROM rules
WHERE conditions BETWEEN 1 AND 3
    AND conditions = list_count([country, application, autonomous_system_number, resolver_network,
        CAST(year AS VARCHAR)])
    AND 2 * blocked >= measurements AND blocked >= 5
    AND 1000 * blocked >= (SELECT count(*) FROM dated)
"""
