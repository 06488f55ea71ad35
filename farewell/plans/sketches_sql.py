"""DuckDB reference queries for the exact values that ``sketches`` estimates."""

from farewell.plans.inputs_sql import SINCE, days, ist_day

EXACT_ACTIVE_RIDERS_SQL = f"""
WITH active AS (
    SELECT DISTINCT rider_id, {ist_day("created_at")} AS on_day
    FROM (SELECT rider_id, created_at FROM search_request UNION ALL SELECT rider_id, created_at FROM booking)
    WHERE rider_id IS NOT NULL
)
SELECT ist_day, count(DISTINCT rider_id) FILTER (on_day = ist_day) AS riders_1d,
       count(DISTINCT rider_id) FILTER (on_day > ist_day - 7) AS riders_7d, count(DISTINCT rider_id) AS riders_40d
FROM (SELECT DISTINCT on_day AS ist_day FROM active) JOIN active ON on_day BETWEEN ist_day - 39 AND ist_day
GROUP BY ist_day
"""

EXACT_SEARCH_TOTALS_SQL = f"""
SELECT rider_id, count(DISTINCT batch) AS batches, count(DISTINCT id) AS total_searches
FROM (
    SELECT *, unnest([floor(day_no / 30), floor(day_no / 30) - 1]) AS batch
    FROM (SELECT *, {days(SINCE, "created_at")} AS day_no FROM search_request WHERE rider_id IS NOT NULL)
)
WHERE day_no < 30 * batch + 40 GROUP BY rider_id
"""

HEAVY_SEARCHERS_SQL = f"""
SELECT ist_day, rider_id, (sum(n) OVER (PARTITION BY ist_day))::BIGINT AS day_rows, n AS estimated_rows
FROM (
    SELECT {ist_day("created_at")} AS ist_day, rider_id, count(*) AS n
    FROM search_request WHERE rider_id IS NOT NULL GROUP BY ALL
)
QUALIFY 100 * n >= day_rows
"""
