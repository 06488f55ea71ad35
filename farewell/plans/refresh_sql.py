"""DuckDB SQL equivalents of the ``refresh`` plans."""

from itertools import pairwise

from farewell.plans.audits_sql import MISCOUNTED_RIDERS_SQL
from farewell.plans.inputs_sql import RIDERS_SUBQUERY, created_in_window
from farewell.plans.profiles_sql import (
    MERGED_PROFILES_SQL,
    bounded_batch_sql,
    series_sql,
)
from farewell.plans.scoring_sql import CHURN_SCORES_SQL, TOP_AT_RISK_SQL, scores_sql

REFRESHED_SCORES_SQL = f"""
WITH merged AS MATERIALIZED ({MERGED_PROFILES_SQL})
SELECT m.rider_id, total_searches, total_bookings, total_rides_overall, last_ride_date,
       if(n.rider_id IS NULL, o.churn_status, n.churn_status) AS churn_status,
       if(n.rider_id IS NULL, o.probability, n.probability) AS probability,
       o.churn_status AS previous_status, n.rider_id IS NOT NULL AS rescored
FROM merged m
LEFT JOIN ({CHURN_SCORES_SQL}) o ON o.rider_id = m.rider_id
LEFT JOIN ({scores_sql("merged")}) n ON n.rider_id = m.rider_id
"""

# High-water marks before the first run of the default schedule and after each run.
_RUN_BOUNDARIES = (
    "2024-11-18 18:30:00",
    "2024-12-01 18:30:00",
    "2024-12-03 18:30:00",
    "2024-12-04 09:30:00",
    "2024-12-04 10:00:00",
    "2024-12-04 10:00:00",
    "2025-02-24 18:30:00",
)


def _run_sql(run_no: int, start: str, end: str) -> str:
    prior_batches_sql = bounded_batch_sql(created_in_window(_RUN_BOUNDARIES[0], start))
    existing_keys_sql = f"SELECT rider_id FROM person_meta UNION SELECT rider_id FROM ({prior_batches_sql})"
    total_columns = {
        "searches": "total_searches",
        "bookings": "total_bookings",
        "rides": "total_rides_overall",
    }
    total_columns["early_rides"] = "rides_in_first_30_days"
    return f"""(
    WITH afterwards AS MATERIALIZED ({series_sql(created_in_window(_RUN_BOUNDARIES[0], end))}), known AS MATERIALIZED ({existing_keys_sql})
    SELECT {run_no} AS run_no, TIMESTAMP '{start}' AS period_start, TIMESTAMP '{end}' AS period_end, *
    FROM (
        SELECT count(*) FILTER (rider_id NOT IN (FROM known)) AS inserted,
               count(*) FILTER (rider_id IN (FROM known)) AS updated
        FROM ({bounded_batch_sql(created_in_window(start, end))})
    ), (
        SELECT {", ".join(f"coalesce(sum({column}), 0)::BIGINT AS {name}" for name, column in total_columns.items())},
               coalesce(sum(total_fair_paid), 0)::DECIMAL(18, 2) AS fare
        FROM afterwards
    ), (SELECT count(*) AS scored, count(*) FILTER (churn_status = 1) AS churners FROM ({scores_sql("afterwards")}))
    )"""


RUN_LOG_SQL = " UNION ALL ".join(
    _run_sql(run_no, *period)
    for run_no, period in enumerate(pairwise(_RUN_BOUNDARIES), 1)
)

CAMPAIGN_RIDERS_SQL = f"""
WITH corrections AS MATERIALIZED ({MISCOUNTED_RIDERS_SQL}), corrected AS MATERIALIZED (
    SELECT p.* REPLACE (
        coalesce(recounted_searches, total_searches) AS total_searches,
        coalesce(recounted_bookings, total_bookings) AS total_bookings
    ) FROM person_meta p LEFT JOIN corrections USING (rider_id)
), merged AS MATERIALIZED (WITH person_meta AS (FROM corrected) FROM ({MERGED_PROFILES_SQL})
), listed AS (WITH person_meta AS (FROM merged) SELECT rider_id, risk_rank FROM ({TOP_AT_RISK_SQL}))
SELECT rider_id, coalesce(mocid, 'unknown') AS city_id, rider_id IN (SELECT rider_id FROM corrections) AS repaired,
       coalesce(total_searches, 0) AS total_searches, coalesce(total_bookings, 0) AS total_bookings,
       coalesce(total_fair_paid, 0) AS total_fair_paid, churn_status, probability, risk_rank
FROM ({scores_sql("merged")}) JOIN merged USING (rider_id)
LEFT JOIN {RIDERS_SUBQUERY} USING (rider_id) LEFT JOIN listed USING (rider_id)
"""
