"""DuckDB reference queries for the final output of the ``riders`` streams, after all input is processed."""

from farewell.plans.inputs_sql import RIDERS_SUBQUERY, SINCE, days
from farewell.plans.scoring_sql import CHURN_SCORES_SQL

LIVE_RIDERS_SQL = f"SELECT * FROM {RIDERS_SUBQUERY}"

LIVE_SCORES_SQL = CHURN_SCORES_SQL

_EVENT_STATS_SQL = f"""SELECT rider_id, min(created_at) AS first_at, max(created_at) AS last_at, count(DISTINCT id) AS n
    WHERE rider_id IS NOT NULL AND created_at > {SINCE} GROUP BY rider_id"""

LIVE_PROFILES_SQL = f"""
WITH kept AS (
    SELECT DISTINCT rider_id, first_search_date, last_search_date, total_searches, first_booking_date,
           last_booking_date, total_bookings, gap_in_first_n_last_booking
    FROM person_meta
), seen AS (
    SELECT rider_id, least(first_search_date, s.first_at), greatest(last_search_date, s.last_at),
           coalesce(total_searches, 0) + coalesce(s.n, 0),
           least(first_booking_date, b.first_at) AS first_booked, greatest(last_booking_date, b.last_at) AS last_booked,
           coalesce(total_bookings, 0) + coalesce(b.n, 0)
    FROM (FROM search_request {_EVENT_STATS_SQL}) s FULL JOIN (FROM booking {_EVENT_STATS_SQL}) b USING (rider_id)
    LEFT JOIN kept USING (rider_id)
)
SELECT * FROM kept ANTI JOIN seen USING (rider_id)
UNION ALL SELECT *, {days("first_booked", "last_booked")} FROM seen
"""

LAPSE_ALERTS_SQL = """
SELECT rider_id, created_at AS last_ride_date, created_at + INTERVAL 720 HOUR AS lapsed_at,
       lead(created_at) OVER (PARTITION BY rider_id ORDER BY created_at) AS returned_at
FROM (SELECT DISTINCT rider_id, created_at FROM booking WHERE status = 'COMPLETED' AND rider_id IS NOT NULL)
QUALIFY lapsed_at <= coalesce(returned_at, (SELECT max(created_at) FROM booking))
"""
