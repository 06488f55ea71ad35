"""DuckDB reference queries for the final output of the ``demand`` streams, after all input is processed."""

from farewell.plans.inputs_sql import (
    RIDE_AGG_EXPRS,
    RIDERS_SUBQUERY,
    ist_day,
    ist_hour_start,
)
from farewell.plans.riders_sql import RIDES_WITH_RIDER_SQL

HOURLY_CITY_SEARCHES_SQL = f"""
SELECT coalesce(mocid, 'unknown') AS city_id, {ist_hour_start("created_at")} AS window_start,
       {ist_hour_start("created_at")} + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT id) AS searches, count(DISTINCT rider_id) AS riders
FROM search_request LEFT JOIN {RIDERS_SUBQUERY} USING (rider_id) GROUP BY ALL
"""

ATTRIBUTED_RIDES_SQL = f"""
SELECT booking_id, rider_id, created_at AS ride_created_at, vehicle_variant, total_fare, chargeable_distance
FROM ({RIDES_WITH_RIDER_SQL}) WHERE rider_id IS NOT NULL
"""

# Assumes all rides arrive in a single batch, so none are late.
DAILY_CLOSE_SQL = f"""
SELECT *, ist_day + INTERVAL '21 hours 30 minutes' <= (SELECT max(created_at) FROM ride) AS is_closed,
       0::BIGINT AS late_rides
FROM (SELECT {ist_day("created_at")} AS ist_day, {RIDE_AGG_EXPRS} FROM ride WHERE status = 'COMPLETED' GROUP BY ALL)
"""
