"""DuckDB SQL equivalents of the ``riders`` plans."""

from farewell.plans.inputs_sql import (
    CANCELLATION_CLASS_EXPR,
    CANCELLATION_AGG_EXPRS,
    CANCELLATIONS_SINCE,
    RIDE_AGG_EXPRS,
    RIDERS_SUBQUERY,
    SINCE,
    VARIANT_EXPR,
    days,
    ist_day,
)

RIDER_UNIVERSE_SQL = f"""
WITH registered AS (SELECT rider_id FROM {RIDERS_SUBQUERY} WHERE registered_on > {SINCE}),
     searched AS (SELECT rider_id FROM search_request WHERE created_at > {SINCE} AND rider_id IS NOT NULL),
     booked AS (SELECT rider_id FROM booking WHERE created_at > {SINCE} AND rider_id IS NOT NULL)
SELECT rider_id, rider_id IN (FROM registered) AS registered, rider_id IN (FROM searched) AS searched,
       rider_id IN (FROM booked) AS booked, rider_id IN (FROM registered UNION FROM searched) AS in_profile
FROM (FROM registered UNION FROM searched UNION FROM booked)
"""

SEARCH_STATS_SQL = f"""
SELECT rider_id, min(created_at) AS first_search_date, max(created_at) AS last_search_date,
       count(DISTINCT id) AS total_searches
FROM (FROM search_request WHERE created_at > {SINCE} AND rider_id IS NOT NULL)
FULL JOIN (FROM {RIDERS_SUBQUERY} WHERE registered_on > {SINCE}) USING (rider_id)
GROUP BY ALL
"""

BOOKING_STATS_SQL = f"""
SELECT rider_id, count(DISTINCT id) AS total_bookings,
       min(created_at) AS first_booking_date, max(created_at) AS last_booking_date,
       {days("min(created_at)", "max(created_at)")} AS gap_in_first_n_last_booking,
       count(DISTINCT id) FILTER (status = 'COMPLETED') AS completed_bookings,
       min(created_at) FILTER (status = 'COMPLETED') AS first_ride_date,
       max(created_at) FILTER (status = 'COMPLETED') AS last_ride_date,
       count(DISTINCT id) FILTER (status IS DISTINCT FROM 'COMPLETED') AS other_bookings
FROM booking WHERE created_at > {SINCE} AND rider_id IS NOT NULL GROUP BY rider_id
"""

_CANCELLED_BOOKINGS = f"""booking JOIN booking_cancellation_reason ON booking_id = id
WHERE created_at > {CANCELLATIONS_SINCE} AND rider_id IS NOT NULL AND {CANCELLATION_CLASS_EXPR} IS NOT NULL"""

CANCELLATION_SUMMARY_SQL = (
    f"SELECT rider_id, {CANCELLATION_AGG_EXPRS} FROM {_CANCELLED_BOOKINGS} GROUP BY ALL"
)

CANCELLATION_CLASSES_SQL = f"""
SELECT DISTINCT rider_id, booking_id, {CANCELLATION_CLASS_EXPR} AS cancel_class FROM {_CANCELLED_BOOKINGS}
"""

_RIDE_GAPS = f"""(
    SELECT rider_id, registered_on, id AS booking_id, coalesce({days("registered_on", "created_at")}, 0) AS gap
    FROM booking LEFT JOIN {RIDERS_SUBQUERY} USING (rider_id)
    WHERE created_at > {SINCE} AND status = 'COMPLETED' AND rider_id IS NOT NULL
)"""

FIRST_30_DAY_RIDES_SQL = f"""
SELECT rider_id, registered_on, count(DISTINCT booking_id) FILTER (gap <= 30) AS rides_in_first_30_days,
       min(gap) AS first_ride_gap
FROM {_RIDE_GAPS} GROUP BY ALL
"""

EARLY_RIDES_SQL = f"SELECT * EXCLUDE (gap), min(gap) AS gap_in_rides FROM {_RIDE_GAPS} WHERE gap <= 30 GROUP BY ALL"

RIDES_WITH_RIDER_SQL = f"""
SELECT ride.* EXCLUDE (status), {VARIANT_EXPR} AS variant, rider_id
FROM ride
LEFT JOIN (SELECT DISTINCT id, rider_id FROM booking WHERE created_at > {SINCE} AND rider_id IS NOT NULL)
    ON id = booking_id
WHERE status = 'COMPLETED' AND created_at > {SINCE}
"""

VARIANT_TOTALS_SQL = f"""
SELECT rider_id, coalesce(r.variant, 'overall') AS variant, {RIDE_AGG_EXPRS}
FROM ({RIDES_WITH_RIDER_SQL}) r WHERE rider_id IS NOT NULL GROUP BY rider_id, ROLLUP (r.variant)
"""

USUAL_ROUTES_SQL = f"""
SELECT *, count(*) OVER rider AS routes, route_bookings / sum(route_bookings) OVER rider AS route_share
FROM (
    SELECT rider_id, from_location_id, to_location_id, count(DISTINCT id) AS route_bookings
    FROM booking WHERE created_at > {SINCE} AND rider_id || from_location_id || to_location_id IS NOT NULL GROUP BY ALL
)
WINDOW rider AS (PARTITION BY rider_id)
QUALIFY row_number() OVER (rider ORDER BY route_bookings DESC, from_location_id, to_location_id) = 1
"""

ROLLING_ACTIVITY_SQL = f"""
WITH acts AS (
    SELECT rider_id, id, 'search' AS kind, {ist_day("min(created_at)")} AS on_day, false AS completed
    FROM search_request GROUP BY rider_id, id
    UNION ALL
    SELECT rider_id, id, 'booking', {ist_day("min(created_at)")}, bool_or(status = 'COMPLETED')
    FROM booking GROUP BY rider_id, id
)
SELECT rider_id, ist_day, count(*) FILTER (kind = 'search') AS searches_40d,
       count(*) FILTER (kind = 'booking') AS bookings_40d, count(*) FILTER (completed) AS completed_40d,
       count(DISTINCT on_day) AS active_days_40d
FROM (SELECT DISTINCT rider_id, on_day AS ist_day FROM acts) JOIN acts USING (rider_id)
WHERE on_day BETWEEN ist_day - 39 AND ist_day GROUP BY ALL
"""

SEARCH_SESSIONS_SQL = """
WITH sent AS (
    SELECT rider_id, min(created_at) AS moment FROM search_request WHERE rider_id IS NOT NULL GROUP BY rider_id, id
), marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY rider_id ORDER BY moment) + INTERVAL 30 MINUTE AS opens FROM sent
), visits AS (
    SELECT rider_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS searches
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY rider_id ORDER BY moment) AS visit FROM marked)
    GROUP BY rider_id, visit
)
SELECT v.*, count(moment) AS bookings, min(moment) AS first_booking_at
FROM visits v LEFT JOIN (SELECT rider_id, min(created_at) AS moment FROM booking GROUP BY rider_id, id) b
    ON b.rider_id = v.rider_id AND moment BETWEEN session_start AND session_end + INTERVAL 30 MINUTE
GROUP BY ALL
"""
