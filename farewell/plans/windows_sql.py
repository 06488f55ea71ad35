"""DuckDB reference queries for the ``windows`` jobs. Window bounds are hard-coded for the default run times."""

from farewell.plans.inputs_sql import (
    CANCELLATION_AGG_EXPRS,
    RIDE_AGG_EXPRS,
    bounds,
    ist_day,
    ist_hour_start,
    created_in_window,
)

_SEARCH_AGG_EXPRS = """min(created_at) AS first_search_date, max(created_at) AS last_search_date,
       count(DISTINCT id) AS total_searches"""
_EVENTS = """(
    SELECT id AS search_id, NULL AS booking_id, rider_id, created_at FROM search_request
    UNION ALL SELECT NULL, id, rider_id, created_at FROM booking
)"""

_YESTERDAY = ("2024-12-02 18:30:00", "2024-12-03 18:30:00")
_IST_HOUR = ("2024-12-04 08:30:00", "2024-12-04 09:30:00")
_CDT_HOUR = ("2024-12-04 09:00:00", "2024-12-04 10:00:00")
_TODAY = ("2024-12-03 18:30:00", "2024-12-04 09:30:00")
_PREVIOUS_WEEK = ("2024-11-24 18:30:00", "2024-12-01 18:30:00")
_MONTH_TO_DATE = ("2024-11-30 18:30:00", "2024-12-04 10:15:00")

WINDOW_TOTALS_SQL = f"""
SELECT setting, window_start, window_end, count(DISTINCT search_id) AS searches,
       count(DISTINCT booking_id) AS bookings, count(DISTINCT rider_id) AS riders
FROM (
    VALUES ('ist_hour', TIMESTAMP '2024-12-04 17:30:00', TIMESTAMP '2024-12-04 18:30:00'),
           ('cdt_hour', TIMESTAMP '2024-12-04 18:00:00', TIMESTAMP '2024-12-04 19:00:00'),
           ('day_to_date', TIMESTAMP '2024-12-04 18:30:00', TIMESTAMP '2024-12-04 18:30:00'),
           ('daily_backfill', TIMESTAMP '2024-12-03 18:30:00', TIMESTAMP '2024-12-04 18:30:00'),
           ('daily_grace', TIMESTAMP '2024-12-03 18:30:00', TIMESTAMP '2024-12-04 21:30:00'),
           ('yesterday', TIMESTAMP '2024-12-02 18:30:00', TIMESTAMP '2024-12-03 18:30:00'),
           ('date_range', TIMESTAMP '2024-11-30 18:30:00', TIMESTAMP '2024-12-03 18:30:00'),
           ('previous_week', TIMESTAMP '2024-11-24 18:30:00', TIMESTAMP '2024-12-01 18:30:00'),
           ('month_to_date', TIMESTAMP '2024-11-30 18:30:00', TIMESTAMP '2024-12-04 19:00:00')
) AS schedule (setting, window_start, window_end)
LEFT JOIN {_EVENTS} ON created_at >= window_start AND created_at < window_end
GROUP BY ALL
"""

DAILY_SEARCHES_SQL = f"""
SELECT rider_id, {ist_day("created_at")} - INTERVAL 330 MINUTE AS window_start,
       {ist_day("created_at")} + INTERVAL 1110 MINUTE AS window_end, {_SEARCH_AGG_EXPRS}
FROM search_request WHERE rider_id IS NOT NULL AND {created_in_window("2024-11-18 18:30:00", "2025-02-21 18:30:00")} GROUP BY ALL
"""

YESTERDAY_BOOKINGS_SQL = f"""
SELECT rider_id, {bounds(*_YESTERDAY)}, count(DISTINCT id) AS total_bookings,
       count(DISTINCT id) FILTER (status = 'COMPLETED') AS completed_bookings,
       min(created_at) AS first_booking_date, max(created_at) AS last_booking_date
FROM booking WHERE rider_id IS NOT NULL AND {created_in_window(*_YESTERDAY)} GROUP BY rider_id
"""

PREVIOUS_HOUR_SEARCHES_SQL = f"""
SELECT rider_id, {bounds(*_IST_HOUR)}, {_SEARCH_AGG_EXPRS}
FROM search_request WHERE rider_id IS NOT NULL AND {created_in_window(*_IST_HOUR)} GROUP BY rider_id
"""

DAY_TO_DATE_ACTIVITY_SQL = f"""
SELECT rider_id, {bounds(*_TODAY)}, count(DISTINCT search_id) AS total_searches,
       count(DISTINCT booking_id) AS total_bookings, max(created_at) AS last_seen_at
FROM {_EVENTS} WHERE rider_id IS NOT NULL AND {created_in_window(*_TODAY)} GROUP BY rider_id
"""

RIDES_WITH_GRACE_SQL = f"""
SELECT *, {bounds(*_YESTERDAY)}, created_at >= window_end AS in_grace
FROM ride WHERE {created_in_window("2024-12-02 18:30:00", "2024-12-03 21:30:00")}
"""

PREVIOUS_HOUR_BOOKINGS_SQL = f"""
SELECT id AS booking_id, rider_id, created_at AS booking_created_at, status AS booking_status, {bounds(*_CDT_HOUR)}
FROM booking WHERE {created_in_window(*_CDT_HOUR)}
"""

PREVIOUS_WEEK_CANCELLATIONS_SQL = f"""
SELECT rider_id, DATE '2024-11-25' AS week_first_day, DATE '2024-12-01' AS week_last_day, {bounds(*_PREVIOUS_WEEK)},
       count(DISTINCT id) AS total_bookings, {CANCELLATION_AGG_EXPRS}
FROM booking LEFT JOIN booking_cancellation_reason ON booking_id = id
WHERE rider_id IS NOT NULL AND {created_in_window(*_PREVIOUS_WEEK)} GROUP BY rider_id
"""

MONTH_TO_DATE_RIDES_SQL = f"""
SELECT rider_id, {bounds(*_MONTH_TO_DATE)}, rides AS total_rides_overall, distance AS total_dist_travelled_overall,
       fare AS total_fair_paid
FROM (
    SELECT rider_id, {RIDE_AGG_EXPRS} FROM ride JOIN (SELECT DISTINCT id, rider_id FROM booking) ON id = booking_id
    WHERE status = 'COMPLETED' AND rider_id IS NOT NULL AND {created_in_window(*_MONTH_TO_DATE)} GROUP BY rider_id
)
"""

HOURLY_HISTORY_SQL = f"""
WITH sent AS (
    SELECT *, {ist_day("created_at")} AS on_day, {ist_hour_start("created_at")} AS in_hour FROM search_request
)
SELECT window_start, count(DISTINCT id) FILTER (in_hour = window_start) AS searches,
       count(DISTINCT rider_id) FILTER (in_hour = window_start) AS riders,
       count(DISTINCT id) AS day_searches, count(DISTINCT rider_id) AS day_riders
FROM (SELECT DISTINCT on_day, in_hour AS window_start FROM sent) JOIN sent USING (on_day)
WHERE in_hour <= window_start GROUP BY window_start
"""
