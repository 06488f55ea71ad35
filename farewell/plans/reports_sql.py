"""DuckDB SQL equivalents of the ``reports`` plans."""

from farewell.plans.inputs_sql import (
    AS_OF,
    CANCELLATION_CLASS_EXPR,
    RIDE_AGG_EXPRS,
    RIDERS_SUBQUERY,
    SINCE,
    VARIANT_EXPR,
    days,
    ist_day,
)

CITY_FUNNEL_SQL = f"""
SELECT *, completed_bookings * 100 / nullif(bookings, 0) AS completion_rate
FROM (
    SELECT coalesce(mocid, 'unknown') AS city_id, {ist_day("created_at")} AS ist_day,
           count(*) FILTER (kind = 'registration') AS registrations,
           count(DISTINCT id) FILTER (kind = 'search') AS searches,
           count(DISTINCT rider_id) FILTER (kind = 'search') AS searchers,
           count(DISTINCT id) FILTER (kind = 'booking') AS bookings,
           count(DISTINCT id) FILTER (status = 'COMPLETED') AS completed_bookings
    FROM (
        SELECT 'booking' AS kind, id, rider_id, created_at, status FROM booking
        UNION ALL SELECT 'search', id, rider_id, created_at, NULL FROM search_request
        UNION ALL SELECT 'registration', NULL, rider_id, registered_on, NULL FROM {RIDERS_SUBQUERY}
    ) LEFT JOIN {RIDERS_SUBQUERY} USING (rider_id)
    WHERE created_at > {SINCE} GROUP BY ALL
)
"""

MONTHLY_REVENUE_SQL = f"""
WITH completed AS (
    SELECT *, date_trunc('month', {ist_day("created_at")})::DATE AS month_start, {VARIANT_EXPR} AS vehicle
    FROM ride WHERE status = 'COMPLETED'
), totals AS (
    SELECT month_start, coalesce(vehicle, 'overall') AS variant, {RIDE_AGG_EXPRS}
    FROM completed GROUP BY month_start, ROLLUP (vehicle)
)
SELECT t.*, t.fare * 1000 / nullif(t.distance, 0) AS fare_per_km, t.fare::DOUBLE / nullif(o.fare, 0) AS fare_share
FROM totals t JOIN totals o ON o.month_start = t.month_start AND o.variant = 'overall'
"""

COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT rider_id, date_trunc('week', {ist_day("registered_on")})::DATE AS cohort_week
    FROM {RIDERS_SUBQUERY} WHERE registered_on > {SINCE}
), member_weeks AS (
    SELECT *, unnest(generate_series(cohort_week, DATE '2025-02-17', INTERVAL 7 DAY))::DATE AS monday FROM members
), rode AS (
    SELECT DISTINCT rider_id, date_trunc('week', {ist_day("created_at")})::DATE AS monday, true AS active
    FROM booking WHERE status = 'COMPLETED'
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, count(*) AS cohort_size,
       count(active) AS active_riders, count(active) / count(*) AS retention
FROM member_weeks LEFT JOIN rode USING (rider_id, monday) GROUP BY ALL
"""

ACTIVATION_LAG_SQL = f"""
SELECT coalesce(mocid, 'unknown') AS city_id, count(*) AS riders,
       count(searched_at) AS searched, count(rode_at) AS rode,
       median((epoch_us(searched_at) - epoch_us(registered_on)) / 3600e6) AS median_hours_to_search,
       median((epoch_us(rode_at) - epoch_us(registered_on)) / 3600e6) AS median_hours_to_ride
FROM {RIDERS_SUBQUERY}
LEFT JOIN (SELECT rider_id, min(created_at) AS searched_at FROM search_request GROUP BY ALL) USING (rider_id)
LEFT JOIN (SELECT rider_id, min(created_at) AS rode_at FROM booking WHERE status = 'COMPLETED' GROUP BY ALL)
    USING (rider_id)
WHERE registered_on > {SINCE} GROUP BY ALL
"""

RETURNS_AFTER_CANCELLATION_SQL = f"""
WITH booked AS (
    SELECT id, rider_id, min(created_at) AS moment, bool_or(status = 'COMPLETED') AS completed
    FROM booking WHERE rider_id IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT *, (SELECT min(moment) FROM booked r WHERE r.rider_id = b.rider_id AND r.completed AND r.moment > b.moment)
              AS next_ride
    FROM booked b
)
SELECT cancel_class, {ist_day("moment")} AS ist_day, count(*) AS cancellations,
       count(*) FILTER (next_ride <= moment + INTERVAL 1 HOUR) AS rode_within_hour,
       count(*) FILTER (next_ride <= moment + INTERVAL 720 HOUR) AS rode_within_30_days,
       count(*) FILTER (next_ride IS NULL) AS never_rode_again
FROM followed
JOIN (SELECT DISTINCT booking_id, {CANCELLATION_CLASS_EXPR} AS cancel_class FROM booking_cancellation_reason)
    ON booking_id = id
WHERE cancel_class IS NOT NULL GROUP BY ALL
"""

SURVIVAL_CURVE_SQL = f"""
WITH rides AS (
    SELECT rider_id, created_at, created_at + INTERVAL 720 HOUR AS due,
           lead(created_at) OVER (PARTITION BY rider_id ORDER BY created_at) AS next_ride
    FROM booking WHERE status = 'COMPLETED' AND rider_id IS NOT NULL AND created_at < {AS_OF}
), lives AS (
    SELECT rider_id, min(created_at) AS first_ride,
           min(due) FILTER (due <= {AS_OF} AND (next_ride IS NULL OR next_ride >= due)) AS churned_at
    FROM rides GROUP BY ALL
), exits AS (
    SELECT coalesce(mocid, 'unknown') AS city_id, {days("first_ride", f"coalesce(churned_at, {AS_OF})")} AS day_no,
           count(churned_at) AS churned, count(*) - count(churned_at) AS censored
    FROM lives LEFT JOIN {RIDERS_SUBQUERY} USING (rider_id) GROUP BY ALL
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY city_id ORDER BY day_no) AS survival
FROM (
    SELECT city_id, day_no,
           (sum(churned + censored) OVER (PARTITION BY city_id ORDER BY day_no DESC))::BIGINT AS at_risk,
           churned, censored
    FROM exits
)
"""
