"""DuckDB reference queries for the ``landing`` jobs."""

from farewell.plans.inputs_sql import (
    CANCELLATIONS_SINCE,
    RIDERS_SUBQUERY,
    SINCE,
    ist_day,
)

CURRENT_RIDERS_SQL = f"SELECT * EXCLUDE (version), registered_on > {SINCE} AS is_new FROM {RIDERS_SUBQUERY}"

NEW_RIDERS_SQL = (
    f"SELECT * EXCLUDE (version) FROM {RIDERS_SUBQUERY} WHERE registered_on > {SINCE}"
)

RIDER_SEARCHES_SQL = f"SELECT rider_id, id AS bap_sr_id, created_at FROM search_request WHERE created_at > {SINCE}"

NEW_BOOKINGS_SQL = f"""
SELECT rider_id, id AS booking_id, created_at AS booking_created_at, status AS booking_status,
       from_location_id, to_location_id
FROM booking WHERE created_at > {SINCE}
"""

COMPLETED_RIDES_SQL = f"SELECT * EXCLUDE (status) FROM ride WHERE status = 'COMPLETED' AND created_at > {SINCE}"

BOOKING_CANCELLATIONS_SQL = f"""
SELECT * FROM (
    SELECT booking_id, source,
           (SELECT min(b.created_at) FROM booking b
            WHERE b.id = booking_id AND b.created_at > {CANCELLATIONS_SINCE}) AS created_at
    FROM booking_cancellation_reason
) WHERE created_at IS NOT NULL
"""

PROVIDER_SEARCHES_SQL = f"""
SELECT id AS bpp_sr_id, transaction_id AS bap_sr_id, created_at FROM bpp_search_request WHERE created_at > {SINCE}
"""

LANDED_DAYS_SQL = f"""
SELECT extract_name, {ist_day("moment")} AS ist_day, count(*) AS n_rows, count(DISTINCT id) AS n_keys,
       min(moment) AS first_at, max(moment) AS last_at
FROM (
    SELECT 'riders' AS extract_name, rider_id AS id, registered_on AS moment FROM ({NEW_RIDERS_SQL})
    UNION ALL SELECT 'searches', bap_sr_id, created_at FROM ({RIDER_SEARCHES_SQL})
    UNION ALL SELECT 'bookings', booking_id, booking_created_at FROM ({NEW_BOOKINGS_SQL})
    UNION ALL SELECT 'rides', booking_id, created_at FROM ({COMPLETED_RIDES_SQL})
    UNION ALL SELECT 'cancellations', booking_id, created_at FROM ({BOOKING_CANCELLATIONS_SQL})
    UNION ALL SELECT 'provider_searches', bpp_sr_id, created_at FROM ({PROVIDER_SEARCHES_SQL})
    UNION ALL SELECT 'provider_tries', id, created_at FROM bpp_search_try WHERE created_at > {SINCE}
)
GROUP BY ALL
"""
