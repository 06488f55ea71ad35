"""DuckDB reference queries for the ``profiles`` and ``series`` jobs."""

from farewell.plans.audits_sql import LATE_CHANGES_SQL
from farewell.plans.inputs_sql import (
    AS_OF,
    CANCELLATION_AGG_EXPRS,
    CANCELLATIONS_SINCE,
    RIDERS_SUBQUERY,
    SINCE,
    VARIANTS,
    days,
)

# Maps each (ride count, distance, fare) tuple of column names to the predicate selecting the rides it aggregates.
_RIDE_COLUMNS = {
    ("total_rides_overall", "total_dist_travelled_overall", "total_fair_paid"): "true"
} | {
    (
        f"total_no_of_{variant}_rides",
        f"total_dist_travelled_in_{variant}",
        f"total_fair_paid_in_{variant}",
    ): (
        f"vehicle_variant = '{'AUTO_RICKSHAW' if variant == 'auto' else variant.upper()}'"
    )
    for variant in VARIANTS
}
_COUNT_COLUMNS = (
    "total_searches",
    "total_bookings",
    "bydrivercanc",
    "byusercanc",
    "byappormerchantcanc",
)
_ADDITIVE_COLUMN_TYPES = dict.fromkeys(_COUNT_COLUMNS, "BIGINT")
_ADDITIVE_COLUMN_TYPES |= {
    name: sql_type
    for names in _RIDE_COLUMNS
    for name, sql_type in zip(names, ("BIGINT", "DOUBLE", "DECIMAL(18, 2)"))
}
_EVENT_TYPES = ("search", "ride", "booking")
_STORED_PROFILES = "(SELECT DISTINCT * FROM person_meta)"


def profile_sql(
    rider_ids_sql: str,
    row_filter: str,
    cancelled: str,
    ride_filter: str,
    early_ride_filter: str,
    as_of: str,
) -> str:
    """Build the profile query for the riders in ``rider_ids_sql``.

    ``cancelled`` and the ``*_filter`` arguments are SQL predicates selecting the source rows to aggregate.
    """
    ride_agg_exprs = ", ".join(
        f"count(*) FILTER ({predicate}) AS {count_col}, sum(chargeable_distance) FILTER ({predicate}) AS {distance_col},"
        f" sum(total_fare) FILTER ({predicate}) AS {fare_col}"
        for (count_col, distance_col, fare_col), predicate in _RIDE_COLUMNS.items()
    )
    return f"""
    WITH searched AS (
        SELECT rider_id, min(created_at) AS first_search_date, max(created_at) AS last_search_date,
               count(DISTINCT id) AS total_searches
        FROM search_request WHERE {row_filter} GROUP BY ALL
    ), booked AS (
        SELECT rider_id, min(created_at) AS first_booking_date, max(created_at) AS last_booking_date,
               min(created_at) FILTER (status = 'COMPLETED') AS first_ride_date,
               max(created_at) FILTER (status = 'COMPLETED') AS last_ride_date,
               count(DISTINCT id) AS total_bookings
        FROM booking WHERE {row_filter} GROUP BY ALL
    ), early AS (
        SELECT rider_id, count(DISTINCT id) AS early_rides
        FROM booking LEFT JOIN {RIDERS_SUBQUERY} USING (rider_id)
        WHERE {early_ride_filter} AND status = 'COMPLETED' AND coalesce({days("registered_on", "created_at")}, 0) <= 30
        GROUP BY ALL
    ), cancelled AS (
        SELECT rider_id, {CANCELLATION_AGG_EXPRS}
        FROM booking JOIN booking_cancellation_reason ON booking_id = id WHERE {row_filter} AND {cancelled} GROUP BY ALL
    ), rode AS (
        SELECT rider_id, {ride_agg_exprs}
        FROM ride JOIN (SELECT DISTINCT id, rider_id FROM booking WHERE {row_filter}) ON booking_id = id
        WHERE status = 'COMPLETED' AND {ride_filter} GROUP BY ALL
    )
    SELECT rider_id, registered_on,
           {", ".join(f"{prefix}_{event}_date" for prefix in ("first", "last") for event in _EVENT_TYPES)},
           coalesce(early_rides, 0) AS rides_in_first_30_days,
           {", ".join(f"coalesce({name}, 0)::{sql_type} AS {name}" for name, sql_type in _ADDITIVE_COLUMN_TYPES.items())},
           {days("first_booking_date", "last_booking_date")} AS gap_in_first_n_last_booking,
           {days("registered_on", as_of)} AS days_since_reg
    FROM ({rider_ids_sql})
    LEFT JOIN {RIDERS_SUBQUERY} USING (rider_id) LEFT JOIN searched USING (rider_id) LEFT JOIN booked USING (rider_id)
    LEFT JOIN early USING (rider_id) LEFT JOIN cancelled USING (rider_id) LEFT JOIN rode USING (rider_id)
    WHERE rider_id IS NOT NULL
    """


def batch_sql(row_filter: str) -> str:
    """Build the profile query for new riders and riders with searches, using source rows matching ``row_filter``."""
    rider_ids_sql = f"SELECT rider_id FROM searched UNION SELECT rider_id FROM {RIDERS_SUBQUERY} WHERE registered_on > {SINCE}"
    return profile_sql(
        rider_ids_sql,
        row_filter,
        f"created_at > {CANCELLATIONS_SINCE}",
        row_filter,
        row_filter,
        AS_OF,
    )


def bounded_batch_sql(
    row_filter: str,
    as_of: str = AS_OF,
    cancelled: str = f"created_at > {CANCELLATIONS_SINCE}",
) -> str:
    """Build the batch query for a period. ``row_filter`` must have the form ``<lower bound> AND <upper bound>``."""
    rider_ids_sql = f"""SELECT rider_id FROM searched UNION SELECT rider_id FROM booked
        UNION SELECT rider_id FROM {RIDERS_SUBQUERY} WHERE {row_filter.replace("created_at", "registered_on")}"""
    return profile_sql(
        rider_ids_sql,
        row_filter,
        cancelled,
        "true",
        row_filter.partition(" AND ")[2],
        as_of,
    )


def series_sql(
    row_filter: str,
    stored_profiles: str = _STORED_PROFILES,
    cancelled: str = f"created_at > {CANCELLATIONS_SINCE}",
) -> str:
    """Build a query that merges a single batch covering the whole period into the stored profiles.

    Any series of incremental batches over the same period must produce the same result.
    """
    has_early_ride = f"""rider_id IN (
        SELECT rider_id FROM booking LEFT JOIN {RIDERS_SUBQUERY} r USING (rider_id)
        WHERE {row_filter} AND status = 'COMPLETED' AND coalesce({days("r.registered_on", "created_at")}, 0) <= 30
    )"""
    batch_query = bounded_batch_sql(row_filter, cancelled=cancelled)
    return f"WITH batch AS MATERIALIZED ({batch_query}) {_merge_sql(stored_profiles, 'batch', has_early_ride)}"


def _day_batch_sql(day_index: int) -> str:
    start, end = (
        f"{SINCE} + INTERVAL {offset} DAY" for offset in (day_index, day_index + 1)
    )
    return bounded_batch_sql(
        f"created_at >= {start} AND created_at < {end}", end, cancelled="true"
    )


def _merge_sql(
    stored_profiles: str,
    batch: str,
    early_rides_update_predicate: str = "b.days_since_reg <= 30",
) -> str:
    booking_date_range = (
        "least(s.first_booking_date, b.first_booking_date)",
        "greatest(s.last_booking_date, b.last_booking_date)",
    )
    return f"""
    SELECT * FROM {stored_profiles} WHERE rider_id NOT IN (SELECT rider_id FROM {batch})
    UNION ALL SELECT * EXCLUDE (days_since_reg) FROM {batch} WHERE rider_id NOT IN (SELECT rider_id FROM {stored_profiles})
    UNION ALL SELECT rider_id, coalesce(s.registered_on, b.registered_on),
        {", ".join(f"least(s.first_{event}_date, b.first_{event}_date)" for event in _EVENT_TYPES)},
        {", ".join(f"greatest(s.last_{event}_date, b.last_{event}_date)" for event in _EVENT_TYPES)},
        CASE WHEN s.rides_in_first_30_days IS NULL THEN b.rides_in_first_30_days
             WHEN {early_rides_update_predicate} THEN greatest(s.rides_in_first_30_days, b.rides_in_first_30_days)
             ELSE s.rides_in_first_30_days END,
        {", ".join(f"(coalesce(s.{name}, 0) + coalesce(b.{name}, 0))::{sql_type}" for name, sql_type in _ADDITIVE_COLUMN_TYPES.items())},
        {days(*booking_date_range)}
    FROM {stored_profiles} s JOIN {batch} b USING (rider_id)
    """


RIDER_PROFILES_SQL = batch_sql(f"created_at > {SINCE}")

NAMED_PROFILES_SQL = f"SELECT p.*, first_name FROM ({RIDER_PROFILES_SQL}) p LEFT JOIN {RIDERS_SUBQUERY} USING (rider_id)"

PROFILES_TO_UPDATE_SQL = f"SELECT * FROM {_STORED_PROFILES} WHERE rider_id IN (SELECT rider_id FROM ({RIDER_PROFILES_SQL}))"

PROFILE_CHANGES_SQL = f"""
SELECT b.rider_id, if(s.rider_id IS NULL, 'insert', 'update') AS action,
       s.total_searches AS stored_searches, b.total_searches AS batch_searches,
       s.total_bookings AS stored_bookings, b.total_bookings AS batch_bookings,
       s.rides_in_first_30_days AS stored_early_rides, b.rides_in_first_30_days AS batch_early_rides,
       s.last_ride_date AS stored_last_ride, b.last_ride_date AS batch_last_ride,
       (b.days_since_reg <= 30) IS TRUE AS in_first_30_days
FROM ({RIDER_PROFILES_SQL}) b LEFT JOIN {_STORED_PROFILES} s ON s.rider_id = b.rider_id
"""

MERGED_PROFILES_SQL = f"WITH batch AS MATERIALIZED ({RIDER_PROFILES_SQL}) {_merge_sql(_STORED_PROFILES, 'batch')}"

BACKFILLED_PROFILES_SQL = (
    f"WITH stored_0 AS {_STORED_PROFILES}"
    + "".join(
        f", batch_{day} AS MATERIALIZED ({_day_batch_sql(day)})"
        f", stored_{day + 1} AS MATERIALIZED ({_merge_sql(f'stored_{day}', f'batch_{day}')})"
        for day in range(7)
    )
    + " SELECT * FROM stored_7"
)

_SERIES_PREDICATE = f"created_at > {SINCE} AND created_at <= {AS_OF}"

SERIES_PROFILES_SQL = series_sql(_SERIES_PREDICATE)

REBUILT_PROFILES_SQL = f"""
WITH series AS MATERIALIZED ({SERIES_PROFILES_SQL}), marked AS MATERIALIZED (
    SELECT DISTINCT series.rider_id,
           p.rider_id IS NULL OR (p.registered_on >= TIMESTAMP '2024-10-19 18:30:00') IS TRUE AS is_recountable
    FROM series JOIN ({LATE_CHANGES_SQL}) USING (rider_id) LEFT JOIN person_meta p ON p.rider_id = series.rider_id
    WHERE needs_rebuild
), settled AS MATERIALIZED (
    SELECT * REPLACE (
        first_value(status) OVER (PARTITION BY id, rider_id ORDER BY updated_at DESC, status DESC NULLS LAST) AS status
    ) FROM booking
), blank AS (
    (FROM person_meta LIMIT 0) UNION ALL BY NAME
    SELECT DISTINCT rider_id, registered_on FROM marked LEFT JOIN person_meta USING (rider_id)
)
SELECT *, false AS rebuilt FROM series ANTI JOIN marked USING (rider_id)
UNION ALL (
    WITH booking AS (FROM settled)
    SELECT *, true FROM ({series_sql(f"true AND created_at <= {AS_OF}", "blank", cancelled="true")})
    SEMI JOIN (FROM marked WHERE is_recountable) USING (rider_id)
    UNION ALL
    SELECT *, true FROM ({SERIES_PROFILES_SQL}) SEMI JOIN (FROM marked WHERE NOT is_recountable) USING (rider_id)
)
"""
