"""DuckDB reference queries for the ``audits`` jobs."""

from farewell.plans.inputs_sql import SINCE, VARIANTS, days, ist_day
from farewell.schemas import SOURCE_TABLE_SCHEMAS

SOURCE_QUALITY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           count(DISTINCT {key}) AS distinct_keys,
           (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key} HAVING count(*) > 1))
               AS conflicting_keys,
           (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})) AS max_rows_per_key,
           count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS rows_with_null
    FROM {table}
    """
    for table, key in (
        (table, schema.names[0]) for table, schema in SOURCE_TABLE_SCHEMAS.items()
    )
)

ORPHANS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, {foreign_key} AS missing_id, count(*) AS n_rows
    FROM {child} WHERE {foreign_key} IS NOT NULL AND {foreign_key} NOT IN (SELECT id FROM {parent}) GROUP BY {foreign_key}
    """
    for child, foreign_key, parent in (
        ("search_request", "rider_id", "person"),
        ("booking", "rider_id", "person"),
        ("person_meta", "rider_id", "person"),
        ("ride", "booking_id", "booking"),
        ("booking_cancellation_reason", "booking_id", "booking"),
        ("bpp_search_request", "transaction_id", "search_request"),
        ("bpp_search_try", "request_id", "bpp_search_request"),
    )
)

RIDE_COUNT_MISMATCHES_SQL = f"""
SELECT rider_id, count(*) FILTER (completed) AS completed_bookings, sum(n)::BIGINT AS ride_rows,
       count(*) FILTER (completed AND n = 0) AS missing_rides,
       sum(if(completed AND n > 0, n - 1, n))::BIGINT AS extra_rides
FROM (
    SELECT *, (SELECT count(*) FROM ride WHERE booking_id = id AND status = 'COMPLETED' AND created_at > {SINCE}) AS n
    FROM (
        SELECT id, rider_id, bool_or(status = 'COMPLETED') AS completed
        FROM booking WHERE rider_id IS NOT NULL AND created_at > {SINCE} GROUP BY ALL
    )
)
GROUP BY rider_id HAVING missing_rides + extra_rides > 0
"""

LATE_CHANGES_SQL = f"""
SELECT *, (status_at_close = 'COMPLETED') IS TRUE <> ((final_status = 'COMPLETED') IS TRUE) AS needs_rebuild
FROM (
    SELECT id AS booking_id, rider_id, ist_day,
           first(status ORDER BY updated_at DESC, status DESC NULLS LAST) FILTER (updated_at < closes)
               AS status_at_close,
           first(status ORDER BY updated_at DESC, status DESC NULLS LAST) AS final_status
    FROM (
        SELECT *, {ist_day("min(created_at) OVER (PARTITION BY id, rider_id)")} AS ist_day,
               ist_day + INTERVAL '21 hours 30 minutes' AS closes
        FROM booking WHERE rider_id IS NOT NULL
    )
    GROUP BY id, rider_id, ist_day HAVING bool_or(updated_at >= closes)
)
"""

_METRIC_COLUMNS = "[*COLUMNS('^(rides_in_first_30_days|total_.*|.*canc)$')]"
_PROFILE_RULES = {
    "null_measure": f"list_count({_METRIC_COLUMNS}) < 36",
    "negative_measure": f"list_min({_METRIC_COLUMNS}) < 0",
    "zero_date": "list_contains([*COLUMNS('^(registered_on|.*_date)$')], TIMESTAMP '1970-01-01')",
    "date_order": " OR ".join(
        f"first_{event}_date > last_{event}_date"
        for event in ("search", "ride", "booking")
    ),
    "variant_rides": "total_rides_overall < "
    + " + ".join(f"ifnull(total_no_of_{variant}_rides, 0)" for variant in VARIANTS),
    "rides_over_bookings": "total_rides_overall > total_bookings",
    "stale_gap": f"gap_in_first_n_last_booking <> {days('first_booking_date', 'last_booking_date')}",
}

PROFILE_RULE_VIOLATIONS_SQL = " UNION ".join(
    f"SELECT rider_id, '{name}' AS rule_name FROM person_meta WHERE {predicate}"
    for name, predicate in _PROFILE_RULES.items()
)

MISCOUNTED_RIDERS_SQL = f"""
SELECT DISTINCT * FROM (
    SELECT rider_id, total_searches AS stored_searches,
           (SELECT count(DISTINCT id) FROM search_request s WHERE s.rider_id = p.rider_id AND created_at < {SINCE})
               AS recounted_searches,
           total_bookings AS stored_bookings,
           (SELECT count(DISTINCT id) FROM booking b WHERE b.rider_id = p.rider_id AND created_at < {SINCE})
               AS recounted_bookings
    FROM person_meta p WHERE registered_on >= TIMESTAMP '2024-10-19 18:30:00'
)
WHERE stored_searches IS DISTINCT FROM recounted_searches OR stored_bookings IS DISTINCT FROM recounted_bookings
"""
