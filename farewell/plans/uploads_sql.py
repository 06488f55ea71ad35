"""DuckDB reference queries for the ``uploads`` jobs."""

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_NUMBER_PATTERN = r"-?\d{1,15}"


def _extract_field_sql(column: str) -> str:
    return f"nullif(r.fields[list_position(h.fields, '{column}')], '') AS {column}"


def _invalid_timestamp_sql(column: str) -> str:
    is_valid = f"try_cast({column} AS TIMESTAMP) >= TIMESTAMP '0001-01-01'"
    return f"{column} IS NOT NULL AND (regexp_full_match({column}, '{_TIMESTAMP_PATTERN}') AND {is_valid}) IS NOT TRUE"


_VALIDATED_RECORDS = rf"""(
    WITH split AS (
        SELECT *, regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS well_formed,
               [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS fields
        FROM profile_upload
    ), texts AS (
        SELECT r.file_name, r.line_no, r.line_text, NOT r.well_formed OR len(r.fields) <> len(h.fields) AS misshapen,
               {_extract_field_sql("rider_id")}, {_extract_field_sql("registered_on")}, {_extract_field_sql("last_search_date")}, {_extract_field_sql("total_searches")},
               {_extract_field_sql("total_bookings")}, {_extract_field_sql("total_dist_travelled_overall")}, {_extract_field_sql("total_fair_paid")}
        FROM split r JOIN split h ON h.file_name = r.file_name AND h.line_no = 1
        WHERE r.line_no <> 1 AND r.line_text <> ''
    )
    SELECT *, CASE
            WHEN misshapen OR rider_id IS NULL THEN NULL
            WHEN {_invalid_timestamp_sql("registered_on")} THEN 'registered_on'
            WHEN {_invalid_timestamp_sql("last_search_date")} THEN 'last_search_date'
            WHEN NOT regexp_full_match(total_searches, '{_NUMBER_PATTERN}(\.0+)?') THEN 'total_searches'
            WHEN NOT regexp_full_match(total_bookings, '{_NUMBER_PATTERN}(\.0+)?') THEN 'total_bookings'
            WHEN NOT regexp_full_match(total_dist_travelled_overall, '{_NUMBER_PATTERN}(\.\d+)?')
                THEN 'total_dist_travelled_overall'
            WHEN NOT regexp_full_match(total_fair_paid, '{_NUMBER_PATTERN}(\.\d\d?)?') THEN 'total_fair_paid'
        END AS bad_column,
        CASE
            WHEN misshapen THEN 'bad_shape'
            WHEN rider_id IS NULL THEN 'missing_id'
            WHEN bad_column IN ('registered_on', 'last_search_date') THEN 'bad_time'
            WHEN bad_column IS NOT NULL THEN 'bad_number'
        END AS reason
    FROM texts
)"""

ACCEPTED_RECORDS_SQL = f"""
SELECT file_name, line_no, rider_id, registered_on::TIMESTAMP AS registered_on,
       last_search_date::TIMESTAMP AS last_search_date, total_searches::DOUBLE::BIGINT AS total_searches,
       total_bookings::DOUBLE::BIGINT AS total_bookings,
       total_dist_travelled_overall::DOUBLE AS total_dist_travelled_overall,
       total_fair_paid::DECIMAL(18, 2) AS total_fair_paid
FROM {_VALIDATED_RECORDS} WHERE reason IS NULL
"""

REJECTED_RECORDS_SQL = f"""
SELECT file_name, line_no, line_text, reason, bad_column FROM {_VALIDATED_RECORDS} WHERE reason IS NOT NULL
"""
