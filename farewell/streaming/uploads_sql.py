"""DuckDB reference query for the final load log of the ``uploads`` stream, after all files are processed."""

from farewell.plans.uploads_sql import ACCEPTED_RECORDS_SQL, REJECTED_RECORDS_SQL

LOAD_LOG_SQL = f"""
SELECT file_name, count(rider_id) AS loaded, count(reason) AS rejected, count(DISTINCT rider_id) AS riders,
       coalesce(sum(total_fair_paid), 0)::DECIMAL(18, 2) AS fare_loaded
FROM profile_upload
LEFT JOIN ({ACCEPTED_RECORDS_SQL}) USING (file_name, line_no)
LEFT JOIN ({REJECTED_RECORDS_SQL}) USING (file_name, line_no)
GROUP BY file_name
"""
