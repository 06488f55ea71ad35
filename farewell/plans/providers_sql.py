"""DuckDB reference queries for the ``providers`` jobs."""

from farewell.plans.inputs_sql import SINCE, ist_day

_SEARCHES = f"(SELECT DISTINCT id AS bap_sr_id, rider_id FROM search_request WHERE created_at > {SINCE})"
_SEARCH_ID_PAIRS = f"""(
    SELECT DISTINCT id AS bpp_sr_id, transaction_id AS bap_sr_id FROM bpp_search_request WHERE created_at > {SINCE}
)"""
_TRIES = f"""(
    SELECT id AS bpp_st_id, request_id AS bpp_sr_id, created_at, search_repeat_type
    FROM bpp_search_try WHERE created_at > {SINCE}
)"""

TRIES_WITH_SEARCH_SQL = f"""
SELECT bpp_st_id, bpp_sr_id, bap_sr_id, created_at, search_repeat_type
FROM {_TRIES} LEFT JOIN (FROM {_SEARCH_ID_PAIRS} WHERE bap_sr_id IS NOT NULL) USING (bpp_sr_id)
"""

SEARCH_MAP_SQL = f"""
SELECT *, if(bap_sr_id IN (SELECT bap_sr_id FROM {_SEARCHES}), 'matched', 'provider_only') AS link_status FROM {_SEARCH_ID_PAIRS}
UNION ALL
SELECT DISTINCT NULL, bap_sr_id, 'rider_only' FROM {_SEARCHES} ANTI JOIN {_SEARCH_ID_PAIRS} USING (bap_sr_id)
"""

MATCH_FUNNEL_SQL = f"""
SELECT rider_id, count(DISTINCT bap_sr_id) AS searches,
       count(DISTINCT bap_sr_id) FILTER (bpp_sr_id IS NOT NULL) AS forwarded_searches,
       count(DISTINCT bap_sr_id) FILTER (bpp_st_id IS NOT NULL) AS tried_searches,
       count(DISTINCT bpp_st_id) AS tries,
       count(DISTINCT bpp_st_id) FILTER (search_repeat_type <> 'FIRST') AS repeat_tries
FROM {_SEARCHES} LEFT JOIN {_SEARCH_ID_PAIRS} USING (bap_sr_id) LEFT JOIN {_TRIES} USING (bpp_sr_id)
WHERE rider_id IS NOT NULL GROUP BY ALL
"""

DAILY_RETRIES_SQL = f"""
SELECT {ist_day("first_at")} AS ist_day, count(*) AS requests, sum(n)::BIGINT AS tries, max(n) AS max_tries,
       count(*) FILTER (n >= 2) AS retried_requests,
       avg((epoch_us(last_at) - epoch_us(first_at)) / 1e6) FILTER (n >= 2) AS mean_retry_seconds
FROM (
    SELECT count(*) AS n, min(moment) AS first_at, max(moment) AS last_at
    FROM (SELECT bpp_st_id, bpp_sr_id, min(created_at) AS moment FROM {_TRIES} WHERE bpp_sr_id IS NOT NULL GROUP BY ALL)
    GROUP BY bpp_sr_id
)
GROUP BY ALL
"""
