"""Jobs with exact expected results, each paired with its reference SQL query."""

import pytest

from farewell.plans import (
    riders,
)
from farewell.streaming import demand, demand_sql
from farewell.streaming import riders as live_riders
from farewell.streaming import riders_sql as live_riders_sql
from farewell.streaming import uploads as live_uploads
from farewell.streaming import uploads_sql as live_uploads_sql

STREAM_JOBS = [
    (live_riders.stream_current_riders, live_riders_sql.LIVE_RIDERS_SQL),
    (live_riders.stream_profile_merge, live_riders_sql.LIVE_PROFILES_SQL),
    (live_riders.stream_churn_scoring, live_riders_sql.LIVE_SCORES_SQL),
    (live_riders.stream_lapse_alerts, live_riders_sql.LAPSE_ALERTS_SQL),
    (demand.stream_hourly_searches, demand_sql.HOURLY_CITY_SEARCHES_SQL),
    (demand.stream_ride_attribution, demand_sql.ATTRIBUTED_RIDES_SQL),
    (demand.stream_daily_close, demand_sql.DAILY_CLOSE_SQL),
    (live_uploads.stream_csv_load, live_uploads_sql.LOAD_LOG_SQL),
]


def parametrize_jobs(jobs):
    cases = [pytest.param(job, statement, id=job.__name__) for job, statement in jobs]
    return pytest.mark.parametrize(("job", "statement"), cases)
