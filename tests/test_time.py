"""Tests for elapsed time, local dates and reporting windows."""

from datetime import UTC, date, timedelta

import pytest

from farewell.functions import time
from farewell.functions.periods import Period, resolve_reporting_window
from farewell.plans.windows import scheduled_window_run
from tests.support import at, write_tables


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_elapsed_days_are_floored(spark):
    start = at("2024-11-20 10:00")
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    offsets = [-day - microsecond, -day, -microsecond, 0 * day, day - microsecond, day]
    columns = [
        time.elapsed_days(
            time.timestamp_literal(start), time.timestamp_literal(start + offset)
        )
        for offset in offsets
    ]
    assert evaluate(spark, *columns) == [-2, -1, -1, 0, 0, 1]


@pytest.mark.usefixtures("foreign_session")
def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_ts = time.timestamp_literal(at("2024-03-10 02:45"))
    next_day_ts = time.timestamp_literal(at("2024-03-11 03:00"))
    elapsed = [
        time.elapsed_days(dst_gap_ts, next_day_ts),
        time.elapsed_seconds(dst_gap_ts, next_day_ts),
    ]
    columns = [*elapsed, time.ist_hour_start(dst_gap_ts)]
    assert evaluate(spark, *columns) == [1, 87_300.0, at("2024-03-10 02:30")]


def test_ist_day_starts_at_1830_utc(spark):
    timestamps = [at("2024-12-03 18:29:59.999999"), at("2024-12-03 18:30")]
    days = evaluate(
        spark, *(time.ist_day(time.timestamp_literal(ts)) for ts in timestamps)
    )
    assert days == [date(2024, 12, 3), date(2024, 12, 4)]


def test_timestamp_literal_rejects_time_zone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        time.timestamp_literal(at("2024-12-03 18:30").replace(tzinfo=UTC))


@pytest.mark.parametrize(
    ("mode", "zone", "clock", "start", "end"),
    [
        ("hour", "IST", "2024-12-04 10:15", "2024-12-04 08:30", "2024-12-04 09:30"),
        ("hour", "IST", "2024-12-04 10:30", "2024-12-04 09:30", "2024-12-04 10:30"),
        ("hour", "CDT", "2024-12-04 10:15", "2024-12-04 09:00", "2024-12-04 10:00"),
        (
            "day_to_date",
            "IST",
            "2024-12-04 18:29",
            "2024-12-03 18:30",
            "2024-12-04 17:30",
        ),
        (
            "day_to_date",
            "IST",
            "2024-12-04 19:00",
            "2024-12-04 18:30",
            "2024-12-04 18:30",
        ),
        (
            "daily_backfill",
            "IST",
            "2024-12-04 18:30",
            "2024-12-03 18:30",
            "2024-12-04 18:30",
        ),
        (
            "daily_grace",
            "IST",
            "2024-12-04 10:15",
            "2024-12-02 18:30",
            "2024-12-03 21:30",
        ),
        (
            "yesterday",
            "IST",
            "2024-12-04 23:59",
            "2024-12-02 18:30",
            "2024-12-03 18:30",
        ),
        (
            "previous_week",
            "IST",
            "2024-12-08 23:00",
            "2024-11-24 18:30",
            "2024-12-01 18:30",
        ),
        (
            "previous_week",
            "IST",
            "2024-12-09 00:00",
            "2024-12-01 18:30",
            "2024-12-08 18:30",
        ),
        (
            "month_to_date",
            "IST",
            "2025-01-01 00:10",
            "2024-12-31 18:30",
            "2025-01-01 00:10",
        ),
    ],
)
def test_reporting_windows(mode, zone, clock, start, end):
    assert resolve_reporting_window(mode, at(clock), zone) == Period(at(start), at(end))


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"mode": "hour", "zone": "CET"}, "unknown time zone"),
        ({"mode": "yesterday", "zone": "CDT"}, "only supported in the hour mode"),
        ({"mode": "fortnight"}, "unknown mode"),
        ({"mode": "date_range"}, "needs two dates"),
        ({"mode": "date_range", "first_date": "2024-12-01"}, "needs two dates"),
        (
            {
                "mode": "date_range",
                "first_date": "2024-02-30",
                "last_date": "2024-03-01",
            },
            "needs two dates",
        ),
        (
            {
                "mode": "date_range",
                "first_date": "2024-12-03",
                "last_date": "2024-12-01",
            },
            "reversed",
        ),
    ],
)
def test_scheduled_run_rejects_invalid_settings_before_reading(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        scheduled_window_run(None, "nowhere", **settings)


def test_scheduled_run_window_end_is_exclusive(spark, tmp_path):
    searches = """
        id, rider_id, created_at
        s1, r1,       2024-12-04 09:00:00
        s2,   ,       2024-12-04 09:59:59.999999
        s3, r3,       2024-12-04 10:00:00
    """
    data_dir = write_tables(tmp_path, search_request=searches)
    report_df = scheduled_window_run(
        spark, data_dir, mode="hour", zone="CDT", clock=at("2024-12-04 10:15")
    )
    assert report_df.collect() == [
        ("cdt_hour", at("2024-12-04 09:00"), at("2024-12-04 10:00"), 2, 0, 1)
    ]


def test_consecutive_periods_do_not_overlap_and_round_trip_as_strings():
    first = Period.after(at("2024-01-01"), at("2024-01-02"))
    second = Period.after(at("2024-01-02"))
    assert not first.overlaps(second)
    assert second.overlaps(Period(at("2030-01-01")))
    assert [Period.parse(str(period)) for period in (first, second)] == [first, second]
