"""Scheduled reports. Each derives its window from a UTC run time or a date range, and reads only that window.

Windows are start-inclusive and end-exclusive, and results include both bounds as UTC timestamps.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farewell import settings
from farewell.functions import periods
from farewell.functions.periods import Period
from farewell.functions.time import DAY, ist_day, ist_day_start
from farewell.operators import activity, extracts, metrics
from farewell.schemas import OVERALL_RIDE_COLUMNS
from farewell.sources.tables import read_table, read_tables


def scheduled_window_run(
    spark: SparkSession,
    data_dir: str,
    *,
    mode: str | None = None,
    zone: str = "IST",
    clock: datetime = settings.NIGHT_CLOCK,
    first_date: date | str | None = None,
    last_date: date | str | None = None,
) -> DataFrame:
    """Count the searches, bookings and riders in the window resolved from the mode, time zone, clock and dates.

    If no mode is given, reports on every schedulable window in a single scan.
    """
    schedule = [(mode, zone)]
    if mode is None:
        schedule = [
            *((window_mode, zone) for window_mode in periods.MODES),
            ("hour", "CDT"),
        ]
        if first_date is None and last_date is None:
            first_date, last_date = (
                settings.REPORT_FIRST_DATE,
                settings.REPORT_LAST_DATE,
            )
    windows = {
        _setting_name(mode, zone): periods.resolve_reporting_window(
            mode, clock, zone, first_date, last_date
        )
        for mode, zone in schedule
    }
    span = Period(
        min(window.start for window in windows.values()),
        max(window.end for window in windows.values()),
    )
    search, booking = read_tables(
        spark, data_dir, "search_request", "booking", within=span
    )
    return activity.window_totals(
        extracts.searches(search, span), extracts.bookings(booking, span), windows
    )


def date_range_searches(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date | str = settings.BACKFILL_FIRST_DATE,
    last_date: date | str = settings.SEARCH_BACKFILL_LAST_DATE,
) -> DataFrame:
    """Backfill search statistics per rider and IST day over a date range."""
    window = periods.date_range(first_date, last_date)
    searches = extracts.searches(
        read_table(spark, data_dir, "search_request", within=window), window
    )
    stats = metrics.search_stats(
        searches.withColumn("ist_day", ist_day("created_at")), ["rider_id", "ist_day"]
    )
    start = ist_day_start("ist_day")
    return stats.select(
        "rider_id",
        start.alias("window_start"),
        (start + DAY).alias("window_end"),
        *stats.columns[2:],
    )


def yesterday_bookings(
    spark: SparkSession, data_dir: str, *, clock: datetime = settings.NIGHT_CLOCK
) -> DataFrame:
    """Build the daily report of each rider's bookings for the IST day before the UTC date of ``clock``."""
    window = periods.yesterday(clock)
    stats = metrics.booking_stats(
        extracts.bookings(read_table(spark, data_dir, "booking", within=window), window)
    )
    metric_columns = [
        "total_bookings",
        "completed_bookings",
        "first_booking_date",
        "last_booking_date",
    ]
    return _with_window_bounds(stats.select("rider_id", *metric_columns), window)


def previous_hour_searches_ist(
    spark: SparkSession, data_dir: str, *, clock: datetime = settings.DAY_CLOCK
) -> DataFrame:
    """Build the hourly report of each rider's searches for the last full IST hour."""
    window = periods.previous_hour(clock)
    searches = extracts.searches(
        read_table(spark, data_dir, "search_request", within=window), window
    )
    return _with_window_bounds(metrics.search_stats(searches), window)


def day_to_date_activity(
    spark: SparkSession, data_dir: str, *, clock: datetime = settings.DAY_CLOCK
) -> DataFrame:
    """Count each rider's day-to-date searches and bookings, through the last full IST hour."""
    window = periods.day_to_date(clock)
    search, booking = read_tables(
        spark, data_dir, "search_request", "booking", within=window
    )
    counts = activity.rider_activity(
        extracts.searches(search, window), extracts.bookings(booking, window)
    )
    return _with_window_bounds(counts, window)


def daily_rides_with_grace(
    spark: SparkSession, data_dir: str, *, clock: datetime = settings.DAY_CLOCK
) -> DataFrame:
    """Return ride rows for the last full IST day, plus those in a three-hour grace period, flagged ``in_grace``."""
    day = periods.previous_day(clock)
    window = periods.previous_day_with_grace(clock)
    rides = extracts.filter_created_in(
        read_table(spark, data_dir, "ride", within=window), window
    )
    return rides.select(
        "*", *day.bounds(), (~day.contains("created_at")).alias("in_grace")
    )


def previous_hour_bookings_cdt(
    spark: SparkSession, data_dir: str, *, clock: datetime = settings.DAY_CLOCK
) -> DataFrame:
    """Return booking rows for the last full CDT hour."""
    window = periods.previous_hour(clock, "CDT")
    bookings = extracts.bookings(
        read_table(spark, data_dir, "booking", within=window), window
    )
    return bookings.select(
        "booking_id",
        "rider_id",
        "booking_created_at",
        "booking_status",
        *window.bounds(),
    )


def previous_week_cancellations(
    spark: SparkSession, data_dir: str, *, clock: datetime = settings.DAY_CLOCK
) -> DataFrame:
    """Build the weekly report of each rider's bookings and cancellations for the previous Monday through Sunday."""
    window = periods.previous_week(clock)
    booking, reasons = read_tables(
        spark, data_dir, "booking", "booking_cancellation_reason", within=window
    )
    counts = metrics.count_bookings_and_cancellations(
        extracts.bookings(booking, window), reasons
    )
    monday, *_, sunday = periods.ist_dates(window)
    date_columns = [
        lit(monday).alias("week_first_day"),
        lit(sunday).alias("week_last_day"),
    ]
    return counts.select(
        "rider_id", *date_columns, *window.bounds(), *counts.columns[1:]
    )


def month_to_date_rides(
    spark: SparkSession, data_dir: str, *, clock: datetime = settings.DAY_CLOCK
) -> DataFrame:
    """Aggregate each rider's month-to-date rides, distance and fare, regardless of booking date."""
    window = periods.month_to_date(clock)
    ride, booking = read_tables(spark, data_dir, "ride", "booking")
    totals = metrics.aggregate_ride_totals(
        extracts.completed_rides(ride, window), extracts.bookings(booking)
    )
    return _with_window_bounds(
        totals.withColumnsRenamed(OVERALL_RIDE_COLUMNS._asdict()), window
    )


def hourly_day_to_date_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly report: searches and distinct riders per IST hour, with day-to-date running totals."""
    return activity.hourly_searches(
        extracts.searches(read_table(spark, data_dir, "search_request"))
    )


def _setting_name(mode: str, zone: str) -> str:
    return f"{zone.lower()}_hour" if mode == "hour" else mode


def _with_window_bounds(rider_metrics: DataFrame, window: Period) -> DataFrame:
    return rider_metrics.select(
        "rider_id", *window.bounds(), *rider_metrics.columns[1:]
    )
