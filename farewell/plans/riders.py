"""Standalone rider profile components, their underlying detail rows, and additional per-rider metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farewell import settings
from farewell.functions.periods import Period
from farewell.operators import activity, extracts, metrics, timelines
from farewell.sources.tables import read_table, read_tables


def rider_universe(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return riders who registered, searched or booked since the cutoff. Riders who only booked get no profile."""
    person, search, booking = read_tables(
        spark, data_dir, "person", "search_request", "booking"
    )
    period = Period.after(since)
    return metrics.build_rider_universe(
        extracts.new_riders(person, period),
        extracts.searches(search, period),
        extracts.bookings(booking, period),
    )


def search_stats(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return the search count and first and last search times since the cutoff for each new or searching rider."""
    person, search = read_tables(spark, data_dir, "person", "search_request")
    period = Period.after(since)
    rider_stats = metrics.registrations_and_searches(
        extracts.riders(person), extracts.searches(search, period)
    )
    return rider_stats.filter(metrics.registered_or_searched(period)).drop(
        "registered_on"
    )


def booking_stats(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return each rider's total, completed and other booking counts since the cutoff, with first and last dates."""
    return metrics.booking_stats(
        extracts.bookings(read_table(spark, data_dir, "booking"), Period.after(since))
    )


def cancellation_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = settings.CANCELLATIONS_SINCE
) -> DataFrame:
    """Count each rider's cancelled bookings since the cutoff, by cancelling party."""
    booking, reasons = read_tables(
        spark, data_dir, "booking", "booking_cancellation_reason"
    )
    return metrics.count_cancellations(
        extracts.bookings(booking, Period.after(since)), reasons
    )


def cancellation_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = settings.CANCELLATIONS_SINCE
) -> DataFrame:
    """Return the detail rows for the cancellation counts: one per cancelled booking and cancellation class."""
    booking, reasons = read_tables(
        spark, data_dir, "booking", "booking_cancellation_reason"
    )
    cancelled_bookings = metrics.get_cancelled_bookings(
        extracts.bookings(booking, Period.after(since)), reasons
    )
    return cancelled_bookings.select(
        "rider_id",
        "booking_id",
        metrics.explode_cancellation_classes().alias("cancel_class"),
    )


def first_30_day_rides(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Count the rides since the cutoff that each rider took within 30 days of registering."""
    booking, person = read_tables(spark, data_dir, "booking", "person")
    return metrics.count_early_rides(
        extracts.completed_bookings(booking, Period.after(since)),
        extracts.riders(person),
    )


def early_rides(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return the detail rows for the early-ride counts: one per booking, with whole days since registration."""
    booking, person = read_tables(spark, data_dir, "booking", "person")
    ride_gaps = metrics.compute_ride_gaps(
        extracts.completed_bookings(booking, Period.after(since)),
        extracts.riders(person),
    )
    return ride_gaps.filter(col("gap_in_rides") <= metrics.EARLY_DAYS)


def variant_totals(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Aggregate each rider's rides, distance and fare since the cutoff by vehicle variant, plus an overall row."""
    ride, booking = read_tables(spark, data_dir, "ride", "booking")
    period = Period.after(since)
    rides = metrics.with_variant(extracts.completed_rides(ride, period))
    totals_by_variant = metrics.aggregate_ride_totals(
        rides, extracts.bookings(booking, period), "variant"
    )
    return metrics.with_overall_variant(totals_by_variant, "rider_id")


def rides_with_rider(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return the detail rows for the ride totals: completed rides with their variant and rider (null if unmatched)."""
    ride, booking = read_tables(spark, data_dir, "ride", "booking")
    period = Period.after(since)
    rides = metrics.with_variant(extracts.completed_rides(ride, period))
    return metrics.join_rides_to_riders(
        rides, extracts.bookings(booking, period), "left"
    )


def rider_usual_route(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return each rider's most booked route and its share of their bookings, which is high for commuters."""
    return activity.most_booked_routes(
        extracts.bookings(read_table(spark, data_dir, "booking"), Period.after(since))
    )


def rolling_40_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, bookings and rides over a trailing 40-day window for each rider and active day."""
    search, booking = read_tables(spark, data_dir, "search_request", "booking")
    return activity.rolling_activity(
        extracts.searches(search), extracts.bookings(booking)
    )


def search_session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize searches with a 30-minute inactivity timeout and count the bookings attributed to each session."""
    search, booking = read_tables(spark, data_dir, "search_request", "booking")
    return timelines.with_session_bookings(
        timelines.sessionize_searches(extracts.searches(search)),
        extracts.bookings(booking),
    )
