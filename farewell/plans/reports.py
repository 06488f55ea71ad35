"""Business reports on demand, revenue and retention. Day, week and month boundaries use India Standard Time (IST)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farewell import settings
from farewell.functions.periods import Period
from farewell.operators import activity, extracts, retention, timelines
from farewell.sources.tables import read_table, read_tables


def city_daily_funnel(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Count registrations, searches, bookings and completed bookings by city and day since the cutoff."""
    person, search, booking = read_tables(
        spark, data_dir, "person", "search_request", "booking"
    )
    period = Period.after(since)
    searches = extracts.searches(search, period)
    bookings = extracts.bookings(booking, period)
    return activity.city_funnel(extracts.riders(person), searches, bookings, period)


def monthly_variant_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed rides, distance, fare and fare per km by month and vehicle variant, with monthly totals."""
    return activity.monthly_revenue(
        extracts.completed_rides(read_table(spark, data_dir, "ride"))
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = settings.SINCE,
    as_of: datetime = settings.AS_OF
) -> DataFrame:
    """Compute the share of each weekly registration cohort that rides in each week since registration."""
    person, booking = read_tables(spark, data_dir, "person", "booking")
    new_riders = extracts.new_riders(person, Period.after(since))
    return retention.compute_cohort_retention(
        new_riders, extracts.completed_bookings(booking), as_of
    )


def activation_lag(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Count new riders per city who searched and who rode, with the median hours to first search and first ride."""
    person, search, booking = read_tables(
        spark, data_dir, "person", "search_request", "booking"
    )
    new_riders = extracts.new_riders(person, Period.after(since))
    return retention.compute_activation_lag(
        new_riders, extracts.searches(search), extracts.completed_bookings(booking)
    )


def rebooking_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations followed by a ride within an hour, within 30 days or never, by cancelling party and day."""
    booking, reasons = read_tables(
        spark, data_dir, "booking", "booking_cancellation_reason"
    )
    return timelines.count_returns_after_cancellation(
        extracts.bookings(booking), reasons
    )


def churn_survival_curve(
    spark: SparkSession, data_dir: str, *, as_of: datetime = settings.AS_OF
) -> DataFrame:
    """Compute each city's Kaplan-Meier curve for time to first 30-day lapse, censoring riders who have not lapsed."""
    booking, person = read_tables(spark, data_dir, "booking", "person")
    return retention.compute_survival_curve(
        extracts.completed_bookings(booking), extracts.riders(person), as_of
    )
