"""Event sequence analysis per rider: sessions, next rides and lapses.

A naive plan sorts all of a rider's rows in one task, which a shared account can overload. Here rows are first
pre-aggregated by rider and time bucket (``slot``). Each bucket is as wide as the gap being tested, so order within it
does not matter. Window functions then run over buckets, whose count is bounded by the time range, not the data volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    sequence,
    when,
)

from farewell.functions.time import HOUR, ist_day, time_bucket, timestamp_literal
from farewell.operators import metrics
from farewell.operators.extracts import drop_anonymous_rows
from farewell.operators.skew import skew_aware_join

SESSION_GAP = timedelta(minutes=30)
LAPSE_THRESHOLD = timedelta(days=30)

_RIDER_SLOT_KEYS = ["rider_id", "slot"]


def sessionize_searches(searches: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each rider's searches into sessions, starting a new one after more than ``gap`` of inactivity."""
    buckets = (
        metrics.distinct_searches(searches)
        .groupBy("rider_id", time_bucket("first_sent_at", gap).alias("slot"))
        .agg(
            F.min("first_sent_at").alias("first_at"),
            F.max("first_sent_at").alias("last_at"),
            count("*").alias("n"),
        )
    )
    rider_window = Window.partitionBy("rider_id").orderBy("slot")
    is_same_session = col("first_at") <= lag("last_at").over(rider_window) + gap
    return (
        buckets.withColumn(
            "opens_at", when(is_same_session, None).otherwise(col("first_at"))
        )
        .withColumn("session_start", F.max("opens_at").over(rider_window))
        .groupBy("rider_id", "session_start")
        .agg(F.max("last_at").alias("session_end"), F.sum("n").alias("searches"))
    )


def with_session_bookings(
    sessions: DataFrame, bookings: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Add the count and earliest time of the bookings made during each session or up to ``gap`` after it.

    Sessions are more than ``gap`` apart, so at most two overlap a bucket and each booking joins to at most two.
    """
    bucketed_bookings = metrics.distinct_bookings(bookings).select(
        "rider_id", time_bucket("first_booked_at", gap).alias("slot"), "first_booked_at"
    )
    buckets = sequence(
        time_bucket("session_start", gap), time_bucket("session_end", gap) + 1
    )
    session_buckets = sessions.withColumn("slot", explode(buckets))
    booked_at = col("first_booked_at")
    converted_at = when(
        booked_at.between(col("session_start"), col("session_end") + gap), booked_at
    )
    return (
        skew_aware_join(bucketed_bookings, session_buckets, _RIDER_SLOT_KEYS, "right")
        .groupBy(*sessions.columns)
        .agg(
            count(converted_at).alias("bookings"),
            F.min(converted_at).alias("first_booking_at"),
        )
    )


def count_returns_after_cancellation(
    bookings: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Count cancelled bookings followed by a ride within an hour, 30 days or never, by day and cancellation class.

    A later ride in the same hourly bucket is always within an hour. Otherwise, the next ride is the earliest one in
    any later bucket.
    """
    bucketed_bookings = metrics.distinct_bookings(bookings).select(
        "rider_id",
        "booking_id",
        time_bucket("first_booked_at", HOUR).alias("slot"),
        "first_booked_at",
        "is_completed",
    )
    booked_at = col("first_booked_at")
    ridden_at = when(col("is_completed"), booked_at)
    later_buckets = (
        Window.partitionBy("rider_id")
        .orderBy(desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ride_buckets = (
        bucketed_bookings.groupBy(_RIDER_SLOT_KEYS)
        .agg(F.min(ridden_at).alias("first_ride"), F.max(ridden_at).alias("last_ride"))
        .select(
            *_RIDER_SLOT_KEYS,
            "last_ride",
            F.min("first_ride").over(later_buckets).alias("ride_after_slot")
        )
    )
    cancellation_flags = metrics.cancellations_per_booking(cancellations)
    cancelled_bookings = skew_aware_join(
        bucketed_bookings, cancellation_flags, "booking_id", "inner", census=bookings
    )
    hot_key_source = drop_anonymous_rows(bookings).withColumn(
        "slot", time_bucket("booking_created_at", HOUR)
    )
    later_ride_at = when(col("last_ride") > booked_at, col("last_ride")).otherwise(
        col("ride_after_slot")
    )
    return (
        skew_aware_join(
            cancelled_bookings, ride_buckets, _RIDER_SLOT_KEYS, "inner", hot_key_source
        )
        .withColumn("cancel_class", metrics.explode_cancellation_classes())
        .groupBy("cancel_class", ist_day(booked_at).alias("ist_day"))
        .agg(
            count("*").alias("cancellations"),
            count_if(later_ride_at <= booked_at + HOUR).alias("rode_within_hour"),
            count_if(later_ride_at <= booked_at + LAPSE_THRESHOLD).alias(
                "rode_within_30_days"
            ),
            count_if(later_ride_at.isNull()).alias("never_rode_again"),
        )
    )


def compute_ride_spans(completed_bookings: DataFrame) -> DataFrame:
    """Return each rider's first and last ride in every 30-day bucket. A lapse cannot fit within a single bucket."""
    return completed_bookings.groupBy(
        "rider_id", time_bucket("booking_created_at", LAPSE_THRESHOLD).alias("slot")
    ).agg(
        F.min("booking_created_at").alias("first_ride_date"),
        F.max("booking_created_at").alias("last_ride_date"),
    )


def with_lapses(spans: DataFrame) -> DataFrame:
    """Add ``returned_at``, the first ride after each span, and ``lapsed_at``, 30 days after the span's last ride.

    ``lapsed_at`` is null if the rider returned sooner. For a rider's latest span, it may be in the future.
    """
    lapse_deadline = col("last_ride_date") + LAPSE_THRESHOLD
    rider_window = Window.partitionBy("rider_id").orderBy("slot")
    with_next_ride = spans.withColumn(
        "returned_at", lead("first_ride_date").over(rider_window)
    )
    return with_next_ride.withColumn(
        "lapsed_at",
        when(col("returned_at") < lapse_deadline, None).otherwise(lapse_deadline),
    )


def has_lapsed(as_of: datetime) -> Column:
    """Return a predicate for the ``with_lapses`` rows that lapsed at or before ``as_of``."""
    return col("lapsed_at") <= timestamp_literal(as_of)
