"""Per-rider metrics for searches, bookings, cancellations and rides.

Rows are first deduplicated by search or booking ID. Shuffling on that ID avoids skew by spreading high-volume riders
across all tasks. Distinct counts then become plain counts, which can all be computed in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from farewell.functions.codes import (
    CANCELLATION_CLASSES,
    OVERALL,
    is_completed,
    variant_name,
)
from farewell.functions.measures import sum_money, total
from farewell.functions.periods import Period
from farewell.functions.rows import explode_matching_names
from farewell.functions.time import elapsed_days
from farewell.operators.extracts import drop_anonymous_rows
from farewell.operators.skew import HotKeyDetector, is_broadcastable, skew_aware_join
from farewell.schemas import (
    BOOKING_GAP_COLUMN,
    CANCELLATION_COUNT_COLUMNS,
    EARLY_RIDES_COLUMN,
)

BY_RIDER = ("rider_id",)
# Maximum whole days after registration (inclusive) for a ride to count as early.
EARLY_DAYS = 30


def distinct_searches(
    searches: DataFrame, group_cols: Sequence[str] = BY_RIDER
) -> DataFrame:
    """Deduplicate to one row per rider and search, keeping the first and last timestamps."""
    timestamp_aggs = [
        F.min("created_at").alias("first_sent_at"),
        F.max("created_at").alias("last_sent_at"),
    ]
    return (
        drop_anonymous_rows(searches)
        .groupBy(*group_cols, "bap_sr_id")
        .agg(*timestamp_aggs)
    )


def search_aggregates(counts: Column | None = None) -> list[Column]:
    """Return aggregates over ``distinct_searches``. The ``counts`` predicate filters the count but not the dates."""
    return [
        F.min("first_sent_at").alias("first_search_date"),
        F.max("last_sent_at").alias("last_search_date"),
        (count("first_sent_at") if counts is None else count_if(counts)).alias(
            "total_searches"
        ),
    ]


def search_stats(
    searches: DataFrame, group_cols: Sequence[str] = BY_RIDER
) -> DataFrame:
    """Compute the first and last search dates and the distinct search count per group."""
    return (
        distinct_searches(searches, group_cols)
        .groupBy(*group_cols)
        .agg(*search_aggregates())
    )


def registrations_and_searches(riders: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``registered_on`` and ``search_stats`` for riders with an account or a search, avoiding a join."""
    accounts = riders.select("rider_id", "registered_on")
    return (
        distinct_searches(searches)
        .unionByName(accounts, allowMissingColumns=True)
        .groupBy("rider_id")
        .agg(F.max("registered_on").alias("registered_on"), *search_aggregates())
    )


def registered_or_searched(period: Period) -> Column:
    """Return a predicate for the ``registrations_and_searches`` rows eligible for a profile in the period."""
    return period.contains("registered_on") | (col("total_searches") > 0)


def distinct_bookings(
    bookings: DataFrame, group_cols: Sequence[str] = BY_RIDER
) -> DataFrame:
    """Deduplicate to one row per rider and booking, with timestamp ranges for all rows and for completed rows."""
    completed = is_completed("booking_status")
    ride_time = when(completed, col("booking_created_at"))
    return (
        drop_anonymous_rows(bookings)
        .groupBy(*group_cols, "booking_id")
        .agg(
            F.min("booking_created_at").alias("first_booked_at"),
            F.max("booking_created_at").alias("last_booked_at"),
            F.min(ride_time).alias("first_ridden_at"),
            F.max(ride_time).alias("last_ridden_at"),
            bool_or(completed).alias("is_completed"),
            bool_or(~completed).alias("has_other_state"),
        )
    )


def booking_date_aggregates() -> list[Column]:
    """Return duplicate-insensitive date aggregates over ``distinct_bookings``. Ride dates use the booking time."""
    return [
        F.min("first_booked_at").alias("first_booking_date"),
        F.max("last_booked_at").alias("last_booking_date"),
        elapsed_days(F.min("first_booked_at"), F.max("last_booked_at")).alias(
            BOOKING_GAP_COLUMN
        ),
        F.min("first_ridden_at").alias("first_ride_date"),
        F.max("last_ridden_at").alias("last_ride_date"),
    ]


def booking_stats(bookings: DataFrame) -> DataFrame:
    """Compute each rider's booking and ride dates and their total, completed and other booking counts."""
    *booking_date_aggs, first_ride_date, last_ride_date = booking_date_aggregates()
    return (
        distinct_bookings(bookings)
        .groupBy("rider_id")
        .agg(
            count("*").alias("total_bookings"),
            *booking_date_aggs,
            count_if("is_completed").alias("completed_bookings"),
            first_ride_date,
            last_ride_date,
            count_if("has_other_state").alias("other_bookings"),
        )
    )


def join_booking_metrics(
    bookings: DataFrame,
    metrics_df: DataFrame,
    how: str,
    group_cols: Sequence[str] = BY_RIDER,
    census: HotKeyDetector | None = None,
) -> DataFrame:
    """Join ``distinct_bookings`` to metrics pre-aggregated by ``booking_id``.

    A shuffle join runs before deduplication, which reuses its partitioning and avoids a second shuffle. A join that
    drops rows also runs first. A broadcast left join runs last, keeping the metric columns out of the aggregation.
    """
    if how == "left" and is_broadcastable(metrics_df):
        return skew_aware_join(
            distinct_bookings(bookings, group_cols), metrics_df, "booking_id"
        )
    metric_cols = [name for name in metrics_df.columns if name != "booking_id"]
    required_cols = dict.fromkeys(
        ["rider_id", *group_cols, "booking_id", "booking_created_at", "booking_status"]
    )
    joined = skew_aware_join(
        drop_anonymous_rows(bookings).select(*required_cols),
        metrics_df,
        "booking_id",
        how,
        census,
    )
    return distinct_bookings(joined, [*group_cols, *metric_cols])


def cancellation_flags(cancellations: DataFrame) -> DataFrame:
    """Return records that match any cancellation class, with a boolean flag per class."""
    source = col("source")
    classified = cancellations.filter(
        source.isin(
            *(code for category in CANCELLATION_CLASSES for code in category.sources)
        )
    )
    flags = (
        source.isin(*category.sources).alias(category.column)
        for category in CANCELLATION_CLASSES
    )
    return classified.select("booking_id", *flags)


def cancellations_per_booking(cancellations: DataFrame) -> DataFrame:
    """Aggregate the class flags to one row per booking that matches any cancellation class."""
    flags = (bool_or(name).alias(name) for name in CANCELLATION_COUNT_COLUMNS)
    return cancellation_flags(cancellations).groupBy("booking_id").agg(*flags)


def cancellation_agg_exprs() -> list[Column]:
    """Return aggregates that count the flagged bookings in each cancellation class."""
    return [count_if(name).alias(name) for name in CANCELLATION_COUNT_COLUMNS]


def get_cancelled_bookings(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Return the ``distinct_bookings`` that match any cancellation class, with their flags."""
    return join_booking_metrics(
        bookings, cancellations_per_booking(cancellations), "inner"
    )


def explode_cancellation_classes() -> Column:
    """Explode a flagged booking into one row per matching cancellation class name."""
    return explode_matching_names(
        {category.name: col(category.column) for category in CANCELLATION_CLASSES}
    )


def count_cancellations(bookings: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Count cancelled bookings by class for each rider with at least one."""
    return (
        get_cancelled_bookings(bookings, cancellations)
        .groupBy("rider_id")
        .agg(*cancellation_agg_exprs())
    )


def count_bookings_and_cancellations(
    bookings: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Compute ``total_bookings`` and the three cancellation counts for each rider with a booking."""
    flagged_bookings = join_booking_metrics(
        bookings, cancellations_per_booking(cancellations), "left"
    )
    return flagged_bookings.groupBy("rider_id").agg(
        count("*").alias("total_bookings"), *cancellation_agg_exprs()
    )


def with_registration_date(
    df: DataFrame, riders: DataFrame, census: DataFrame | HotKeyDetector | None = None
) -> DataFrame:
    """Add ``registered_on``, which is null for a rider without an account."""
    return skew_aware_join(
        df, riders.select("rider_id", "registered_on"), "rider_id", census=census
    )


def days_from_registration(ride_time_col: str) -> Column:
    """Return whole days from registration to a ride: 0 if registration is unknown, null if there is no ride."""
    return elapsed_days(coalesce("registered_on", ride_time_col), ride_time_col)


def is_early_ride(ride_time_col: str) -> Column:
    """Return whether a ride occurred before registration or at most ``EARLY_DAYS`` whole days after it."""
    return days_from_registration(ride_time_col) <= EARLY_DAYS


def compute_ride_gaps(completed_bookings: DataFrame, riders: DataFrame) -> DataFrame:
    """Return distinct completed bookings with ``registered_on`` and days since registration (``gap_in_rides``)."""
    bookings = with_registration_date(
        distinct_bookings(completed_bookings), riders, census=completed_bookings
    )
    return bookings.select(
        "rider_id",
        "registered_on",
        "booking_id",
        days_from_registration("first_ridden_at").alias("gap_in_rides"),
    )


def count_early_rides(completed_bookings: DataFrame, riders: DataFrame) -> DataFrame:
    """Compute each rider's early ride count and days from registration to first ride."""
    gap_days = col("gap_in_rides")
    return (
        compute_ride_gaps(completed_bookings, riders)
        .groupBy("rider_id", "registered_on")
        .agg(
            count_if(gap_days <= EARLY_DAYS).alias(EARLY_RIDES_COLUMN),
            F.min(gap_days).alias("first_ride_gap"),
        )
    )


def ride_agg_exprs() -> list[Column]:
    """Return ride count, distance and fare aggregates. Rides have no ID, so duplicate rows are counted."""
    return [
        count("*").alias("rides"),
        total("chargeable_distance").alias("distance"),
        sum_money("total_fare").alias("fare"),
    ]


def ride_rollup_exprs() -> list[Column]:
    """Return aggregates that roll up ``ride_agg_exprs`` results to a coarser grain."""
    return [
        total("rides").alias("rides"),
        total("distance").alias("distance"),
        sum_money("fare").alias("fare"),
    ]


def aggregate_ride_totals(
    rides: DataFrame, bookings: DataFrame, *extra_keys: str
) -> DataFrame:
    """Sum rides, distance and fare per rider. A ride counts for each rider on its booking, or is dropped if none."""
    booking_totals = rides.groupBy("booking_id", *extra_keys).agg(*ride_agg_exprs())
    return (
        join_booking_metrics(bookings, booking_totals, "inner")
        .groupBy("rider_id", *extra_keys)
        .agg(*ride_rollup_exprs())
    )


def get_booking_rider_pairs(
    bookings: DataFrame, group_cols: Sequence[str] = BY_RIDER
) -> DataFrame:
    """Return distinct (booking, rider) pairs."""
    return drop_anonymous_rows(bookings).select("booking_id", *group_cols).distinct()


def join_rides_to_riders(
    rides: DataFrame,
    bookings: DataFrame,
    how: str,
    group_cols: Sequence[str] = BY_RIDER,
) -> DataFrame:
    """Join each ride to every rider on its booking. A ``left`` join also keeps unmatched rides."""
    return skew_aware_join(
        rides, get_booking_rider_pairs(bookings, group_cols), "booking_id", how
    )


def with_variant(rides: DataFrame) -> DataFrame:
    """Add ``variant``, the reporting name for the ride's vehicle variant."""
    return rides.withColumn("variant", variant_name("vehicle_variant"))


def with_overall_variant(variant_totals: DataFrame, key_col: str) -> DataFrame:
    """Add a subtotal row across all variants for each key."""
    exploded = variant_totals.withColumn(
        "variant", explode(array("variant", lit(OVERALL)))
    )
    return exploded.groupBy(key_col, "variant").agg(*ride_rollup_exprs())


def build_rider_universe(
    new_riders: DataFrame, searches: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Return all distinct riders across the three extracts, with a membership flag per extract."""
    registered, searched, booked = (
        drop_anonymous_rows(df).select("rider_id", lit(i).alias("reason"))
        for i, df in enumerate((new_riders, searches, bookings))
    )
    flag_names = ("registered", "searched", "booked")
    flags = [
        bool_or(col("reason") == i).alias(name) for i, name in enumerate(flag_names)
    ]
    rider_flags = (
        registered.union(searched).union(booked).groupBy("rider_id").agg(*flags)
    )
    return rider_flags.withColumn("in_profile", col("registered") | col("searched"))
