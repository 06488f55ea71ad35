"""Build rider profiles: one row of dates, counts and totals per rider.

All metrics come from two aggregations, both already partitioned by the join key:

* accounts and searches;
* bookings, enriched with cancellation flags and ride totals.

Each source table is scanned once, and rows stay narrow until they are aggregated per rider.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from farewell.functions.codes import VARIANT_CODES
from farewell.functions.measures import from_cents, to_cents
from farewell.functions.periods import Period
from farewell.functions.time import elapsed_days, timestamp_literal
from farewell.operators import metrics
from farewell.operators.extracts import ActivityExtracts
from farewell.operators.skew import HotKeyDetector
from farewell.schemas import (
    CANCELLATION_COUNT_COLUMNS,
    EARLY_RIDES_COLUMN,
    METRIC_TYPES,
    MONEY,
    OVERALL_RIDE_COLUMNS,
    PROFILE_SCHEMA,
    VARIANT_RIDE_COLUMNS,
)


def build_profiles(
    activity: ActivityExtracts,
    registration_period: Period,
    cancellations_since: datetime,
    as_of: datetime,
    include_bookers: bool = False,
) -> DataFrame:
    """Build profiles for riders who registered in ``registration_period`` or have a search in ``activity``.

    ``activity.riders`` must contain all accounts, since existing riders' registration dates identify their early rides.
    """
    hot_key_detector = HotKeyDetector(activity.bookings, ["booking_id"], ["rider_id"])
    bookings = metrics.with_registration_date(
        join_booking_outcomes(activity, census=hot_key_detector),
        activity.riders,
        hot_key_detector,
    )
    flagged_bookings = bookings.withColumns(
        {
            "counts": lit(True),
            "counts_if_cancelled": Period.after(cancellations_since).contains(
                "last_booked_at"
            ),
            "is_early": metrics.is_early_ride("first_ridden_at"),
        }
    )
    is_eligible = metrics.registered_or_searched(registration_period)
    if include_bookers:
        is_eligible |= col("total_bookings").isNotNull()
    rider_stats = metrics.registrations_and_searches(activity.riders, activity.searches)
    profiles = rider_stats.join(
        aggregate_booking_totals(flagged_bookings),
        "rider_id",
        "full" if include_bookers else "left",
    ).filter(is_eligible)
    return finalize_profiles(profiles, timestamp_literal(as_of))


def join_booking_outcomes(
    activity: ActivityExtracts,
    group_cols: Sequence[str] = metrics.BY_RIDER,
    census: HotKeyDetector | None = None,
) -> DataFrame:
    """Return ``distinct_bookings`` with cancellation class flags and a ``trips`` array of ride totals by variant."""
    # Unknown variants all map to index 0, so a booking has at most ten ``trips`` entries.
    variant_index = array_position(
        lit(list(VARIANT_CODES.values())), col("vehicle_variant")
    )
    ride_totals = activity.rides.groupBy(
        "booking_id", zeroifnull(variant_index).alias("variant")
    ).agg(
        count("*").alias("rides"),
        F.sum("chargeable_distance").alias("distance"),
        F.sum(to_cents("total_fare")).alias("cents"),
    )
    outcomes = (
        ride_totals.select(
            "booking_id", struct("variant", "rides", "distance", "cents").alias("trip")
        )
        .unionByName(
            metrics.cancellation_flags(activity.cancellations), allowMissingColumns=True
        )
        .groupBy("booking_id")
        .agg(
            collect_list("trip").alias("trips"),
            *(bool_or(name).alias(name) for name in CANCELLATION_COUNT_COLUMNS),
        )
    )
    return metrics.join_booking_metrics(
        activity.bookings, outcomes, "left", group_cols, census
    )


def aggregate_booking_totals(
    bookings: DataFrame, group_cols: Sequence[str] = metrics.BY_RIDER
) -> DataFrame:
    """Aggregate the output of ``join_booking_outcomes`` into profile metrics, with fares in cents.

    Every row contributes to the dates. Three flag columns control the other metrics: ``counts`` for booking and ride
    totals, ``counts_if_cancelled`` for cancellation counts, and ``is_early`` for the early ride count.
    """
    trips = bookings.select(
        "*",
        posexplode_outer(when(col("counts"), col("trips"))).alias("trip_no", "trip"),
    )
    is_first_row = "coalesce(trip_no, 0) = 0"
    count_filters = {"total_bookings": "counts", EARLY_RIDES_COLUMN: "is_early"}
    count_filters |= {
        name: f"{name} AND counts_if_cancelled" for name in CANCELLATION_COUNT_COLUMNS
    }
    variant_filters = {OVERALL_RIDE_COLUMNS: "true"}
    variant_filters |= {
        VARIANT_RIDE_COLUMNS[name]: f"trip.variant = {i}"
        for i, name in enumerate(VARIANT_CODES, 1)
    }
    return trips.groupBy(*group_cols).agg(
        *metrics.booking_date_aggregates(),
        *(
            expr(f"count_if({is_first_row} AND {condition}) AS {name}")
            for name, condition in count_filters.items()
        ),
        *(
            expr(f"sum(trip.{field}) FILTER (WHERE {condition}) AS {name}")
            for columns, condition in variant_filters.items()
            for name, field in zip(columns, ("rides", "distance", "cents"))
        ),
    )


def finalize_profiles(
    profiles: DataFrame, as_of: Column, *extra_cols: str
) -> DataFrame:
    """Order the columns, convert fares from cents and add tenure. Null metrics become 0; null dates stay null."""
    select_exprs = [
        f"coalesce({name}, 0) AS {name}" if name in METRIC_TYPES else name
        for name in PROFILE_SCHEMA.names
    ]
    fares = {
        name: from_cents(name) for name, dtype in METRIC_TYPES.items() if dtype == MONEY
    }
    tenure = {"days_since_reg": elapsed_days("registered_on", as_of)}
    return profiles.selectExpr(*select_exprs, *extra_cols).withColumns(fares | tenure)
