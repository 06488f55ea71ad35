"""Filter source tables to a period and rename their columns for downstream steps.

Extracts retain duplicates and rows with a null ``rider_id``; each metric decides how to handle them.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farewell.functions.codes import is_completed
from farewell.functions.periods import ALL_TIME, Period
from farewell.operators.skew import skew_aware_join
from farewell.schemas import DAY_PARTITION_COLUMN

_RIDER_COLUMNS = {
    "version": "version",
    "first_name": "first_name",
    "gender": "gender",
    "registered_on": "created_at",
    "mocid": "merchant_operating_city_id",
    "mid": "merchant_id",
}


class ActivityExtracts(NamedTuple):
    """The five extracts used to build rider profiles."""

    riders: DataFrame
    searches: DataFrame
    bookings: DataFrame
    cancellations: DataFrame
    rides: DataFrame


def filter_created_in(df: DataFrame, period: Period) -> DataFrame:
    """Filter a source table to rows created in the period, pruning day partitions outside it."""
    in_period = period.contains("created_at")
    if DAY_PARTITION_COLUMN in df.columns:
        in_period &= period.touches_ist_day(DAY_PARTITION_COLUMN)
    return df.filter(in_period).drop(DAY_PARTITION_COLUMN)


def riders(person: DataFrame) -> DataFrame:
    """Return the highest version of each rider's account.

    Using one aggregate per column allows partial aggregation before the shuffle and pruning of unused columns.
    Spark falls back to a sort-based aggregate only if a string column remains after pruning.
    """
    # A join would infer this filter for its own branch only. Applying it here lets all branches reuse one shuffle.
    accounts = person.filter("id IS NOT NULL")
    return accounts.groupBy(col("id").alias("rider_id")).agg(
        *(
            expr(f"max_by({source_col}, version) AS {name}")
            for name, source_col in _RIDER_COLUMNS.items()
        )
    )


def new_riders(person: DataFrame, period: Period) -> DataFrame:
    """Return riders whose latest account version has a ``created_at`` in the period."""
    return riders(person).filter(period.contains("registered_on"))


def searches(search_request: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Extract rider searches created in the period."""
    return filter_created_in(search_request, period).selectExpr(
        "rider_id", "id AS bap_sr_id", "created_at"
    )


def bookings(booking: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Extract bookings created in the period, regardless of status."""
    return filter_created_in(booking, period).selectExpr(
        "rider_id",
        "id AS booking_id",
        "created_at AS booking_created_at",
        "status AS booking_status",
        "from_location_id",
        "to_location_id",
    )


def completed_bookings(booking: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Extract completed bookings with a non-null ``rider_id``."""
    return drop_anonymous_rows(bookings(booking, period)).filter(
        is_completed("booking_status")
    )


def completed_rides(ride: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Extract completed rides, filtering on the ride's ``created_at`` rather than the booking's."""
    return filter_created_in(ride, period).filter(is_completed("status")).drop("status")


def cancellations(reasons: DataFrame, booking: DataFrame, period: Period) -> DataFrame:
    """Extract cancellations of the period's bookings. They lack a timestamp, so the booking's earliest is used."""
    booking_times = (
        bookings(booking, period)
        .groupBy("booking_id")
        .agg(F.min("booking_created_at").alias("created_at"))
    )
    return skew_aware_join(reasons, booking_times, "booking_id", "inner")


def provider_searches(
    bpp_search_request: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Extract provider-side searches, each with the ID of the originating rider search."""
    return filter_created_in(bpp_search_request, period).selectExpr(
        "id AS bpp_sr_id", "transaction_id AS bap_sr_id", "created_at"
    )


def provider_search_attempts(
    bpp_search_try: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Extract provider attempts to match a search with a vehicle."""
    return filter_created_in(bpp_search_try, period).selectExpr(
        "id AS bpp_st_id", "request_id AS bpp_sr_id", "created_at", "search_repeat_type"
    )


def drop_anonymous_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``rider_id`` (signed-out users)."""
    return df.filter("rider_id IS NOT NULL")
