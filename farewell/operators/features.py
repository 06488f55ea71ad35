"""The nine churn model features and the scoring eligibility rules. None of these require a shuffle."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from farewell.functions.rows import first_matching_name
from farewell.functions.time import elapsed_days, timestamp_literal
from farewell.schemas import (
    BOOKING_GAP_COLUMN,
    CANCELLATION_COUNT_COLUMNS,
    EARLY_RIDES_COLUMN,
)


class RatioFeature(NamedTuple):
    """A ratio of two profile columns, with the exclusion reason to report when it is infinite."""

    numerator: str
    factor: int
    denominator: str
    reason: str

    def value(self) -> Column:
        """Return the scaled ratio, or 0 if an input is null or the denominator is zero."""
        return expr(
            f"coalesce(try_divide(double({self.numerator} * {self.factor}BD), {self.denominator}), 0D)"
        )

    def is_infinite(self) -> Column:
        return expr(f"{self.denominator} = 0 AND {self.numerator} <> 0")


STORED_FEATURES = ("total_searches", *CANCELLATION_COUNT_COLUMNS, EARLY_RIDES_COLUMN)
SEARCH_GAP = "first_search_n_reg_gap"
RATIOS = {
    "average_fare": RatioFeature(
        "total_fair_paid", 1000, "total_dist_travelled_overall", "zero_distance"
    ),
    "booking_ride_rate": RatioFeature(
        "total_rides_overall", 100, "total_bookings", "zero_bookings"
    ),
    "avg_bookings_per_day": RatioFeature(
        "total_bookings", 1, BOOKING_GAP_COLUMN, "zero_span"
    ),
}
# Feature order must match what the fitted model expects.
FEATURES = (*STORED_FEATURES, SEARCH_GAP, *RATIOS)
# Profile columns required to compute the features.
PROFILE_INPUTS = (
    "registered_on",
    "first_search_date",
    "last_ride_date",
    *STORED_FEATURES,
    *dict.fromkeys(
        column
        for ratio in RATIOS.values()
        for column in (ratio.numerator, ratio.denominator)
    ),
)


def is_candidate(active_since: datetime) -> Column:
    """Return whether a rider is a scoring candidate: registered or searched after ``active_since``."""
    return coalesce(_was_active(active_since), lit(False))


def filter_candidates(profiles: DataFrame, active_since: datetime) -> DataFrame:
    """Return the profiles that satisfy ``is_candidate``."""
    return profiles.filter(_was_active(active_since))


def model_inputs(profiles: DataFrame, *also: Column | str) -> DataFrame:
    """Select ``rider_id``, the features and the ``also`` columns for riders with a ride and finite ratios."""
    return profiles.filter(
        first_matching_name(_exclusion_conditions()).isNull()
    ).select(
        "rider_id",
        *(expr(f"coalesce({name}, 0) AS {name}") for name in STORED_FEATURES),
        coalesce(elapsed_days("registered_on", "first_search_date"), lit(0)).alias(
            SEARCH_GAP
        ),
        *(ratio.value().alias(name) for name, ratio in RATIOS.items()),
        *also,
    )


def find_unscorable_riders(profiles: DataFrame, active_since: datetime) -> DataFrame:
    """Return riders excluded by ``filter_candidates`` or ``model_inputs``, with the first matching reason."""
    reason = first_matching_name(
        {"not_recent": ~is_candidate(active_since), **_exclusion_conditions()}
    )
    return profiles.select("rider_id", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def unpivot_features(features_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot model inputs to long format, ``(feature, value)``, retaining ``id_cols``."""
    cast_df = features_df.selectExpr(
        *id_cols, *(f"double({name}) AS {name}" for name in FEATURES)
    )
    return cast_df.unpivot(list(id_cols), list(FEATURES), "feature", "value")


def _was_active(since: datetime) -> Column:
    return (col("registered_on") > timestamp_literal(since)) | (
        col("last_search_date") > timestamp_literal(since)
    )


def _exclusion_conditions() -> dict[str, Column]:
    infinite_ratio_conditions = {
        ratio.reason: ratio.is_infinite() for ratio in RATIOS.values()
    }
    return {"no_ride": col("last_ride_date").isNull(), **infinite_ratio_conditions}
