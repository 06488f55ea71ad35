"""Build rider profile batches for consecutive periods in a single pass.

A batch contains the riders who registered, searched or booked in its period. Rides and cancellations are assigned to
their booking's batch regardless of their own timestamps, and early rides are counted over a rider's full history.
The history has no time limit. Instead, it is pruned to the batches' riders and IDs before any shuffle.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, bool_or, coalesce, col, lit, when

from farewell.functions.codes import is_completed
from farewell.functions.periods import ALL_TIME, Period
from farewell.functions.time import timestamp_literal
from farewell.operators import metrics, profile
from farewell.operators.extracts import ActivityExtracts, drop_anonymous_rows
from farewell.operators.skew import HotKeyDetector, KeyFilter, MaterializedLookup
from farewell.schemas import EARLY_RIDES_COLUMN

RIDER_BATCH_KEYS = ["rider_id", "batch_no"]


class BatchRiders(NamedTuple):
    """The riders in a set of batches: their accounts with ``registered_on``, and a key filter over their IDs."""

    accounts: DataFrame
    ids: KeyFilter


def build_batches(
    history: ActivityExtracts,
    periods: Sequence[Period],
    dedup_period: Period | None = None,
    cancellations_since: datetime | None = None,
) -> DataFrame:
    """Build one profile per rider and ``batch_no``, the index of a period in the consecutive ``periods``.

    ``history`` must contain all rides, and all bookings up to the end of the last period. By default, an ID with rows
    in several batches is counted in each. If ``dedup_period`` is given, the ID is counted once across that period,
    which may include batches from earlier runs and whose searches must also be in ``history``.
    ``has_early_ride`` indicates whether an early ride falls in the batch's own period.
    """
    return build_batches_and_riders(
        history, periods, dedup_period, cancellations_since
    )[0]


def build_batches_and_riders(
    history: ActivityExtracts,
    periods: Sequence[Period],
    dedup_period: Period | None,
    cancellations_since: datetime | None,
) -> tuple[DataFrame, BatchRiders]:
    """Return the profiles described in ``build_batches`` along with the riders in those batches."""
    span = Period(periods[0].start, periods[-1].end)
    batch_riders, pruned_history = _prune_history(history, span, dedup_period or span)
    searches = pruned_history.searches.withColumn(
        "batch_no", _batch_index("created_at", periods)
    )
    bookings = pruned_history.bookings.withColumn(
        "batch_no", _batch_index("booking_created_at", periods)
    )

    def is_first_matching_batch(condition: Column, id_col: str) -> Column:
        """Flag each ID's first batch that meets ``condition``. Each window partition has only one row per batch."""
        first_batch = F.min(when(condition, col("batch_no"))).over(
            Window.partitionBy("rider_id", id_col)
        )
        return col("batch_no").eqNullSafe(first_batch)

    def should_count(time_col: str, id_col: str, period: Period = ALL_TIME) -> Column:
        if dedup_period is None:
            return period.contains(time_col)
        return is_first_matching_batch(
            period.contains(time_col) & dedup_period.contains(time_col), id_col
        )

    cancellation_period = (
        Period.after(cancellations_since) if cancellations_since else ALL_TIME
    )
    # Detect hot keys on the source bookings, since sampling the pruned bookings would recompute their joins.
    group_keys = [*RIDER_BATCH_KEYS, "registered_on"]
    hot_key_detector = HotKeyDetector(history.bookings, ["booking_id"])
    booking_outcomes = profile.join_booking_outcomes(
        pruned_history._replace(bookings=bookings), group_keys, hot_key_detector
    )
    booking_outcomes = booking_outcomes.withColumns(
        {
            "counts": should_count("last_booked_at", "booking_id"),
            "counts_if_cancelled": should_count(
                "last_booked_at", "booking_id", cancellation_period
            ),
            "is_early": is_first_matching_batch(
                metrics.is_early_ride("first_ridden_at"), "booking_id"
            ),
        }
    )
    if len(periods) == 1:
        profiles = _build_single_batch(
            batch_riders.accounts, searches, booking_outcomes
        )
    else:
        registrations = batch_riders.accounts.select(
            "rider_id", _batch_index("registered_on", periods).alias("batch_no")
        )
        search_totals = (
            metrics.distinct_searches(searches, RIDER_BATCH_KEYS)
            .withColumn("counts", should_count("last_sent_at", "bap_sr_id"))
            .unionByName(
                registrations.filter("batch_no >= 0"), allowMissingColumns=True
            )
            .groupBy(RIDER_BATCH_KEYS)
            .agg(*metrics.search_aggregates(counts=col("counts")))
        )
        cumulative_window = Window.partitionBy("rider_id").orderBy("batch_no")
        profiles = (
            search_totals.join(
                profile.aggregate_booking_totals(booking_outcomes, RIDER_BATCH_KEYS),
                RIDER_BATCH_KEYS,
                "full",
            )
            .withColumn(
                EARLY_RIDES_COLUMN, F.sum(EARLY_RIDES_COLUMN).over(cumulative_window)
            )
            .filter("batch_no >= 0")
            .join(batch_riders.accounts, "rider_id")
        )
    profiles = profiles.withColumn(
        "has_early_ride", coalesce(metrics.is_early_ride("first_ride_date"), lit(False))
    )
    period_ends = array(*(timestamp_literal(period.end) for period in periods))
    return (
        profile.finalize_profiles(
            profiles, period_ends[col("batch_no")], "batch_no", "has_early_ride"
        ),
        batch_riders,
    )


def _build_single_batch(
    accounts: DataFrame, searches: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Build one batch without running totals, so searches are shuffled once and full profiles are never reshuffled.

    Rows from before the batch only prevent their IDs from being counted again and contribute their early rides.
    """
    is_current_batch = col("batch_no") == 0
    sent_at = when(is_current_batch, col("created_at"))
    search_totals = (
        searches.groupBy("rider_id", "bap_sr_id")
        .agg(
            F.min(sent_at).alias("first_sent_at"),
            F.max(sent_at).alias("last_sent_at"),
            bool_and(is_current_batch).alias("counts"),
        )
        .groupBy("rider_id")
        .agg(*metrics.search_aggregates(counts=col("counts")))
    )
    time_cols = (
        "first_booked_at",
        "last_booked_at",
        "first_ridden_at",
        "last_ridden_at",
    )
    masked_cols = {
        name: when(is_current_batch, col(name))
        for name in (*time_cols, "counts", "counts_if_cancelled")
    }
    booking_totals = profile.aggregate_booking_totals(bookings.withColumns(masked_cols))
    return (
        accounts.join(search_totals, "rider_id", "left")
        .join(booking_totals, "rider_id", "left")
        .withColumn("batch_no", lit(0))
    )


def _batch_index(time_col: str, periods: Sequence[Period]) -> Column:
    """Return the index of the period containing ``time_col``: -1 before the first period, null after the last."""
    batch_no = when(
        col(time_col) < timestamp_literal(periods[0].start or datetime.min), -1
    )
    for index, period in enumerate(periods):
        batch_no = batch_no.when(col(time_col) < timestamp_literal(period.end), index)
    return batch_no


def _prune_history(
    history: ActivityExtracts, span: Period, dedup_period: Period
) -> tuple[BatchRiders, ActivityExtracts]:
    """Return the riders in ``span`` and the subset of the history needed to build their batches.

    Keeps the rows in the span, its riders' early rides, and earlier rows with the same IDs since the start of
    ``dedup_period``. The key filters also let through some false positives, which do not affect any batch.
    """
    searches = drop_anonymous_rows(history.searches).filter(span.contains("created_at"))
    in_span = span.contains("booking_created_at")
    bookings = drop_anonymous_rows(history.bookings).select(
        "rider_id", "booking_id", "booking_created_at", "booking_status"
    )
    active_riders = searches.select("rider_id").union(
        bookings.filter(in_span).select("rider_id")
    )
    rider_lookup = MaterializedLookup(
        active_riders.withColumn("active", lit(True))
        .unionByName(
            history.riders.select("rider_id", "registered_on"), allowMissingColumns=True
        )
        .groupBy("rider_id")
        .agg(
            F.max("registered_on").alias("registered_on"),
            bool_or("active").alias("active"),
        )
        .filter(col("active") | span.contains("registered_on"))
        .drop("active")
    )
    rider_filter = KeyFilter(rider_lookup.rows, "rider_id")
    booking_filter = KeyFilter(bookings.filter(in_span), "booking_id")
    candidate_bookings = rider_filter.keep(
        bookings.filter(Period(end=span.end).contains("booking_created_at")), "rider_id"
    )
    rider_bookings = rider_lookup.join(candidate_bookings, "rider_id", "inner")
    is_required = in_span | is_completed("booking_status") & metrics.is_early_ride(
        "booking_created_at"
    )

    if dedup_period.start == span.start:
        rider_bookings = rider_bookings.filter(is_required)
    else:
        prior_searches = history.searches.filter(
            Period(dedup_period.start, span.start).contains("created_at")
        )
        # After a long gap between runs, building a filter of the span's IDs costs more than shuffling all prior rows.
        if (
            not dedup_period.start
            or span.end - span.start < span.start - dedup_period.start
        ):
            prior_searches = KeyFilter(searches, "bap_sr_id").keep(
                prior_searches, "bap_sr_id"
            )
        searches = searches.unionByName(prior_searches)
        rider_bookings = booking_filter.keep(
            rider_bookings, "booking_id", also=is_required
        )
    return BatchRiders(rider_lookup.rows, rider_filter), history._replace(
        searches=searches,
        bookings=rider_bookings,
        cancellations=booking_filter.keep(history.cancellations, "booking_id"),
        rides=booking_filter.keep(history.rides.drop("created_at"), "booking_id"),
    )
