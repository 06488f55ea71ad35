"""Streaming rider-level tables: accounts, profile metrics, predictions and lapse alerts."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from farewell import settings
from farewell.functions.codes import is_completed
from farewell.functions.periods import Period
from farewell.functions.time import elapsed_days, ist_day
from farewell.models.saved import ModelOptions
from farewell.operators import activity, extracts, timelines
from farewell.operators.skew import MaterializedLookup
from farewell.plans import inputs
from farewell.plans.scoring import build_scoring_inputs
from farewell.schemas import BOOKING_GAP_COLUMN, LONG, STRING, TIMESTAMP, schema_of
from farewell.session import resolve_output_dir
from farewell.sources.tables import read_stream
from farewell.sources.versioned import VersionedTable
from farewell.streaming.dedup import deduplicate_stream
from farewell.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    upsert_stream,
    run_stream,
    store_stateful,
)

# One row per rider and ride span. Only rows with a non-null lapsed_at are alerts, so nulling it retracts the alert.
ALERTS_SCHEMA = schema_of(
    rider_id=STRING,
    slot=LONG,
    last_ride_date=TIMESTAMP,
    lapsed_at=TIMESTAMP,
    returned_at=TIMESTAMP,
)

_ALERT_KEY_COLUMNS = ("rider_id", "slot")


class _EventType(NamedTuple):
    """An event type and the profile columns it updates."""

    name: str
    dates: tuple[str, str]
    total: str

    def aggregates(self) -> list[Column]:
        first_date_col, last_date_col = self.dates
        return [
            F.min(first_date_col).alias(first_date_col),
            F.max(last_date_col).alias(last_date_col),
            F.max(self.total).alias(self.total),
            activity.count_by_kind(self.name).alias(f"new_{self.name}"),
        ]


_EVENT_TYPES = (
    _EventType("search", ("first_search_date", "last_search_date"), "total_searches"),
    _EventType(
        "booking", ("first_booking_date", "last_booking_date"), "total_bookings"
    ),
)


def stream_current_riders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each account's highest version into ``<output_dir>/riders``, even if versions arrive out of order."""
    riders = extracts.riders(
        read_stream(spark, data_dir, "person", pace.files_per_batch)
    )
    return upsert_stream(
        riders, f"{resolve_output_dir(spark, output_dir)}/riders", ("rider_id",), pace
    )


def stream_profile_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    since: datetime = settings.SINCE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the lifetime profile's search and booking metrics in ``<output_dir>/live_profile``.

    The first batch initializes the streaming state from the stored profiles. Later batches process only their own rows.
    """
    search_stream = read_stream(spark, data_dir, "search_request", pace.files_per_batch)
    booking_stream = read_stream(spark, data_dir, "booking", pace.files_per_batch)
    period = Period.after(since)
    events = activity.union_events(
        extracts.searches(search_stream, period),
        extracts.bookings(booking_stream, period),
    )
    folder = resolve_output_dir(spark, output_dir)
    if profile_path and VersionedTable.exists(spark, profile_path):
        # A file source would read every stored version of a rider, so snapshot the table on the first run.
        snapshot_table = inputs.get_profile_table(spark, f"{folder}/starting_profile")
        snapshot_table.replace(
            inputs.read_profiles(spark, data_dir, profile_path), "start"
        )
        (profile_path,) = snapshot_table.folders()
    stored_profiles = read_stream(spark, data_dir, "person_meta", path=profile_path)
    running_metrics = update_running_metrics(
        stored_profiles, extracts.drop_anonymous_rows(events)
    )
    return upsert_stream(running_metrics, f"{folder}/live_profile", ("rider_id",), pace)


def update_running_metrics(stored_profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Apply events to the stored metrics. Totals count each event ID once, but duplicates can still update dates."""
    date_exprs = {
        name: when(col("kind") == event_type.name, col("created_at"))
        for event_type in _EVENT_TYPES
        for name in event_type.dates
    }
    event_dates = events.withColumns(date_exprs).select("rider_id", *date_exprs)
    unique_events = deduplicate_stream(events.select("rider_id", "kind", "id")).drop(
        "id"
    )
    columns = [
        "rider_id",
        *(
            name
            for event_type in _EVENT_TYPES
            for name in (*event_type.dates, event_type.total)
        ),
        BOOKING_GAP_COLUMN,
    ]
    state = (
        stored_profiles.select(columns)
        .unionByName(event_dates, allowMissingColumns=True)
        .unionByName(unique_events, allowMissingColumns=True)
        .groupBy("rider_id")
        .agg(
            *(expr for event_type in _EVENT_TYPES for expr in event_type.aggregates()),
            F.max(BOOKING_GAP_COLUMN).alias(BOOKING_GAP_COLUMN),
        )
    )
    update_exprs = {
        event_type.total: zeroifnull(event_type.total) + col(f"new_{event_type.name}")
        for event_type in _EVENT_TYPES
    }
    update_exprs[BOOKING_GAP_COLUMN] = elapsed_days(
        "first_booking_date", "last_booking_date"
    )
    has_new_events = F.expr("new_search + new_booking > 0")
    metric_exprs = {
        name: when(has_new_events, expr).otherwise(col(name))
        for name, expr in update_exprs.items()
    }
    return state.withColumns(metric_exprs).select(columns)


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
    active_since: datetime = settings.ACTIVE_SINCE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score profile rows with the saved model as they arrive, and upsert them into ``<output_dir>/predictions``."""
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    predictions_table = inputs.get_predictions_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/predictions"
    )

    def write_batch(profiles: DataFrame, batch: str) -> None:
        predictions_table.add(
            model.predict(build_scoring_inputs(profiles, active_since).distinct()),
            batch,
        )

    profile_stream = read_stream(
        spark, data_dir, "person_meta", pace.files_per_batch, profile_path
    )
    run_stream(profile_stream, write_batch, predictions_table.path, pace)
    return predictions_table.read()


def stream_lapse_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write an alert to ``<output_dir>/alerts`` when a rider goes 30 days without a ride, and record their return.

    Event time is the latest booking timestamp seen, in any status. A late ride that fills a gap retracts its alert.
    """
    bookings = extracts.bookings(
        read_stream(spark, data_dir, "booking", pace.files_per_batch)
    )
    # Group non-completed and anonymous bookings into spans with a null rider_id so they still advance event time.
    completed_rider_id = when(is_completed("booking_status"), col("rider_id"))
    span_updates = timelines.compute_ride_spans(
        bookings.withColumn("rider_id", completed_rider_id)
    )
    # last_ride_day enables row group pruning: Spark uses statistics for date columns, but not for TIMESTAMP_NTZ.
    span_updates = span_updates.withColumn("last_ride_day", ist_day("last_ride_date"))
    folder = resolve_output_dir(spark, output_dir)
    spans_table = VersionedTable(
        spark, f"{folder}/ride_spans", span_updates.schema, _ALERT_KEY_COLUMNS
    )
    alerts_table = VersionedTable(
        spark, f"{folder}/alerts", ALERTS_SCHEMA, _ALERT_KEY_COLUMNS
    )
    clock_table = VersionedTable(spark, f"{folder}/clock", schema_of(now=TIMESTAMP))

    def write_batch(changed_spans: DataFrame, batch: str) -> None:
        # Sort by time to cluster the spans that reach the lapse threshold together into a few row groups.
        store_stateful(
            spans_table, changed_spans.sortWithinPartitions("last_ride_date"), batch
        )
        previous_clock = clock_table.read_before(batch)
        event_times = previous_clock.union(
            spans_table.read_batch(batch).select("last_ride_date")
        )
        clock_table.replace(event_times.agg(F.max("now").alias("now")), batch)
        now = clock_table.read().first().now
        if now:
            previous_time = previous_clock.agg(F.max("now")).first()[0] or now
            alerts_table.add(
                _recompute_alerts(
                    spans_table.read(),
                    spans_table.read_batch(batch),
                    previous_time,
                    now,
                ),
                batch,
            )

    run_stream(span_updates, write_batch, alerts_table.path, pace)
    return alerts_table.read().filter("lapsed_at IS NOT NULL").drop("slot")


def _recompute_alerts(
    spans: DataFrame, changed_spans: DataFrame, previous_time: datetime, now: datetime
) -> DataFrame:
    """Recompute all alert rows for riders who had a ride or crossed the 30-day lapse threshold in this batch."""
    expiry_period = Period.after(
        previous_time - timelines.LAPSE_THRESHOLD, now - timelines.LAPSE_THRESHOLD
    )
    expired_spans = spans.filter(
        expiry_period.touches_ist_day("last_ride_day")
        & expiry_period.contains("last_ride_date")
    )
    affected_spans = MaterializedLookup(
        changed_spans.union(expired_spans).select("rider_id").distinct()
    ).join(spans, "rider_id", "left_semi")
    lapsed_at = when(timelines.has_lapsed(now), col("lapsed_at"))
    return timelines.with_lapses(affected_spans).withColumn("lapsed_at", lapsed_at)
