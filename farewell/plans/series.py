"""Incrementally update lifetime profiles by period, and rebuild those invalidated by late-arriving updates.

The jobs store the profiles in ``<output_dir>/profile``. The first run initializes that table from ``profile_path``,
falling back to ``person_meta``. Each batch is committed separately and identified by its period, so an interrupted run
resumes at the first unapplied batch.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farewell import settings
from farewell.functions.periods import ALL_TIME, Period, date_range, ist_dates
from farewell.operators import audits, extracts, merge
from farewell.operators.series import build_batches_and_riders, build_batches
from farewell.operators.skew import MaterializedLookup
from farewell.plans import inputs
from farewell.schemas import PROFILE_SCHEMA
from farewell.session import (
    checkpoint,
    resolve_output_dir,
    scratch_folder,
    run_concurrently,
)
from farewell.sources.tables import read_table
from farewell.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def profile_batch_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    stored_until: datetime = settings.SINCE,
    since: datetime = settings.SINCE,
    through: datetime = settings.AS_OF,
    batch_days: float = 14,
    cancellations_since: datetime = settings.CANCELLATIONS_SINCE,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Merge activity after ``since`` up to ``through`` in batches, with the same result as a single full build.

    Batch boundaries do not affect the result: an id with rows in several batches counts once, even across runs.
    Applied batches are skipped. Each pending batch must start exactly where the table's coverage ends, which is
    ``stored_until`` for the initial table.
    """
    if through <= since or batch_days <= 0:
        raise ValueError(
            f"there are no batches of {batch_days} days after {since} and up to {through}"
        )
    step = timedelta(days=batch_days)
    boundaries = [
        *(since + batch_no * step for batch_no in range(-((since - through) // step))),
        through,
    ]
    table = inputs.get_profile_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/profile"
    )
    periods = [Period.after(*bounds) for bounds in pairwise(boundaries)]
    pending = [period for period in periods if is_pending(table, period)][
        :stop_after_batches
    ]
    if pending:
        require_contiguous_periods(table, pending, stored_until)
        initialize_table(table, data_dir, profile_path)
        merge_periods(table, data_dir, pending, cancellations_since)
    return table.read()


def profile_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    first_date: date | str = settings.BACKFILL_FIRST_DATE,
    last_date: date | str = settings.PROFILE_BACKFILL_LAST_DATE,
    stop_after_days: int | None = None,
) -> DataFrame:
    """Backfill one IST day at a time, with the same result as running ``profile_merge_upsert`` for each day.

    Unlike in a batch series, an id counts on every day it has a row, and early ride totals are frozen after day 30.
    """
    days = [
        date_range(day, day) for day in ist_dates(date_range(first_date, last_date))
    ]
    table = inputs.get_profile_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/profile"
    )
    pending = [day for day in days if is_pending(table, day)][:stop_after_days]
    initialize_table(table, data_dir, profile_path)
    if pending:
        spanned_days = days[days.index(pending[0]) : days.index(pending[-1]) + 1]
        days_by_batch = {
            batch_no: day for batch_no, day in enumerate(spanned_days) if day in pending
        }
        history = inputs.read_history(
            spark, data_dir, Period(pending[0].start, pending[-1].end)
        )
        pending_batches = build_batches(history, spanned_days).filter(
            col("batch_no").isin(*days_by_batch)
        )
        _write_batches(
            table,
            merge.profiles_after_each_batch(
                table.read(), pending_batches, merge.IN_EARLY_PERIOD_SQL
            ),
            days_by_batch,
        )
    return table.read()


def profile_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    history_start: datetime = settings.HISTORY_START,
    cancellations_since: datetime = settings.CANCELLATIONS_SINCE,
) -> DataFrame:
    """Recompute the profiles of riders flagged by ``late_booking_changes``, using each booking's latest status.

    Corrects the batch series table, running the series first if needed, and returns it with a ``rebuilt`` flag.
    Riders missing from the initial table, or registered at or after ``history_start``, are recomputed from their full
    history. For all other riders, activity is merged into their initial profile again.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    if not get_covered_period(
        inputs.get_profile_table(spark, f"{base_dir}/profile")
    ).start:
        profile_batch_series(
            spark,
            data_dir,
            base_dir,
            profile_path=profile_path,
            cancellations_since=cancellations_since,
        )
    table = inputs.get_profile_table(spark, f"{base_dir}/profile")
    covered_period = get_covered_period(table)
    if not covered_period.end:
        raise ValueError(
            f"{table.path} holds a batch without an end, which cannot be built again"
        )

    booking = read_table(spark, data_dir, "booking")
    stale_rider_ids = (
        audits.find_late_updates(booking)
        .filter("needs_rebuild")
        .select("rider_id")
        .distinct()
    )
    rebuild_lookup = MaterializedLookup(
        table.read().select("rider_id").join(stale_rider_ids, "rider_id", "left_semi")
    )
    updated_bookings = checkpoint(
        audits.with_latest_status(rebuild_lookup.join(booking, "rider_id", "left_semi"))
    )
    initial_profiles = inputs.read_profiles(spark, data_dir, profile_path).withColumn(
        "is_stored", lit(True)
    )
    initial_profiles = checkpoint(
        rebuild_lookup.rows.join(initial_profiles, "rider_id", "left")
    )
    can_recompute = col("is_stored").isNull() | Period(history_start).contains(
        "registered_on"
    ).eqNullSafe(True)

    def rebuild_profiles(
        base_profiles: DataFrame, period: Period, cancellations_since: datetime | None
    ) -> DataFrame:
        history = inputs.read_history(spark, data_dir, period)
        rider_lookup = MaterializedLookup(base_profiles.select("rider_id"))
        sources = {
            "riders": history.riders,
            "searches": history.searches,
            "bookings": extracts.bookings(updated_bookings),
        }
        history = history._replace(
            **{
                name: rider_lookup.join(df, "rider_id", "left_semi")
                for name, df in sources.items()
            }
        )
        batch = build_batches(history, [period], period, cancellations_since)
        return checkpoint(
            merge.merge_profiles(
                base_profiles.to(PROFILE_SCHEMA), batch, merge.HAS_EARLY_RIDE_SQL
            )
        )

    empty_profiles = initial_profiles.filter(can_recompute).select(
        "rider_id", "registered_on"
    )
    recomputed_profiles, merged_profiles = run_concurrently(
        spark,
        lambda: rebuild_profiles(empty_profiles, Period(end=covered_period.end), None),
        lambda: rebuild_profiles(
            initial_profiles.filter(~can_recompute), covered_period, cancellations_since
        ),
    )
    table.add(
        merge.filter_new_or_changed_profiles(
            table.read(), recomputed_profiles.union(merged_profiles)
        )
    )
    flagged_profiles = table.read().join(
        rebuild_lookup.rows.withColumn("rebuilt", lit(True)), "rider_id", "left"
    )
    return flagged_profiles.fillna({"rebuilt": False})


def get_applied_periods(table: VersionedTable) -> list[Period]:
    return [Period.parse(batch) for batch in table.batches if batch]


def get_covered_period(table: VersionedTable) -> Period:
    """Return the period from the first batch's start to the last batch's end, unbounded if none has been applied."""
    periods = sorted(get_applied_periods(table), key=lambda period: period.start)
    return Period(periods[0].start, periods[-1].end) if periods else ALL_TIME


def is_pending(table: VersionedTable, period: Period) -> bool:
    """Return whether a period has yet to be merged. Raise on a partial overlap, which would double-count activity."""
    if str(period) in table.batches:
        log.info("%s is already merged into %s", period, table.path)
        return False
    for applied in get_applied_periods(table):
        if period.overlaps(applied):
            raise ValueError(
                f"{period} overlaps {applied}, which is already merged into {table.path}"
            )
    return True


def require_contiguous_periods(
    table: VersionedTable, periods: Sequence[Period], stored_until: datetime
) -> None:
    """Raise unless the periods are contiguous and start where the table's coverage ends."""
    covered_until = get_covered_period(table).end or Period.after(stored_until).start
    if [period.start for period in periods] != [
        covered_until,
        *(period.end for period in periods[:-1]),
    ]:
        raise ValueError(
            f"{periods[0]} leaves a gap, since {table.path} covers the time before {covered_until}"
        )


def initialize_table(
    table: VersionedTable, data_dir: str, profile_path: str | None
) -> None:
    if not table.batches:
        table.replace(inputs.read_profiles(table.spark, data_dir, profile_path))


def merge_periods(
    table: VersionedTable,
    data_dir: str,
    periods: Sequence[Period],
    cancellations_since: datetime,
) -> None:
    """Merge the periods that follow a table's coverage, reading the sources and the profiles only once."""
    series_period = Period(
        get_covered_period(table).start or periods[0].start, periods[-1].end
    )
    history = inputs.read_history(table.spark, data_dir, series_period)
    batches, batch_riders = build_batches_and_riders(
        history, periods, series_period, cancellations_since
    )
    stored_profiles = table.read(lambda df: batch_riders.ids.keep(df, "rider_id"))
    merge_fn = (
        merge.profiles_after_each_batch
        if len(periods) > 1
        else merge.profiles_after_only_batch
    )
    _write_batches(
        table,
        merge_fn(stored_profiles, batches, merge.HAS_EARLY_RIDE_SQL),
        dict(enumerate(periods)),
    )


def _write_batches(
    table: VersionedTable, changes: DataFrame, periods_by_batch: dict[int, Period]
) -> None:
    """Upsert each batch separately, rewriting only the profiles of riders active in that batch."""
    with scratch_folder(table.spark) as staging_dir:
        if len(periods_by_batch) > 1:
            changes.write.partitionBy("batch_no").parquet(f"{staging_dir}/changes")
            changes = table.spark.read.schema(changes.schema).parquet(
                f"{staging_dir}/changes"
            )
        for batch_no, period in periods_by_batch.items():
            table.add(changes.filter(col("batch_no") == batch_no), str(period))
            log.info("merged %s into %s", period, table.path)
