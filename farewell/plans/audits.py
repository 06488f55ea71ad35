"""Data quality checks and repairs for issues that would distort profiles and scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farewell import settings
from farewell.functions.periods import Period
from farewell.operators import activity, audits, extracts
from farewell.plans import inputs
from farewell.schemas import SOURCE_TABLE_SCHEMAS
from farewell.session import checkpoint, resolve_output_dir
from farewell.sources.tables import read_table, read_tables


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, keys with conflicting rows and rows with nulls in each of the seven source tables."""
    return audits.check_table_quality(_read_source_tables(spark, data_dir))


def orphan_records(
    spark: SparkSession, data_dir: str, *, profile_path: str | None = None
) -> DataFrame:
    """Find orphaned foreign keys, whose rows a profile would silently drop or leave without a registration date."""
    profiles = inputs.read_profile_rows(spark, data_dir, profile_path)
    return audits.find_orphan_keys(
        {**_read_source_tables(spark, data_dir), "person_meta": profiles}
    )


def ride_count_reconciliation(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Find riders whose completed bookings and completed rides do not match.

    Profiles take ride dates from completed bookings but ride counts from completed rides.
    """
    booking, ride = read_tables(spark, data_dir, "booking", "ride")
    period = Period.after(since)
    return audits.find_ride_count_mismatches(
        extracts.bookings(booking, period), extracts.completed_rides(ride, period)
    )


def late_booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings updated after their daily cutoff, and flag those that require a profile rebuild."""
    return audits.find_late_updates(read_table(spark, data_dir, "booking"))


def stored_profile_audit(
    spark: SparkSession, data_dir: str, *, profile_path: str | None = None
) -> DataFrame:
    """Return each stored profile's rule violations, such as out-of-order dates or more rides than bookings."""
    return audits.find_profile_violations(
        inputs.read_profile_rows(spark, data_dir, profile_path)
    )


def stored_profile_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    history_start: datetime = settings.HISTORY_START,
    stored_until: datetime = settings.SINCE,
) -> DataFrame:
    """Repair search and booking totals corrupted by a replayed run, and return the corrections.

    Totals can only be recomputed for riders who registered at or after ``history_start``, because the source tables
    retain full history only for them. All profiles, corrected or not, are written to
    ``<output_dir>/repaired_profile``, which any other job accepts as its ``profile_path``.
    """
    profiles = inputs.read_profiles(spark, data_dir, profile_path)
    corrections = checkpoint(
        find_miscounts(profiles, data_dir, history_start, stored_until)
    )
    repaired_table = inputs.get_profile_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/repaired_profile"
    )
    repaired_table.publish(audits.apply_recounts(profiles, corrections))
    return corrections


def find_miscounts(
    profiles: DataFrame, data_dir: str, history_start: datetime, stored_until: datetime
) -> DataFrame:
    """Recompute search and booking totals, and return the mismatches that ``stored_profile_repair`` corrects."""
    stored_period = Period(end=stored_until)
    search, booking = read_tables(
        profiles.sparkSession,
        data_dir,
        "search_request",
        "booking",
        within=stored_period,
    )
    recounts = activity.rider_activity(
        extracts.searches(search, stored_period),
        extracts.bookings(booking, stored_period),
    )
    return audits.find_recount_mismatches(
        profiles.filter(Period(history_start).contains("registered_on")), recounts
    )


def _read_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(
        zip(SOURCE_TABLE_SCHEMAS, read_tables(spark, data_dir, *SOURCE_TABLE_SCHEMAS))
    )
