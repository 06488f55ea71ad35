"""Incremental extracts of the source tables since a cutoff, returned directly or landed in daily partitions."""

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from farewell import settings
from farewell.functions.periods import Period
from farewell.functions.time import ist_day
from farewell.operators import extracts
from farewell.plans import inputs
from farewell.schemas import SOURCE_TABLE_SCHEMAS
from farewell.session import map_concurrently, resolve_output_dir
from farewell.sources.tables import read_table, read_tables
from farewell.sources.versioned import DailyTable


class _ExtractSpec(NamedTuple):
    name: str
    rows: DataFrame
    key: str
    time: str = "created_at"


def current_riders(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return the latest account record for each rider, flagging those who registered since the cutoff."""
    riders = inputs.read_riders(spark, data_dir).drop("version")
    return riders.withColumn("is_new", Period.after(since).contains("registered_on"))


def new_riders(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return the latest account record for each rider who registered since the cutoff."""
    return extracts.new_riders(
        read_table(spark, data_dir, "person"), Period.after(since)
    ).drop("version")


def rider_searches(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return rider searches since the cutoff."""
    return extracts.searches(
        read_table(spark, data_dir, "search_request"), Period.after(since)
    )


def new_bookings(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return bookings of any status since the cutoff."""
    return extracts.bookings(
        read_table(spark, data_dir, "booking"), Period.after(since)
    )


def completed_rides(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return completed rides since the cutoff, with vehicle, fare and distance."""
    return extracts.completed_rides(
        read_table(spark, data_dir, "ride"), Period.after(since)
    )


def booking_cancellations(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = settings.CANCELLATIONS_SINCE,
) -> DataFrame:
    """Return cancellation records for bookings since the cutoff, timestamped with the booking's creation time."""
    cancellation_reasons, booking = read_tables(
        spark, data_dir, "booking_cancellation_reason", "booking"
    )
    return extracts.cancellations(cancellation_reasons, booking, Period.after(since))


def provider_searches(
    spark: SparkSession, data_dir: str, *, since: datetime = settings.SINCE
) -> DataFrame:
    """Return provider-side search requests since the cutoff."""
    return extracts.provider_searches(
        read_table(spark, data_dir, "bpp_search_request"), Period.after(since)
    )


def source_extract_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = settings.SINCE,
    cancellations_since: datetime = settings.CANCELLATIONS_SINCE,
) -> DataFrame:
    """Write the seven extracts to ``output_dir``, partitioned by IST day, and return statistics for all partitions.

    A rerun overwrites only the partitions it has data for, so cutoffs should fall on midnight IST.
    """
    person, search, booking, cancellation_reasons, ride, provider_requests, attempts = (
        read_tables(spark, data_dir, *SOURCE_TABLE_SCHEMAS)
    )
    period = Period.after(since)
    cancellation_period = Period.after(cancellations_since)
    specs = [
        _ExtractSpec(
            "riders", extracts.new_riders(person, period), "rider_id", "registered_on"
        ),
        _ExtractSpec("searches", extracts.searches(search, period), "bap_sr_id"),
        _ExtractSpec(
            "bookings",
            extracts.bookings(booking, period),
            "booking_id",
            "booking_created_at",
        ),
        _ExtractSpec(
            "cancellations",
            extracts.cancellations(cancellation_reasons, booking, cancellation_period),
            "booking_id",
        ),
        _ExtractSpec("rides", extracts.completed_rides(ride, period), "booking_id"),
        _ExtractSpec(
            "provider_searches",
            extracts.provider_searches(provider_requests, period),
            "bpp_sr_id",
        ),
        _ExtractSpec(
            "provider_tries",
            extracts.provider_search_attempts(attempts, period),
            "bpp_st_id",
        ),
    ]
    landing_dir = resolve_output_dir(spark, output_dir)
    landed_rows = reduce(
        DataFrame.union,
        map_concurrently(spark, lambda spec: _write_extract(spec, landing_dir), specs),
    )
    return landed_rows.groupBy("extract_name", "ist_day").agg(
        count("*").alias("n_rows"),
        count_distinct("key").alias("n_keys"),
        F.min("moment").alias("first_at"),
        F.max("moment").alias("last_at"),
    )


def _write_extract(spec: _ExtractSpec, folder: str) -> DataFrame:
    """Write an extract, and return the keys and timestamps of all rows in the updated table."""
    df = spec.rows.withColumn("ist_day", ist_day(spec.time))
    table = DailyTable(df.sparkSession, f"{folder}/{spec.name}", df.schema)
    table.add(df)
    return table.read().selectExpr(
        f"'{spec.name}' AS extract_name",
        "ist_day",
        f"{spec.key} AS key",
        f"{spec.time} AS moment",
    )
