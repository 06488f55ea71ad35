"""Streaming search and ride metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct, when
from pyspark.sql.types import ArrayType

from farewell import settings
from farewell.functions.codes import is_completed
from farewell.functions.measures import total
from farewell.functions.periods import Period
from farewell.functions.time import (
    HOUR,
    first_open_day,
    ist_day,
    ist_hour_start,
    time_bucket,
)
from farewell.operators import activity, extracts, metrics
from farewell.operators.skew import MaterializedLookup, skew_aware_join
from farewell.plans import inputs
from farewell.schemas import (
    LONG,
    DATE,
    MONEY,
    DOUBLE,
    TABLE_SCHEMAS,
    STRING,
    TIMESTAMP,
    schema_of,
)
from farewell.session import checkpoint, resolve_output_dir
from farewell.sources.tables import read_stream
from farewell.sources.versioned import VersionedTable
from farewell.streaming.dedup import deduplicate_stream
from farewell.streaming.runner import AVAILABLE_NOW, Pace, run_stream, store_stateful

_DAILY_TOTAL_FIELDS = {
    "ist_day": DATE,
    "rides": LONG,
    "distance": DOUBLE,
    "fare": MONEY,
}
PUBLISHED_DAYS_SCHEMA = schema_of(**_DAILY_TOTAL_FIELDS, late_rides=LONG)
LEDGER_SCHEMA = schema_of(**_DAILY_TOTAL_FIELDS, late_rides=LONG, latest_at=TIMESTAMP)

# Store one row per hour, so upserting a recomputed hour also drops cities that no longer have searches in it.
HOURLY_COUNTS_SCHEMA = schema_of(
    window_start=TIMESTAMP,
    cities=ArrayType(schema_of(city_id=STRING, searches=LONG, riders=LONG)),
)
# hour_no enables row group pruning: Spark uses statistics for numeric columns, but not for TIMESTAMP_NTZ.
SEEN_SEARCHES_SCHEMA = schema_of(
    hour_no=LONG, window_start=TIMESTAMP, rider_id=STRING, bap_sr_id=STRING
)
RIDER_CITIES_SCHEMA = schema_of(rider_id=STRING, mocid=STRING)

_RIDE_FIELDS = {
    "ride_created_at": TIMESTAMP,
    "vehicle_variant": STRING,
    "total_fare": MONEY,
    "chargeable_distance": DOUBLE,
}
ATTRIBUTED_RIDES_SCHEMA = schema_of(booking_id=STRING, rider_id=STRING, **_RIDE_FIELDS)


class HourlySearches:
    """Tables for distinct searches per hour (``seen``), rider cities (``cities``) and hourly counts (``hours``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.seen = VersionedTable(
            spark, f"{folder}/searches_seen", SEEN_SEARCHES_SCHEMA
        )
        self.cities = VersionedTable(
            spark, f"{folder}/cities", RIDER_CITIES_SCHEMA, ("rider_id",)
        )
        self.hours = VersionedTable(
            spark, f"{folder}/hourly_searches", HOURLY_COUNTS_SCHEMA, ("window_start",)
        )

    def move_riders(self, riders: DataFrame) -> None:
        """Sync rider cities with the current accounts and recompute the hours affected by city changes."""
        self._count_moved()
        stored_cities = self.cities.read().withColumnRenamed("mocid", "known")
        city_changes = (
            riders.select(RIDER_CITIES_SCHEMA.names)
            .join(stored_cities, "rider_id", "full")
            .filter("!(mocid <=> known)")
        )
        self.cities.add(city_changes, self._next_moves() if self.seen.batches else None)
        self._count_moved()

    def take_in(self, searches: DataFrame, batch: str) -> None:
        # Sort by hour to cluster each hour's searches into a few row groups.
        store_stateful(self.seen, searches.sortWithinPartitions("hour_no"), batch)
        self._count(self.seen.read_batch(batch), batch)

    def counts(self) -> DataFrame:
        hourly_counts = self.hours.read().select("window_start", inline("cities"))
        window_end = (col("window_start") + HOUR).alias("window_end")
        return hourly_counts.select(
            "city_id", "window_start", window_end, "searches", "riders"
        )

    def _next_moves(self) -> str:
        """Return the next city-change batch name. It is stable until ``hours`` commits it, so a restart can resume."""
        return f"moves-{sum(name.startswith('moves-') for name in self.hours.batches)}"

    def _count_moved(self) -> None:
        if (batch := self._next_moves()) in self.cities.batches:
            changed_riders = MaterializedLookup(
                self.cities.read_batch(batch).select("rider_id")
            )
            self._count(
                changed_riders.join(self.seen.read(), "rider_id", "left_semi"), batch
            )

    def _count(self, affected_searches: DataFrame, batch: str) -> None:
        affected_hours = MaterializedLookup(
            affected_searches.select("hour_no").distinct()
        )
        in_hour_range = col("hour_no").between(
            *affected_hours.rows.agg(F.min("hour_no"), F.max("hour_no")).first()
        )
        searches = affected_hours.join(
            self.seen.read().filter(in_hour_range), "hour_no", "left_semi"
        )
        city_counts = (
            activity.with_city(searches, self.cities.read())
            .select("window_start", "city_id", activity.explode_search_and_rider_ids())
            .filter("id IS NOT NULL")
            .distinct()
            .groupBy("window_start", "city_id")
            .agg(
                activity.count_by_kind("search").alias("searches"),
                activity.count_by_kind("rider").alias("riders"),
            )
        )
        cities = collect_list(struct("city_id", "searches", "riders")).alias("cities")
        self.hours.add(city_counts.groupBy("window_start").agg(cities), batch)


def stream_hourly_searches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain exact distinct search and rider counts per city and IST hour. See ``HourlySearches`` for the tables.

    Accounts are read once at startup. A restart picks up new riders and also reassigns their earlier searches.
    """
    tables = HourlySearches(spark, resolve_output_dir(spark, output_dir))
    tables.move_riders(inputs.read_riders(spark, data_dir))
    searches = extracts.searches(
        read_stream(spark, data_dir, "search_request", pace.files_per_batch)
    )
    windowed = searches.withColumn("window_start", ist_hour_start("created_at"))
    bucketed = windowed.withColumn("hour_no", time_bucket("window_start", HOUR)).select(
        SEEN_SEARCHES_SCHEMA.names
    )
    run_stream(
        deduplicate_stream(bucketed), tables.take_in, tables.hours.path, pace, "append"
    )
    return tables.counts()


def stream_ride_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = settings.SINCE,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each completed ride to ``<output_dir>/attributed_rides`` once both it and its booking have arrived.

    Both sides of the join are buffered in the ``arrivals`` table. Each micro-batch runs a separate join, which
    shuffles only the rows for that batch's bookings and detects its own hot keys.
    """
    ride_stream, booking_stream = (
        read_stream(spark, data_dir, name, pace.files_per_batch)
        for name in ("ride", "booking")
    )
    period = Period.after(since)
    riders = deduplicate_stream(
        extracts.drop_anonymous_rows(extracts.bookings(booking_stream, period)).select(
            "booking_id", "rider_id"
        )
    )
    rides = extracts.completed_rides(ride_stream, period).withColumnRenamed(
        "created_at", "ride_created_at"
    )
    folder = resolve_output_dir(spark, output_dir)
    arrivals_table = VersionedTable(
        spark, f"{folder}/arrivals", ATTRIBUTED_RIDES_SCHEMA
    )
    attributed_table = VersionedTable(
        spark, f"{folder}/attributed_rides", ATTRIBUTED_RIDES_SCHEMA
    )

    def join_riders(ride_source: DataFrame, booking_source: DataFrame) -> DataFrame:
        booking_riders = extracts.drop_anonymous_rows(booking_source).select(
            "booking_id", "rider_id"
        )
        return skew_aware_join(
            ride_source.filter("rider_id IS NULL").drop("rider_id"),
            booking_riders,
            "booking_id",
            "inner",
        )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        store_stateful(arrivals_table, batch_df, batch)
        new_df = arrivals_table.read_batch(batch)
        buffered_df = MaterializedLookup(new_df.select("booking_id").distinct()).join(
            arrivals_table.read_before(batch), "booking_id", "left_semi"
        )
        buffered_df = checkpoint(buffered_df)
        attributed_table.add(
            join_riders(new_df, new_df.union(buffered_df)).union(
                join_riders(buffered_df, new_df)
            ),
            batch,
        )

    run_stream(
        riders.unionByName(rides, allowMissingColumns=True),
        write_batch,
        attributed_table.path,
        pace,
        "append",
    )
    return attributed_table.read()


class DailyClose:
    """Completed-ride tables: all daily totals (``ledger``), closed days (``published``) and ``late_rides``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = VersionedTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)
        self.published = VersionedTable(
            spark, f"{folder}/published", PUBLISHED_DAYS_SCHEMA
        )
        self.late_rides = VersionedTable(
            spark, f"{folder}/late_rides", TABLE_SCHEMAS["ride"]
        )

    def take_in(self, rides: DataFrame, batch: str) -> None:
        """Merge a batch of rides into the daily totals. A ride is late if earlier batches already closed its day."""
        previous_ledger = self.ledger.read_before(batch)
        is_completed_ride = is_completed("status")
        is_late = is_completed_ride & (
            ist_day("created_at") < _first_open_date(previous_ledger)
        )
        self.late_rides.add(rides.filter(is_late), batch)
        entries = rides.select(
            ist_day("created_at").alias("ist_day"),
            is_completed_ride.cast("long").alias("rides"),
            when(is_completed_ride, col("chargeable_distance")).alias("distance"),
            when(is_completed_ride, col("total_fare")).alias("fare"),
            is_late.cast("long").alias("late_rides"),
            col("created_at").alias("latest_at"),
        )
        agg_exprs = [
            *metrics.ride_rollup_exprs(),
            total("late_rides").alias("late_rides"),
            F.max("latest_at").alias("latest_at"),
        ]
        self.ledger.replace(
            entries.unionByName(previous_ledger).groupBy("ist_day").agg(*agg_exprs),
            batch,
        )
        self.published.replace(self.days().filter("is_closed"), batch)

    def days(self) -> DataFrame:
        """Return the totals and ``is_closed`` flag for every day with a completed ride."""
        ledger = self.ledger.read()
        is_closed = col("ist_day") < _first_open_date(ledger)
        return ledger.filter("rides > 0").select(
            *_DAILY_TOTAL_FIELDS, is_closed.alias("is_closed"), "late_rides"
        )


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish each IST day's ride totals once ride event time reaches three hours past the end of that day.

    Late-arriving rides are logged and their day's totals are corrected. See ``DailyClose`` for the tables.
    """
    tables = DailyClose(spark, resolve_output_dir(spark, output_dir))
    run_stream(
        read_stream(spark, data_dir, "ride", pace.files_per_batch),
        tables.take_in,
        tables.ledger.path,
        pace,
    )
    return tables.days()


def _first_open_date(ledger: DataFrame) -> Column:
    """Return the ledger's first open day as a literal, or null if the ledger is empty."""
    return lit(ledger.agg(first_open_day(F.max("latest_at"))).first()[0])
