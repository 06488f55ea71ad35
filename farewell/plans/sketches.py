"""Approximate metrics using sketches, where an exact result would require every id or value."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farewell import settings
from farewell.operators import activity, extracts, sketches
from farewell.session import resolve_output_dir
from farewell.sources.tables import read_table, read_tables
from farewell.sources.versioned import VersionedTable


def approx_active_riders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and 40-day active riders from one stored sketch per day.

    Sketches persist in ``<output_dir>/daily_riders``, so later runs retain days that are no longer in the source.
    """
    search, booking = read_tables(spark, data_dir, "search_request", "booking")
    daily_sketches = sketches.build_daily_rider_sketches(
        activity.union_events(extracts.searches(search), extracts.bookings(booking))
    )
    return sketches.active_riders(
        _upsert_sketches(
            daily_sketches, f"{resolve_output_dir(spark, output_dir)}/daily_riders"
        )
    )


def approx_overlapping_search_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    anchor: datetime = settings.SINCE,
) -> DataFrame:
    """Estimate each rider's lifetime searches from overlapping 40-day extracts without double-counting.

    Stores one sketch per rider and extract in ``<output_dir>/extract_searches`` instead of the search ids.
    """
    searches = extracts.searches(read_table(spark, data_dir, "search_request"))
    search_sketches = sketches.build_search_sketches(searches, anchor)
    return sketches.estimate_lifetime_searches(
        _upsert_sketches(
            search_sketches, f"{resolve_output_dir(spark, output_dir)}/extract_searches"
        )
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of fare, distance and fare per kilometre for each vehicle variant."""
    return sketches.estimate_fare_quantiles(
        extracts.completed_rides(read_table(spark, data_dir, "ride"))
    )


def heavy_searchers(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = sketches.HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Find heavy hitters: accounts with at least ``share`` of a day's searches, which would distort the profiles."""
    return sketches.find_heavy_searchers(
        extracts.searches(read_table(spark, data_dir, "search_request")), share
    )


def _upsert_sketches(new_sketches: DataFrame, path: str) -> DataFrame:
    """Merge new sketches into the stored ones by key, and return the full table."""
    key_columns = [name for name in new_sketches.columns if name != "sketch"]
    table = VersionedTable(
        new_sketches.sparkSession, path, new_sketches.schema, tuple(key_columns)
    )
    table.add(
        sketches.merge_sketches(table.read(), new_sketches, key_columns)
        if table.batches
        else new_sketches
    )
    return table.read()
