"""Data quality checks on source tables and stored profiles, to catch bad data before scoring."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from farewell.functions.codes import is_completed
from farewell.functions.measures import total
from farewell.functions.rows import explode_rows, explode_matching_names
from farewell.functions.time import (
    EPOCH,
    elapsed_days,
    first_open_day,
    ist_day,
    timestamp_literal,
)
from farewell.operators import metrics
from farewell.operators.extracts import drop_anonymous_rows
from farewell.operators.skew import skew_aware_join
from farewell.schemas import (
    BOOKING_GAP_COLUMN,
    LONG,
    FIRST_DATE_COLUMNS,
    LAST_DATE_COLUMNS,
    METRIC_TYPES,
    STRING,
    VARIANT_RIDE_COLUMNS,
    schema_of,
)


class ForeignKey(NamedTuple):
    """A child table column that references the ``id`` of a parent table."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("search_request", "rider_id", "person"),
    ForeignKey("booking", "rider_id", "person"),
    ForeignKey("person_meta", "rider_id", "person"),
    ForeignKey("ride", "booking_id", "booking"),
    ForeignKey("booking_cancellation_reason", "booking_id", "booking"),
    ForeignKey("bpp_search_request", "transaction_id", "search_request"),
    ForeignKey("bpp_search_try", "request_id", "bpp_search_request"),
)

_RECOUNT_COLUMNS = {"searches": "total_searches", "bookings": "total_bookings"}
CORRECTIONS_SCHEMA = schema_of(
    rider_id=STRING,
    **{
        f"{side}_{metric}": LONG
        for metric in _RECOUNT_COLUMNS
        for side in ("stored", "recounted")
    },
)


def check_table_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicates, conflicting keys and nulls for each table, using its first column as the key."""
    return reduce(
        DataFrame.union,
        (_compute_quality_metrics(name, df) for name, df in tables.items()),
    )


def _compute_quality_metrics(table_name: str, df: DataFrame) -> DataFrame:
    has_null = " OR ".join(f"{column} IS NULL" for column in df.columns)
    return (
        df.groupBy(df.columns)
        .count()
        .groupBy(df.columns[0])
        .agg(
            F.expr("sum(count) AS n"),
            F.expr("count(*) AS forms"),
            F.expr(f"sum(if({has_null}, count, 0)) AS gaps"),
        )
        .selectExpr(
            f"'{table_name}' AS table_name",
            "coalesce(sum(n), 0) AS n_rows",
            "coalesce(sum(forms), 0) AS distinct_rows",
            "count(*) AS distinct_keys",
            "count_if(forms > 1) AS conflicting_keys",
            "coalesce(max(n), 0) AS max_rows_per_key",
            "coalesce(sum(gaps), 0) AS rows_with_null",
        )
    )


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the IDs referenced by ``FOREIGN_KEYS`` but missing from the parent table, with their row counts.

    Parent and child keys are aggregated together, so a parent with several children is read and shuffled only once.
    """
    parents = list(dict.fromkeys(fk.parent for fk in FOREIGN_KEYS))
    key_dfs = [
        tables[parent].selectExpr(f"{i} AS parent", "id", "-1 AS link")
        for i, parent in enumerate(parents)
    ]
    key_dfs += [
        tables[fk.child].selectExpr(
            f"{parents.index(fk.parent)} AS parent", fk.column, f"{i} AS link"
        )
        for i, fk in enumerate(FOREIGN_KEYS)
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .filter("id IS NOT NULL")
        .groupBy("parent", "id")
        .agg(
            F.expr("bool_or(link < 0) AS found"),
            *(
                F.expr(f"count_if(link = {i}) AS n_{i}")
                for i in range(len(FOREIGN_KEYS))
            ),
        )
        .filter("NOT found")
        .select(
            explode_rows(
                {
                    "child_table": fk.child,
                    "missing_id": col("id"),
                    "n_rows": col(f"n_{i}"),
                }
                for i, fk in enumerate(FOREIGN_KEYS)
            )
        )
        .filter("n_rows > 0")
    )


def find_ride_count_mismatches(bookings: DataFrame, rides: DataFrame) -> DataFrame:
    """Return riders with missing or extra rides, expecting exactly one completed ride per completed booking."""
    actual_rides = zeroifnull("count")
    expected_rides = col("is_completed").cast("long")
    return (
        metrics.join_booking_metrics(
            bookings, rides.groupBy("booking_id").count(), "left"
        )
        .groupBy("rider_id")
        .agg(
            total(expected_rides).alias("completed_bookings"),
            total(actual_rides).alias("ride_rows"),
            count_if(actual_rides < expected_rides).alias("missing_rides"),
            total(greatest(actual_rides - expected_rides, lit(0))).alias("extra_rides"),
        )
        .filter("missing_rides > 0 OR extra_rides > 0")
    )


def find_late_updates(booking: DataFrame) -> DataFrame:
    """Return bookings updated after their IST day's cutoff, flagging those that require a profile rebuild.

    Only the latest update before each daily cutoff is kept, leaving at most one row per booking and day.
    """
    key_cols = ["booking_id", "rider_id"]
    daily_states = (
        drop_anonymous_rows(booking)
        .groupBy(
            col("id").alias("booking_id"),
            "rider_id",
            first_open_day("updated_at").alias("update_day"),
        )
        .agg(
            F.min("created_at").alias("created_at"),
            F.max(struct("updated_at", "status")).alias("state"),
        )
        .withColumn(
            "ist_day", ist_day(F.min("created_at").over(Window.partitionBy(key_cols)))
        )
    )
    is_on_time = col("update_day") <= col("ist_day")
    return (
        daily_states.groupBy(*key_cols, "ist_day")
        .agg(
            F.max(when(is_on_time, col("state")))["status"].alias("status_at_close"),
            F.max("state")["status"].alias("final_status"),
            bool_and(is_on_time).alias("all_in_time"),
        )
        .filter("NOT all_in_time")
        .drop("all_in_time")
        .withColumn(
            "needs_rebuild",
            is_completed("status_at_close") != is_completed("final_status"),
        )
    )


def with_latest_status(booking: DataFrame) -> DataFrame:
    """Set each row's status to the latest for its booking and rider, breaking ties by the greatest status."""
    latest = booking.groupBy("id", "rider_id").agg(
        F.max(struct("updated_at", "status"))["status"].alias("status")
    )
    return skew_aware_join(booking.drop("status"), latest, ["id", "rider_id"], "inner")


def find_profile_violations(profiles: DataFrame) -> DataFrame:
    """Return one row per rider and violated profile invariant."""
    return profiles.select(
        "rider_id",
        explode_matching_names(_profile_violation_conditions()).alias("rule_name"),
    ).distinct()


def _profile_violation_conditions() -> dict[str, Column]:
    variant_rides_sql = " + ".join(
        f"coalesce({columns.rides}, 0)" for columns in VARIANT_RIDE_COLUMNS.values()
    )
    return {
        "null_measure": F.expr(" OR ".join(f"{name} IS NULL" for name in METRIC_TYPES)),
        "negative_measure": F.expr(" OR ".join(f"{name} < 0" for name in METRIC_TYPES)),
        "zero_date": timestamp_literal(EPOCH).isin(
            *map(col, ("registered_on", *FIRST_DATE_COLUMNS, *LAST_DATE_COLUMNS))
        ),
        "date_order": F.expr(
            " OR ".join(
                f"{first} > {last}"
                for first, last in zip(FIRST_DATE_COLUMNS, LAST_DATE_COLUMNS)
            )
        ),
        "variant_rides": F.expr(f"{variant_rides_sql} > total_rides_overall"),
        "rides_over_bookings": F.expr("total_rides_overall > total_bookings"),
        "stale_gap": col(BOOKING_GAP_COLUMN)
        != elapsed_days("first_booking_date", "last_booking_date"),
    }


def find_recount_mismatches(profiles: DataFrame, recounts: DataFrame) -> DataFrame:
    """Return the stored and recounted totals for profiles whose search or booking counts do not match."""
    joined = profiles.alias("stored").join(
        recounts.alias("recount"), "rider_id", "left"
    )
    count_exprs = [
        expr
        for metric, name in _RECOUNT_COLUMNS.items()
        for expr in (
            f"stored.{name} AS stored_{metric}",
            f"coalesce(recount.{name}, 0) AS recounted_{metric}",
        )
    ]
    has_mismatch = " OR ".join(
        f"stored_{metric} IS DISTINCT FROM recounted_{metric}"
        for metric in _RECOUNT_COLUMNS
    )
    return joined.selectExpr("rider_id", *count_exprs).filter(has_mismatch)


def apply_recounts(profiles: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Return all profiles, applying the corrected totals from ``find_recount_mismatches``."""
    corrected_totals = {
        name: coalesce(f"recounted_{metric}", name)
        for metric, name in _RECOUNT_COLUMNS.items()
    }
    return (
        profiles.join(mismatches, "rider_id", "left")
        .withColumns(corrected_totals)
        .select(profiles.columns)
    )
