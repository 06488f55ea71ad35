"""Activity aggregations by rider, hour, city and reporting window."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hour,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from farewell.functions.codes import OVERALL, is_completed, coalesce_unknown
from farewell.functions.measures import fare_per_km
from farewell.functions.periods import Period
from farewell.functions.time import HOUR, IST, ist_day, ist_day_start
from farewell.operators import metrics
from farewell.operators.extracts import drop_anonymous_rows
from farewell.operators.skew import skew_aware_join

ROLLING_DAYS = 40


def union_events(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Union searches and bookings into one event table: ``(rider_id, kind, id, created_at, is_completed)``."""
    search_events = searches.select(
        "rider_id", lit("search"), "bap_sr_id", "created_at", lit(False)
    )
    completed = is_completed("booking_status")
    booking_events = bookings.select(
        "rider_id", lit("booking"), "booking_id", "booking_created_at", completed
    )
    return search_events.union(booking_events).toDF(
        "rider_id", "kind", "id", "created_at", "is_completed"
    )


def count_by_kind(kind: str) -> Column:
    """Count the rows with the given ``kind``."""
    return count_if(col("kind") == kind)


def rider_activity(searches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each rider's distinct search and booking counts and latest event timestamp."""
    return (
        drop_anonymous_rows(union_events(searches, bookings))
        .groupBy("rider_id", "kind", "id")
        .agg(F.max("created_at").alias("seen_at"))
        .groupBy("rider_id")
        .agg(
            count_by_kind("search").alias("total_searches"),
            count_by_kind("booking").alias("total_bookings"),
            F.max("seen_at").alias("last_seen_at"),
        )
    )


def rolling_activity(
    searches: DataFrame, bookings: DataFrame, days: int = ROLLING_DAYS
) -> DataFrame:
    """Compute rolling counts per rider and active day, pre-aggregating to that grain before applying the window."""
    daily_counts = (
        drop_anonymous_rows(union_events(searches, bookings))
        .groupBy("rider_id", "kind", "id")
        .agg(
            ist_day(F.min("created_at")).alias("ist_day"),
            bool_or("is_completed").alias("is_completed"),
        )
        .groupBy("rider_id", "ist_day")
        .agg(
            count_by_kind("search").alias("searches"),
            count_by_kind("booking").alias("bookings"),
            count_if("is_completed").alias("completed"),
        )
    )
    rolling_window = (
        Window.partitionBy("rider_id").orderBy("day_no").rangeBetween(1 - days, 0)
    )
    return daily_counts.withColumn("day_no", unix_date("ist_day")).select(
        "rider_id",
        "ist_day",
        *(
            F.sum(name).over(rolling_window).alias(f"{name}_{days}d")
            for name in ("searches", "bookings", "completed")
        ),
        count("*").over(rolling_window).alias(f"active_days_{days}d"),
    )


def most_booked_routes(bookings: DataFrame) -> DataFrame:
    """Return each rider's most booked route, breaking ties by ascending location IDs."""
    route_cols = ["from_location_id", "to_location_id"]
    return (
        bookings.dropna(subset=["rider_id", *route_cols])
        .groupBy("rider_id", *route_cols)
        .agg(count_distinct("booking_id").alias("n"))
        .groupBy("rider_id")
        .agg(
            F.min(struct(-col("n"), *route_cols)).alias("usual"),
            F.max("n").alias("route_bookings"),
            count("*").alias("routes"),
            (F.max("n") / F.sum("n")).alias("route_share"),
        )
        .select(
            "rider_id",
            *(f"usual.{name}" for name in route_cols),
            "route_bookings",
            "routes",
            "route_share",
        )
    )


def explode_search_and_rider_ids() -> Column:
    """Unpivot each search into two ``(kind, id)`` rows to count distinct searches and riders in one pass."""
    return expr("stack(2, 'search', bap_sr_id, 'rider', rider_id) AS (kind, id)")


def hourly_searches(searches: DataFrame) -> DataFrame:
    """Count distinct searches and riders per IST hour, with cumulative distinct counts within each day.

    A 24-bit mask records the hours of the day in which an ID appears. The ID is counted in each of those hours, but
    is added to the cumulative count only in the first.
    """
    hour_of_day = hour(col("created_at") + IST)
    bitmask_counts = (
        searches.select(
            ist_day("created_at").alias("ist_day"),
            hour_of_day.alias("hour"),
            explode_search_and_rider_ids(),
        )
        .filter("id IS NOT NULL")
        .groupBy("ist_day", "kind", "id")
        .agg(expr("bit_or(shiftleft(1, hour)) AS hours"))
        .groupBy("ist_day", "kind", "hours")
        .agg(count("*").alias("seen"))
    )
    metric_kinds = {"searches": "search", "riders": "rider"}
    hourly_counts = (
        bitmask_counts.withColumn("hour", expr("explode(sequence(0, 23))"))
        .filter("getbit(hours, hour) = 1")
        .withColumn("new", expr("if(hours % shiftleft(1, hour) = 0, seen, 0)"))
        .groupBy("ist_day", "hour")
        .agg(
            *(
                expr(f"sum(if(kind = '{kind}', seen, 0)) AS {name}")
                for name, kind in metric_kinds.items()
            ),
            *(
                expr(f"sum(if(kind = '{kind}', new, 0)) AS new_{name}")
                for name, kind in metric_kinds.items()
            ),
        )
    )
    cumulative_window = Window.partitionBy("ist_day").orderBy("hour")
    return hourly_counts.select(
        (ist_day_start("ist_day") + col("hour") * lit(HOUR)).alias("window_start"),
        *metric_kinds,
        *(
            F.sum(f"new_{name}").over(cumulative_window).alias(f"day_{name}")
            for name in metric_kinds
        ),
    )


def window_totals(
    searches: DataFrame, bookings: DataFrame, windows: Mapping[str, Period]
) -> DataFrame:
    """Count distinct searches, bookings and riders per named window in a single scan. Windows may overlap."""
    window_flags = {
        f"in_{i}": window.contains("created_at")
        for i, window in enumerate(windows.values())
    }
    metric_kinds = {"searches": "search", "bookings": "booking", "riders": "rider"}
    pairs = [(flag, name) for flag in window_flags for name in metric_kinds]
    counts = (
        union_events(searches, bookings)
        .filter(reduce(or_, window_flags.values()))
        .withColumns(window_flags)
        .selectExpr(
            *window_flags, "stack(2, kind, id, 'rider', rider_id) AS (kind, id)"
        )
        .filter("id IS NOT NULL")
        .groupBy("kind", "id")
        .agg(*(expr(f"bool_or({flag}) AS {flag}") for flag in window_flags))
        .selectExpr(
            *(
                f"count_if({flag} AND kind = '{metric_kinds[name]}') AS {name}_{flag}"
                for flag, name in pairs
            )
        )
    )
    window_structs = [
        struct(
            lit(window_name).alias("setting"),
            *window.bounds(),
            *(col(f"{name}_{flag}").alias(name) for name in metric_kinds),
        )
        for flag, (window_name, window) in zip(window_flags, windows.items())
    ]
    return counts.select(inline(array(*window_structs)))


def with_city(
    df: DataFrame, riders: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add the rider's ``city_id`` to a DataFrame that may be skewed on ``rider_id``."""
    return with_city_id(
        skew_aware_join(
            df, riders.select("rider_id", "mocid"), "rider_id", census=census
        )
    )


def with_city_id(df: DataFrame) -> DataFrame:
    """Replace ``mocid`` with ``city_id``, filling missing values with ``unknown``."""
    return df.withColumn("city_id", coalesce_unknown("mocid")).drop("mocid")


def city_funnel(
    riders: DataFrame, searches: DataFrame, bookings: DataFrame, period: Period
) -> DataFrame:
    """Count registrations, searches, searchers, bookings and completed bookings per city and IST day."""
    group_cols = ["city_id", "ist_day"]
    events = with_city(union_events(searches, bookings), riders).select(
        "city_id",
        ist_day("created_at").alias("ist_day"),
        "is_completed",
        expr(
            "stack(2, kind, id, 'searcher', if(kind = 'search', rider_id, NULL)) AS (kind, id)"
        ),
    )
    distinct_events = (
        events.filter("id IS NOT NULL")
        .groupBy(*group_cols, "kind", "id")
        .agg(bool_or("is_completed").alias("is_completed"))
    )
    registrations = with_city_id(
        riders.filter(period.contains("registered_on"))
    ).select(
        "city_id",
        ist_day("registered_on").alias("ist_day"),
        lit("registration").alias("kind"),
    )
    return (
        distinct_events.unionByName(registrations, allowMissingColumns=True)
        .groupBy(group_cols)
        .agg(
            count_by_kind("registration").alias("registrations"),
            count_by_kind("search").alias("searches"),
            count_by_kind("searcher").alias("searchers"),
            count_by_kind("booking").alias("bookings"),
            count_if("is_completed").alias("completed_bookings"),
        )
        .withColumn(
            "completion_rate", try_divide(col("completed_bookings") * 100, "bookings")
        )
    )


def monthly_revenue(rides: DataFrame) -> DataFrame:
    """Aggregate rides by IST month and variant, adding a monthly total row and each row's share of the total fare."""
    month = trunc(ist_day("created_at"), "month").alias("month_start")
    variant_totals = (
        metrics.with_variant(rides)
        .groupBy(month, "variant")
        .agg(*metrics.ride_agg_exprs())
    )
    monthly_fare = F.max(when(col("variant") == OVERALL, col("fare"))).over(
        Window.partitionBy("month_start")
    )
    return metrics.with_overall_variant(variant_totals, "month_start").withColumns(
        {
            "fare_per_km": fare_per_km("fare", "distance"),
            "fare_share": try_divide(col("fare").cast("double"), monthly_fare),
        }
    )
