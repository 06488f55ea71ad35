"""Rider retention metrics: churn labels, cohort retention, activation lag and survival curves."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lit,
    product,
    sequence,
    trunc,
    when,
)

from farewell.functions.periods import Period
from farewell.functions.time import (
    HOUR,
    elapsed_days,
    elapsed_seconds,
    ist_day,
    timestamp_literal,
)
from farewell.operators import extracts, timelines
from farewell.operators.activity import with_city_id
from farewell.operators.ranks import compute_medians


def build_churn_labels(bookings: DataFrame, cutoff: datetime) -> DataFrame:
    """Label riders who rode before the cutoff. ``churn_status`` is 1 if they had no ride in the 30 days from it."""
    ridden_at = col("booking_created_at")
    is_before_cutoff = ridden_at < timestamp_literal(cutoff)
    return (
        extracts.completed_bookings(
            bookings, Period(end=cutoff + timelines.LAPSE_THRESHOLD)
        )
        .groupBy("rider_id")
        .agg(
            F.max(when(is_before_cutoff, ridden_at)).alias("last_ride_date"),
            bool_and(is_before_cutoff).cast("int").alias("churn_status"),
        )
        .filter("last_ride_date IS NOT NULL")
    )


def compute_cohort_retention(
    new_riders: DataFrame, completed_bookings: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the fraction of each weekly registration cohort that rode in each week, through the last full week."""
    cohort_riders = new_riders.select(
        "rider_id", trunc(ist_day("registered_on"), "week").alias("cohort_week")
    )
    week = trunc(ist_day("booking_created_at"), "week")
    ride_weeks = completed_bookings.select("rider_id", week.alias("week")).distinct()
    active_counts = (
        cohort_riders.join(ride_weeks, "rider_id")
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_riders"))
    )
    full_weeks = (
        datediff(trunc(ist_day(timestamp_literal(as_of)), "week"), "cohort_week") / 7
    ).cast("int")
    week_spine = (
        cohort_riders.groupBy("cohort_week")
        .agg(count("*").alias("cohort_size"))
        .filter(full_weeks > 0)
        .withColumn("week_no", explode(sequence(lit(0), full_weeks - 1)))
    )
    weekly_counts = week_spine.join(
        active_counts, ["cohort_week", "week_no"], "left"
    ).fillna({"active_riders": 0})
    return weekly_counts.withColumn(
        "retention", col("active_riders") / col("cohort_size")
    )


def compute_activation_lag(
    new_riders: DataFrame, searches: DataFrame, completed_bookings: DataFrame
) -> DataFrame:
    """Count new riders who searched and rode per city, with the exact median hours to first search and first ride."""
    first_searches = searches.groupBy("rider_id").agg(
        F.min("created_at").alias("search")
    )
    first_rides = completed_bookings.groupBy("rider_id").agg(
        F.min("booking_created_at").alias("ride")
    )
    lags = (
        with_city_id(new_riders)
        .join(first_searches, "rider_id", "left")
        .join(first_rides, "rider_id", "left")
        .withColumn("registration", col("registered_on"))
        .unpivot(
            ["city_id", "registered_on"],
            ["registration", "search", "ride"],
            "step",
            "reached_at",
        )
        .withColumn(
            "hours",
            elapsed_seconds("registered_on", "reached_at") / HOUR.total_seconds(),
        )
    )
    step_by_metric = {"riders": "registration", "searched": "search", "rode": "ride"}
    return (
        compute_medians(lags, ["city_id", "step"], "hours")
        .groupBy("city_id")
        .agg(
            *(
                expr(f"sum(if(step = '{step}', n_values, 0)) AS {name}")
                for name, step in step_by_metric.items()
            ),
            expr("max(if(step = 'search', median, NULL)) AS median_hours_to_search"),
            expr("max(if(step = 'ride', median, NULL)) AS median_hours_to_ride"),
        )
    )


def compute_survival_curve(
    completed_bookings: DataFrame, riders: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute Kaplan-Meier survival per city by days since the first ride, treating a 30-day lapse as churn."""
    spans = timelines.compute_ride_spans(
        completed_bookings.filter(Period(end=as_of).contains("booking_created_at"))
    )
    churned_at = F.min(when(timelines.has_lapsed(as_of), col("lapsed_at")))
    lifetimes = (
        timelines.with_lapses(spans)
        .groupBy("rider_id")
        .agg(
            elapsed_days(
                F.min("first_ride_date"), coalesce(churned_at, timestamp_literal(as_of))
            ).alias("day_no"),
            churned_at.isNotNull().alias("has_churned"),
        )
    )
    event_counts = (
        with_city_id(lifetimes.join(riders, "rider_id", "left"))
        .groupBy("city_id", "day_no")
        .agg(
            count_if("has_churned").alias("churned"),
            count_if(~col("has_churned")).alias("censored"),
        )
    )
    city_window = Window.partitionBy("city_id")
    at_risk = F.sum(col("churned") + col("censored")).over(
        city_window.orderBy(desc("day_no"))
    )
    survival = product(1 - col("churned") / col("at_risk")).over(
        city_window.orderBy("day_no")
    )
    risk_table = event_counts.select(
        "city_id", "day_no", at_risk.alias("at_risk"), "churned", "censored"
    )
    return risk_table.withColumn("survival", survival)
