"""Churn risk summaries and retention campaign lists. ``scored`` holds predictions and ``total_fair_paid``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, avg, col, count, count_if, desc, when, zeroifnull

from farewell.functions.codes import OVERALL, coalesce_unknown
from farewell.functions.measures import sum_money
from farewell.functions.rows import explode_rows
from farewell.operators.ranks import top_n_per_group
from farewell.schemas import MONEY

DIMENSIONS = {"city": "mocid", "merchant": "mid", "gender": "gender"}
CAMPAIGN_SIZE = 100


def aggregate_risk_by_segment(scored: DataFrame, riders: DataFrame) -> DataFrame:
    """Aggregate predicted churn and fare at risk for each city, merchant and gender, and overall."""
    segments = [
        {"dimension": name, "segment": coalesce_unknown(column)}
        for name, column in DIMENSIONS.items()
    ]
    is_predicted_churner = col("churn_status") == 1
    return (
        scored.join(riders, "rider_id", "left")
        .select(
            "*", explode_rows([*segments, {"dimension": OVERALL, "segment": OVERALL}])
        )
        .groupBy("dimension", "segment")
        .agg(
            count("*").alias("riders"),
            count_if(is_predicted_churner).alias("churners"),
            avg("probability").alias("mean_probability"),
            sum_money(when(is_predicted_churner, col("total_fair_paid"))).alias(
                "fare_at_risk"
            ),
        )
    )


def select_campaign_riders(
    scored: DataFrame, riders: DataFrame, size: int = CAMPAIGN_SIZE
) -> DataFrame:
    """Select each city's top ``size`` predicted churners by total fare paid."""
    churners = (
        scored.filter("churn_status = 1")
        .join(riders, "rider_id", "left")
        .select(
            coalesce_unknown("mocid").alias("city_id"),
            "rider_id",
            zeroifnull("total_fair_paid").cast(MONEY).alias("total_fair_paid"),
            "probability",
        )
    )
    ranked = top_n_per_group(
        churners,
        "city_id",
        [desc("total_fair_paid"), asc("rider_id")],
        size,
        "risk_rank",
    )
    return ranked.select(
        "city_id", "risk_rank", "rider_id", "total_fair_paid", "probability"
    )
