"""Bounded-size sketches for metrics whose exact computation would require storing every ID or value.

HyperLogLog sketches are idempotent: adding an ID twice or merging a sketch twice has no further effect. Overlapping
extracts can therefore be combined, whereas summing stored counts would double-count the overlap.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    size,
    when,
    window,
)

from farewell.functions.codes import coalesce_unknown
from farewell.functions.measures import fare_per_km
from farewell.functions.time import EPOCH, ist_day
from farewell.operators.extracts import drop_anonymous_rows

# 2**14 registers give a standard error of 0.8% in at most 16 KB. A sketch of a few IDs takes a few dozen bytes.
HLL_LG_CONFIG_K = 14
ACTIVE_WINDOW_DAYS = (1, 7, 40)
EXTRACT_LENGTH = timedelta(days=40)
EXTRACT_STEP = timedelta(days=30)
PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
HEAVY_HITTER_MIN_SHARE = 0.01


def merge_sketches(
    existing: DataFrame, updates: DataFrame, keys: list[str]
) -> DataFrame:
    """Merge each sketch in ``updates`` with the existing sketch for its keys, returning only the updated keys."""
    combined = existing.join(updates, keys, "left_semi").unionByName(updates)
    return combined.groupBy(keys).agg(hll_union_agg("sketch").alias("sketch"))


def build_daily_rider_sketches(events: DataFrame) -> DataFrame:
    """Build one sketch of active riders per IST day."""
    events_by_day = drop_anonymous_rows(events).groupBy(
        ist_day("created_at").alias("ist_day")
    )
    return events_by_day.agg(
        hll_sketch_agg("rider_id", HLL_LG_CONFIG_K).alias("sketch")
    )


def active_riders(
    daily_sketches: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct riders over the trailing windows ending on each day that has a sketch."""
    age = col("age")
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("ist_day", age).alias("ist_day"))
        .agg(
            F.min(age).alias("age"),
            *(
                _estimate_distinct_count(when(age < days, col("sketch"))).alias(
                    f"riders_{days}d"
                )
                for days in window_days
            ),
        )
        .filter(age == 0)
        .drop("age")
    )


def build_search_sketches(searches: DataFrame, anchor: datetime) -> DataFrame:
    """Build a search ID sketch per rider and 40-day extract. Extracts start every 30 days, aligned to ``anchor``."""
    offset = (anchor - EPOCH) % EXTRACT_STEP
    duration, slide, start_offset = (
        f"{span.total_seconds():f} seconds"
        for span in (EXTRACT_LENGTH, EXTRACT_STEP, offset)
    )
    return (
        drop_anonymous_rows(searches)
        .groupBy(
            "rider_id",
            window("created_at", duration, slide, start_offset)["start"].alias(
                "batch_start"
            ),
        )
        .agg(hll_sketch_agg("bap_sr_id", HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_lifetime_searches(extract_sketches: DataFrame) -> DataFrame:
    """Count each rider's extracts and estimate the distinct searches across them."""
    return extract_sketches.groupBy("rider_id").agg(
        size(collect_set("batch_start")).cast("long").alias("batches"),
        _estimate_distinct_count(col("sketch")).alias("total_searches"),
    )


def estimate_fare_quantiles(
    rides: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of fare, distance and fare per kilometre for each vehicle variant."""
    measures = rides.select(
        coalesce_unknown("vehicle_variant").alias("vehicle_variant"),
        col("total_fare").cast("double").alias("fare"),
        col("chargeable_distance").alias("distance"),
        when(
            col("chargeable_distance") > 0,
            fare_per_km("total_fare", "chargeable_distance"),
        ).alias("fare_per_km"),
    )
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        measures.unpivot("vehicle_variant", None, "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("vehicle_variant", "measure")
        .agg(
            count("*").alias("n_values"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("pct", "estimate"))
        .select("vehicle_variant", "measure", "pct", "n_values", "estimate")
    )


def find_heavy_searchers(
    searches: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find riders who account for at least ``min_share`` of an IST day's search rows.

    Counts are exact. Partial aggregation collapses a heavy hitter's rows before the shuffle, which keeps them cheap.
    """
    counts = (
        drop_anonymous_rows(searches)
        .groupBy(ist_day("created_at").alias("ist_day"), "rider_id")
        .count()
    )
    # Safe to broadcast: there is one row per calendar day regardless of data volume.
    daily_totals = broadcast(
        counts.groupBy("ist_day").agg(F.sum("count").alias("day_rows"))
    )
    heavy_hitters = counts.join(daily_totals, "ist_day").filter(
        col("count") / col("day_rows") >= min_share
    )
    return heavy_hitters.select(
        "ist_day", "rider_id", "day_rows", col("count").alias("estimated_rows")
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
