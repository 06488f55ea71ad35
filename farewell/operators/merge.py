"""Merge an incremental batch into the lifetime profiles. Both inputs must have one row per rider."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from farewell.functions.time import elapsed_days
from farewell.operators.metrics import EARLY_DAYS
from farewell.schemas import (
    ADDITIVE_METRIC_TYPES,
    BOOKING_GAP_COLUMN,
    EARLY_RIDES_COLUMN,
    FIRST_DATE_COLUMNS,
    LAST_DATE_COLUMNS,
    PROFILE_SCHEMA,
)

# ``may_raise`` predicates, which control when a batch may increase the stored early ride count.
# The first applies to a single merge, the second to a sequence of batches.
IN_EARLY_PERIOD_SQL = f"days_since_reg <= {EARLY_DAYS}"
HAS_EARLY_RIDE_SQL = "has_early_ride"

# Merge expression per column. All ignore nulls, so a rider present on only one side keeps that side's values.
_MERGE_RULES = {
    **{
        name: f"coalesce(stored.{name}, batch.{name})"
        for name in ("rider_id", "registered_on", BOOKING_GAP_COLUMN)
    },
    **{name: f"least(stored.{name}, batch.{name})" for name in FIRST_DATE_COLUMNS},
    **{name: f"greatest(stored.{name}, batch.{name})" for name in LAST_DATE_COLUMNS},
    **{
        name: f"coalesce(CAST(stored.{name} + batch.{name} AS {dtype.simpleString()}), stored.{name}, batch.{name})"
        for name, dtype in ADDITIVE_METRIC_TYPES.items()
    },
}

# Profile columns shown in the merge preview, keyed by alias.
_PREVIEW_COLUMNS = {
    "searches": "total_searches",
    "bookings": "total_bookings",
    "early_rides": EARLY_RIDES_COLUMN,
    "last_ride": "last_ride_date",
}


def deduplicate_profiles(stored: DataFrame) -> DataFrame:
    """Deduplicate profiles by ``rider_id``, assuming all rows for a rider are identical.

    Spark also applies the window limit before the shuffle, and leaves the rows sorted for the downstream join.
    ``dropDuplicates`` would need one aggregate per column, generating code too large for the JVM to compile.
    """
    row_number = F.row_number().over(Window.partitionBy("rider_id").orderBy("rider_id"))
    return stored.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def profile_pairs(stored: DataFrame, batch: DataFrame, how: str) -> DataFrame:
    """Join the profiles on ``rider_id``, aliasing the two sides as ``stored`` and ``batch``."""
    return stored.alias("stored").join(
        batch.alias("batch"), expr("stored.rider_id = batch.rider_id"), how
    )


def profiles_to_update(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored profiles of riders present in the batch."""
    return stored.join(batch.select("rider_id"), "rider_id", "left_semi")


def merge_profiles(
    stored: DataFrame, batch: DataFrame, may_raise: str = IN_EARLY_PERIOD_SQL
) -> DataFrame:
    """Merge profiles with a full outer join, recomputing the booking gap for matched riders."""
    return _apply_merge_rules(profile_pairs(stored, batch, "full"), may_raise)


def profiles_to_upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the ``merge_profiles`` rows for riders in the batch, the only rows an upsert needs to write."""
    return _apply_merge_rules(
        profile_pairs(stored, batch, "right"), IN_EARLY_PERIOD_SQL
    )


def with_merge_action(stored: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compare each profile with its stored row and add an ``action`` column: insert, update or keep."""
    is_unchanged = " AND ".join(
        f"stored.{name} <=> batch.{name}" for name in PROFILE_SCHEMA.names
    )
    action_sql = f"CASE WHEN stored.rider_id IS NULL THEN 'insert' WHEN {is_unchanged} THEN 'keep' ELSE 'update' END"
    return profile_pairs(stored, profiles, "right").selectExpr(
        "batch.*", f"{action_sql} AS action"
    )


def filter_new_or_changed_profiles(stored: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return profiles that are new or differ from their stored row."""
    return with_merge_action(stored, profiles).filter("action <> 'keep'").drop("action")


def profiles_after_each_batch(
    stored: DataFrame, batches: DataFrame, may_raise: str
) -> DataFrame:
    """Return a profile snapshot for each ``batch_no`` a rider appears in, as if batches were merged sequentially.

    Cumulative aggregates are computed per rider first, so the stored profiles are read once for all batches.
    """
    window_sql = (
        "OVER (PARTITION BY rider_id ORDER BY batch_no ROWS UNBOUNDED PRECEDING)"
    )
    # Counts never decrease, so the latest one satisfying ``may_raise`` is the maximum. If none does, use the first.
    max_early_rides = f"max(if({may_raise}, {EARLY_RIDES_COLUMN}, NULL)) {window_sql}"
    cumulative_df = batches.selectExpr(
        "rider_id",
        "batch_no",
        "registered_on",
        *(f"min({name}) {window_sql} AS {name}" for name in FIRST_DATE_COLUMNS),
        *(f"max({name}) {window_sql} AS {name}" for name in LAST_DATE_COLUMNS),
        *(
            f"CAST(sum({name}) {window_sql} AS {dtype.simpleString()}) AS {name}"
            for name, dtype in ADDITIVE_METRIC_TYPES.items()
        ),
        f"coalesce({max_early_rides}, first({EARLY_RIDES_COLUMN}) {window_sql}) AS {EARLY_RIDES_COLUMN}",
        f"{max_early_rides} IS NOT NULL AS was_raised",
    ).withColumn(BOOKING_GAP_COLUMN, _booking_gap())
    return _apply_merge_rules(
        profile_pairs(stored, cumulative_df, "right"), "was_raised", "batch_no"
    )


def profiles_after_only_batch(
    stored: DataFrame, batch: DataFrame, may_raise: str
) -> DataFrame:
    """Compute ``profiles_after_each_batch`` for a single ``batch_no``, skipping the cumulative aggregation."""
    return _apply_merge_rules(
        profile_pairs(
            stored, batch.withColumn(BOOKING_GAP_COLUMN, _booking_gap()), "right"
        ),
        may_raise,
        "batch_no",
    )


def preview_merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the merge action (insert or update) and the stored and batch values for each rider in the batch."""
    return profile_pairs(stored, batch, "right").selectExpr(
        "batch.rider_id",
        "if(stored.rider_id IS NULL, 'insert', 'update') AS action",
        *(
            f"{side}.{name} AS {side}_{alias}"
            for alias, name in _PREVIEW_COLUMNS.items()
            for side in ("stored", "batch")
        ),
        f"coalesce({IN_EARLY_PERIOD_SQL}, false) AS in_first_30_days",
    )


def _booking_gap() -> Column:
    return elapsed_days("first_booking_date", "last_booking_date")


def _apply_merge_rules(joined: DataFrame, may_raise: str, *also: str) -> DataFrame:
    early_counts = f"stored.{EARLY_RIDES_COLUMN}, batch.{EARLY_RIDES_COLUMN}"
    rules = _MERGE_RULES | {
        EARLY_RIDES_COLUMN: f"if({may_raise}, greatest({early_counts}), coalesce({early_counts}))"
    }
    merge_exprs = [f"{rules[name]} AS {name}" for name in PROFILE_SCHEMA.names]
    merged = joined.selectExpr(
        *merge_exprs, *also, "stored.rider_id = batch.rider_id AS on_both"
    )
    booking_gap = when(col("on_both"), _booking_gap()).otherwise(
        col(BOOKING_GAP_COLUMN)
    )
    return merged.withColumn(BOOKING_GAP_COLUMN, booking_gap).drop("on_both")
