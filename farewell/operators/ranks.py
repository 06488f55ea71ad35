"""Exact order statistics for groups that are too large for a single task, such as the largest city."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    zeroifnull,
)

from farewell.operators.skew import get_num_salts
from farewell.session import checkpoint


def with_running_totals(
    counts: DataFrame, keys: Sequence[str], order_col: str, weights: Sequence[str]
) -> DataFrame:
    """Add each weight column's per-group running total (``<weight>_through``) and group total (``<weight>_total``).

    ``counts`` has one row per group and ``order_col`` value, so it can be range-partitioned evenly regardless of ties
    in the source data. Running totals are computed per partition, then offset by the totals of preceding partitions.
    Range boundaries are sampled, so the checkpoint ensures that both steps see the same partitioning.
    """
    partitioned = checkpoint(
        counts.repartitionByRange(*keys, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .select(
            *keys,
            "_range",
            *(
                F.sum(weight).over(preceding_ranges).alias(f"_{weight}_before")
                for weight in weights
            ),
            *(
                F.sum(weight).over(group_window).alias(f"{weight}_total")
                for weight in weights
            ),
        )
    )
    range_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{weight}_through": zeroifnull(f"_{weight}_before")
        + F.sum(weight).over(range_window)
        for weight in weights
    }
    temp_cols = ["_range", *(f"_{weight}_before" for weight in weights)]
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumns(running_totals)
        .drop(*temp_cols)
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``n_values``, ``lower_median`` and the interpolated ``median`` for each group with non-null keys."""
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n"))
    )
    lower = F.min(when(expr("2 * n_through >= n_total"), col(value_col)))
    upper = F.min(when(expr("2 * n_through > n_total"), col(value_col)))
    return (
        with_running_totals(counts, keys, value_col, ["n"])
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_values"),
            lower.alias("lower_median"),
            ((lower + upper) / 2).alias("median"),
        )
    )


def top_n_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in ``rank_col``. ``order_by`` must break all ties.

    Each group is first ranked in salted buckets, so only the top rows of each bucket are shuffled to a single task.
    """

    def select_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    return select_top_n(
        select_top_n(df, key, pmod(F.hash(*df.columns), lit(get_num_salts(df)))), key
    )
