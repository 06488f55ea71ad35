"""Mergeable quantile sketches stored as tables of logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a set of (keys, ``bucket``, ``n``) rows. Merging sums the counts, so it is exact and order-independent:
partial sketches per task, source or day give the same quantiles as a single sketch of all the data. Sketch size depends
on the value range rather than the row count, so a hot key costs no more than any other.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.0025
# Values below this, including zero, are clamped to the lowest bucket.
RESOLUTION = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a quantile sketch of a non-negative column for each group. Nulls are ignored."""
    bucket = ceil(
        log(greatest(col(value_col), lit(RESOLUTION))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total count ``n`` and one named quantile column per entry in ``probabilities``.

    Each quantile estimates the smallest value with at least the given fraction of values at or below it.
    """
    window = Window.partitionBy(*keys)
    cumulative_counts = sketches.withColumns(
        {
            "through": F.sum("n").over(window.orderBy("bucket")),
            "n": F.sum("n").over(window),
        }
    )
    bucket_value = F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR)
    return cumulative_counts.groupBy(*keys, "n").agg(
        *(
            F.min(when(col("through") >= p * col("n"), bucket_value)).alias(name)
            for name, p in probabilities.items()
        )
    )
