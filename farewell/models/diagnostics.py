"""Feature correlations, and feature drift between two versions of the profile."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, try_divide

from farewell.models.decision import LABEL
from farewell.models.scaling import stddev_sql
from farewell.operators.features import FEATURES, unpivot_features
from farewell.operators.ranks import with_running_totals


def compute_correlations(examples: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and label in one pass. Constant columns yield null."""
    variables = sorted((*FEATURES, LABEL))
    pairs = list(combinations(variables, 2))
    moments = examples.selectExpr(
        "count(*) AS n_riders",
        *(f"{stddev_sql(name)} AS sd_{name}" for name in variables),
        *(f"covar_pop({a}, {b}) AS cov_{a}_{b}" for a, b in pairs),
    )
    stack_args = ", ".join(
        f"'{a}', '{b}', n_riders, try_divide(cov_{a}_{b}, sd_{a} * sd_{b})"
        for a, b in pairs
    )
    return moments.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (variable_a, variable_b, n_riders, correlation)"
    )


def compute_feature_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute each feature's count and mean in both datasets, and the exact Kolmogorov-Smirnov distance."""
    sides = ("before", "after")
    tagged = before.withColumn("side", lit("before")).unionByName(
        after.withColumn("side", lit("after"))
    )
    # Placeholder rows with a null side keep every feature in the result when both inputs are empty.
    feature_col = explode(lit(list(FEATURES))).alias("feature")
    placeholders = before.sparkSession.range(1, numPartitions=1).select(feature_col)
    counts = (
        unpivot_features(tagged, "side")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature", "value")
        .agg(*(expr(f"count_if(side = '{side}') AS {side}") for side in sides))
    )
    cdfs = [try_divide(f"{side}_through", f"{side}_total") for side in sides]
    return (
        with_running_totals(counts, ["feature"], "value", sides)
        .groupBy("feature")
        .agg(
            *(F.sum(side).alias(f"n_{side}") for side in sides),
            *(
                expr(f"try_divide(sum(value * {side}), sum({side})) AS mean_{side}")
                for side in sides
            ),
            F.max(F.abs(cdfs[0] - cdfs[1])).alias("max_cdf_gap"),
        )
    )
