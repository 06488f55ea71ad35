"""Exact Shapley values of the nine features, for any churn model.

The value of a feature coalition is the predicted probability with its features at the rider's actual values and the
rest at their baselines. A Shapley value is a weighted sum over all 512 coalitions, so each rider's coalitions are
generated, scored and summed within one task, and only the sums are shuffled.
"""

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, getbit, lit, sequence, when

from farewell.functions.rows import explode_rows
from farewell.models.decision import ChurnModel
from farewell.operators.features import FEATURES, unpivot_features
from farewell.operators.ranks import compute_medians
from farewell.session import checkpoint

# Fraction of permutations in which a feature directly follows a given coalition, indexed by coalition size.
_SHAPLEY_WEIGHTS = [
    1 / (len(FEATURES) * comb(len(FEATURES) - 1, size)) for size in range(len(FEATURES))
]
_ALL_FEATURES_MASK = 2 ** len(FEATURES) - 1


def shapley_values(df: DataFrame, model: ChurnModel) -> DataFrame:
    """Return one row per rider and feature. The baseline (``neutral_value``) is the lower median over ``df``."""
    riders = checkpoint(
        df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    medians = compute_medians(unpivot_features(riders), ["feature"], "value").select(
        "feature", "lower_median"
    )
    baselines = dict.fromkeys(FEATURES, 0.0) | dict(medians.take(len(FEATURES)))

    in_coalition = {
        name: getbit("members", lit(bit)) == 1 for bit, name in enumerate(FEATURES)
    }
    coalitions = riders.withColumn(
        "members", explode(sequence(lit(0), lit(_ALL_FEATURES_MASK)))
    ).withColumns(
        {
            name: when(in_coalition[name], col(name).cast("double")).otherwise(
                baselines[name]
            )
            for name in FEATURES
        }
    )
    size_weights = lit(_SHAPLEY_WEIGHTS)
    size = bit_count("members")
    probability = col("probability")
    weights = {
        name: when(in_coalition[name], size_weights[size - 1]).otherwise(
            -size_weights[size]
        )
        for name in FEATURES
    }
    is_full_coalition = col("members") == _ALL_FEATURES_MASK
    contributions = (
        model.with_probability(coalitions)
        .groupBy("rider_id")
        .agg(
            *(
                F.sum(weights[name] * probability).alias(f"by_{name}")
                for name in FEATURES
            ),
            *(
                F.max(when(is_full_coalition, col(name))).alias(name)
                for name in (*FEATURES, "probability")
            ),
            F.max(when(size == 0, probability)).alias("base_probability"),
        )
    )
    feature_rows = explode_rows(
        {
            "feature": name,
            "feature_value": col(name),
            "neutral_value": value,
            "contribution": col(f"by_{name}"),
        }
        for name, value in baselines.items()
    )
    return contributions.select(
        "rider_id", feature_rows, "base_probability", "probability"
    )
