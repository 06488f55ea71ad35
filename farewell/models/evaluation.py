"""Classifier evaluation. ``predictions`` contains the true ``churn_status`` and the model's ``probability``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from farewell.functions.measures import safe_divide, total
from farewell.functions.rows import explode_rows
from farewell.models.decision import LABEL, ChurnModel, predicted_label
from farewell.operators.features import FEATURES, unpivot_features
from farewell.operators.ranks import compute_medians

CLASSES = (0, 1)
_OUTCOMES = [(actual, pred) for actual in CLASSES for pred in CLASSES]


def class_report(predictions: DataFrame) -> DataFrame:
    """Return one row per class with its confusion matrix counts, precision, recall, F1 and the overall accuracy."""
    confusion_matrix = predictions.withColumn(
        "predicted", predicted_label()
    ).selectExpr(
        *(
            f"count_if({LABEL} = {actual} AND predicted = {pred}) AS n_{actual}_{pred}"
            for actual, pred in _OUTCOMES
        )
    )

    def build_class_metrics(label: int) -> dict[str, object]:
        true_positives = col(f"n_{label}_{label}")
        support = expr(f"n_{label}_0 + n_{label}_1")
        n_predicted = expr(f"n_0_{label} + n_1_{label}")
        return {
            "class_label": label,
            "support": support,
            **{f"predicted_{pred}": col(f"n_{label}_{pred}") for pred in CLASSES},
            "precision": safe_divide(true_positives, n_predicted),
            "recall": safe_divide(true_positives, support),
            "f1": safe_divide(2 * true_positives, support + n_predicted),
            "accuracy": safe_divide(
                expr("n_0_0 + n_1_1"), expr("n_0_0 + n_0_1 + n_1_0 + n_1_1")
            ),
        }

    return confusion_matrix.select(explode_rows(map(build_class_metrics, CLASSES)))


def threshold_curve(predictions: DataFrame) -> DataFrame:
    """Compute flagged counts, precision, recall and false positive rate at each whole-percent threshold.

    Examples are pre-aggregated by the highest threshold they exceed, so only the counts are exploded per threshold.
    """
    nearest_pct = F.round(col("probability") * 100).cast("int")
    max_exceeded_pct = when(
        col("probability") > nearest_pct / 100, nearest_pct
    ).otherwise(nearest_pct - 1)
    # A null placeholder row keeps every threshold in the result when the input is empty.
    placeholder = predictions.sparkSession.sql("SELECT NULL, NULL")
    counts = (
        predictions.select(max_exceeded_pct.alias("highest"), LABEL)
        .union(placeholder)
        .groupBy("highest")
        .agg(
            expr(f"count_if({LABEL} = 1) AS leavers"),
            expr(f"count_if({LABEL} = 0) AS stayers"),
        )
        .withColumn("threshold_pct", expr("explode(sequence(0, 100))"))
    )
    is_flagged = col("highest") >= col("threshold_pct")
    true_positives, false_positives = (
        total(when(is_flagged, col(name))) for name in ("leavers", "stayers")
    )
    return counts.groupBy("threshold_pct").agg(
        (true_positives + false_positives).alias("flagged"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision"
        ),
        safe_divide(true_positives, F.sum("leavers")).alias("recall"),
        safe_divide(false_positives, F.sum("stayers")).alias("false_positive_rate"),
    )


def feature_importance(examples: DataFrame, model: ChurnModel) -> DataFrame:
    """Ablate each feature by setting it to its median, and report the log loss and number of flipped predictions."""
    medians = compute_medians(unpivot_features(examples), ["feature"], "value").take(
        len(FEATURES)
    )
    baselines = dict.fromkeys(FEATURES, 0.0) | {
        row.feature: row.lower_median for row in medians
    }
    ablated = (
        model.with_probability(examples)
        .withColumnRenamed("probability", "base")
        .select(
            "*",
            explode_rows(
                {"feature": name, "neutral_value": value}
                for name, value in baselines.items()
            ),
        )
        .withColumns(
            {
                name: expr(f"if(feature = '{name}', neutral_value, {name})")
                for name in FEATURES
            }
        )
    )
    ablated_predictions = model.with_probability(ablated).withColumnRenamed(
        "probability", "without"
    )
    return ablated_predictions.groupBy("feature", "neutral_value").agg(
        _log_loss("base").alias("base_loss"),
        _log_loss("without").alias("loss_without"),
        total(
            (predicted_label("base") != predicted_label("without")).cast("long")
        ).alias("flipped"),
    )


def _log_loss(probability_col: str) -> Column:
    return expr(f"avg(-ln(if({LABEL} = 1, {probability_col}, 1 - {probability_col})))")
