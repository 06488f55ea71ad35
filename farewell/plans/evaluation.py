"""Evaluate the saved model against labelled data, and monitor its features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farewell import settings
from farewell.models import diagnostics, evaluation
from farewell.models.saved import ModelOptions
from farewell.operators import features
from farewell.plans import inputs
from farewell.plans.profiles import merge_profiles
from farewell.session import checkpoint


def classification_report(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
) -> DataFrame:
    """Compute the saved model's confusion matrix, accuracy, precision, recall and F1 on the labelled riders."""
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    return evaluation.class_report(
        model.with_probability(inputs.read_examples(spark, data_dir, profile_path))
    )


def threshold_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
) -> DataFrame:
    """Compute the saved model's classification metrics on labelled riders at each threshold from 0 to 100 percent."""
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    return evaluation.threshold_curve(
        model.with_probability(inputs.read_examples(spark, data_dir, profile_path))
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
) -> DataFrame:
    """Measure feature importance by ablation: the saved model's loss with each feature held constant in turn."""
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    return evaluation.feature_importance(
        checkpoint(inputs.read_examples(spark, data_dir, profile_path)), model
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, *, profile_path: str | None = None
) -> DataFrame:
    """Compute pairwise correlations among the features and the churn label."""
    return diagnostics.compute_correlations(
        inputs.read_examples(spark, data_dir, profile_path)
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    since: datetime = settings.SINCE,
    cancellations_since: datetime = settings.CANCELLATIONS_SINCE,
    as_of: datetime = settings.AS_OF,
) -> DataFrame:
    """Measure the drift in each feature's distribution after merging the batch. Large drift calls for retraining."""
    merged_profiles = merge_profiles(
        spark,
        data_dir,
        profile_path=profile_path,
        since=since,
        cancellations_since=cancellations_since,
        as_of=as_of,
    )
    return diagnostics.compute_feature_drift(
        inputs.read_model_inputs(spark, data_dir, profile_path),
        features.model_inputs(merged_profiles),
    )
