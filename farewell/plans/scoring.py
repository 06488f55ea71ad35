"""Score riders with the saved churn model, and report on the scores.

Profiles are read from ``person_meta`` unless ``profile_path`` points elsewhere, such as a merge job's output table.
The model is read from ``churn_model_tree`` unless ``model_path`` points to another tree table, a pipeline saved by a
training job, or a pickled scikit-learn classifier.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farewell import settings
from farewell.models.decision import ChurnModel
from farewell.models.explanations import shapley_values
from farewell.models.saved import ModelOptions
from farewell.operators import features, risk
from farewell.plans import inputs
from farewell.schemas import PREDICTIONS_SCHEMA
from farewell.session import resolve_output_dir


def scoring_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Return stored riders who registered or searched recently, with the source columns for their features."""

    def select_candidates(profiles: DataFrame) -> DataFrame:
        return features.filter_candidates(profiles, active_since).select(
            "rider_id", *features.PROFILE_INPUTS
        )

    return inputs.transform_stored_profiles(
        spark, data_dir, profile_path, select_candidates
    )


def churn_features(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Compute the nine model features for every scorable stored rider, flagging those who were recently active."""
    candidate_flag = features.is_candidate(active_since).alias("is_candidate")
    return inputs.transform_stored_profiles(
        spark,
        data_dir,
        profile_path,
        lambda df: features.model_inputs(df, candidate_flag),
    )


def model_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Return the exact rows passed to the model for scoring: the nine features of recently active riders."""
    return inputs.transform_stored_profiles(
        spark, data_dir, profile_path, lambda df: build_scoring_inputs(df, active_since)
    )


def unscorable_riders(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Return stored riders excluded from scoring for having no recent activity, no rides or an infinite ratio."""
    return inputs.transform_stored_profiles(
        spark,
        data_dir,
        profile_path,
        lambda df: features.find_unscorable_riders(df, active_since),
    )


def build_scoring_inputs(
    profiles: DataFrame, active_since: datetime, *also: str
) -> DataFrame:
    """Build model inputs for recently active riders, passing through the extra profile columns in ``also``."""
    return features.model_inputs(
        features.filter_candidates(profiles, active_since), *also
    )


def score_profiles(
    profiles: DataFrame, model: ChurnModel, active_since: datetime
) -> DataFrame:
    """Predict churn for each eligible profile row without a shuffle."""
    return model.predict(build_scoring_inputs(profiles, active_since)).select(
        PREDICTIONS_SCHEMA.names
    )


def score_riders(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Return the saved model's churn probability and label for each recently active rider, without writing output.

    A pickled classifier configured with a ``churn_label`` also returns its own ``label`` as a string.
    """
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    scores = model.predict(
        model_inputs(
            spark, data_dir, profile_path=profile_path, active_since=active_since
        )
    )
    return scores.select(
        *PREDICTIONS_SCHEMA.names, *{"label"}.intersection(scores.columns)
    )


def churn_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Score the recently active riders with the saved model, and store the result as ``<output_dir>/predictions``."""
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    scoring_inputs = model_inputs(
        spark, data_dir, profile_path=profile_path, active_since=active_since
    )
    return write_predictions(model.predict(scoring_inputs), output_dir)


def write_predictions(scores: DataFrame, output_dir: str | None) -> DataFrame:
    """Make ``scores`` the whole of ``<output_dir>/predictions``, unless they are already, and return them as stored."""
    spark = scores.sparkSession
    return inputs.get_predictions_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/predictions"
    ).publish(scores)


def churn_score_explanations(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Compute per-feature Shapley values for each rider's score, so retention offers can target the cause."""
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    return shapley_values(
        model_inputs(
            spark, data_dir, profile_path=profile_path, active_since=active_since
        ),
        model,
    )


def churn_risk_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Aggregate predicted churn and the total fare paid by predicted churners, by city, merchant and gender."""
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    scores = model.predict(
        _read_inputs_with_fare(spark, data_dir, profile_path, active_since)
    )
    return risk.aggregate_risk_by_segment(scores, inputs.read_riders(spark, data_dir))


def top_at_risk_riders(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    model_path: str | None = None,
    model_options: ModelOptions = ModelOptions(),
    per_city: int = risk.CAMPAIGN_SIZE,
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Select each city's highest-paying predicted churners for a retention campaign."""
    model = inputs.read_saved_model(spark, data_dir, model_path, model_options)
    scores = model.predict(
        _read_inputs_with_fare(spark, data_dir, profile_path, active_since)
    )
    return risk.select_campaign_riders(
        scores, inputs.read_riders(spark, data_dir), per_city
    )


def _read_inputs_with_fare(
    spark: SparkSession, data_dir: str, path: str | None, since: datetime
) -> DataFrame:
    return inputs.transform_stored_profiles(
        spark,
        data_dir,
        path,
        lambda df: build_scoring_inputs(df, since, "total_fair_paid"),
    )
