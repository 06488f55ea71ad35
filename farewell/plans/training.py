"""Prepare training data, and fit churn models with MLlib."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from farewell import settings
from farewell.functions.periods import Period
from farewell.models import (
    baseline,
    evaluation,
    learners,
    scaling,
    segments,
    splits,
    stacking,
)
from farewell.models.decision import LABEL, predicted_label
from farewell.models.fitted import FittedModel
from farewell.models.learners import EnsembleConfig
from farewell.models.training_set import build_feature_assembler, training_set
from farewell.operators import features, retention
from farewell.operators.profile import build_profiles
from farewell.operators.timelines import LAPSE_THRESHOLD
from farewell.plans import inputs
from farewell.plans.profiles import merge_profiles
from farewell.plans.scoring import write_predictions
from farewell.session import checkpoint, resolve_output_dir, run_concurrently
from farewell.sources.files import require_absent
from farewell.sources.tables import read_table
from farewell.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

GRID_DEPTHS = (3, 5)


def churn_labels(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = settings.LABEL_CUTOFF
) -> DataFrame:
    """Label each rider who rode before the cutoff: 1 if they took no ride in the following 30 days, else 0."""
    return retention.build_churn_labels(read_table(spark, data_dir, "booking"), cutoff)


def point_in_time_examples(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = settings.LABEL_CUTOFF,
    since: datetime = settings.SINCE,
    cancellations_since: datetime = settings.CANCELLATIONS_SINCE,
) -> DataFrame:
    """Build training examples from the source tables, with only pre-cutoff features and post-cutoff labels."""
    recent_period = Period.after(since)
    activity = inputs.read_activity(
        spark, data_dir, Period(recent_period.start, cutoff)
    )
    features_at_cutoff = features.model_inputs(
        build_profiles(activity, recent_period, cancellations_since, as_of=cutoff)
    )
    return features_at_cutoff.join(
        churn_labels(spark, data_dir, cutoff=cutoff).select("rider_id", LABEL),
        "rider_id",
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the labelled riders and assign the rest to three folds, deterministically by rider id."""
    fold = when(splits.is_train(), splits.fold()).alias("fold")
    return read_table(spark, data_dir, "churn_label").select("*", splits.split(), fold)


def scaled_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
) -> DataFrame:
    """Standardize the features, and save their means and standard deviations in ``<output_dir>/scaling`` for reuse."""
    unscaled = inputs.read_model_inputs(spark, data_dir, profile_path)
    moments_table = VersionedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/scaling",
        scaling.MOMENTS_SCHEMA,
    )
    return scaling.Scaling.from_moments(
        moments_table.publish(scaling.feature_moments(unscaled))
    ).apply(unscaled)


def base_model_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    ensemble: EnsembleConfig = EnsembleConfig(),
) -> DataFrame:
    """Fit a random forest and boosted trees on the training split, and score all labelled riders with both."""
    examples = inputs.read_examples(spark, data_dir, profile_path)
    with training_set(examples.filter(splits.is_train())) as training:
        model = learners.fit_pipeline(training.rows, ensemble.learners)
    return model.transform(examples).select(
        "rider_id", LABEL, splits.split(), *ensemble.probabilities()
    )


def out_of_fold_probabilities(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    ensemble: EnsembleConfig = EnsembleConfig(),
) -> DataFrame:
    """Return out-of-fold random forest and boosted tree probabilities for every labelled rider."""
    with training_set(inputs.read_examples(spark, data_dir, profile_path)) as training:
        scored = learners.predict_out_of_fold(
            build_feature_assembler().transform(training.rows), ensemble.learners
        )
        return checkpoint(
            scored.select("rider_id", LABEL, "fold", *ensemble.probabilities())
        )


def model_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    ensemble: EnsembleConfig = EnsembleConfig(),
) -> DataFrame:
    """Cross-validate both tree learners at two depths, then refit the best and save it as ``<output_dir>/model``."""
    model_path = require_absent(spark, f"{resolve_output_dir(spark, output_dir)}/model")
    with training_set(inputs.read_examples(spark, data_dir, profile_path)) as training:
        grid = ensemble.at_depths(*GRID_DEPTHS)
        scores = checkpoint(learners.cross_validate(training.rows, grid))
        best = learners.select_best_learner(scores, grid)
        learners.fit_pipeline(training.rows, [best]).save(model_path)
    return scores.withColumn(
        "is_best", (col("learner") == best.kind) & (col("max_depth") == best.max_depth)
    )


def stacked_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    label_path: str | None = None,
    model_path: str | None = None,
    ensemble: EnsembleConfig = EnsembleConfig(),
) -> DataFrame:
    """Fit the stacked classifier on the training split, save it, and score all labelled riders with it.

    The model is saved to ``model_path``, which defaults to ``<output_dir>/model``. Its accuracy and confusion matrix
    on the test split are logged and written to ``<output_dir>/test_report``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    model_path = require_absent(spark, model_path or f"{base_dir}/model")
    examples = inputs.read_examples(spark, data_dir, profile_path, label_path)
    model = stacking.fit_stacked_ensemble(examples.filter(splits.is_train()), ensemble)
    scored = model.with_probability(examples).select(
        "rider_id", LABEL, splits.split(), "probability"
    )
    run_concurrently(
        spark,
        lambda: model.save(model_path),
        lambda: _write_test_report(
            evaluation.class_report(scored.filter("split = 'test'")),
            f"{base_dir}/test_report",
        ),
    )
    return scored.withColumn("predicted", predicted_label())


def retrained_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profile_path: str | None = None,
    ensemble: EnsembleConfig = EnsembleConfig(),
    since: datetime = settings.SINCE,
    cancellations_since: datetime = settings.CANCELLATIONS_SINCE,
    as_of: datetime = settings.AS_OF,
    active_since: datetime = settings.ACTIVE_SINCE,
) -> DataFrame:
    """Retrain the stacked ensemble on all labelled riders, and score the refreshed profiles with the saved model.

    Writes ``model`` and ``predictions`` to ``output_dir``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    model_path = require_absent(spark, f"{base_dir}/model")

    def retrain_model() -> None:
        stacking.fit_stacked_ensemble(
            inputs.read_examples(spark, data_dir, profile_path), ensemble
        ).save(model_path)

    def refresh_features() -> DataFrame:
        cutoffs = {
            "since": since,
            "cancellations_since": cancellations_since,
            "as_of": as_of,
        }
        merged_profiles = merge_profiles(
            spark, data_dir, profile_path=profile_path, **cutoffs
        )
        return checkpoint(
            features.model_inputs(
                features.filter_candidates(merged_profiles, active_since)
            )
        )

    _, candidate_features = run_concurrently(spark, retrain_model, refresh_features)
    return write_predictions(
        FittedModel.load(model_path).predict(candidate_features), base_dir
    )


def churn_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    ensemble: EnsembleConfig = EnsembleConfig(),
    cutoff: datetime = settings.LABEL_CUTOFF,
) -> DataFrame:
    """Run an out-of-time test: fit a random forest on examples 30 days before the cutoff, then score at the cutoff."""
    with training_set(
        point_in_time_examples(spark, data_dir, cutoff=cutoff - LAPSE_THRESHOLD)
    ) as training:
        model = FittedModel(learners.fit_pipeline(training.rows, [ensemble.forest]))
    scored = model.with_probability(
        point_in_time_examples(spark, data_dir, cutoff=cutoff)
    )
    return scored.select("rider_id", LABEL, "probability").withColumn(
        "predicted", predicted_label()
    )


def logistic_churn_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    max_iterations: int = baseline.MAX_ITERATIONS,
) -> DataFrame:
    """Fit an interpretable logistic baseline; return each feature's effect on churn log odds per standard deviation."""
    return baseline.fit_logistic_coefficients(
        inputs.read_examples(spark, data_dir, profile_path), max_iterations
    )


def rider_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    profile_path: str | None = None,
    max_iterations: int = segments.MAX_ITERATIONS,
    count: int = segments.NUM_SEGMENTS,
) -> DataFrame:
    """Cluster riders with k-means on their standardized features, so that offers can be targeted by segment."""
    return segments.segment_riders(
        inputs.read_model_inputs(spark, data_dir, profile_path), count, max_iterations
    )


def _write_test_report(report: DataFrame, path: str) -> None:
    table = VersionedTable(report.sparkSession, path, report.schema)
    table.replace(report)
    for row in table.read().take(len(evaluation.CLASSES)):
        log.info("held-out riders: %s", row.asDict())
