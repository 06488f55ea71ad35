"""Tests for model training, including holdout performance and data leakage."""

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from farewell import settings
from farewell.models import evaluation, learners, scaling, splits
from farewell.models.fitted import extract_churn_probability
from farewell.models.training_set import (
    ConvergenceError,
    SingleClassError,
    build_feature_assembler,
    training_set,
)
from farewell.operators.features import FEATURES
from farewell.plans import inputs, training
from farewell.plans.evaluation import feature_importance
from farewell.plans.evaluation_sql import EXAMPLES_SQL
from farewell.plans.profiles_sql import MERGED_PROFILES_SQL
from farewell.plans.scoring_sql import features_sql
from farewell.plans.training_sql import POINT_IN_TIME_EXAMPLES_SQL, SCALED_FEATURES_SQL
from farewell.sources.versioned import VersionedTable
from tests.support import (
    roc_auc,
    assert_same_rows,
    index_by_rider,
    run_sql,
    write_tables,
)


def join_rider_features(result_df, data_dir, query=EXAMPLES_SQL):
    """Join job output to the reference features, asserting that every rider appears exactly once."""
    features_pdf = run_sql(data_dir, query).to_pandas()
    result_pdf = result_df.toArrow().to_pandas()
    joined_pdf = result_pdf.merge(features_pdf, validate="one_to_one")
    assert len(joined_pdf) == len(result_pdf) == len(features_pdf)
    return joined_pdf


def auc_gain_over_best_feature(riders_pdf, probability_col):
    assert riders_pdf[probability_col].between(0, 1).all()
    feature_aucs = [
        roc_auc(riders_pdf[feature], riders_pdf.churn_status) for feature in FEATURES
    ]
    return roc_auc(riders_pdf[probability_col], riders_pdf.churn_status) - max(
        max(feature_aucs), 1 - min(feature_aucs)
    )


def make_identical_profiles(count):
    profile = {
        "last_ride_date": settings.SINCE,
        "total_fair_paid": Decimal("0.10"),
        "total_dist_travelled_overall": 3.0,
    }
    return [profile | {"rider_id": f"r{i}"} for i in range(count)]


def test_splits_and_folds_have_expected_proportions_per_class(spark, large_sample_dir):
    riders_pdf = (
        training.train_test_split(spark, large_sample_dir).toArrow().to_pandas()
    )
    for _, class_pdf in riders_pdf.groupby("churn_status"):
        for fold, fold_size in class_pdf.fold.fillna(-1).value_counts().items():
            fraction = 1 / 5 if fold == -1 else 4 / 15
            assert abs(fold_size - len(class_pdf) * fraction) <= 4 * np.sqrt(
                len(class_pdf) * fraction * (1 - fraction)
            )


def test_stacked_model_outperforms_best_feature_on_holdout(
    spark, large_sample_dir, tmp_path
):
    result_df = training.stacked_model_training(spark, large_sample_dir, str(tmp_path))
    holdout_pdf = join_rider_features(result_df, large_sample_dir).query(
        "split == 'test'"
    )
    assert auc_gain_over_best_feature(holdout_pdf, "probability") > 0.02
    report_df = VersionedTable(
        spark, f"{tmp_path}/test_report", evaluation.class_report(result_df).schema
    ).read()
    assert report_df.first().accuracy == pytest.approx(
        (holdout_pdf.predicted == holdout_pdf.churn_status).mean()
    )

    saved_model = inputs.read_saved_model(spark, large_sample_dir, f"{tmp_path}/model")
    rescored_df = saved_model.with_probability(
        inputs.read_examples(spark, large_sample_dir)
    )
    assert index_by_rider(rescored_df, "probability") == index_by_rider(
        result_df, "probability"
    )
    with pytest.raises(FileExistsError):
        training.stacked_model_training(spark, large_sample_dir, str(tmp_path))


def test_base_models_outperform_best_feature_on_holdout(spark, large_sample_dir):
    holdout_pdf = join_rider_features(
        training.base_model_fit(spark, large_sample_dir), large_sample_dir
    ).query("split == 'test'")
    assert auc_gain_over_best_feature(holdout_pdf, "forest_probability") > 0.02
    assert auc_gain_over_best_feature(holdout_pdf, "boosting_probability") > 0.02


def test_out_of_fold_probabilities_outperform_best_feature(spark, large_sample_dir):
    riders_pdf = join_rider_features(
        training.out_of_fold_probabilities(spark, large_sample_dir), large_sample_dir
    )
    assert sorted(riders_pdf.fold.unique()) == [0, 1, 2]
    assert auc_gain_over_best_feature(riders_pdf, "forest_probability") > 0.02
    assert auc_gain_over_best_feature(riders_pdf, "boosting_probability") > 0.02


def test_backtest_auc_is_competitive_with_best_feature(spark, large_sample_dir):
    riders_pdf = join_rider_features(
        training.churn_backtest(spark, large_sample_dir),
        large_sample_dir,
        POINT_IN_TIME_EXAMPLES_SQL,
    )
    assert auc_gain_over_best_feature(riders_pdf, "probability") > -0.04
    assert (riders_pdf.predicted == (riders_pdf.probability > 0.5)).all()


def test_grid_search_saves_most_accurate_model(spark, large_sample_dir, tmp_path):
    scores = training.model_grid_search(
        spark, large_sample_dir, str(tmp_path)
    ).collect()
    labels = run_sql(large_sample_dir, EXAMPLES_SQL)["churn_status"].to_numpy()
    assert len(scores) == 4
    for score in scores:
        assert score.n_examples == len(labels)
        assert (
            max(labels.mean(), 1 - labels.mean())
            < score.min_accuracy
            <= score.mean_accuracy
            <= score.max_accuracy
        )
    (best,) = [score for score in scores if score.is_best]
    assert best.mean_accuracy == max(score.mean_accuracy for score in scores)
    assert (
        PipelineModel.load(f"{tmp_path}/model").stages[-1].getProbabilityCol()
        == f"{best.learner}_{best.max_depth}"
    )
    importance_df = feature_importance(
        spark, large_sample_dir, model_path=f"{tmp_path}/model"
    )
    assert importance_df.where("loss_without > base_loss + 0.01").count() > 0


def test_fold_labels_do_not_leak_into_own_predictions(spark, sample_dir):
    def predict_by_rider(df):
        with training_set(df) as training_data:
            scored_df = learners.predict_out_of_fold(
                build_feature_assembler().transform(training_data.rows),
                [learners.EnsembleConfig().forest],
            )
            probability = extract_churn_probability(
                learners.EnsembleConfig().forest.name
            )
            return index_by_rider(
                scored_df.withColumn("chance", probability), "fold", "chance"
            )

    examples_df = inputs.read_examples(spark, sample_dir)
    label = col("churn_status")
    before = predict_by_rider(examples_df)
    flipped_in_fold_0 = when(splits.fold() == 0, 1 - label).otherwise(label)
    after = predict_by_rider(
        examples_df.repartition(5).withColumn("churn_status", flipped_in_fold_0)
    )
    assert {
        fold
        for rider_id, (fold, probability) in before.items()
        if after[rider_id] != (fold, probability)
    } == {1, 2}


def test_retraining_scores_candidates_from_refreshed_profiles(spark, awkward_dir):
    candidates_sql = (
        f"SELECT * FROM ({features_sql(f'({MERGED_PROFILES_SQL})')}) WHERE is_candidate"
    )
    riders_pdf = join_rider_features(
        training.retrained_model_scoring(spark, awkward_dir),
        awkward_dir,
        candidates_sql,
    )
    assert riders_pdf.probability.between(0, 1).all()
    assert (riders_pdf.churn_status == (riders_pdf.probability > 0.5)).all()


def test_retrained_model_outperforms_best_feature_on_training_data(
    spark, large_sample_dir, tmp_path
):
    training.retrained_model_scoring(spark, large_sample_dir, str(tmp_path))
    saved_model = inputs.read_saved_model(spark, large_sample_dir, f"{tmp_path}/model")
    scored_df = saved_model.with_probability(
        inputs.read_examples(spark, large_sample_dir)
    ).select("rider_id", "probability")
    assert (
        auc_gain_over_best_feature(
            join_rider_features(scored_df, large_sample_dir), "probability"
        )
        > 0.02
    )


@pytest.mark.parametrize("job", [training.logistic_churn_fit, training.rider_segments])
def test_fit_raises_if_not_converged_within_max_iterations(spark, sample_dir, job):
    with pytest.raises(ConvergenceError):
        job(spark, sample_dir, max_iterations=2)


def test_base_models_use_supplied_hyperparameters(spark, sample_dir):
    stump_config = learners.EnsembleConfig(
        forest_trees=1, forest_depth=1, boosting_trees=1, boosting_depth=1
    )
    scored_df = training.base_model_fit(spark, sample_dir, ensemble=stump_config)
    assert [
        scored_df.select(f"{learner}_probability").distinct().count()
        for learner in ("forest", "boosting")
    ] == [2, 2]


def test_training_requires_both_classes(spark, tmp_path):
    profiles = make_identical_profiles(20)
    labels = [
        {"rider_id": profile["rider_id"], "churn_status": 1} for profile in profiles
    ]
    data_dir = write_tables(tmp_path, person_meta=profiles, churn_label=labels)
    with pytest.raises(SingleClassError):
        training.stacked_model_training(spark, data_dir)
    assert training.logistic_churn_fit(spark, data_dir).isEmpty()


def test_post_cutoff_activity_changes_labels_but_not_features(
    spark, awkward_rows, awkward_dir, tmp_path
):
    def shift_post_cutoff_event(row):
        is_post_cutoff = row["created_at"] >= settings.LABEL_CUTOFF
        return row | {
            "created_at": row["created_at"] + timedelta(days=365 * is_post_cutoff)
        }

    shifted_rows = {
        table: list(map(shift_post_cutoff_event, awkward_rows[table]))
        for table in ("search_request", "booking", "ride")
    }
    shifted_examples = training.point_in_time_examples(
        spark, write_tables(tmp_path, **awkward_rows | shifted_rows)
    ).toArrow()
    assert set(shifted_examples["churn_status"].to_pylist()) == {1}
    original_examples = run_sql(awkward_dir, POINT_IN_TIME_EXAMPLES_SQL)
    assert_same_rows(
        shifted_examples.drop("churn_status"), original_examples.drop("churn_status")
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_sample_dir"])
def test_logistic_regression_matches_newtons_method(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    examples_pdf = run_sql(data_dir, EXAMPLES_SQL).to_pandas()
    features = examples_pdf[list(FEATURES)].to_numpy(float)
    design_matrix = np.column_stack(
        [(features - features.mean(0)) / features.std(0), np.ones(len(features))]
    )
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    weights = np.zeros(len(FEATURES) + 1)
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (probability - examples_pdf.churn_status.to_numpy())
            + penalty @ weights
        )
        weights -= np.linalg.solve(
            (design_matrix.T * probability * (1 - probability)) @ design_matrix
            + penalty,
            gradient,
        )
    coefficients = {
        row.term: row.coefficient
        for row in training.logistic_churn_fit(spark, data_dir).collect()
    }
    assert coefficients == pytest.approx(
        dict(zip([*FEATURES, "intercept"], weights)), abs=2e-5
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "large_sample_dir"])
def test_segments_are_converged_k_means_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    riders_pdf = join_rider_features(
        training.rider_segments(spark, data_dir), data_dir, SCALED_FEATURES_SQL
    )
    points = riders_pdf[list(FEATURES)].to_numpy()
    clusters = riders_pdf.groupby("segment")[list(FEATURES)]
    assert riders_pdf.segment.between(0, 7).all()
    assigned_centroid_distance = np.linalg.norm(
        points - clusters.transform("mean"), axis=1
    )
    assert riders_pdf.distance.to_numpy() == pytest.approx(
        assigned_centroid_distance, abs=1e-9
    )
    nearest_centroid_distance = np.linalg.norm(
        points[:, None] - clusters.mean().to_numpy(), axis=2
    ).min(axis=1)
    assert (riders_pdf.distance <= nearest_centroid_distance + 1e-9).mean() >= 0.995
    assert (riders_pdf.distance**2).sum() <= 0.8 * (points**2).sum()


def test_identical_riders_scale_to_zero_and_share_a_segment(spark, empty_dir, tmp_path):
    data_dir = write_tables(tmp_path, person_meta=make_identical_profiles(7))
    assert set(
        index_by_rider(training.scaled_features(spark, data_dir), *FEATURES).values()
    ) == {(0.0,) * len(FEATURES)}
    assert set(
        index_by_rider(
            training.rider_segments(spark, data_dir), "segment", "distance"
        ).values()
    ) == {(0, 0.0)}
    assert training.rider_segments(spark, empty_dir).isEmpty()


def test_saved_scaling_statistics_reproduce_scaled_features(
    spark, awkward_dir, tmp_path
):
    scaled_df = training.scaled_features(spark, awkward_dir, str(tmp_path))
    saved_scaler = scaling.Scaling.from_moments(
        VersionedTable(spark, f"{tmp_path}/scaling", scaling.MOMENTS_SCHEMA).read()
    )
    in_subset = col("rider_id") < "r3"
    assert_same_rows(
        saved_scaler.apply(
            inputs.read_model_inputs(spark, awkward_dir).where(in_subset)
        ),
        scaled_df.where(in_subset),
    )
