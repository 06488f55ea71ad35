"""Tests for churn scoring with the saved tree ensemble and with a pickled classifier."""

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from farewell.plans import inputs, refresh, scoring
from farewell.plans.refresh_sql import REFRESHED_SCORES_SQL
from farewell.plans.scoring_sql import CHURN_SCORES_SQL
from tests.support import (
    assert_same_rows,
    at,
    index_by_rider,
    dying_before_publishing,
    run_sql,
    write_tables,
)

PROFILES = """
    rider_id,  last_search_date,    last_ride_date,      total_searches, total_fair_paid, total_dist_travelled_overall
    on_split,  2024-11-18 07:00:00, 2024-11-01 00:00:00, 5,              0.00,            0
    above,     2024-11-18 07:00:00, 2024-11-01 00:00:00, 6,              ,                0
    dormant,   2024-11-18 06:55:00, 2024-11-01 00:00:00, 5,              1.00,            1
    no_ride,   2024-11-18 07:00:00, ,                    5,              1.00,            1
    stationary,2024-11-18 07:00:00, 2024-11-01 00:00:00, 5,              1.00,            0
"""


def make_stump(tree_id, learner, left_value, right_value, feature="total_searches"):
    return {
        "tree_id": tree_id,
        "learner": learner,
        "feature": [feature, None, None],
        "threshold": [5.0, None, None],
        "left_child": [2, -1, -1],
        "right_child": [1, -1, -1],
        "leaf_value": [None, right_value, left_value],
    }


STUMPS = [
    make_stump(1, "forest", 0.9, 0.1),
    make_stump(2, "forest", 0.7, 0.3),
    make_stump(3, "boosting", 1.0, -2.0),
]


def logistic(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def test_scores_match_hand_computed_values(spark, tmp_path):
    data_dir = write_tables(tmp_path, person_meta=PROFILES, churn_model_tree=STUMPS)
    assert index_by_rider(
        scoring.score_riders(spark, data_dir), "churn_status", "probability"
    ) == {
        "on_split": (1, pytest.approx(logistic(-3 + 3.5 * 0.8 + 2.5 * logistic(1)))),
        "above": (0, pytest.approx(logistic(-3 + 3.5 * 0.2 + 2.5 * logistic(-2)))),
    }
    reasons = index_by_rider(scoring.unscorable_riders(spark, data_dir), "reason")
    assert reasons == {
        "dormant": "not_recent",
        "no_ride": "no_ride",
        "stationary": "zero_distance",
    }


def test_traverses_full_tree_of_depth_twelve(spark, tmp_path):
    split_nodes = range(2**12 - 1)
    leaves = range(2**12)
    tree = make_stump(1, "forest", 0, 0) | {
        "feature": ["total_searches"] * len(split_nodes) + [None] * len(leaves),
        "threshold": [5.0] * len(split_nodes) + [None] * len(leaves),
        "left_child": [2 * node + 1 for node in split_nodes] + [-1] * len(leaves),
        "right_child": [2 * node + 2 for node in split_nodes] + [-1] * len(leaves),
        "leaf_value": [None] * len(split_nodes)
        + [leaf / leaves[-1] for leaf in leaves],
    }
    data_dir = write_tables(
        tmp_path,
        person_meta=PROFILES,
        churn_model_tree=[tree, make_stump(2, "boosting", 0.0, 0.0)],
    )
    expected = {"on_split": logistic(-3 + 1.25), "above": logistic(-3 + 3.5 + 1.25)}
    assert index_by_rider(
        scoring.score_riders(spark, data_dir), "probability"
    ) == pytest.approx(expected)


def test_explanations_match_exact_shapley_values(spark, tmp_path):
    features = ["total_searches", "byusercanc", "bydrivercanc"]
    riders = {"r1": (9, 9, 9), "r2": (1, 7, 2), "r3": (6, 0, 8), "r4": (2, 3, 7)}
    activity = {
        "last_search_date": at("2024-12-01"),
        "last_ride_date": at("2024-12-01"),
    }
    profiles = [
        activity | {"rider_id": rider_id, **dict(zip(features, values))}
        for rider_id, values in riders.items()
    ]
    trees = [
        tree | {"feature": [feature, None, None]}
        for tree, feature in zip(STUMPS, features)
    ]
    data_dir = write_tables(
        tmp_path, person_meta=profiles + profiles[:1] * 3, churn_model_tree=trees
    )
    baseline = dict(zip(features, (2, 3, 7)))

    def score(sample, coalition):
        a, b, c = (
            (sample if feature in coalition else baseline)[feature] <= 5
            for feature in features
        )
        return logistic(
            -3
            + 3.5 * ((0.9 if a else 0.1) + (0.7 if b else 0.3)) / 2
            + 2.5 * logistic(1 if c else -2)
        )

    explanations = scoring.churn_score_explanations(spark, data_dir).collect()
    assert (
        len(explanations)
        == len({(row.rider_id, row.feature) for row in explanations})
        == 4 * 9
    )
    for rider_id, feature, *actual in explanations:
        sample = dict(zip(features, riders[rider_id]))
        coalitions = [
            order[: order.index(feature)]
            for order in permutations({*features, feature})
        ]
        shapley = np.mean(
            [
                score(sample, [*coalition, feature]) - score(sample, coalition)
                for coalition in coalitions
            ]
        )
        expected = [
            sample.get(feature, 0),
            baseline.get(feature, 0),
            shapley,
            score(sample, []),
            score(sample, features),
        ]
        assert actual == pytest.approx(expected)


def test_explanations_are_empty_without_riders(spark, empty_dir):
    assert scoring.churn_score_explanations(spark, empty_dir).collect() == []


def test_missing_model_fails_before_merge(spark, awkward_dir, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh.profile_refresh_and_score(
            spark, awkward_dir, str(tmp_path), model_path=f"{tmp_path}/absent"
        )
    assert not list(tmp_path.iterdir())


def test_scoring_is_idempotent(spark, awkward_dir, tmp_path):
    scoring.churn_scoring(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        scoring.churn_scoring(spark, awkward_dir, str(tmp_path)),
        run_sql(awkward_dir, CHURN_SCORES_SQL),
    )
    parquet_df = spark.read.parquet(f"{tmp_path}/predictions").drop("commit")
    assert_same_rows(parquet_df, run_sql(awkward_dir, CHURN_SCORES_SQL))


def test_refresh_recovers_from_crash_between_merge_and_scoring(
    spark, awkward_dir, tmp_path
):
    with dying_before_publishing(r"predictions/_applied/.*part"):
        refresh.profile_refresh_and_score(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        report_df = refresh.profile_refresh_and_score(spark, awkward_dir, str(tmp_path))
        assert_same_rows(report_df, run_sql(awkward_dir, REFRESHED_SCORES_SQL))
    stored_df = inputs.get_predictions_table(spark, f"{tmp_path}/predictions").read()
    assert_same_rows(stored_df, report_df.select(stored_df.columns).dropna())


def pickle_stub_estimator(path, with_probability, churned_label=1, retained_label=0):
    """Pickle a stub of a fitted estimator that predicts churn above five searches, and return its path."""

    class LabelOnlyClassifier:
        feature_names_in_ = np.array(["ByUserCanc", "total_searches"])

        def predict(self, features):
            if list(features.columns) != list(self.feature_names_in_):
                raise ValueError("the columns differ from those seen in fitting")
            return np.where(
                features["total_searches"] > 5, churned_label, retained_label
            )

    class ProbabilisticClassifier(LabelOnlyClassifier):
        classes_ = np.array([churned_label, retained_label])

        def predict_proba(self, features):
            churn_prob = features["total_searches"].to_numpy() / 10
            return np.column_stack([churn_prob, 1 - churn_prob])

    path.write_bytes(
        cloudpickle.dumps(
            ProbabilisticClassifier() if with_probability else LabelOnlyClassifier()
        )
    )
    return str(path)


@pytest.mark.parametrize(
    ("with_probability", "chances"), [(True, (0.5, 0.6)), (False, (None, None))]
)
def test_pickled_classifier_receives_its_training_columns(
    spark, tmp_path, with_probability, chances
):
    data_dir = write_tables(tmp_path, person_meta=PROFILES)
    model_path = pickle_stub_estimator(tmp_path / "m.pkl", with_probability)
    scored_df = scoring.churn_scoring(spark, data_dir, model_path=model_path)
    assert index_by_rider(scored_df, "churn_status", "probability") == {
        "on_split": (0, chances[0]),
        "above": (1, chances[1]),
    }
