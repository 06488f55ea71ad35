"""Scalability tests: skew handling in joins and ranking, scan pruning, and the shared checkpoint directory."""

import os
import re
import subprocess
import sys
from collections import Counter
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import asc, lit, spark_partition_id

from farewell import settings
from farewell.functions.periods import Period, date_range
from farewell.operators import merge, ranks, series, skew
from farewell.plans import inputs, reports, riders, scoring, uploads, windows
from farewell.plans.series import merge_periods, initialize_table
from farewell.session import CHECKPOINT_DIR_CONF_KEY, shared_folder
from tests.support import assert_same_rows, session_settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return fact and lookup DataFrames. A third of the fact keys are "kiosk", a sixth null and the rest unique."""
    rider_id_expr = "CASE WHEN id % 3 = 0 THEN 'kiosk' WHEN id % 6 <> 1 THEN concat('r', id) END AS rider_id"
    fact_df = spark.range(6_000, numPartitions=4).selectExpr("id", rider_id_expr)
    lookup_df = spark.range(0, 8_000, 5).selectExpr(
        "if(id < 10, 'kiosk', concat('r', id)) AS rider_id", "id AS detail"
    )
    return fact_df, lookup_df


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    fact_df, lookup_df = skewed
    assert_same_rows(
        skew.skew_aware_join(fact_df, lookup_df, "rider_id", how),
        fact_df.join(lookup_df, "rider_id", how),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_hot_and_null_keys_are_spread_across_partitions(skewed):
    fact_df, lookup_df = skewed
    assert len(skew.find_hot_keys(fact_df, ["rider_id"])) == 2
    joined_df = skew.skew_aware_join(fact_df, lookup_df.where("detail > 0"), "rider_id")
    partition_sizes = Counter(
        joined_df.select(spark_partition_id(), "detail").toArrow().column(0).to_pylist()
    )
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


def test_lookup_is_broadcast_only_when_small(spark, skewed, plan_of):
    fact_df, lookup_df = skewed
    assert "BroadcastHashJoin" in plan_of(
        skew.skew_aware_join(fact_df, lookup_df, "rider_id")
    )
    large_lookup_df = spark.range(10**10).selectExpr("string(id) AS rider_id")
    assert "Broadcast" not in plan_of(
        skew.skew_aware_join(fact_df, large_lookup_df, "rider_id")
    )


@pytest.mark.usefixtures("as_if_huge")
def test_medians_and_top_n_are_exact_across_partitions(spark):
    df = spark.range(3_001).selectExpr(
        "id", "least(id % 7, 2) AS city", "if(id % 3 = 0, 0D, hash(id) / 7) AS value"
    )
    by_city = df.toArrow().to_pandas().sort_values(["value", "id"]).groupby("city")
    assert {
        row.city: tuple(row[1:])
        for row in ranks.compute_medians(df, ["city"], "value").collect()
    } == {
        city: (len(values), np.quantile(values, 0.5, method="lower"), values.median())
        for city, values in by_city.value
    }
    top_n_df = ranks.top_n_per_group(
        df, "city", [asc("value"), asc("id")], 20, "place"
    ).orderBy("city", "place")
    assert [row.id for row in top_n_df.collect()] == [
        row_id for _, ids in by_city.id for row_id in ids[:20]
    ]


@pytest.mark.parametrize(
    "job",
    [
        riders.search_session_conversion,
        riders.rolling_40_day_activity,
        reports.rebooking_after_cancellation,
        reports.cohort_retention,
        windows.scheduled_window_run,
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, awkward_dir, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", plan_of(job(spark, awkward_dir))
    )


def test_upload_lines_are_not_shuffled_when_headers_exceed_broadcast_threshold(
    spark, sample_dir, plan_of
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert "hashpartitioning" not in plan_of(
            uploads.csv_reject_report(spark, sample_dir)
        )


def test_daily_batch_prunes_history_to_its_riders_and_bookings_without_shuffle(
    spark, sample_dir, plan_of
):
    day = date_range("2025-01-10", "2025-01-10")
    history = inputs.read_history(spark, sample_dir, day)
    _, pruned = series._prune_history(history, day, day)
    for table in ("bookings", "rides", "cancellations"):
        assert "hashpartitioning" not in plan_of(getattr(pruned, table))
        assert 0 < getattr(pruned, table).count() < getattr(history, table).count() / 5


@pytest.mark.usefixtures("as_if_huge")
def test_batch_with_too_many_ids_to_broadcast_prunes_history_without_shuffle(
    spark, sample_dir, plan_of
):
    day = date_range("2025-01-10", "2025-01-10")
    lookback_period = Period(settings.SINCE, day.end)
    history = inputs.read_history(spark, sample_dir, lookback_period)
    _, pruned = series._prune_history(history, day, lookback_period)
    for table in ("searches", "rides", "cancellations"):
        assert "hashpartitioning" not in plan_of(getattr(pruned, table))
        assert 0 < getattr(pruned, table).count() < getattr(history, table).count() / 5


def test_daily_merge_prunes_stored_profiles_and_saturated_key_filters_give_same_result(
    spark, sample_dir, tmp_path
):
    def run_merge(subdir):
        table = inputs.get_profile_table(spark, f"{tmp_path}/{subdir}")
        initialize_table(table, sample_dir, None)
        for period in (
            date_range("2024-11-19", "2024-12-03"),
            date_range("2024-12-04", "2024-12-04"),
        ):
            merge_periods(table, sample_dir, [period], settings.CANCELLATIONS_SINCE)
        return table.read()

    with mock.patch.object(
        merge, "profile_pairs", wraps=merge.profile_pairs
    ) as profile_pairs_spy:
        filtered_df = run_merge("filtered")
    assert 0 < profile_pairs_spy.call_args.args[0].count() < filtered_df.count() / 5
    with mock.patch.object(
        skew.KeyFilter, "_place", return_value=(lit(0).cast("long"), lit(1))
    ):
        assert_same_rows(filtered_df, run_merge("unfiltered"))


def test_versioned_profile_table_is_scored_without_shuffle(
    spark, awkward_dir, tmp_path, plan_of
):
    inputs.get_profile_table(spark, str(tmp_path)).replace(
        inputs.read_profiles(spark, awkward_dir)
    )
    assert "Exchange" not in plan_of(
        scoring.score_riders(spark, awkward_dir, profile_path=str(tmp_path))
    )


@pytest.mark.usefixtures("as_if_huge")
def test_finds_all_hot_keys_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_TASK_SHARE", 0.5)
    conf = {
        "spark.sql.shuffle.partitions": 600,
        "spark.sql.adaptive.coalescePartitions.enabled": True,
    }
    with session_settings(spark, conf):
        assert (
            len(
                skew.find_hot_keys(
                    spark.range(11_000).selectExpr("id % 1100 AS key"), ["key"]
                )
            )
            == 1_100
        )


def test_scoring_udf_is_evaluated_once_when_filtering_on_score(
    spark, awkward_dir, plan_of
):
    assert (
        len(
            re.findall(
                r"\(\d+\) ArrowEvalPython",
                plan_of(scoring.top_at_risk_riders(spark, awkward_dir)),
            )
        )
        == 1
    )


def make_fake_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    assert (
        shared_folder(
            make_fake_session(master, {CHECKPOINT_DIR_CONF_KEY: "/shared/scratch/"})
        )
        == "/shared/scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF_KEY):
        shared_folder(make_fake_session(master, {}))


def test_local_session_creates_checkpoint_dir_when_unset(tmp_path):
    script = """
from farewell.session import build_session, checkpoint, shared_folder
spark = build_session("local[1]")
assert shared_folder(spark) == shared_folder(spark)
assert checkpoint(spark.range(3)).count() == 3
"""
    env_without_defaults = os.environ | {
        "SPARK_CONF_DIR": str(tmp_path),
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    subprocess.run(
        [sys.executable, "-c", script],
        env=env_without_defaults,
        check=True,
        timeout=300,
    )
