"""Tests for incremental batches, rebuilds and the pipelines built on them, using hand-computed cases."""

from decimal import Decimal

import pytest

from farewell.plans import inputs, refresh, scoring, series
from farewell.schemas import EARLY_RIDES_COLUMN
from tests.support import (
    assert_same_rows,
    at,
    index_by_rider,
    dying_before_publishing,
    write_tables,
)
from tests.test_scoring import STUMPS

END = at("2024-12-30 18:30")

# "autumn" rode twice in September, has no stored profile, and has only searched since. "resender" has IDs duplicated in
# the first and third two-week batches, on both sides of the cancellation cutoff. "young" passes day 30 in the second.
HISTORY = {
    "person": """
        id,       created_at, version, merchant_operating_city_id
        autumn,   2024-09-01, 1,       c1
        resender, 2024-01-01, 1,       c1
        young,    2024-11-10, 1,
    """,
    "search_request": """
        id, rider_id, created_at
        s0, young,    2024-11-11
        s1, autumn,   2024-12-05
        s2, resender, 2024-11-20
        s2, resender, 2024-12-20
        s3, young,    2024-12-08
    """,
    "booking": """
        id, rider_id, created_at, status,    updated_at
        b1, autumn,   2024-09-02, COMPLETED, 2024-09-02
        b2, autumn,   2024-09-03, COMPLETED, 2024-09-03
        b3, resender, 2024-11-20, COMPLETED, 2024-11-20
        b3, resender, 2024-12-20, CANCELLED, 2024-12-20
        b4, young,    2024-11-11, COMPLETED, 2024-11-11
        b5, young,    2024-11-25, COMPLETED, 2024-11-25
        b6, young,    2024-12-08, COMPLETED, 2024-12-08
        b6, young,    2024-12-08, CANCELLED, 2024-12-12
    """,
    "booking_cancellation_reason": """
        booking_id, source
        b3,         ByUser
        b5,         ByUser
    """,
    "ride": """
        booking_id, total_fare, chargeable_distance, status,    created_at
        b3,         70.00,      1000,                COMPLETED, 2024-08-01
        b4,         5.00,       1000,                COMPLETED, 2024-11-11
        b6,         20.00,      1000,                COMPLETED, 2025-03-01
    """,
    "person_meta": """
        rider_id, registered_on, total_searches, total_bookings, rides_in_first_30_days, total_fair_paid
        resender, 2024-01-01,    3,              10,             4,                      100.00
        young,    2024-11-10,    50,             1,              1,                      5.00
    """,
    "churn_model_tree": STUMPS,
}
METRIC_COLUMNS = (
    "total_searches",
    "total_bookings",
    "byusercanc",
    EARLY_RIDES_COLUMN,
    "total_fair_paid",
)
EXPECTED_MERGED_METRICS = {
    "autumn": (1, 0, 0, 2, 0),
    "resender": (4, 11, 1, 4, 170),
    "young": (51, 3, 0, 3, 25),
}


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("history"), **HISTORY)


def test_batch_series_matches_single_batch_after_stop_and_crash(
    spark, history, tmp_path
):
    def run_series(**options):
        return series.profile_batch_series(
            spark, history, str(tmp_path), **{"through": END} | options
        )

    with pytest.raises(ValueError, match="leaves a gap"):
        run_series(since=at("2024-11-20"))
    run_series(stop_after_batches=1)
    with dying_before_publishing("part-2024-12-16"):
        run_series()
    assert (
        len(
            series.get_applied_periods(
                inputs.get_profile_table(spark, f"{tmp_path}/profile")
            )
        )
        == 2
    )
    assert index_by_rider(run_series(), *METRIC_COLUMNS) == EXPECTED_MERGED_METRICS
    assert_same_rows(
        run_series(),
        series.profile_batch_series(spark, history, through=END, batch_days=100),
    )
    with pytest.raises(ValueError, match="overlaps"):
        run_series(batch_days=7)
    with pytest.raises(ValueError, match="leaves a gap"):
        run_series(since=at("2025-01-01"), through=at("2025-01-02"))


def test_rebuild_reverts_cancelled_rides_and_is_idempotent(spark, history, tmp_path):
    series.profile_batch_series(
        spark, history, str(tmp_path), through=END, batch_days=100
    )
    for _ in range(2):
        rebuilt_df = series.profile_rebuild(spark, history, str(tmp_path))
        assert index_by_rider(
            rebuilt_df, *METRIC_COLUMNS, "last_ride_date", "rebuilt"
        ) == {
            "autumn": (*EXPECTED_MERGED_METRICS["autumn"], None, False),
            "resender": (*EXPECTED_MERGED_METRICS["resender"], None, True),
            "young": (2, 3, 1, 2, 25, at("2024-11-25"), True),
        }
    table = inputs.get_profile_table(spark, f"{tmp_path}/profile")
    assert len(table.folders()) == 3 and len(series.get_applied_periods(table)) == 1


def test_scheduled_refresh_catches_up_and_resumes_failed_run_without_reprocessing(
    spark, history, tmp_path
):
    def run_refresh(**options):
        return sorted(
            refresh.refresh_due_profiles(
                spark, history, str(tmp_path), **options
            ).collect()
        )

    with pytest.raises(ValueError, match="only supported in the hour mode"):
        run_refresh(mode="yesterday", zone="CDT")
    with dying_before_publishing("run_log"):
        run_refresh(mode="hour", clock=END)
    first_run = (
        1,
        at("2024-11-18 18:30"),
        END,
        1,
        2,
        56,
        14,
        2,
        9,
        Decimal("195.00"),
        2,
        1,
    )
    assert run_refresh(mode="hour", clock=END) == [first_run]
    assert run_refresh(mode="yesterday", clock=at("2024-12-01")) == [
        first_run,
        (2, END, END, 0, 0, *first_run[5:]),
    ]
    predictions_table = inputs.get_predictions_table(spark, f"{tmp_path}/predictions")
    assert index_by_rider(predictions_table.read(), "churn_status") == {
        "resender": 1,
        "young": 0,
    }
    assert len(predictions_table.folders()) == 1


def test_campaign_and_downstream_reports_use_repaired_and_merged_profiles(
    spark, history, tmp_path
):
    with dying_before_publishing("predictions"):
        refresh.retention_campaign_run(spark, history, str(tmp_path), through=END)
    for _ in range(2):
        campaign_df = refresh.retention_campaign_run(
            spark, history, str(tmp_path), through=END
        )
        assert index_by_rider(
            campaign_df,
            "city_id",
            "repaired",
            "total_searches",
            "total_fair_paid",
            "risk_rank",
        ) == {
            "resender": ("c1", False, 4, 170, 1),
            "young": ("unknown", True, 2, 25, 1),
        }
    at_risk_df = scoring.top_at_risk_riders(
        spark, history, profile_path=f"{tmp_path}/profile"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/retention_list").drop("commit"), at_risk_df
    )
