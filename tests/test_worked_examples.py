"""Tests for reports on small tables. Expected values are calculated by hand, independently of the reference SQL."""

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from farewell.plans import audits, evaluation, providers, reports, riders, windows
from tests.support import at, write_tables
from tests.test_scoring import STUMPS


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(job, *columns, **tables):
        result_df = job(
            spark, write_tables(tmp_path_factory.mktemp("example"), **tables)
        )
        return sorted(
            map(tuple, result_df.select(*columns or ["*"]).collect()),
            key=lambda row: list(map(str, row)),
        )

    return run_job


def test_survival_decreases_only_on_days_with_churn(run):
    # Rider a churns 720 hours after their only ride; b churns 720 hours after their second, at the instant they return.
    # Riders c and d are still active (right-censored).
    booking = """
        id, rider_id, created_at,          status
        1,  a,        2024-12-01 00:00:00, COMPLETED
        2,  b,        2024-12-01 00:00:00, COMPLETED
        3,  b,        2024-12-11 00:00:00, COMPLETED
        4,  b,        2025-01-10 00:00:00, COMPLETED
        5,  c,        2025-02-10 18:30:00, COMPLETED
        6,  d,        2025-01-05 18:30:00, COMPLETED
        7,  d,        2025-02-01 00:00:00, COMPLETED
        8,  e,        2024-12-01 00:00:00, CANCELLED
    """
    assert run(reports.churn_survival_curve, booking=booking) == [
        ("unknown", 14, 4, 0, 1, approx(1)),
        ("unknown", 30, 3, 1, 0, approx(2 / 3)),
        ("unknown", 40, 2, 1, 0, approx(1 / 3)),
        ("unknown", 50, 1, 0, 1, approx(1 / 3)),
    ]


def test_rebooking_matches_first_ride_strictly_after_cancellation(run):
    booking = """
        id, rider_id, created_at,          status
        1,  a,        2024-12-01 10:00:00, CANCELLED
        2,  a,        2024-12-01 11:00:00, COMPLETED
        3,  b,        2024-12-01 10:00:00, CANCELLED
        4,  b,        2024-12-01 10:00:00, COMPLETED
        5,  c,        2024-12-01 18:30:00, CANCELLED
        6,  c,        2024-12-31 18:30:01, COMPLETED
    """
    sources = [
        ("1", "ByUser"),
        ("1", "ByUser"),
        ("3", "ByUser"),
        ("5", "ByMerchant"),
        ("5", "ByApplication"),
    ]
    reasons = [
        {"booking_id": booking_id, "source": source}
        for booking_id, source in [*sources, ("5", "byuser")]
    ]
    assert run(
        reports.rebooking_after_cancellation,
        booking=booking,
        booking_cancellation_reason=reasons,
    ) == [
        ("app_or_merchant", date(2024, 12, 2), 1, 0, 0, 0),
        ("user", date(2024, 12, 1), 2, 1, 1, 1),
    ]


def test_day_closes_three_hours_after_ist_midnight(run):
    booking = """
        id, rider_id, created_at,          status,    updated_at
        1,  a,        2024-12-01 10:00:00, COMPLETED, 2024-12-01 21:29:59
        2,  a,        2024-12-01 10:00:00, COMPLETED, 2024-12-01 11:00:00
        2,  a,        2024-12-01 10:00:00, CANCELLED, 2024-12-01 21:30:00
        3,  a,        2024-12-01 10:00:00, OPEN,      2024-12-05 00:00:00
        3,  a,        2024-12-01 10:00:00, COMPLETED, 2024-12-05 00:00:00
    """
    assert run(audits.late_booking_changes, booking=booking) == [
        ("2", "a", date(2024, 12, 1), "COMPLETED", "CANCELLED", True),
        ("3", "a", date(2024, 12, 1), None, "OPEN", False),
    ]


def test_rider_searches_are_joined_to_provider_requests(run):
    tables = {
        "search_request": """
            id, rider_id, created_at
            s1, a,        2024-12-01
            s2, a,        2024-12-01
            s3, a,        2024-12-01
        """,
        "bpp_search_request": """
            id, transaction_id, created_at
            p1, s1,             2024-12-01
            p1, s1,             2024-12-01
            p2, s2,             2024-12-01
            p3, s3,             2024-11-01
            p4, s9,             2024-12-01
        """,
        "bpp_search_try": """
            id, request_id, created_at,          search_repeat_type
            t1, p1,         2024-12-01 18:29:00, FIRST
            t2, p1,         2024-12-01 18:30:00,
            t3, p1,         2024-12-01 18:30:30, REPEAT
            t4, p3,         2024-12-01 09:00:00, REPEAT
        """,
    }
    assert run(providers.rider_match_funnel, **tables) == [("a", 3, 2, 1, 3, 1)]
    assert run(providers.provider_retry_daily, **tables) == [
        (date(2024, 12, 1), 2, 4, 3, 1, 90.0)
    ]
    search_tries = run(
        providers.provider_search_tries, "bpp_st_id", "bap_sr_id", **tables
    )
    assert search_tries == [("t1", "s1"), ("t2", "s1"), ("t3", "s1"), ("t4", None)]
    assert run(providers.provider_search_map, **tables) == [
        (None, "s3", "rider_only"),
        ("p1", "s1", "matched"),
        ("p2", "s2", "matched"),
        ("p4", "s9", "provider_only"),
    ]


def test_cohort_starts_on_monday_ist_and_includes_inactive_weeks(run):
    person = """
        id, created_at,          version, merchant_operating_city_id
        a,  2025-02-02 18:30:00, 1,       c1
        b,  2025-02-09 18:00:00, 1,       c1
    """
    booking = """
        id, rider_id, created_at,          status
        1,  a,        2025-02-03 00:30:00, COMPLETED
        2,  a,        2025-02-12 00:00:00, CANCELLED
        3,  a,        2025-02-18 00:00:00, COMPLETED
        4,  b,        2025-02-19 18:00:00, COMPLETED
    """
    monday = date(2025, 2, 3)
    expected_weeks = [
        (monday, 0, 2, 1, 0.5),
        (monday, 1, 2, 0, 0.0),
        (monday, 2, 2, 2, 1.0),
    ]
    assert (
        run(reports.cohort_retention, person=person, booking=booking) == expected_weeks
    )
    assert run(reports.activation_lag, person=person, booking=booking) == [
        ("c1", 2, 0, 2, None, (6 + 240) / 2)
    ]


STORED_PROFILES = """
    rider_id, last_ride_date, total_searches
    a,        2024-11-01,     1
    b,        2024-11-01,     1
    c,        2024-11-01,     2
    d,        2024-11-01,     8
"""


def test_feature_drift_is_kolmogorov_smirnov_statistic(run):
    searches = "id, rider_id, created_at \n 1, a, 2024-12-01 \n 2, b, 2024-12-01 \n 3, b, 2024-12-01"
    drift = {
        row[0]: row[1:]
        for row in run(
            evaluation.feature_drift,
            person_meta=STORED_PROFILES,
            search_request=searches,
        )
    }
    assert drift.pop("total_searches") == (4, 4, 3.0, 3.75, 0.5)
    assert list(drift.values()) == [(4, 4, 0, 0, 0)] * 8


def test_threshold_curve_and_classification_report_with_two_distinct_scores(run):
    # The decision stumps predict 0.836 for five or fewer searches and 0.119 otherwise.
    labels = "rider_id, churn_status \n a, 1 \n b, 1 \n c, 0 \n d, 1"
    tables = {
        "person_meta": STORED_PROFILES,
        "churn_label": labels,
        "churn_model_tree": STUMPS,
    }
    curve = {row[0]: row[1:] for row in run(evaluation.threshold_curve, **tables)}
    all_flagged = (4, 3, 1, 0.75, 1, 1)
    some_flagged = (3, 2, 1, 2 / 3, 2 / 3, 1)
    none_flagged = (0, 0, 0, 0, 0, 0)
    assert [curve[percent] for percent in range(101)] == [all_flagged] * 12 + [
        some_flagged
    ] * 72 + [none_flagged] * 17
    assert run(evaluation.classification_report, **tables) == [
        (0, 1, 0, 1, 0, 0, 0, 0.5),
        (1, 3, 1, 2, approx(2 / 3), approx(2 / 3), approx(2 / 3), 0.5),
    ]


def test_session_route_daily_and_hourly_aggregates(run):
    tables = {
        "search_request": """
            id, rider_id, created_at
            1,  a,        2024-12-01 10:00:00
            2,  a,        2024-12-01 10:30:00
            1,  a,        2024-12-01 10:45:00
            3,  a,        2024-12-01 11:00:01
            4,  ,         2024-12-01 11:00:00
        """,
        "booking": """
            id, rider_id, created_at,          status,    from_location_id, to_location_id
            1,  a,        2024-12-01 11:00:00, COMPLETED, work,             home
            2,  a,        2025-01-09 18:29:59, CANCELLED, home,             work
            3,  a,        2025-01-09 18:30:00, COMPLETED, home,
        """,
    }
    assert run(riders.search_session_conversion, **tables) == [
        (
            "a",
            at("2024-12-01 10:00"),
            at("2024-12-01 10:30"),
            2,
            1,
            at("2024-12-01 11:00"),
        ),
        ("a", at("2024-12-01 11:00:01"), at("2024-12-01 11:00:01"), 1, 0, None),
    ]
    assert run(riders.rolling_40_day_activity, **tables) == [
        ("a", date(2024, 12, 1), 3, 1, 1, 1),
        ("a", date(2025, 1, 9), 3, 2, 1, 2),
        ("a", date(2025, 1, 10), 0, 2, 1, 2),
    ]
    assert run(riders.rider_usual_route, **tables) == [("a", "home", "work", 1, 2, 0.5)]
    expected_hours = [
        (at("2024-12-01 09:30"), 1, 1, 1, 1),
        (at("2024-12-01 10:30"), 4, 1, 4, 1),
    ]
    assert run(windows.hourly_day_to_date_history, **tables) == expected_hours
    assert run(reports.city_daily_funnel, **tables) == [
        ("unknown", date(2024, 12, 1), 0, 4, 1, 1, 1, 100),
        ("unknown", date(2025, 1, 9), 0, 0, 0, 1, 0, 0),
        ("unknown", date(2025, 1, 10), 0, 0, 0, 1, 1, 100),
    ]


def test_audits_and_revenue_with_duplicate_and_orphan_rides(run):
    tables = {
        "booking": """
            id, rider_id, created_at, status
            1,  a,        2024-12-01, COMPLETED
            2,  a,        2024-12-01, COMPLETED
        """,
        "ride": """
            booking_id, vehicle_variant, total_fare, chargeable_distance, status,    created_at
            1,          AUTO_RICKSHAW,   30.00,      2000,                COMPLETED, 2024-11-30 18:30:00
            1,          AUTO_RICKSHAW,   30.00,      2000,                COMPLETED, 2024-11-30 18:30:00
            9,          sedan,           20.00,      ,                    COMPLETED, 2024-12-05 00:00:00
            9,          SEDAN,           99.00,      1,                   CANCELLED, 2024-12-05 00:00:00
        """,
    }
    assert run(audits.ride_count_reconciliation, **tables) == [("a", 2, 2, 1, 1)]
    assert run(audits.orphan_records, **tables) == [
        ("booking", "a", 2),
        ("ride", "9", 2),
    ]
    assert ("ride", 4, 3, 2, 1, 2, 1) in run(audits.source_quality_audit, **tables)
    assert run(reports.monthly_variant_revenue, **tables) == [
        (date(2024, 12, 1), "auto", 2, 4000, Decimal(60), 15, 0.75),
        (date(2024, 12, 1), "other", 1, 0, Decimal(20), None, 0.25),
        (date(2024, 12, 1), "overall", 3, 4000, Decimal(80), 20, 1),
    ]
