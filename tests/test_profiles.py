"""Tests for building, merging and backfilling profiles, covering hand-computed cases and idempotent reruns."""

import pytest
from farewell.plans import audits, inputs, landing, series
from farewell.plans.landing_sql import LANDED_DAYS_SQL
from farewell.plans.profiles_sql import BACKFILLED_PROFILES_SQL
from farewell.sources.tables import SchemaMismatch
from tests.support import (
    assert_same_rows,
    at,
    index_by_rider,
    dying_before_publishing,
    run_sql,
    write_tables,
)

AS_OF = at("2025-01-05")

# r1 searches just before registering and rides on days 30 and 31. r3 has no activity. r4 and r6 register at the cutoff,
# and r6 never searches. r5 has no person record and only zero-distance rides. The ride for b99 has no matching booking.
HISTORY = {
    "person": """
        id, created_at,          version
        r1, 2024-11-20 10:00:00, 2
        r1, 2024-01-01 00:00:00, 1
        r2, 2024-12-10 12:00:00, 1
        r3, 2024-12-20 00:00:00, 1
        r4, 2024-11-18 18:30:00, 1
        r6, 2024-11-18 18:30:00, 1
    """,
    "search_request": """
        id, rider_id, created_at
        s1, r1,       2024-11-20 09:59:00
        s2, r1,       2024-12-21 09:55:00
        s2, r1,       2024-12-21 09:55:00
        s3, r2,       2024-12-10 12:20:00
        s4, r4,       2024-12-03 08:55:00
        s5, r5,       2024-12-02 08:55:00
    """,
    "booking": """
        id,  rider_id, created_at,          status
        b1,  r1,       2024-11-20 10:05:00, COMPLETED
        b2,  r1,       2024-12-21 09:59:59, COMPLETED
        b3,  r1,       2024-12-21 10:00:00, COMPLETED
        b4,  r1,       2024-11-25 08:00:00, CANCELLED
        b5,  r1,       2024-12-05 08:00:00, CANCELLED
        b6,  r2,       2024-12-10 12:30:00, COMPLETED
        b7,  r4,       2024-12-03 09:00:00, CANCELLED
        b8,  r5,       2024-12-02 09:00:00, COMPLETED
        b9,  r5,       2024-12-04 09:00:00, COMPLETED
        b10, r6,       2024-12-06 09:00:00, COMPLETED
    """,
    "booking_cancellation_reason": """
        booking_id, source
        b4,         ByDriver
        b4,         ByDriver
        b5,         ByMerchant
        b5,         ByApplication
        b7,         ByUser
    """,
    "ride": """
        booking_id, vehicle_variant, total_fare, chargeable_distance, status,    created_at
        b1,         AUTO_RICKSHAW,   100.00,     5000,                COMPLETED, 2024-12-22 00:00:00
        b2,         SEDAN,           300.00,     10000,               COMPLETED, 2024-12-22 00:00:00
        b3,         BIKE,            50.00,      3000,                COMPLETED, 2024-12-22 00:00:00
        b4,         SEDAN,           90.00,      4000,                CANCELLED, 2024-12-22 00:00:00
        b6,         TAXI,            200.00,     8000,                COMPLETED, 2024-12-22 00:00:00
        b8,         OTHER,           0.00,       0,                   COMPLETED, 2024-12-22 00:00:00
        b9,         SUV,             ,           0,                   COMPLETED, 2024-12-22 00:00:00
        b10,        TAXI,            80.00,      2000,                COMPLETED, 2024-12-22 00:00:00
        b99,        TAXI,            70.00,      1000,                COMPLETED, 2024-12-22 00:00:00
    """,
}

STORED_PROFILES = """
    rider_id, registered_on, first_booking_date, total_searches, rides_in_first_30_days, gap_in_first_n_last_booking
    r1,       2024-10-20,    2024-10-22 10:00,   10,             1,                      7
    r2,       ,              ,                   ,               0,
    r5,       ,              ,                   3,              ,
    r9,       ,              2024-05-05,         ,               4,                      99
    r9,       ,              2024-05-05,         ,               4,                      99
"""


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("history"), **HISTORY, person_meta=STORED_PROFILES
    )


def test_read_profiles_rejects_schema_mismatch(spark, history, tmp_path):
    inputs.read_profile_rows(spark, history).drop("total_fair_paid").write.parquet(
        f"{tmp_path}/person_meta.parquet"
    )
    with pytest.raises(SchemaMismatch, match="total_fair_paid"):
        inputs.read_profiles(spark, str(tmp_path))


def test_backfill_resumes_after_stop_and_crash(spark, awkward_dir, tmp_path):
    def run_backfill(**options):
        return series.profile_daily_backfill(
            spark, awkward_dir, str(tmp_path), **options
        )

    def count_applied_days():
        return sum(
            map(bool, inputs.get_profile_table(spark, f"{tmp_path}/profile").batches)
        )

    run_backfill(stop_after_days=2)
    assert count_applied_days() == 2
    with dying_before_publishing("(part|empty)-2024-11-22"):
        run_backfill()
    assert count_applied_days() == 4
    run_backfill()
    rerun_df = run_backfill(first_date="2024-11-20", last_date="2024-11-21")
    assert count_applied_days() == 7
    assert_same_rows(rerun_df, run_sql(awkward_dir, BACKFILLED_PROFILES_SQL))


@pytest.mark.parametrize(
    ("first", "last"), [("2024-11-25", "2024-11-19"), ("19.11.2024", "2024-11-25")]
)
def test_backfill_rejects_invalid_date_range(spark, history, first, last):
    with pytest.raises(ValueError, match="date range"):
        series.profile_daily_backfill(spark, history, first_date=first, last_date=last)


def test_repair_updates_only_search_and_booking_totals_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    total_cols = ("total_searches", "total_bookings")
    corrections_df = audits.stored_profile_repair(spark, awkward_dir, str(tmp_path))
    repaired_path = f"{tmp_path}/repaired_profile"
    stored_df, repaired_df = (
        inputs.read_profiles(spark, awkward_dir, path) for path in (None, repaired_path)
    )
    recounts = index_by_rider(
        corrections_df, "recounted_searches", "recounted_bookings"
    )
    assert recounts
    assert (
        index_by_rider(repaired_df, *total_cols)
        == index_by_rider(stored_df, *total_cols) | recounts
    )
    assert_same_rows(repaired_df.drop(*total_cols), stored_df.drop(*total_cols))
    assert audits.stored_profile_repair(
        spark, awkward_dir, profile_path=repaired_path
    ).isEmpty()


def test_landing_rerun_adds_no_duplicates(spark, history, tmp_path):
    landing.source_extract_landing(spark, history, str(tmp_path))
    report_df = landing.source_extract_landing(
        spark, history, str(tmp_path), since=at("2024-12-03 18:30")
    )
    assert_same_rows(report_df, run_sql(history, LANDED_DAYS_SQL))
    assert list(tmp_path.glob("searches/*/ist_day=2024-11-20/*.parquet"))
    assert spark.read.parquet(f"{tmp_path}/searches").count() == 6
