"""Streaming results must be independent of arrival order, batch boundaries, crashes and restarts."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from time import monotonic, sleep

import pytest

from farewell.streaming import demand, riders
from farewell.streaming.runner import Pace
from tests.exact_jobs import STREAM_JOBS, parametrize_jobs
from tests.support import (
    assert_same_rows,
    at,
    index_by_rider,
    dying_before_publishing,
    run_sql,
    write_rows,
    write_tables,
)

STREAMED_TABLES = {
    "stream_current_riders": ["person"],
    "stream_profile_merge": ["search_request", "booking"],
    "stream_churn_scoring": ["person_meta"],
    "stream_lapse_alerts": ["booking"],
    "stream_hourly_searches": ["search_request"],
    "stream_ride_attribution": ["ride", "booking"],
    "stream_daily_close": ["ride"],
    "stream_csv_load": ["profile_upload"],
}


def split_into_three_batches(rows):
    """Split rows into three batches regardless of event time, keeping each uploaded file in one batch."""
    if "file_name" in rows[0]:
        file_names = sorted({row["file_name"] for row in rows})
        return [
            [row for row in rows if row["file_name"] in file_names[offset::3]]
            for offset in range(3)
        ]
    return [rows[offset::3] for offset in range(3)]


def simulate_crash_before_first_commit(output_dir):
    """Delete the checkpoint commits to simulate a crash after the sink write, so Spark replays the batch."""
    (commits_dir,) = output_dir.glob("*/_progress/commits")
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()


@parametrize_jobs(STREAM_JOBS)
@pytest.mark.usefixtures("as_if_huge", "foreign_session")
def test_stream_recovers_from_replay_and_crash(
    spark, awkward_rows, awkward_dir, tmp_path, job, statement
):
    batches_by_table = {
        table: split_into_three_batches(awkward_rows[table])
        for table in STREAMED_TABLES[job.__name__]
    }
    first_batches = {table: batches[0] for table, batches in batches_by_table.items()}
    data_dir = write_tables(tmp_path / "tables", **awkward_rows | first_batches)
    output_dir = tmp_path / "output"
    job(spark, data_dir, str(output_dir))
    simulate_crash_before_first_commit(output_dir)
    for table, batches in batches_by_table.items():
        for batch in batches[1:]:
            write_rows(data_dir, table, batch)
    with dying_before_publishing(
        "(?<!ride_spans)(?<!late_rides)(?<!records)/_applied/.*(micro-batch-1|load-2)"
    ):
        job(spark, data_dir, str(output_dir), pace=Pace(files_per_batch=1))

    actual_df = job(
        spark, data_dir, str(output_dir), pace=Pace(files_per_batch=1)
    ).drop("late_rides")
    assert_same_rows(
        actual_df, run_sql(awkward_dir, statement).select(actual_df.columns)
    )


def test_daily_close_publishes_closed_days_and_applies_late_rides(spark, tmp_path):
    def ingest_rides(*rides):
        rows = [
            {"booking_id": "b", "created_at": at(event_time), "status": status}
            for event_time, status in rides
        ]
        write_rows(tmp_path, "ride", rows)
        daily_df = demand.stream_daily_close(spark, str(tmp_path), f"{tmp_path}/books")
        return daily_df.select("ist_day", "rides", "is_closed", "late_rides").collect()

    def load_daily_close():
        return demand.DailyClose(spark, f"{tmp_path}/books")

    day = date(2024, 12, 3)
    assert ingest_rides(
        ("2024-12-03 10:00", "COMPLETED"), ("2024-12-03 21:29:59", "CANCELLED")
    ) == [(day, 1, False, 0)]
    assert load_daily_close().published.read().isEmpty()
    assert ingest_rides(
        ("2024-12-03 11:00", "COMPLETED"), ("2024-12-03 21:30", "CANCELLED")
    ) == [(day, 2, True, 0)]
    assert ingest_rides(("2024-12-03 12:00", "COMPLETED")) == [(day, 3, True, 1)]
    assert load_daily_close().published.read().select("ist_day", "rides").collect() == [
        (day, 3)
    ]
    assert load_daily_close().late_rides.read().select("created_at").collect() == [
        (at("2024-12-03 12:00"),)
    ]


def test_lapse_alert_opens_on_timeout_closes_on_return_and_is_retracted_by_late_ride(
    spark, tmp_path
):
    def ingest_booking(rider_id, event_time):
        booking = {
            "id": event_time,
            "rider_id": rider_id,
            "created_at": at(event_time),
            "status": "COMPLETED",
        }
        write_rows(tmp_path, "booking", [booking])
        return riders.stream_lapse_alerts(
            spark, str(tmp_path), f"{tmp_path}/output"
        ).collect()

    assert ingest_booking("r1", "2025-01-01") == []
    assert ingest_booking(None, "2025-01-31") == [
        ("r1", at("2025-01-01"), at("2025-01-31"), None)
    ]
    assert ingest_booking("r1", "2025-02-05") == [
        ("r1", at("2025-01-01"), at("2025-01-31"), at("2025-02-05"))
    ]
    assert ingest_booking("r1", "2025-01-20") == []


def test_searches_are_deduplicated_and_reassigned_to_city_when_account_arrives(
    spark, tmp_path
):
    def run_stream():
        counts_df = demand.stream_hourly_searches(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return sorted(
            counts_df.select("window_start", "city_id", "searches", "riders").collect()
        )

    searches = [
        {"id": f"s{day}", "rider_id": "r1", "created_at": at(f"2025-01-0{day} 10:30")}
        for day in (1, 2)
    ]
    write_tables(tmp_path, search_request=searches)
    assert run_stream() == [
        (search["created_at"], "unknown", 1, 1) for search in searches
    ]
    write_rows(
        tmp_path,
        "person",
        [{"id": "r1", "version": 1, "merchant_operating_city_id": "c1"}],
    )
    write_rows(tmp_path, "search_request", searches[:1])
    with dying_before_publishing("hourly_searches/_applied/.*moves"):
        run_stream()
    assert run_stream() == [(search["created_at"], "c1", 1, 1) for search in searches]


@pytest.mark.usefixtures("as_if_huge")
def test_booking_key_that_becomes_skewed_is_split_across_tasks(spark, tmp_path):
    ride = {"booking_id": "b1", "status": "COMPLETED", "created_at": at("2025-01-01")}
    write_tables(
        tmp_path,
        booking=[{"id": "b1", "rider_id": "r1", "created_at": at("2025-01-01")}],
        ride=[ride],
    )
    demand.stream_ride_attribution(spark, str(tmp_path), f"{tmp_path}/output")
    write_rows(
        tmp_path,
        "ride",
        [ride | {"chargeable_distance": float(metres)} for metres in range(600)],
    )
    attributed_df = demand.stream_ride_attribution(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    rows_per_task = Counter(
        attributed_df.selectExpr("input_file_name()").collect()
    ).values()
    assert sum(rows_per_task) == 601 and max(rows_per_task) < 200


def test_processing_time_trigger_ingests_new_files(spark, tmp_path):
    def write_person(version):
        write_rows(
            tmp_path,
            "person",
            [{"id": "r1", "version": version, "created_at": at("2025-01-01")}],
        )

    def wait_for_batch(batch_id):
        deadline = monotonic() + 120
        while not list(
            tmp_path.glob(f"output/riders/_applied/*micro-batch-{batch_id}")
        ):
            assert monotonic() < deadline and not future.done()
            sleep(0.2)

    write_person(version=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            riders.stream_current_riders,
            spark,
            str(tmp_path),
            f"{tmp_path}/output",
            pace=Pace(every_seconds=1),
        )
        try:
            wait_for_batch(0)
            write_person(version=2)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert index_by_rider(future.result(), "version") == {"r1": 2}
