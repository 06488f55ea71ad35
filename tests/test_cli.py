"""Tests for the command-line interface."""

import pytest

from farewell import cli
from tests.support import at, write_tables


def test_runs_job_with_options_and_saves_result(spark, tmp_path):
    searches = [{"id": "s1", "rider_id": "r1", "created_at": at("2030-01-01 10:00")}]
    data_dir = write_tables(tmp_path, search_request=searches)
    options = [
        "--data-dir",
        data_dir,
        "--clock",
        "2030-01-01 10:45",
        "--save-parquet",
        f"{tmp_path}/result",
    ]
    cli.main(["previous_hour_searches_ist", *options])
    saved_df = spark.read.parquet(f"{tmp_path}/result").select(
        "rider_id", "window_start", "total_searches"
    )
    assert saved_df.collect() == [("r1", at("2030-01-01 09:30"), 1)]


@pytest.mark.parametrize("arguments", [["nothing"]])
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
