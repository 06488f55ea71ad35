"""Tests for source tables partitioned by day."""

import re
from collections import defaultdict

import pytest

from farewell.functions.time import IST
from farewell.plans.windows import yesterday_bookings
from farewell.schemas import DAY_PARTITION_COLUMN
from tests.support import write_rows


@pytest.fixture(scope="module")
def divided_dir(awkward_rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("divided")
    for table, rows in awkward_rows.items():
        by_day = defaultdict(list)
        for row in rows:
            is_partitioned = table in ("search_request", "booking", "ride")
            by_day[
                (
                    f"{DAY_PARTITION_COLUMN}={(row['created_at'] + IST).date()}"
                    if is_partitioned
                    else ""
                )
            ].append(row)
        for partition_dir, partition_rows in by_day.items():
            write_rows(data_dir, table, partition_rows, partition_dir)
    return str(data_dir)


def test_daily_report_prunes_to_one_partition(spark, divided_dir, capsys):
    yesterday_bookings(spark, divided_dir).explain("formatted")
    (partition_filter,) = re.findall("PartitionFilters: .*", capsys.readouterr().out)
    assert re.findall(r"[<>]= [\d-]+", partition_filter) == [
        ">= 2024-12-03",
        "<= 2024-12-03",
    ]
