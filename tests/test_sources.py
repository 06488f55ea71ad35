"""Tests for reading Parquet and for reading and writing CSV."""

import uuid
from decimal import Decimal
from unittest import mock

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from farewell.schemas import MONEY, DOUBLE, STRING, TIMESTAMP, schema_of
from farewell.sources import footers
from farewell.sources.csv_files import read_csv, read_lines, write_csv
from farewell.sources.tables import SchemaMismatch, read_stream, read_table
from tests.awkward import NAMES
from tests.support import at, session_settings, write_rows


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "booking")


def test_corrupt_parquet_raises(spark, tmp_path):
    (tmp_path / "booking.parquet").write_text(
        "Deliberately not Parquet; made up for the test."
    )
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER"):
        read_table(spark, str(tmp_path), "booking")


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_schema_mismatch_reports_missing_columns_and_wrong_types(spark, tmp_path, read):
    spark.sql("SELECT 1 AS id, 'r1' AS rider_id").write.parquet(
        f"{tmp_path}/search_request.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="id should be string but is int; created_at .* is missing"
    ):
        read(spark, str(tmp_path), "search_request")


@pytest.mark.parametrize("column", ["status", "total_fare", "created_at"])
@pytest.mark.parametrize("only_spark_can_open_it", [False, True])
def test_missing_column_in_later_part_file_raises(
    spark, tmp_path, column, only_spark_can_open_it
):
    write_rows(tmp_path, "ride", [{"booking_id": "b1"}])
    write_rows(tmp_path, "ride", [{"booking_id": "b2"}])
    mount_table = uuid.uuid4().hex
    data_dir = (
        f"viewfs://{mount_table}/tables" if only_spark_can_open_it else str(tmp_path)
    )
    conf = {f"fs.viewfs.mounttable.{mount_table}.link./tables": tmp_path.as_uri()}
    with session_settings(spark, conf), mock.patch.object(
        footers, "_by_scanning", wraps=footers._by_scanning
    ) as spy:
        valid_table = read_table(spark, data_dir, "ride").toArrow()
        pq.write_table(
            valid_table.drop(column), tmp_path / "ride.parquet" / "part-9.parquet"
        )
        with pytest.raises(SchemaMismatch, match=f"part-9.parquet lacks {column}$"):
            read_table(spark, data_dir, "ride")
    assert spy.called == only_spark_can_open_it


@pytest.mark.usefixtures("foreign_session")
def test_reads_timestamps_as_utc_and_resolves_columns_by_name(spark, tmp_path):
    df = spark.sql(
        "SELECT TIMESTAMP '2024-12-01 10:00:00Z' AS created_at, 0 AS extra, 'r' AS Rider_Id, 's' AS id"
    )
    df.write.parquet(f"{tmp_path}/search_request.parquet")
    row = read_table(spark, str(tmp_path), "search_request").first()
    assert list(row.asDict().items()) == [
        ("id", "s"),
        ("rider_id", "r"),
        ("created_at", at("2024-12-01 10:00")),
    ]


texts = st.none() | st.text('",\\\r\n #\0\t') | st.text()
amounts = st.none() | st.decimals(-(10**15), 10**15, places=2)
numbers = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(texts, st.none() | st.datetimes(), amounts, numbers, texts),
        min_size=20,
        max_size=40,
    )
)
@example(
    rows=[
        (name, at("2024-03-10 02:30:00.000001"), Decimal("-0.05"), 0.1 + 0.2, name)
        for name in NAMES
    ]
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    schema = schema_of(
        first=STRING, moment=TIMESTAMP, fare=MONEY, distance=DOUBLE, last=STRING
    )
    path = f"{tmp_path_factory.mktemp('csv')}/export"
    source_df = spark.createDataFrame(rows, schema).coalesce(1)
    write_csv(source_df, path)
    assert (
        read_csv(spark, path, schema).toArrow().to_pylist()
        == source_df.toArrow().to_pylist()
    )


# Synthetic CSV files that are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        "moment,fare\n2024-02-30 10:00:00,1.00\n",
        "moment,fare\nyesterday,1.00\n",
        "moment,fare\n2024-02-03 10:00:00,free\n",
        "moment,price\n2024-02-03 10:00:00,1.00\n",
    ],
)
def test_malformed_csv_raises(spark, tmp_path, content):
    (tmp_path / "rides.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path), schema_of(moment=TIMESTAMP, fare=MONEY)
        ).collect()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": ["" if i % 7 == 0 else f"line {i}" for i in range(300)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 300,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        actual = sorted(read_lines(spark, str(tmp_path)).collect())
    expected = [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]
    assert [
        (path.rpartition("/")[2], line_number, text)
        for path, line_number, text in actual
    ] == expected
