"""Tests for loading CSV uploads. The malformed records are synthetic."""

import logging
from decimal import Decimal

import pytest
from farewell.plans.uploads import (
    UploadTables,
    csv_reject_report,
    csv_table_load,
    restore_csv_export,
)
from farewell.plans.uploads_sql import ACCEPTED_RECORDS_SQL, REJECTED_RECORDS_SQL
from farewell.sources.csv_files import write_csv
from farewell.streaming.uploads_sql import LOAD_LOG_SQL
from tests.awkward import NAMES
from tests.support import (
    assert_same_rows,
    at,
    dying_before_publishing,
    run_sql,
    write_rows,
    write_tables,
)

HEADER = 'total_fair_paid,"remark",total_searches,rider_id,registered_on'
VALID_LINES = [
    '-1.5,"a, ""b""",3.0,"r ""1""",2024-02-29 10:00:00.25',
    f',"{'a,""' * 50_000}","", r2,',
]
INVALID_LINES = {
    '1,"open,3,r,': ("bad_shape", None),
    '1,mid"dle,3,r,': ("bad_shape", None),
    '1,"a" ,3,r,': ("bad_shape", None),
    "1,,3,r": ("bad_shape", None),
    "x,,3,,": ("missing_id", None),
    "x,,3,r,2023-02-29 10:00:00": ("bad_time", "registered_on"),
    "x,,3.5,r,": ("bad_number", "total_searches"),
    "1.005,,3,r,": ("bad_number", "total_fair_paid"),
}


def test_loads_valid_lines_and_reports_rejection_reasons(spark, tmp_path, caplog):
    upload_path = tmp_path / "upload.csv"
    upload_path.write_text("\n".join([HEADER, *VALID_LINES, "", *INVALID_LINES]))
    with caplog.at_level(logging.INFO, "farewell"):
        loaded_df = csv_table_load(spark, "unused", csv_path=str(upload_path)).drop(
            "file_name"
        )
    assert sorted(loaded_df.collect()) == [
        (
            2,
            'r "1"',
            at("2024-02-29 10:00:00.25"),
            None,
            3,
            None,
            None,
            Decimal("-1.50"),
        ),
        (3, " r2", None, None, None, None, None, None),
    ]
    assert "loaded 2 records" in caplog.text
    rejected_rows = csv_reject_report(
        spark, "unused", csv_path=str(upload_path)
    ).collect()
    assert {
        row.line_text: (row.reason, row.bad_column) for row in rejected_rows
    } == INVALID_LINES


def test_loads_records_exactly_once_when_files_arrive_between_crash_and_rerun(
    spark, awkward_rows, tmp_path
):
    lines = awkward_rows["profile_upload"]
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/output"
    write_tables(
        data_dir,
        profile_upload=[line for line in lines if line["file_name"] < "upload 5"],
    )
    with dying_before_publishing("load_log"):
        csv_table_load(spark, data_dir, output_dir)
    write_rows(
        data_dir,
        "profile_upload",
        [line for line in lines if line["file_name"] >= "upload 5"],
    )
    csv_table_load(spark, data_dir, output_dir)
    assert_same_rows(
        csv_table_load(spark, data_dir, output_dir),
        run_sql(data_dir, ACCEPTED_RECORDS_SQL),
    )
    upload_tables = UploadTables(spark, output_dir)
    assert_same_rows(
        upload_tables.quarantine.read(), run_sql(data_dir, REJECTED_RECORDS_SQL)
    )
    assert_same_rows(
        upload_tables.load_log.read().drop("digest"), run_sql(data_dir, LOAD_LOG_SQL)
    )


def test_load_fails_on_malformed_header(spark, tmp_path):
    (tmp_path / "upload.csv").write_text('"rider_id,total_searches\nr1,3\n')
    with pytest.raises(Exception, match="upload.csv has no readable header"):
        csv_table_load(
            spark, "unused", f"{tmp_path}/output", csv_path=f"{tmp_path}/upload.csv"
        )
    assert not (tmp_path / "output").exists()


def test_file_modified_after_load_is_quarantined_once(spark, tmp_path, caplog):
    for content in ("rider_id\nr1", "rider_id\nr1", "rider_id\nr2", "rider_id\nr2"):
        (tmp_path / "upload.csv").write_text(content)
        loaded_df = csv_table_load(
            spark, "unused", f"{tmp_path}/output", csv_path=f"{tmp_path}/upload.csv"
        )
    assert loaded_df.select("rider_id").collect() == [("r1",)]
    quarantined_df = (
        UploadTables(spark, f"{tmp_path}/output")
        .quarantine.read()
        .select("line_text", "reason")
    )
    assert sorted(quarantined_df.collect()) == [
        ("r2", "name_already_loaded"),
        ("rider_id", "name_already_loaded"),
    ]
    assert caplog.text.count("refused 1 changed files") == 1


def test_loads_fares_whose_sum_would_overflow(spark, tmp_path):
    (tmp_path / "upload.csv").write_text(
        "rider_id,total_fair_paid" + f"\nr,{'9' * 15}" * 200
    )
    assert (
        csv_table_load(spark, "unused", csv_path=f"{tmp_path}/upload.csv").count()
        == 200
    )


def test_restore_round_trips_values_and_enforces_target_schema(spark, tmp_path):
    rider_ids = [*filter(None, NAMES), "", "a\r", '"\n\n"\r\n']
    rows = [
        (rider_id, -(2**63) + n, (-10.0) ** (40 * n % 600 - 300))
        for n, rider_id in enumerate(rider_ids)
    ]
    source_df = spark.createDataFrame(
        rows, "rider_id string, n bigint, distance double"
    )
    write_csv(
        source_df.select("distance", "n", "rider_id").coalesce(2), f"{tmp_path}/first"
    )
    restored_df = restore_csv_export(
        spark, f"{tmp_path}/first", str(tmp_path), columns=source_df.schema.toDDL()
    )
    assert sorted(restored_df.collect()) == sorted(rows)

    (tmp_path / "second.csv").write_bytes(
        b'other,rider_id,n\r\nx,good,1\r\nx,bad,many\r\nx,"open,2\r\nx,last,\r\n'
    )
    restored_df = restore_csv_export(spark, f"{tmp_path}/second.csv", str(tmp_path))
    assert sorted(restored_df.exceptAll(source_df).collect()) == [
        ("good", 1, None),
        ("last", None, None),
    ]
    assert sorted(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line_no").collect()
    ) == [(3,), (4,)]
