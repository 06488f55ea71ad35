"""Tests for the versioned tables that persist job data between runs."""

import pytest

from farewell.schemas import DATE, INT, STRING, schema_of
from farewell.sources import versioned
from farewell.sources.tables import SchemaMismatch
from farewell.sources.versioned import DailyTable, VersionedTable
from tests.support import index_by_rider, dying_before_publishing

SCHEMA = schema_of(rider_id=STRING, score=INT)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda key=("rider_id",): VersionedTable(spark, str(tmp_path), SCHEMA, key)


@pytest.fixture
def scores(spark):
    return lambda **values: spark.sql(
        f"VALUES {', '.join(map(str, values.items()))} AS t (rider_id, score)"
    )


def test_add_upserts_by_key_and_is_idempotent_per_batch(reopen, scores):
    reopen().add(scores(a=1, b=1), "first: 100% / all")
    reopen().add(scores(b=2, c=2), "second")
    reopen().add(scores(a=9), "first: 100% / all")
    table = reopen()
    assert index_by_rider(table.read(), "score") == {"a": 1, "b": 2, "c": 2}
    assert index_by_rider(table.read_before("second"), "score") == {"a": 1, "b": 1}
    assert index_by_rider(table.read_batch("second"), "score") == {"b": 2, "c": 2}


def test_table_without_key_appends_by_column_name(reopen, scores):
    reopen(key=()).add(scores(a=1))
    reopen(key=()).add(scores(a=1).select("score", "rider_id"))
    assert reopen(key=()).read().collect() == [("a", 1), ("a", 1)]


def test_uncommitted_write_is_not_visible_and_can_be_retried(reopen, scores, tmp_path):
    reopen().add(scores(a=1), "first")
    with dying_before_publishing("second"):
        reopen().add(scores(a=2), "second")
    assert index_by_rider(reopen().read(), "score") == {"a": 1}
    reopen().add(scores(a=3), "second")
    assert index_by_rider(reopen().read(), "score") == {"a": 3}
    assert reopen().unused_folders() == [f"{tmp_path}/_revisions/commit=2"]


def test_max_parts_triggers_compaction(reopen, scores, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS", 3)
    table = reopen()
    for i in range(4):
        table.add(scores(a=i, **{f"r{i}": i}), f"batch {i}")
    assert index_by_rider(table.read(), "score") == {
        "a": 3,
        "r0": 0,
        "r1": 1,
        "r2": 2,
        "r3": 3,
    }
    assert len(table.unused_folders()) == 3
    assert not any(
        f"{folder}/" in path
        for folder in table.unused_folders()
        for path in table.read().inputFiles()
    )
    assert "batch 0" in reopen().batches


@pytest.mark.parametrize("key", [("rider_id",), ()])
def test_small_batches_are_compacted_without_rewriting_large_commit(
    spark, reopen, scores, tmp_path, key
):
    table = reopen(key)
    table.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS rider_id", "0 AS score")
    )
    for i in range(20):
        table.add(scores(**{f"r{i}": 1}), f"batch {i}")
    folders = reopen(key).folders()
    assert folders[0] == f"{tmp_path}/commit=1" and len(folders) < 10
    assert reopen(key).read().selectExpr("count(*)", "sum(score)").first() == (
        20_020,
        20,
    )
    assert reopen(key).read_before("batch 17").count() == 20_017


def test_empty_batch_is_recorded_without_data_folder(reopen, scores, tmp_path):
    reopen().add(scores(a=1).filter("score = 0"), "nothing")
    assert reopen().batches == ["nothing"] and reopen().read_batch("nothing").isEmpty()
    assert not list(tmp_path.rglob("commit=*"))


def test_direct_parquet_read_has_no_duplicates_and_fails_after_revision(
    spark, reopen, scores, tmp_path
):
    for _ in range(2):
        reopen().publish(scores(a=1, b=2))
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert index_by_rider(reopen().publish(scores(a=2, b=1)), "score") == {
        "a": 2,
        "b": 1,
    }
    with pytest.raises(Exception, match="REVISED-read-this-table"):
        spark.read.parquet(str(tmp_path)).count()


def test_schema_mismatch_raises_on_write_and_open(spark, reopen, scores, tmp_path):
    with pytest.raises(SchemaMismatch):
        reopen().add(scores(a=1.5))
    reopen().add(scores(a=1))
    with pytest.raises(SchemaMismatch):
        VersionedTable(spark, str(tmp_path), schema_of(rider_id=STRING, rank=INT))


def test_daily_table_overwrites_only_days_in_batch(spark, scores, tmp_path):
    for batch_df in (scores(a=1, b=2), scores(c=2, d=3)):
        table = DailyTable(
            spark, str(tmp_path), schema_of(rider_id=STRING, ist_day=DATE)
        )
        table.add(
            batch_df.selectExpr("rider_id", "make_date(2024, 12, score) AS ist_day")
        )
    assert {
        rider_id: day.day
        for rider_id, day in index_by_rider(table.read(), "ist_day").items()
    } == {"a": 1, "c": 2, "d": 3}
