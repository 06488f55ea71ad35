"""Helpers for writing small test tables and comparing results."""

import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farewell.schemas import TABLE_SCHEMAS
from farewell.sources import versioned

Rows = Sequence[Mapping[str, object]]

at = datetime.fromisoformat


def parse_rows(table: str, text: str) -> Rows:
    """Parse indented CSV text with a header using the table's schema. Empty fields become null."""
    lines = [
        ",".join(field.strip() for field in line.split(","))
        for line in text.strip().splitlines()
    ]
    options = csv.ConvertOptions(
        column_types=to_arrow_schema(TABLE_SCHEMAS[table]), strings_can_be_null=True
    )
    return csv.read_csv(
        io.BytesIO("\n".join(lines).encode()), convert_options=options
    ).to_pylist()


def write_rows(
    folder: Path | str, table: str, rows: Rows | str, partition_dir: str = ""
) -> None:
    """Append one Parquet file to a table. Columns missing from the rows are written as null."""
    output_dir = Path(folder, f"{table}.parquet", partition_dir)
    output_dir.mkdir(parents=True, exist_ok=True)
    records = parse_rows(table, rows) if isinstance(rows, str) else list(rows)
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table]))
    filename = f"part-{len(list(output_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it so that a streaming reader never sees a partial file.
    pq.write_table(arrow_table, output_dir / f"_{filename}")
    (output_dir / f"_{filename}").rename(output_dir / filename)


def write_tables(folder: Path | str, **tables: Rows | str) -> str:
    """Write all input tables, leaving unspecified ones empty, and return the data directory."""
    for table in TABLE_SCHEMAS:
        write_rows(folder, table, tables.get(table, []))
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with each table in the data directory registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema] for table in tables
    )
    assert actual_schema == expected_schema
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_row_sort_key) for table in tables
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert (len(actual_rows), mismatches[:2]) == (len(expected_rows), [])


def _row_sort_key(row: tuple) -> list:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return [non_float_key, [value for value in row if isinstance(value, float)]]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def index_by_rider(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping each rider_id, which must be unique, to one column's value or a tuple of several."""
    rows = df.select("rider_id", *columns).collect()
    by_rider = {
        rider_id: values[0] if len(columns) == 1 else tuple(values)
        for rider_id, *values in rows
    }
    assert len(by_rider) == len(rows)
    return by_rider


def roc_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC AUC: the probability that a churned rider scores above a retained one, counting ties as half."""
    ranks = pd.Series(list(scores)).rank().to_numpy()
    churned = np.array(list(labels)) == 1
    return (ranks[churned].sum() - churned.sum() * (churned.sum() + 1) / 2) / (
        churned.sum() * (~churned).sum()
    )


@contextmanager
def dying_before_publishing(marker_pattern: str) -> Iterator[None]:
    """Simulate a crash between writing a matching batch's data and its commit marker, and expect the block to raise."""
    create_file = versioned.create_file

    def create_file_or_fail(
        spark: SparkSession, path: str, content: bytes = b""
    ) -> None:
        if re.search(marker_pattern, path):
            raise OSError("the job was killed")
        create_file(spark, path, content)

    with mock.patch.object(
        versioned, "create_file", create_file_or_fail
    ), pytest.raises(Exception, match="was killed"):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
