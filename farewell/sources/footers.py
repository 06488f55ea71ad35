"""Detect Parquet files with missing columns, which Spark would silently fill with nulls."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and
from pyspark.sql.types import StructField, StructType

from farewell.schemas import LONG, INT, MONEY, DOUBLE, STRING, TIMESTAMP

# Per-type sentinel values that mark a column as missing from a file. They must not occur in real data.
_MISSING_SENTINELS = {
    STRING: "'\U0010ffff absent'",
    TIMESTAMP: "TIMESTAMP_NTZ '9999-12-31 23:59:58.765432'",
    INT: "2147480123",
    LONG: "9223372036854770123L",
    DOUBLE: "1.2345678E308",
    MONEY: "9999999999999876.54",
}

# Prunes a scan to the partitions that will be read.
PartitionFilter = Callable[[DataFrame], DataFrame]


def find_file_with_missing_columns(
    spark: SparkSession, path: str, schema: StructType, chosen: PartitionFilter
) -> str | None:
    """Return an error message naming a file and its missing columns, or None if there is no such file.

    Executors read only the footers, falling back to a row scan on storage that Spark can access but Arrow cannot.
    """
    expected_columns = schema.names

    def check_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        error, is_readable = None, True
        try:
            for file in (
                file for batch in batches for file in batch["path"].to_pylist()
            ):
                actual_columns = {
                    name.lower()
                    for name in pq.read_schema(file.removeprefix("file:")).names
                }
                if not actual_columns.issuperset(expected_columns):
                    error = f"{file} lacks {', '.join(name for name in expected_columns if name not in actual_columns)}"
        except (OSError, pa.ArrowException):
            is_readable = False
        yield pa.record_batch(
            {"complaint": pa.array([error], pa.string()), "is_readable": [is_readable]}
        )

    files_df = chosen(spark.read.format("binaryFile").load(path)).select("path")
    results_df = files_df.mapInArrow(
        check_footers, "complaint string, is_readable boolean"
    )
    error, all_readable = results_df.agg(
        F.min("complaint"), bool_and("is_readable")
    ).first()
    return (
        _by_scanning(spark, path, schema, chosen)
        if all_readable is False and not error
        else error
    )


def _by_scanning(
    spark: SparkSession, path: str, schema: StructType, chosen: PartitionFilter
) -> str | None:
    """Detect missing columns by reading with sentinel defaults and filtering for those values."""
    defaults = {
        field: _MISSING_SENTINELS[field.dataType]
        for field in schema
        if field.dataType in _MISSING_SENTINELS
    }
    fields = [
        StructField(f.name, f.dataType, metadata={"EXISTS_DEFAULT": value})
        for f, value in defaults.items()
    ]
    missing_predicates = {
        field.name: f"{field.name} = {value}" for field, value in defaults.items()
    }
    invalid_df = chosen(spark.read.schema(StructType(fields)).parquet(path)).filter(
        " OR ".join(missing_predicates.values())
    )
    missing_names_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in missing_predicates.items()
    )
    return invalid_df.selectExpr(
        f"min(_metadata.file_path || ' lacks ' || concat_ws(', ', {missing_names_sql}))"
    ).first()[0]
