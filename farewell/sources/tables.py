"""Read input tables with schema validation. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from farewell.functions.periods import ALL_TIME, Period
from farewell.schemas import DAY_PARTITION_COLUMN, TABLE_SCHEMAS, TIMESTAMP
from farewell.session import map_concurrently
from farewell.sources.files import is_directory
from farewell.sources.footers import find_file_with_missing_columns


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(actual: StructType, expected: StructType, context: str) -> None:
    """Validate that ``actual`` has every expected column and type, ignoring column order and extra columns."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{context}: {'; '.join(errors)}")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, within: Period = ALL_TIME
) -> DataFrame:
    """Read Parquet with ``schema``, validating every file because Spark would fill missing columns with nulls.

    Timezone-aware timestamps are read as TIMESTAMP_NTZ in UTC. Tables partitioned by day keep their partition
    column, and partitions that do not overlap ``within`` are pruned.
    """

    def prune_partitions(scan_df: DataFrame) -> DataFrame:
        is_partitioned = DAY_PARTITION_COLUMN in scan_df.columns
        return (
            scan_df.filter(within.touches_ist_day(DAY_PARTITION_COLUMN))
            if is_partitioned and within != ALL_TIME
            else scan_df
        )

    df = spark.read.parquet(path)
    ltz_columns = {
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    }
    actual_fields = [
        StructField(field.name, TIMESTAMP) if field.name in ltz_columns else field
        for field in df.schema
    ]
    require_columns(StructType(actual_fields), schema, path)
    if len(df._jdf.inputFiles()) > 1 and (
        error := find_file_with_missing_columns(spark, path, schema, prune_partitions)
    ):
        raise SchemaMismatch(error)
    if ltz_columns:
        df = spark.read.schema(schema).parquet(path)
    columns = (
        [*schema.names, DAY_PARTITION_COLUMN]
        if DAY_PARTITION_COLUMN in df.columns
        else schema.names
    )
    return prune_partitions(df if df.columns == columns else df.select(columns))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    path: str | None = None,
    *,
    within: Period = ALL_TIME,
) -> DataFrame:
    """Read an input table from ``data_dir``, or from ``path`` if given."""
    return read_parquet(
        spark, path or table_path(data_dir, name), TABLE_SCHEMAS[name], within
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, within: Period = ALL_TIME
) -> list[DataFrame]:
    """Read multiple input tables, listing and validating their files concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name, within=within), names
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Read an input table as a file stream after validating its existing files."""
    path = path or table_path(data_dir, name)
    reader = spark.readStream.schema(read_table(spark, data_dir, name, path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so convert a single-file path to a glob.
    source_path = path if is_directory(spark, path) else f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(source_path).select(TABLE_SCHEMAS[name].names)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")
