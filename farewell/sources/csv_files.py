"""Lossless CSV I/O that preserves microseconds, decimals, surrounding whitespace, newlines and null vs. empty string."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from farewell.operators.skew import MaterializedLookup
from farewell.session import checkpoint

# Multiline CSV files are not splittable, so cap their size.
MAX_RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, encoding nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, failing on a header mismatch or a malformed timestamp or number."""
    # Spark parses any value equal to nullValue as null, even when quoted. Use a random sentinel so that
    # only unquoted empty fields become null.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read text files as ``(file_name, line_no, line_text)``, splitting large files across tasks.

    Each task numbers the lines in its own blocks, so the per-file running sum only processes block line counts.
    """
    lines_df = checkpoint(
        spark.read.text(path, lineSep=separator).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.max("position").alias("last"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = blocks_df.select(
        "file_name", "block", (cumulative_lines - col("last")).alias("shift")
    )
    return (
        MaterializedLookup(offsets_df)
        .join(lines_df, ["file_name", "block"])
        .select(
            "file_name", (col("position") + col("shift")).alias("line_no"), "line_text"
        )
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read files with ``read_lines`` and reassemble multiline CSV records, each numbered by its first line.

    Only lines with an odd number of quotes are sorted; these alternately open and close a multiline value.
    """
    lines_df = read_lines(spark, path, "\n")
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    span_starts_df = (
        lines_df.filter(regexp_count("line_text", lit('"')) % 2 == 1)
        .withColumns(
            {
                "turn": row_number().over(file_window),
                "last": lead("line_no").over(file_window),
            }
        )
        .filter("turn % 2 = 1")
    )
    span_lookup = MaterializedLookup(
        span_starts_df.selectExpr(
            "file_name",
            "line_no AS first",
            "explode(sequence(line_no, last)) AS line_no",
        )
    )
    if span_lookup.bytes:
        tagged_df = span_lookup.join(lines_df, ["file_name", "line_no"])
        record_text = array_join(
            sort_array(collect_list(struct("line_no", "line_text")))["line_text"], "\n"
        )
        multiline_df = (
            tagged_df.filter("first IS NOT NULL")
            .groupBy("file_name", "first")
            .agg(record_text)
        )
        lines_df = (
            tagged_df.filter("first IS NULL")
            .select(lines_df.columns)
            .union(multiline_df)
        )
    return lines_df.withColumn("line_text", regexp_replace("line_text", r"\r\z", ""))
