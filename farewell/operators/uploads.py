"""Parse uploaded CSV lines using each file's own header, and split the records into accepted and rejected."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    lit,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from farewell.functions import csv_text
from farewell.functions.measures import total
from farewell.functions.rows import first_matching_name
from farewell.operators.skew import MaterializedLookup
from farewell.schemas import LONG, MONEY, DOUBLE, STRING, TIMESTAMP, schema_of


class TargetSchema(NamedTuple):
    """The target table's schema. ``values`` lists the data columns other than ``rider_id``, in validation order.

    Values must match the plain formats expected of hand-written input, unless the files were ``exported`` by this
    library. Exported files may contain numbers of any size, and distinguish empty strings from nulls.
    """

    values: Mapping[str, DataType]
    exported: bool = False

    @property
    def schema(self) -> StructType:
        return schema_of(file_name=STRING, line_no=LONG, rider_id=STRING, **self.values)


KEY_METRICS_TARGET = TargetSchema(
    {
        "registered_on": TIMESTAMP,
        "last_search_date": TIMESTAMP,
        "total_searches": LONG,
        "total_bookings": LONG,
        "total_dist_travelled_overall": DOUBLE,
        "total_fair_paid": MONEY,
    }
)
REJECTED_SCHEMA = schema_of(
    file_name=STRING, line_no=LONG, line_text=STRING, reason=STRING, bad_column=STRING
)
LOAD_LOG_SCHEMA = schema_of(
    file_name=STRING,
    loaded=LONG,
    rejected=LONG,
    riders=LONG,
    fare_loaded=MONEY,
    digest=LONG,
)

_TYPE_PATTERNS = {
    TIMESTAMP: csv_text.TIMESTAMP_PATTERN,
    LONG: csv_text.COUNT_PATTERN,
    DOUBLE: csv_text.REAL_PATTERN,
    MONEY: csv_text.MONEY_PATTERN,
}
_EXPORT_TYPE_PATTERNS = _TYPE_PATTERNS | {
    LONG: csv_text.UNBOUNDED_COUNT_PATTERN,
    DOUBLE: csv_text.UNBOUNDED_REAL_PATTERN,
    MONEY: csv_text.UNBOUNDED_MONEY_PATTERN,
}


def parse_lines(
    lines: DataFrame, target: TargetSchema = KEY_METRICS_TARGET
) -> DataFrame:
    """Parse each line into typed columns, adding ``is_record`` and, for invalid records, ``reason`` and ``bad_column``.

    As long as the headers are small enough to broadcast, lines are parsed without a shuffle, so one large file is no
    slower than many small ones. A file with an unreadable header fails the job.
    """
    value_types = target.values
    column_types = {"rider_id": STRING, **value_types}
    with_headers = MaterializedLookup(_parse_headers(lines, list(column_types))).join(
        lines, "file_name"
    )
    with_fields = with_headers.withColumn(
        "fields", _pushdown_barrier(csv_text.split_raw_fields(col("line_text")))
    )
    ordered_fields = transform(
        "positions",
        lambda index: csv_text.unquote_field(get("fields", index), target.exported),
    )
    raw_values = {name: col("texts")[index] for index, name in enumerate(column_types)}
    patterns = _EXPORT_TYPE_PATTERNS if target.exported else _TYPE_PATTERNS
    typed = with_fields.withColumn("texts", ordered_fields).withColumns(
        {
            name: _cast_field(raw_values[name], dtype, patterns)
            for name, dtype in column_types.items()
        }
    )

    is_record = expr("line_no <> 1 AND line_text <> ''")
    expected_field_count = expr(
        "coalesce(width, raise_error(concat(file_name, ' has no readable header')))"
    )
    has_wrong_field_count = ~array_size("fields").eqNullSafe(expected_field_count)
    is_missing_id = col("rider_id").isNull()
    malformed_col = first_matching_name(
        {
            name: raw_values[name].isNotNull() & col(name).isNull()
            for name in column_types
        }
    )
    reason = first_matching_name(
        {
            "bad_shape": has_wrong_field_count,
            "missing_id": is_missing_id,
            "bad_time": col("bad_column").isin(
                [name for name, dtype in value_types.items() if dtype == TIMESTAMP]
            ),
            "bad_number": col("bad_column").isNotNull(),
        }
    )
    return typed.withColumn(
        "bad_column", when(~has_wrong_field_count & ~is_missing_id, malformed_col)
    ).select(
        *lines.columns,
        *column_types,
        is_record.alias("is_record"),
        _pushdown_barrier(when(is_record, reason)).alias("reason"),
        "bad_column",
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the records that passed validation, including duplicates."""
    return parsed.filter(_is_accepted()).drop(
        "line_text", "is_record", "reason", "bad_column"
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the records that failed validation, each with its raw text and first error."""
    return parsed.filter("reason IS NOT NULL").select(*REJECTED_SCHEMA.names)


def content_checksum() -> Column:
    """Return an XOR checksum of a file's lines. Hashing the line number keeps duplicate lines from cancelling out."""
    return bit_xor(xxhash64("line_no", "line_text")).alias("digest")


def load_log(parsed: DataFrame) -> DataFrame:
    """Build one row of load statistics per file, even if it has no records. The fare total is null on overflow."""
    is_accepted = _is_accepted()
    fare = col("total_fair_paid") if "total_fair_paid" in parsed.columns else lit(0)
    return parsed.groupBy("file_name").agg(
        count_if(is_accepted).alias("loaded"),
        count("reason").alias("rejected"),
        count_distinct(when(is_accepted, col("rider_id"))).alias("riders"),
        total(when(is_accepted, fare.cast("decimal(28,2)")))
        .try_cast(MONEY)
        .alias("fare_loaded"),
        content_checksum(),
    )


def _pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block pushdown, which would re-parse the line for every check and field."""
    return explode(array(value))


def _is_accepted() -> Column:
    return expr("is_record AND reason IS NULL")


def _parse_headers(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Return each file's field count and the position of each column in its header, or -1 if it is missing."""
    header_names = transform(
        csv_text.split_raw_fields(col("line_text")),
        lambda field: csv_text.unquote_field(field),
    )
    positions = transform(
        lit(columns), lambda name: (array_position("names", name) - 1).cast("int")
    )
    headers = lines.filter("line_no = 1").select(
        "file_name", header_names.alias("names")
    )
    return headers.select(
        "file_name", array_size("names").alias("width"), positions.alias("positions")
    )


def _cast_field(
    text: Column, dtype: DataType, patterns: Mapping[DataType, str]
) -> Column:
    """Cast a field to ``dtype``, returning null if it is empty or malformed. Counts may be written as ``3.0``."""
    value = (substring_index(text, ".", 1) if dtype == LONG else text).try_cast(dtype)
    return (
        when(csv_text.matches_pattern(text, patterns[dtype]), value)
        if dtype in patterns
        else value
    )
