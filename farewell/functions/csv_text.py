"""Strict CSV field parsing. ``from_csv`` accepts misplaced quotes and padded numbers, which loaders must reject."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, replace, when

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Accepted formats for uploaded values. Calendar validity is checked by the cast.
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)
COUNT_PATTERN = r"-?[0-9]{1,15}(\.0+)?"
REAL_PATTERN = r"-?[0-9]{1,15}(\.[0-9]+)?"
MONEY_PATTERN = r"-?[0-9]{1,15}(\.[0-9]{1,2})?"
# Accepted formats for exported numbers, which may span the full range of their type.
UNBOUNDED_COUNT_PATTERN = r"-?[0-9]+(\.0+)?"
UNBOUNDED_REAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
UNBOUNDED_MONEY_PATTERN = r"-?[0-9]+(\.[0-9]{1,2})?"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex."""
    return text.rlike(rf"\A{pattern}\z")


def split_raw_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quote is unclosed or misplaced."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(
        matches_pattern(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), fields
    )


def unquote_field(field: Column, keep_empty_text: bool = False) -> Column:
    """Unquote and unescape a raw field. Empty fields become null, unless quoted and ``keep_empty_text`` is set."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_null = field == "" if keep_empty_text else field.isin("", '""')
    return when(is_null, None).when(field.startswith('"'), unquoted).otherwise(field)
