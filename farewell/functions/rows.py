"""Column helpers for labelling matched conditions and exploding a row into a fixed number of rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return col(f"`{name.replace('`', '``')}`")


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Generate one row per mapping of column names to columns or literals."""
    return inline(
        array(
            *(
                struct(*(lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def explode_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Generate one row per true condition, containing its name."""
    return explode(
        array_compact(
            array(*(when(condition, name) for name, condition in conditions.items()))
        )
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
