"""Sums and ratios for profile metrics. Empty sums are 0, and monetary amounts stay exact to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from farewell.functions.rows import ColumnOrName, as_column


def total(values: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, which sum as exactly as high-precision decimals but several times faster."""
    return (as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to the ``decimal(18,2)`` storage type."""
    return (as_column(cents) * expr("0.01BD")).cast("decimal(18,2)")


def sum_money(amounts: ColumnOrName) -> Column:
    """Sum a monetary column, returning 0 if it has no non-null values."""
    return from_cents(total(to_cents(amounts)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def fare_per_km(fare_col: str, metres_col: str) -> Column:
    """Return the fare per kilometre, or null if the distance is zero or null."""
    return try_divide((col(fare_col) * 1000).cast("double"), metres_col)
