"""Date and time arithmetic on UTC ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert their input using the session time zone, and are off by
an hour around DST transitions. These helpers use interval arithmetic, which is independent of the time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_micros,
    window,
)

from farewell.functions.rows import ColumnOrName, as_column

# Fixed UTC offsets of the reporting time zones.
ZONE_OFFSETS = {"IST": timedelta(minutes=330), "CDT": timedelta(minutes=-300)}
IST = ZONE_OFFSETS["IST"]

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
# How long a local day stays open after it ends, to allow for late events.
GRACE_PERIOD = timedelta(hours=3)
EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"give times in UTC and without a zone, not as {timestamp}")
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the 24-hour periods from ``start`` to ``end``, rounding down: a difference of -1 second gives -1."""
    return unix_date(
        (timestamp_literal(EPOCH) + (as_column(end) - as_column(start))).cast("date")
    ).cast("long")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def to_instant(wall_time: ColumnOrName, zone: str) -> Column:
    """Convert a wall-clock time in ``zone`` to an instant."""
    utc = convert_timezone(lit(zone), lit("UTC"), wall_time)
    return timestamp_seconds((utc - timestamp_literal(EPOCH)).cast("decimal(18,6)"))


def to_wall_time(instant: ColumnOrName, zone: str) -> Column:
    """Convert an instant to the wall-clock time in ``zone``."""
    utc = timestamp_literal(EPOCH) + unix_micros(instant) * lit(MICROSECOND)
    return convert_timezone(lit("UTC"), lit(zone), utc)


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return a timestamp's fixed-width bucket index. Timestamps in the same bucket are less than ``width`` apart."""
    seconds = (as_column(timestamp) - timestamp_literal(datetime.min)).cast("long")
    return floor(seconds / width.total_seconds())


def ist_day(timestamp: ColumnOrName) -> Column:
    """Return the IST date of a UTC timestamp."""
    return (as_column(timestamp) + IST).cast("date")


def ist_day_start(day: ColumnOrName) -> Column:
    """Return the start of an IST date as a UTC timestamp."""
    return as_column(day).cast("timestamp_ntz") - IST


def ist_hour_start(timestamp: ColumnOrName) -> Column:
    """Return the start of a timestamp's IST hour in UTC, which is always on the half hour."""
    return window(timestamp, "1 hour", startTime="30 minutes")["start"]


def first_open_day(timestamp: ColumnOrName) -> Column:
    """Return the earliest IST date still open at ``timestamp``, allowing for the grace period."""
    return ist_day(as_column(timestamp) - GRACE_PERIOD)
