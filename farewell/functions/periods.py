"""Time ranges used as scan predicates, and reporting windows for scheduled runs."""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import col

from farewell.functions.time import (
    DAY,
    GRACE_PERIOD,
    HOUR,
    IST,
    MICROSECOND,
    ZONE_OFFSETS,
    ist_day,
    timestamp_literal,
)


@dataclass(frozen=True)
class Period:
    """A UTC time range from ``start`` (inclusive) to ``end`` (exclusive). Either side may be unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def after(cls, cutoff: datetime, through: datetime | None = None) -> "Period":
        """Create a period from ``cutoff`` (exclusive) to ``through`` (inclusive)."""
        return cls(cutoff + MICROSECOND, through + MICROSECOND if through else None)

    def contains(self, column: str) -> Column:
        """Build a range predicate on the raw column, so that it can be pushed down to a database.

        Parquet scans are pruned by date partition instead.
        """
        timestamp = col(column)
        predicate = (
            timestamp >= timestamp_literal(self.start)
            if self.start
            else timestamp.isNotNull()
        )
        return (
            predicate & (timestamp < timestamp_literal(self.end))
            if self.end
            else predicate
        )

    def touches_ist_day(self, column: str) -> Column:
        """Check whether the period overlaps the IST date in ``column``."""
        first = self.start or datetime.min
        last = (self.end or datetime.max) - MICROSECOND
        return col(column).between(
            ist_day(timestamp_literal(first)), ist_day(timestamp_literal(last))
        )

    def overlaps(self, other: "Period") -> bool:
        start = max(self.start or datetime.min, other.start or datetime.min)
        return start < min(self.end or datetime.max, other.end or datetime.max)

    def bounds(self) -> list[Column]:
        """Return the bounds as literal ``window_start`` and ``window_end`` columns."""
        return [
            timestamp_literal(self.start).alias("window_start"),
            timestamp_literal(self.end).alias("window_end"),
        ]

    def __str__(self) -> str:
        return "..".join(
            bound.isoformat() if bound else "" for bound in (self.start, self.end)
        )

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse the ``start..end`` format produced by ``str(period)``."""
        return cls(
            *(
                datetime.fromisoformat(bound) if bound else None
                for bound in text.split("..")
            )
        )


ALL_TIME = Period()


def _ist_midnight(day: date) -> datetime:
    return datetime.combine(day, time.min) - IST


def _as_date(value: date | str | None) -> date:
    try:
        return datetime.strptime(str(value), "%Y-%m-%d").date()
    except ValueError:
        raise ValueError(
            f"a date range needs two dates written as YYYY-MM-DD, not {value!r}"
        ) from None


def date_range(first_date: date | str | None, last_date: date | str | None) -> Period:
    """Return the period covering the IST dates from ``first_date`` to ``last_date``, inclusive."""
    first = _as_date(first_date)
    last = _as_date(last_date)
    if first > last:
        raise ValueError(f"the date range is reversed: {first} comes after {last}")
    return Period(_ist_midnight(first), _ist_midnight(last + DAY))


def ist_dates(period: Period) -> list[date]:
    """List the IST dates in a period that spans whole days."""
    first = (period.start + IST).date()
    return [first + offset * DAY for offset in range((period.end - period.start).days)]


def previous_hour(clock: datetime, zone: str = "IST") -> Period:
    """Return the last complete hour in the given time zone."""
    offset = ZONE_OFFSETS[zone]
    end = (clock + offset).replace(minute=0, second=0, microsecond=0) - offset
    return Period(end - HOUR, end)


def day_to_date(clock: datetime) -> Period:
    """Return the current IST day through its last complete hour. The period is empty during the first hour."""
    return Period(previous_day(clock).end, previous_hour(clock).end)


def previous_day(clock: datetime) -> Period:
    """Return the last complete IST day."""
    day = (clock + IST).date() - DAY
    return date_range(day, day)


def previous_day_with_grace(clock: datetime) -> Period:
    """Return the last complete IST day, extended by the grace period."""
    period = previous_day(clock)
    return Period(period.start, period.end + GRACE_PERIOD)


def yesterday(clock: datetime) -> Period:
    """Return the IST day before the UTC date of ``clock``. It lags ``previous_day`` between IST and UTC midnight."""
    day = clock.date() - DAY
    return date_range(day, day)


def previous_week(clock: datetime) -> Period:
    """Return the IST week (Monday to Sunday) before the one containing the UTC date of ``clock``."""
    sunday = clock.date() - clock.isoweekday() * DAY
    return date_range(sunday - 6 * DAY, sunday)


def month_to_date(clock: datetime) -> Period:
    """Return the period up to ``clock``, starting at IST midnight on the first day of its UTC month."""
    return Period(_ist_midnight(clock.date().replace(day=1)), clock)


_IST_WINDOWS = {
    "day_to_date": day_to_date,
    "daily_backfill": previous_day,
    "daily_grace": previous_day_with_grace,
    "yesterday": yesterday,
    "previous_week": previous_week,
    "month_to_date": month_to_date,
}
MODES = ("hour", "date_range", *_IST_WINDOWS)


def resolve_reporting_window(
    mode: str,
    clock: datetime,
    zone: str = "IST",
    first_date: date | str | None = None,
    last_date: date | str | None = None,
) -> Period:
    """Resolve the reporting window for a scheduled run, raising ``ValueError`` for invalid settings."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
    if zone not in ZONE_OFFSETS:
        raise ValueError(
            f"unknown time zone {zone!r}; choose from {', '.join(ZONE_OFFSETS)}"
        )
    if mode == "hour":
        return previous_hour(clock, zone)
    if zone != "IST":
        raise ValueError(f"{zone} is only supported in the hour mode")
    return (
        date_range(first_date, last_date)
        if mode == "date_range"
        else _IST_WINDOWS[mode](clock)
    )
