"""Run timestamps and lookback periods. A day is always 24 hours."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    date_format,
    expr,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

NIGHTLY_RUN_TIME = timedelta(hours=2)
# Default as-of timestamp for the folder queries. Jobs default to the current time.
DEFAULT_AS_OF = datetime(2024, 1, 31, 2, tzinfo=timezone.utc)

LOOKBACK_DAYS = 90
LONG_LOOKBACK_DAYS = 180

# Timestamp resolution.
MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class LookbackPeriod:
    """A time range that starts ``days`` days before a run.

    Attributes:
        until_days: Exclusive end, in days before the run. Unbounded by default.
        from_midnight: Start at midnight, as extracts do, instead of at the run's time of day.
    """

    days: int
    until_days: int | None = None
    from_midnight: bool = False

    def start(self, as_of: datetime) -> datetime:
        """Return the inclusive start of the period."""
        start = as_utc(as_of) - timedelta(days=self.days)
        return start_of_day(start.date()) if self.from_midnight else start

    def edges(self, as_of: datetime) -> list[datetime]:
        """Return the inclusive start and, if the period is bounded, the exclusive end."""
        ends = (
            []
            if self.until_days is None
            else [LookbackPeriod(self.until_days).start(as_of)]
        )
        return [self.start(as_of), *ends]

    def holds(self, timestamp: Column, as_of: datetime | Column) -> Column:
        """Return whether the timestamp falls within the period."""
        start = _subtract_days(as_of, self.days)
        at_or_after_start = timestamp >= (
            _truncate_to_day(start) if self.from_midnight else start
        )
        if self.until_days is None:
            return at_or_after_start
        return at_or_after_start & (timestamp < _subtract_days(as_of, self.until_days))


def lookback(days: int) -> LookbackPeriod:
    """Return an extract's open-ended period, from midnight ``days`` days before the run date."""
    return LookbackPeriod(days, from_midnight=True)


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def utc_date(value: datetime) -> date:
    """Return the UTC date, which is used to name a run's snapshots."""
    return as_utc(value).date()


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time(), timezone.utc)


def run_instant(night: date) -> datetime:
    """Return the timestamp of the nightly run on the given date."""
    return start_of_day(night) + NIGHTLY_RUN_TIME


def inclusive_date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The last night, {end_date}, lies before the first, {start_date}."
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def instant(value: datetime | Column) -> Column:
    """Return a timestamp column that is independent of the system time zone."""
    return value if isinstance(value, Column) else lit(as_utc(value))


def instants(values: Iterable[datetime]) -> Column:
    """Return an array of timestamp literals."""
    return array(*map(instant, values)).cast("array<timestamp>")


def interval(duration: timedelta) -> Column:
    """Return a fixed-length interval literal for timestamp arithmetic."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def full_days_between(start: Column, end: Column) -> Column:
    """Return the days from ``start`` to ``end``, floored: minus one hour gives -1."""
    return _count_full_periods(unix_micros(end) - unix_micros(start), timedelta(days=1))


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``duration`` for ``timestamp``."""
    return _count_full_periods(unix_micros(timestamp), duration)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp, "month")


def format_iso_date(timestamp: Column | str) -> Column:
    """Format as an ISO 8601 date, such as ``2024-01-31``."""
    return date_format(timestamp, "yyyy-MM-dd")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Text such as ``2024-01-31T02:00:00.000000+00:00``."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def _subtract_days(as_of: datetime | Column, days: int) -> Column:
    """Subtract days in epoch microseconds, which is far cheaper per row than calendar math."""
    return timestamp_micros(
        unix_micros(instant(as_of)) - timedelta(days=days) // MICROSECOND
    )


def _truncate_to_day(timestamp: Column) -> Column:
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, timedelta(days=1) // MICROSECOND))


def _count_full_periods(micros: Column, duration: timedelta) -> Column:
    period_micros = lit(duration // MICROSECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)
