"""Timestamp, date and report window helpers. All use UTC, regardless of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions import as_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def utc(instant: datetime | str) -> datetime:
    """Convert a datetime or ISO-8601 string to UTC. Naive values are assumed to be UTC."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the Unix epoch."""
    duration = utc(value) - EPOCH if isinstance(value, datetime) else value
    return duration // MICROSECOND


def time_bucket_index(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket for ``instant``, counted from the epoch."""
    return _floor_divide(F.unix_micros(instant), to_micros(width))


def ceil_time_bucket_index(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the first time bucket that starts at or after ``instant``."""
    return -_floor_divide(-F.unix_micros(instant), to_micros(width))


def time_bucket_start(bucket_index: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of the given time bucket."""
    return F.timestamp_micros(as_column(bucket_index).cast("bigint") * to_micros(width))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def placed_between(start: datetime, end: datetime) -> Column:
    """Return a predicate for orders with ``timestamp`` between ``start`` and ``end``, inclusive.

    The redundant filter on ``date`` enables partition pruning, because Spark cannot infer it from
    the filter on ``timestamp``.
    """
    start, end = utc(start), utc(end)
    return F.col("date").between(start.date(), end.date()) & F.col("timestamp").between(
        start, end
    )


@dataclass(frozen=True)
class ReportWindows:
    """The two time windows that a report compares. Both end at ``as_of``, with inclusive bounds.

    The history window starts at midnight ``history_days`` before the date of ``as_of``, so it
    overlaps the recent window, which covers the last ``recent_hours``.
    """

    as_of: datetime
    history_days: int = 30
    recent_hours: int = 24

    def __post_init__(self):
        if self.history_days < 1 or self.recent_hours < 1:
            raise ValueError("history_days and recent_hours must be at least 1")
        object.__setattr__(self, "as_of", utc(self.as_of))

    @property
    def history_start(self) -> datetime:
        return start_of_day(self.as_of.date()) - self.history_days * DAY

    @property
    def recent_start(self) -> datetime:
        return self.as_of - self.recent_hours * HOUR

    @property
    def start(self) -> datetime:
        """The earlier of the two window start times."""
        return min(self.history_start, self.recent_start)

    @property
    def dates(self) -> list[date]:
        """The dates that overlap either window."""
        return date_range(self.start.date(), self.as_of.date())

    @property
    def recent_dates(self) -> list[date]:
        return date_range(self.recent_start.date(), self.as_of.date())

    @property
    def history_length(self) -> float:
        """The ratio of history to recent window duration, e.g. 30.5 with the defaults at noon."""
        return (self.as_of - self.history_start) / (self.recent_hours * HOUR)

    def in_history(self) -> Column:
        return placed_between(self.history_start, self.as_of)

    def in_recent(self) -> Column:
        return placed_between(self.recent_start, self.as_of)

    def in_either(self) -> Column:
        return placed_between(self.start, self.as_of)


def _floor_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))
