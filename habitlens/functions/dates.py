"""Date and timestamp helpers.

Timestamps are UTC and stored without a time zone (``timestamp_ntz``). Nothing here depends on the
session time zone, and unparseable strings return null instead of raising an error.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from habitlens.functions.columns import ColumnOrName, to_column

EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_DATETIME_PATTERN = _DATE_PATTERN + r"[ T]\d{2}:\d{2}:\d{2}"
_ZONED_DATETIME_PATTERN = _DATE_PATTERN + r"[ T][\d:.]+ ?(Z|[+-][\d:]+)$"
_EPOCH_SECONDS_RANGE = [
    (bound - EPOCH) // timedelta(seconds=1) for bound in (datetime.min, datetime.max)
]


@dataclass(frozen=True)
class Days:
    """Evenly spaced calendar dates from ``first`` to ``last``, inclusive."""

    first: date
    last: date
    step: int = 1

    def __post_init__(self) -> None:
        span_days = (self.last - self.first).days
        if span_days < 0 or self.step < 1 or span_days % self.step:
            raise ValueError(
                f"steps of {self.step} do not lead from {self.first} to {self.last}"
            )

    @classmethod
    def ending(cls, last: date, count: int, step: int = 1) -> Days:
        """Return a range of ``count`` dates, ``step`` days apart, ending on ``last``."""
        return cls(last - timedelta(days=(count - 1) * step), last, step)

    @classmethod
    def before(cls, as_of: datetime, count: int, step: int = 1) -> Days:
        """Return a range of ``count`` dates ending on the last complete day before ``as_of``."""
        return cls.ending(as_of.date() - timedelta(days=1), count, step)

    @classmethod
    def complete_weeks(cls, as_of: datetime, count: int) -> Days:
        """Return the Mondays of the last ``count`` complete weeks."""
        return cls.ending(
            start_of_week(as_of.date()) - timedelta(weeks=1), count, step=7
        )

    def __len__(self) -> int:
        return (self.last - self.first).days // self.step + 1

    @property
    def start(self) -> datetime:
        """The inclusive start timestamp: midnight on the first day."""
        return start_of_day(self.first)

    @property
    def end(self) -> datetime:
        """The exclusive end timestamp: midnight after the last day."""
        return start_of_day(self.last) + timedelta(days=1)

    def with_lookback(self, window_days: int) -> Days:
        """Return a daily range extended back to cover a trailing window of ``window_days`` days."""
        return Days(self.first - timedelta(days=window_days - 1), self.last)

    def spans(self, day: ColumnOrName) -> Column:
        """Check whether ``day`` is between the first and last dates, inclusive."""
        return to_column(day).between(F.lit(self.first), F.lit(self.last))

    def offset(self, day: ColumnOrName) -> Column:
        """Return the number of days from the first date to ``day``."""
        return F.datediff(day, F.lit(self.first))

    def as_array(self) -> Column:
        """Return the dates as a constant array column."""
        return F.sequence(
            F.lit(self.first), F.lit(self.last), interval_of_days(self.step)
        )


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def start_of_week(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


def format_iso_timestamp(timestamp: datetime) -> str:
    """An instant as the dashboard expects it, like ``2026-06-09T12:00:00.000Z``."""
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. ``lit(datetime)`` would shift it by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_of_days(days: int) -> Column:
    """Build an interval literal for use as a step between dates."""
    return F.expr(f"INTERVAL {days:d} DAYS")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return to_column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return F.trunc(day_of(timestamp), "week")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def weeks_since(first_monday: date, day: ColumnOrName) -> Column:
    """Return the week index of ``day``: 0 for the week of ``first_monday``, negative before it."""
    return F.floor(F.datediff(day, F.lit(first_monday)) / 7).cast("int")


def period_number(timestamp: ColumnOrName, minutes: int) -> Column:
    """Return a timestamp's tumbling window index, for windows of ``minutes`` since the epoch."""
    epoch_minutes_at_hour = (
        F.unix_date(day_of(timestamp)).cast("long") * 1440 + F.hour(timestamp) * 60
    )
    return F.floor((epoch_minutes_at_hour + F.minute(timestamp)) / minutes)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end``, truncated to whole seconds."""
    return (to_column(end) - to_column(start)).cast("long")


def micros_since(start: datetime, timestamp: ColumnOrName) -> Column:
    """Return the microseconds elapsed from the constant ``start`` to ``timestamp``."""
    elapsed = to_column(timestamp) - timestamp_literal(start)
    return F.call_function("div", elapsed, F.lit(timedelta(microseconds=1)))


def timestamp_from_epoch(unit: str, amount: Column) -> Column:
    """Return the timestamp ``amount`` units (``SECOND``, ``HOUR``, etc.) after the epoch."""
    return F.timestamp_add(unit, amount, timestamp_literal(EPOCH))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date from a string that matches ``yyyy-MM-dd`` exactly."""
    return F.when(
        to_column(text).rlike(_DATE_PATTERN + r"\z"), to_column(text).try_cast("date")
    )


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the leading ``yyyy-MM-dd`` of a timestamp string, ignoring any time zone."""
    return parse_date(F.substring(text, 1, 10))


def parse_timestamp_prefix(text: ColumnOrName) -> Column:
    """Parse the leading date and time of a string to second precision, ignoring any time zone."""
    prefix = F.substring(text, 1, 19)
    return F.when(prefix.rlike(_DATETIME_PATTERN), prefix.try_cast("timestamp_ntz"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp. Assume UTC if it has no offset."""
    utc_timestamp = timestamp_from_epoch(
        "MICROSECOND", F.unix_micros(text.try_cast("timestamp"))
    )
    naive_timestamp = F.when(text.rlike(_DATE_PATTERN), text.try_cast("timestamp_ntz"))
    return F.when(text.rlike(_ZONED_DATETIME_PATTERN), utc_timestamp).otherwise(
        naive_timestamp
    )


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a string of epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    seconds = text.try_cast("long")
    return timestamp_from_epoch(
        "SECOND", F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds)
    )


def parse_date_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from numeric strings, or null if invalid or outside the years 1 to 9999."""
    year, month, day = (part.try_cast("int") for part in (year, month, day))
    zero = F.lit(0)
    valid_year = F.when(year.between(date.min.year, date.max.year), year)
    return day_of(F.try_make_timestamp_ntz(valid_year, month, day, zero, zero, zero))
