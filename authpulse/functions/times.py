"""Date and time helpers for ``timestamp_ntz`` columns, independent of the session time zone."""

import calendar
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def timestamp_ntz_literal(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def hours(num_hours: Column | int) -> Column:
    """Build an interval of ``num_hours`` hours for timestamp arithmetic."""
    return F.make_dt_interval(hours=F.lit(num_hours))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, treating every day as 24 hours.

    Avoids ``timestamp_diff``, which converts through the session time zone and is affected by DST transitions.
    """
    return F.try_subtract(end, start).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the unrounded hours from ``start`` to ``end``; negative if ``end`` is earlier."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def week_start(time: Column | str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(time, "week")


def month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(time, "month")


def weekday_from_sunday(time: Column | str) -> Column:
    """Return the day of week used in reports (Sunday = 0, Saturday = 6). Model features start from Monday instead."""
    return (F.dayofweek(time) - 1).cast("long")


def is_weekend(time: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(time) >= int(calendar.SATURDAY)


def is_date_in(column: str, dates: Collection[date | None]) -> Column:
    """Return whether a date column's value is in ``dates``, which may include ``None``. Never returns null."""
    matches_date = F.col(column).isNotNull() & F.col(column).isin(
        [day for day in dates if day]
    )
    return matches_date | F.col(column).isNull() if None in dates else matches_date
