"""UTC time arithmetic that does not depend on the session's time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def period_index(time: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the Unix epoch and ``time``."""
    return floor(unix_micros(time) / to_micros(interval))


def period_start(time: Column | str, interval: timedelta) -> Column:
    """Truncate ``time`` to a multiple of ``interval``, such as the start of its UTC hour."""
    return timestamp_micros(period_index(time, interval) * to_micros(interval))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def start_of_utc_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def is_on_dates(time: str, dates: Sequence[date]) -> Column:
    """Return true if a timestamp falls on one of the UTC dates, or if ``dates`` is empty.

    Uses range predicates, which allow file skipping; a filter on ``utc_date`` does not.
    """
    predicates = [
        (col(time) >= start_of_utc_day(day)) & (col(time) < start_of_utc_day(day + DAY))
        for day in dates
    ]
    return reduce(or_, predicates) if predicates else lit(True)
