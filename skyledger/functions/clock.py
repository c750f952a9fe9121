"""Date and time arithmetic in UTC.

``to_date``, ``hour`` and ``date_trunc`` depend on the session time zone. These helpers use Unix
epoch time instead, so results are the same in every session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR


def period_index(instant: Column | str, length: int) -> Column:
    """Return the period index since the epoch. ``length`` is in microseconds (whole seconds only)."""
    return F.floor(F.unix_seconds(instant) / (length // SECOND))


def period_start(index: Column, length: int) -> Column:
    """Return the start timestamp of a period, given its ``period_index``."""
    return F.timestamp_micros(index.cast("bigint") * length)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_month_start(instant: Column | str) -> Column:
    """Return the first date of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return F.pmod(period_index(instant, HOUR), F.lit(24))


def floor_to_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return period_start(period_index(instant, HOUR), HOUR)


def trailing_dates_start(instant: Column, num_days: int) -> Column:
    """Return the UTC midnight starting the ``num_days``-day window that ends on ``instant``'s date."""
    return period_start(period_index(instant, DAY) - (num_days - 1), DAY)


def time_of_day(instant: Column | str) -> Column:
    """Return a timestamp's time of day as microseconds since UTC midnight."""
    return F.pmod(F.unix_micros(instant), F.lit(DAY))


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(instant) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in hours, unrounded."""
    return micros_between(start, end) / HOUR


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")
