"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(MICROS_PER_DAY)
    days_since_epoch = F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    )
    return F.date_from_unix_date(days_since_epoch.cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds between two timestamps, unaffected by daylight saving."""
    return F.try_subtract(F.unix_micros(end), F.unix_micros(start))
