"""Order timestamp parsing and UTC date/time helpers.

Days and hours are computed from epoch seconds, so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Matches yyyy-MM-dd HH:mm:ss exactly. A cast alone would also accept padded, truncated or fractional timestamps.
ORDER_TIME_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_order_time(column: Column | str = "order_date") -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp; return null for any other input."""
    text = col(column) if isinstance(column, str) else column
    return when(
        text.rlike(ORDER_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp_ltz")
    )


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return timestamp_seconds(
        periods_since_epoch(timestamp, period_seconds) * period_seconds
    )


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(timestamp, HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(periods_since_epoch(timestamp, HOUR), lit(24)).cast("int")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def day_start(date: Column | str) -> Column:
    """Return the timestamp of UTC midnight at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("long") * DAY)


def week_start(date: Column | str) -> Column:
    """Return the Monday of the week containing a date."""
    return date_sub(date, weekday(date))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * 1_000_000
    )
