"""Date and time functions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

UTC = "UTC"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def to_local_date(timestamp: Column, zone: Column | str = UTC) -> Column:
    """Return the calendar date of ``timestamp`` in the given time zone."""
    is_utc = isinstance(zone, str) and zone == UTC
    local_timestamp = timestamp if is_utc else from_utc_timestamp(timestamp, zone)
    return date_from_unix_date(time_bucket(local_timestamp, DAY))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
