"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time
zone, which shifts any timestamp that falls in a daylight-saving gap. These expressions avoid that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, substring_index, unix_date

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), hour(timestamp))


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add whole hours to ``timestamp``, preserving minutes and seconds."""
    return timestamp + expr("INTERVAL 1 HOUR") * hours


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def hour_number(timestamp: Column) -> Column:
    """Convert ``timestamp`` to hours since the Unix epoch, rounded down."""
    return unix_date(timestamp.cast("date")).cast("bigint") * HOURS_PER_DAY + hour(
        timestamp
    )


def hour_from_number(epoch_hour: Column) -> Column:
    """Convert an :func:`hour_number` value to the timestamp at the start of that hour."""
    return add_hours(expr(_EPOCH), epoch_hour)


def format_time(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)
