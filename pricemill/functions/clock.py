"""UTC date and time functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    to_csv,
    trunc,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR)


def format_utc(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp in UTC using a datetime pattern."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    options = {"timestampFormat": pattern, "timeZone": "UTC", "sep": "\t"}
    return to_csv(struct(timestamp.alias("instant")), options)
