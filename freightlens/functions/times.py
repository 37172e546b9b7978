"""UTC timestamp and calendar grain helpers, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_utc(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp. Return null for invalid input.

    A cast alone would also accept other formats, such as a date with no time.
    """
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def format_utc(timestamp: Column) -> Column:
    """Format a second-precision timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    since_midnight = F.make_dt_interval(
        secs=F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY)
    )
    return (utc_date(timestamp).cast("timestamp_ntz") + since_midnight).cast("string")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def week_start(date: Column) -> Column:
    """Return 00:00 UTC on the Monday of the date's week."""
    return utc_midnight(F.trunc(date, "week"))


def month_start(date: Column) -> Column:
    """Return 00:00 UTC on the first day of the date's month."""
    return utc_midnight(F.trunc(date, "month"))


def month_label(timestamp: Column) -> Column:
    """Format the UTC month of a timestamp as ``yyyy-MM``."""
    return F.substring_index(utc_date(timestamp).cast("string"), "-", 2)
