"""Timestamp parsing, formatting and bucketing.

Calendar fields are derived from epoch seconds, so no result depends on the session's time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_like,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

UTC = timezone.utc
LOCAL_TZ = timezone(timedelta(hours=7))

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)?\z"
_LENGTH_WITHOUT_OFFSET = len("yyyy-MM-dd HH:mm:ss")


def utc_offset_seconds(tz: timezone) -> int:
    """Return a time zone's UTC offset in seconds."""
    return int(tz.utcoffset(None).total_seconds())


def format_utc_offset(tz: timezone) -> str:
    """Format a time zone's UTC offset, e.g. '+07:00'."""
    return datetime(2000, 1, 1, tzinfo=tz).isoformat()[_LENGTH_WITHOUT_OFFSET:]


def parse_timestamp(text: Column | str, default_tz: timezone = UTC) -> Column:
    """Parse an ISO timestamp such as '2024-12-15 07:00:00+07:00'; return null for other text.

    A timestamp without 'Z' or an offset is interpreted as local time in `default_tz`.
    """
    offset = format_utc_offset(default_tz)
    with_offset = when(
        octet_length(text) == _LENGTH_WITHOUT_OFFSET, concat(text, lit(offset))
    )
    timestamp = coalesce(with_offset, text).try_cast("timestamp")
    return when(regexp_like(text, lit(_ISO_TIMESTAMP_PATTERN)), timestamp)


def format_local_timestamp(timestamp: Column | str, tz: timezone) -> Column:
    """Format a timestamp like '2024-12-15 07:00:00', with fractional seconds only if non-zero."""
    epoch = lit(f"{datetime.fromtimestamp(0, tz):%Y-%m-%d %H:%M:%S}").cast(
        "timestamp_ntz"
    )
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def time_text(timestamp: Column | str, tz: timezone) -> Column:
    """Format a timestamp with its UTC offset, e.g. '2024-12-15 07:00:00+07:00'."""
    return concat(format_local_timestamp(timestamp, tz), lit(format_utc_offset(tz)))


def time_bucket_index(
    timestamp: Column | str, bucket_seconds: int, tz: timezone = UTC
) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counting from 1970."""
    return floor((unix_seconds(timestamp) + utc_offset_seconds(tz)) / bucket_seconds)


def time_bucket_start(
    timestamp: Column | str, bucket_seconds: int, tz: timezone = UTC
) -> Column:
    """Round a timestamp down to the start of its bucket, such as the hour or local midnight."""
    return timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds, tz) * bucket_seconds
        - utc_offset_seconds(tz)
    )


def to_local_date(timestamp: Column | str, tz: timezone) -> Column:
    """Return the date of a timestamp in `tz`."""
    return date_from_unix_date(
        time_bucket_index(timestamp, SECONDS_PER_DAY, tz).cast("int")
    )


def truncate_to_month(timestamp: Column | str, tz: timezone) -> Column:
    """Return the first day of a timestamp's month in `tz`."""
    return trunc(to_local_date(timestamp, tz), "month")


def format_month(date: Column | str) -> Column:
    """Format a date as year and month, e.g. '2024-12'."""
    return substring_index(date, "-", 2)


def hour_of_day(timestamp: Column | str, tz: timezone) -> Column:
    """Return the hour (0 to 23) of a timestamp in `tz`."""
    return pmod(time_bucket_index(timestamp, SECONDS_PER_HOUR, tz), lit(24)).cast("int")


def replace_utc_date(timestamp: Column | str, target_date: Column) -> Column:
    """Replace a timestamp's UTC date, preserving its time of day."""
    offset_days = datediff(target_date, to_local_date(timestamp, UTC)).cast("bigint")
    return timestamp_micros(
        unix_micros(timestamp) + offset_days * (SECONDS_PER_DAY * MICROS_PER_SECOND)
    )


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed hours from `start` to `end`, without rounding."""
    return (unix_micros(end) - unix_micros(start)) / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def semester(month: Column) -> Column:
    """Return 'H1' for months 1 to 6, otherwise 'H2'."""
    return when(month <= 6, "H1").otherwise("H2")
