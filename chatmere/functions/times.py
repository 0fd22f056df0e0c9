"""Timestamp parsing, formatting and bucketing. All timestamps are timezone-naive and represent UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    lit,
    localtimestamp,
    make_dt_interval,
    pmod,
    replace,
    rlike,
    timestamp_seconds,
    to_date,
    unix_micros,
    unix_seconds,
    when,
)

from chatmere.records import TIMESTAMP_NTZ

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark's cast also accepts a bare year or time of day, so validate the format first.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)


def event_time(text: Column | str = "timestamp") -> Column:
    """Parse a `yyyy-MM-dd[T ]HH:mm:ss[.ffffff]` timestamp, returning null for any other input."""
    return when(
        rlike(text, lit(TIMESTAMP_PATTERN)), _to_column(text).try_cast(TIMESTAMP_NTZ)
    )


def format_event_date(text: Column | str = "timestamp") -> Column:
    """Return the `yyyy-MM-dd` date of a timestamp string, or null if it cannot be parsed."""
    return format_date(event_time(text))


def format_date(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd`, the format used for date partitions."""
    return to_date(timestamp).cast("string")


def format_hour(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd-HH`, the format used for hourly partitions."""
    return date_format(timestamp, "yyyy-MM-dd-HH")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss.ffffff`, omitting fractional seconds if zero."""
    return replace(
        date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), lit(".000000")
    )


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch."""
    return unix_micros(_to_column(timestamp).cast("timestamp"))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return seconds since the Unix epoch, truncating fractional seconds."""
    return unix_seconds(_to_column(timestamp).cast("timestamp"))


def window_index(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor_div(epoch_seconds(timestamp), window_seconds)


def window_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the start of the tumbling window that contains the timestamp."""
    return timestamp_seconds(
        window_index(timestamp, window_seconds) * window_seconds
    ).cast(TIMESTAMP_NTZ)


def add_seconds(timestamp: Column | str, seconds: int | Column) -> Column:
    """Add a positive or negative number of seconds to a timestamp."""
    return _to_column(timestamp) + make_dt_interval(secs=lit(seconds))


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from a date or datetime string."""
    return lit(text).cast(TIMESTAMP_NTZ)


def processing_time() -> Column:
    """Return the wall-clock time, which is fixed per micro-batch and preserved on retry."""
    return localtimestamp()


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = _to_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
