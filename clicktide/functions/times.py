"""Calendar arithmetic on epoch seconds, using floor division to support times before 1970."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    day,
    floor,
    format_string,
    hour,
    lit,
    minute,
    month,
    pmod,
    raise_error,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from clicktide.functions.columns import ColumnLike, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400

# Spark timestamps cover a little over 9.2e12 seconds before and after the Unix epoch.
CALENDAR_LIMIT_S = 9 * 10**12
# The Gregorian calendar repeats every 400 years.
DAYS_PER_ERA = 146_097


def floor_to(value: ColumnLike, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def truncated_div(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Perform exact integer division, rounding toward zero."""
    return call_function("div", as_column(dividend), as_column(divisor))


def floor_div(value: ColumnLike, divisor: int) -> Column:
    """Perform exact integer division, rounding down."""
    return truncated_div(value, lit(divisor)) - (as_column(value) % divisor < 0).cast(
        "int"
    )


def period_end(duration_s: int, seconds: ColumnLike = "epoch_s") -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing ``seconds``."""
    return floor_to(seconds, duration_s) + duration_s


def utc_day(seconds: ColumnLike = "epoch_s") -> Column:
    """Convert epoch seconds to a UTC date. If out of range, fail the job and report the value."""
    epoch_day = floor_div(seconds, DAY)
    error_msg = format_string("the time %d has no date; is it in seconds?", seconds)
    validated_day = when(F.abs(epoch_day) >= 2**31, raise_error(error_msg)).otherwise(
        epoch_day
    )
    return date_from_unix_date(validated_day.cast("int"))


def epoch_seconds(col: ColumnLike, data_type: DataType) -> Column:
    """Convert a timestamp, ``timestamp_ntz`` (treated as UTC) or number to whole epoch seconds."""
    if isinstance(data_type, TimestampType):
        return unix_seconds(col)
    if isinstance(data_type, TimestampNTZType):
        days = unix_date(as_column(col).cast("date")).cast("bigint")
        return days * DAY + hour(col) * HOUR + minute(col) * MINUTE + F.second(col)
    return floor(col).cast("bigint")


def epoch_timestamp_ntz() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz``, independent of the session time zone."""
    return lit("1970-01-01").cast("timestamp_ntz")


def format_instant(seconds: ColumnLike) -> Column:
    """Format any 64-bit epoch seconds value as a UTC string such as ``2024-02-28 13:05:00.0``.

    Uses the proleptic Gregorian calendar with a year 0. Years are padded to at least four digits.
    """
    epoch_day = floor_div(seconds, DAY)
    second = pmod(seconds, lit(DAY))
    era_date = date_from_unix_date(pmod(epoch_day, lit(DAYS_PER_ERA)).cast("int"))
    year = F.year(era_date) + 400 * floor_div(epoch_day, DAYS_PER_ERA)
    date_parts = (
        when(year < 0, "-").otherwise(""),
        F.abs(year),
        month(era_date),
        day(era_date),
    )
    time_parts = (
        floor_div(second, HOUR),
        floor_div(second, MINUTE) % 60,
        second % MINUTE,
    )
    return format_string("%s%04d-%02d-%02d %02d:%02d:%02d.0", *date_parts, *time_parts)
