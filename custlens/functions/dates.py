"""Date arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import MAXYEAR, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    format_string,
    lit,
    timestamp_add,
    to_date,
    trim,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, StringType, TimestampType

UNDATED = "undated"
# Number of months in the supported date range: an upper bound for tables with one row per month.
MAX_MONTHS = 12 * MAXYEAR

TimeLike = datetime | date | str | None


def time_literal(moment: TimeLike) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would read a datetime in the local time zone."""
    return lit(None if moment is None else str(moment)).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(timestamp), "month")


def month_number(timestamp: Column | str) -> Column:
    """Return a sequential month index, so that 31 January and 1 February differ by 1."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return (month_number(end) - month_number(start)).cast("long")


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar days, ignoring the time of day."""
    return datediff(end, start).cast("long")


def month_label(month: Column | str) -> Column:
    """Format the month as `yyyy-MM`, or `undated` if it is null."""
    year = F.year(month)
    label = format_string("%04d-%02d", year, F.month(month))
    return when(year.isNull(), UNDATED).otherwise(label)


def epoch_seconds(timestamp: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00:00 as an exact decimal."""
    return (timestamp - time_literal("1970-01-01")).cast("decimal(20,6)")


def as_timestamp_ntz(value: Column, data_type: DataType) -> Column:
    """Convert to `timestamp_ntz`. Zoned timestamps are read in UTC; blank strings become null."""
    if isinstance(data_type, TimestampType):
        return timestamp_add(
            "MICROSECOND", unix_micros(value), time_literal("1970-01-01")
        )
    if isinstance(data_type, StringType):
        value = when(trim(value) != "", value)
    return value.cast("timestamp_ntz")
