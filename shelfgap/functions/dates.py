"""Date expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    month,
    substring,
    timestamp_add,
    trunc,
    unix_micros,
    when,
    year,
)


def parse_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_period(text: Column) -> Column:
    """Parse yyyy-MM-dd, or yyyy-MM as the first day of the month, returning null if it is invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d(?:-\d\d)?\z"), text.try_cast("date"))


def wall_clock_day(stamp: Column) -> Column:
    """The local day of a stamp like `2024-01-01 23:00:00-05:00`, whatever day that is in UTC."""
    return parse_day(substring(stamp, 1, len("yyyy-MM-dd")))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_index(day: Column) -> Column:
    """Return a sequential month number, for use in window frames and calendar month differences."""
    return year(day) * 12 + month(day)


def day_text(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("string")


def format_year_month(day: Column) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(month_start(day), "yyyy-MM")


def month_name(day: Column) -> Column:
    """Return the full English month name."""
    return date_format(month_start(day), "MMMM")
