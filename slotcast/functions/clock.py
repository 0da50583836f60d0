"""Parse start times, which the warehouse stores as 12-hour strings such as ``09:15 AM``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_PATTERN = r"\A(0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]\z"

# The clinic's morning session runs until 14:00.
AFTERNOON_HOUR = 14


def is_valid_time(text: Column) -> Column:
    """Check for ``h:mm`` or ``hh:mm``, one space and case-insensitive AM or PM. False for null."""
    return text.isNotNull() & text.rlike(_TIME_PATTERN)


def hour_of_day(text: Column) -> Column:
    """Extract the hour (0-23), or null if the time is invalid."""
    hour = F.substring_index(text, ":", 1).try_cast("int") % 12
    is_pm = F.substring(text, -2, 1).isin("P", "p").cast("int")
    return F.when(text.rlike(_TIME_PATTERN), hour + 12 * is_pm)


def military_time(text: Column) -> Column:
    """Format the time as ``HH:mm:ss``, which sorts chronologically. Invalid times become null."""
    hour = F.lpad(hour_of_day(text).cast("string"), 2, "0")
    return F.concat(hour, F.substring(text, -6, 3), F.lit(":00"))


def is_morning(hour: Column, afternoon_hour: int = AFTERNOON_HOUR) -> Column:
    """Return whether the hour is in the morning session, or null if the hour is null."""
    return hour < afternoon_hour


def half_day(hour: Column, afternoon_hour: int = AFTERNOON_HOUR) -> Column:
    """Return ``AM`` for the morning session and ``PM`` otherwise, including for a null hour."""
    return F.when(is_morning(hour, afternoon_hour), "AM").otherwise("PM")


def time_category(hour: Column, ends_of_day: bool = False) -> Column:
    """Return the time-of-day feature. The stored models only support ``Middle of day``."""
    middle_of_day = F.lit("Middle of day")
    if not ends_of_day:
        return middle_of_day
    return F.when((hour <= 9) | (hour >= AFTERNOON_HOUR), "Ends of Day").otherwise(
        middle_of_day
    )
