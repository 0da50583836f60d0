"""Date expressions based on ``appointmentdate``.

Differences count calendar boundaries, not elapsed time: 18:00 is one day before the next midnight.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def days_ahead(event_time: Column | str) -> Column:
    """Count calendar days from a date or timestamp to the appointment; negative if after it."""
    return F.datediff("appointmentdate", F.to_date(event_time))


def lead_days() -> Column:
    """Return the number of days from record creation to the appointment."""
    return days_ahead("appointmentcreateddatetime")


def notice_days() -> Column:
    """Return the number of days from cancellation to the appointment."""
    return days_ahead("appointmentcancelleddatetime")


def age_years() -> Column:
    """Return the patient's age as the appointment year minus the birth year."""
    return F.year("appointmentdate") - F.year("dob")


def month_start() -> Column:
    """Truncate the appointment date to the first day of the month."""
    return F.trunc("appointmentdate", "month")


def iso_week(with_year: bool = False) -> Column:
    """Return the two-digit ISO week (``52``), optionally with its ISO year (``2021-W52``)."""
    week = F.lpad(F.weekofyear("appointmentdate").cast("string"), 2, "0")
    if not with_year:
        return week
    year = F.extract(F.lit("YEAROFWEEK"), "appointmentdate")
    return F.concat(year.cast("string"), F.lit("-W"), week)


def calendar_parts() -> dict[str, Column]:
    """Return the year, day numbers and three-letter day and month names, keyed by column name."""
    return {
        "year": F.year("appointmentdate"),
        "dayofyear": F.dayofyear("appointmentdate"),
        "dayofmonth": F.dayofmonth("appointmentdate"),
        "dayofweek": F.dayname("appointmentdate"),
        "month": F.monthname("appointmentdate"),
    }
