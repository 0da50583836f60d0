"""Format postal codes and display names for sites, providers and slots."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.settings import ClinicRules


def site_name(department: Column, clinic: ClinicRules) -> Column:
    """Return a department's display name for reports, or null if no naming rule matches."""
    town = F.replace(department, F.lit(f"{clinic.organisation} - "))
    name = F.when(department.startswith(f"{clinic.organisation} "), town)
    for pattern, alias in clinic.site_aliases:
        name = name.when(department.like(pattern), alias)
    return name


def physician_name() -> Column:
    """Format the provider's name as ``Last, First``, or null if either part is null."""
    return F.concat("providerlastname", F.lit(", "), "providerfirstname")


def slot_label() -> Column:
    """Concatenate date, scheduling name and start time. For display only: it is not unique."""
    date_str = F.col("appointmentdate").cast("string")
    return F.concat(date_str, "schedulingname", "appointmentstarttime")


def zip_first_five(zip_code: Column | str) -> Column:
    """Return the first five characters of a postal code."""
    return F.substring(zip_code, 1, 5)


def strip_zip_extension(zip_code: Column | str) -> Column:
    """Remove the hyphen and extension from a postal code."""
    return F.substring_index(zip_code, "-", 1)
