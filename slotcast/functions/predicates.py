"""Filter predicates that select the sites, providers, patients and appointments to report on."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.functions.clock import hour_of_day
from slotcast.functions.outcomes import FINISHED_STATUSES, has_status
from slotcast.periods import Period
from slotcast.settings import MODEL_SPECIALTY, ClinicRules

# Patient status codes for deleted and inactive charts.
CLOSED_CHART_STATUSES = ("d", "i")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all given columns are non-null."""
    return all_of(F.isnotnull(name) for name in columns)


def in_segment(**filters: object) -> Column:
    """Check that each named column equals the given value. Filters set to ``None`` are skipped."""
    return all_of(
        F.col(name) == value for name, value in filters.items() if value is not None
    )


def is_clinic_site(department: Column, clinic: ClinicRules) -> Column:
    """Check whether a raw department name starts with a clinic site prefix (case-insensitive)."""
    return any_of(
        F.upper(department).startswith(prefix.upper())
        for prefix in clinic.site_prefixes
    )


def is_physical_site(site: Column, clinic: ClinicRules) -> Column:
    """Check that a cleaned site name is neither null nor a virtual site."""
    return site.isNotNull() & ~site.isin(*clinic.virtual_sites)


def is_real_provider() -> Column:
    """Check that the provider is a person rather than a room or a test calendar."""
    return (F.col("entitytype") == "Person") & ~F.upper("schedulingname").contains(
        "TEST"
    )


def is_valid_patient() -> Column:
    """Exclude closed and test charts. Nulls pass, so slots without a patient are kept."""
    status = F.col("patientstatus")
    test_flag = F.col("testpatientyn")
    is_open_chart = status.isNull() | ~status.isin(*CLOSED_CHART_STATUSES)
    return is_open_chart & (test_flag.isNull() | (test_flag == "N"))


def is_unfrozen() -> Column:
    """Check that the slot is not blocked from booking. A null flag counts as not frozen."""
    frozen_flag = F.col("frozenyn")
    return frozen_flag.isNull() | (frozen_flag == "N")


def is_weekday() -> Column:
    """Check whether the appointment falls on Monday to Friday."""
    return F.weekday("appointmentdate") < 5


def in_business_hours(open_hour: int = 7, close_hour: int = 17) -> Column:
    """Check whether the appointment's start hour is in ``[open_hour, close_hour)``."""
    return hour_of_day(F.col("appointmentstarttime")).isin(
        *range(open_hour, close_hour)
    )


def in_working_time(period: Period) -> Column:
    """Check whether the appointment is within the period, on a weekday and in business hours."""
    return period.covers() & is_weekday() & in_business_hours()


def in_cohort(
    specialty: str | None = MODEL_SPECIALTY, statuses: Iterable[str] = FINISHED_STATUSES
) -> Column:
    """Check whether a slot is in the model cohort. ``specialty=None`` includes all specialties."""
    return has_status(*statuses) & in_segment(specialty=specialty)
