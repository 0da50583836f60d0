"""Appointment outcome classification. No-shows have no source status and are derived here."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.functions.dates import notice_days
from slotcast.functions.numbers import flag

# Status values from the scheduling system.
OPEN = "o - Open Slot"
FILLED = "f - Filled"
CHECKED_IN = "2 - Checked In"
CHECKED_OUT = "3 - Checked Out"
CHARGED = "4 - Charge Entered"
CANCELLED = "x - Cancelled"

KNOWN_STATUSES = (OPEN, FILLED, CHECKED_IN, CHECKED_OUT, CHARGED, CANCELLED)
UNFILLED_STATUSES = (OPEN, FILLED, CHECKED_IN, CHECKED_OUT, CANCELLED)
FINISHED_STATUSES = (CHARGED, CANCELLED)

# The status prefix encodes the visit stage: 2 checked in, 3 checked out, 4 in billing.
COMPLETED_PREFIX = "4"
SEEN_PREFIXES = ("2", "3", COMPLETED_PREFIX)

# Cancellation reasons (upper-cased) that staff use to record a no-show.
NOSHOW_REASONS = ("PATIENT NO SHOW", "NO SHOW NO CALL")

# Outcome categories in ``appointment_status_cat``.
SAME_DAY_CANCELLATION = "Same Day Cancellation"
EARLY_CANCELLATION = "Cancelled Before Scheduled Appointment"
NO_SHOW = "No Call, No Show"
ATTENDED = "Attended"
OPEN_SLOT = "Open Slot"


def has_status(*statuses: str) -> Column:
    """Check whether the appointment status exactly matches one of the given statuses."""
    return F.col("appointmentstatus").isin(*statuses)


def is_completed() -> Column:
    """Check whether the visit reached billing: any stage 4 status, not just ``CHARGED``."""
    return F.col("appointmentstatus").startswith(COMPLETED_PREFIX)


def was_seen() -> Column:
    """Check whether the patient attended: checked in, checked out or in billing."""
    return F.substring("appointmentstatus", 1, 1).isin(*SEEN_PREFIXES)


def has_noshow_reason() -> Column:
    """Check whether the cancellation reason indicates a no-show (case-insensitive)."""
    return F.upper("appointmentcancelreason").isin(*NOSHOW_REASONS)


def classify_outcome(fallback: str = OPEN_SLOT, reason_first: bool = False) -> Column:
    """Assign one of five outcomes based on cancellation timing, cancellation reason and status.

    Timing takes precedence, so a no-show recorded on the day counts as a same-day cancellation.
    Set ``reason_first`` to give a no-show reason precedence instead.
    """
    notice = notice_days()
    by_timing = (
        F.when(
            (notice == 0) & F.isnotnull("appointmentcancelreason"),
            SAME_DAY_CANCELLATION,
        )
        .when(notice > 0, EARLY_CANCELLATION)
        .when((notice < 0) | has_noshow_reason(), NO_SHOW)
        .when(has_status(CHARGED), ATTENDED)
        .otherwise(fallback)
    )
    return (
        F.when(has_noshow_reason(), NO_SHOW).otherwise(by_timing)
        if reason_first
        else by_timing
    )


def noshow_label(outcome: Column) -> Column:
    """Return 1 for a cancelled appointment classified as a no-show, otherwise 0."""
    return flag(has_status(CANCELLED) & (outcome == NO_SHOW))


def unfilled_label() -> Column:
    """Return 1 for any known status other than ``CHARGED``, otherwise 0."""
    return flag(has_status(*UNFILLED_STATUSES))
