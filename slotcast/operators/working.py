"""Working slots: the resolved slots used as input by all feature, rate and model jobs.

Slot resolution dominates the cost of those jobs, so a source may provide the precomputed result
as the ``working_slot`` table.
"""

import hashlib
import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.outcomes import noshow_label, classify_outcome, unfilled_label
from slotcast.functions.predicates import in_working_time, is_physical_site, is_unfrozen
from slotcast.operators.eligibility import get_bookable_appointments
from slotcast.operators.slots import resolve_slots
from slotcast.periods import Period
from slotcast.settings import ClinicRules
from slotcast.sources.schemas import SCHEDULING_TABLES, SCHEMAS
from slotcast.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

SITE_COLUMNS = ("departmentname", "department_longitude", "department_latitude")


def get_working_slots(
    warehouse: Warehouse,
    period: Period,
    clinic: ClinicRules,
    reason_first: bool = False,
) -> DataFrame:
    """Return the effective row, outcome and labels of each working-time slot at a physical site.

    Filters run before resolution, so a frozen row or an inactive patient's row is never selected.
    The precomputed table is used if it was built with the same rules, covers the requested period,
    and the input files of the source's tables have not changed since.
    """
    if "working_slot" in warehouse:
        precomputed = warehouse["working_slot"]
        metadata = precomputed.schema["appointmentdate"].metadata
        is_covered = period.within(Period.of(metadata.get("since"), None)) == period
        is_current = (
            _input_digests(warehouse).items() <= metadata.get("inputs", {}).items()
        )
        if (
            is_covered
            and is_current
            and metadata.get("rules") == _format_rules(clinic, reason_first)
        ):
            _log.info("starting from the stored working slots")
            return precomputed.filter(period.covers())
        _log.warning(
            "the stored working slots have other dates, rules or inputs, and are not used"
        )
    return _resolve_working_slots(warehouse, period, clinic, reason_first)


def build_working_slot_table(
    warehouse: Warehouse,
    start_date: date,
    clinic: ClinicRules,
    reason_first: bool = False,
) -> DataFrame:
    """Build working slots from ``start_date`` on, with date, rules and inputs as column metadata."""
    metadata = {
        "since": start_date.isoformat(),
        "rules": _format_rules(clinic, reason_first),
    }
    metadata["inputs"] = _input_digests(warehouse)
    slots = _resolve_working_slots(
        warehouse, Period.since(start_date), clinic, reason_first
    )
    return slots.withMetadata("appointmentdate", metadata)


def _resolve_working_slots(
    warehouse: Warehouse, period: Period, clinic: ClinicRules, reason_first: bool
) -> DataFrame:
    appointments = get_bookable_appointments(
        warehouse,
        clinic,
        in_working_time(period) & is_unfrozen(),
        appointment_status_cat=classify_outcome(reason_first=reason_first),
    )
    resolved = resolve_slots(
        appointments.filter(is_physical_site(F.col("departmentname"), clinic))
    )
    labelled = resolved.withColumns(
        {
            "slot_noshow": noshow_label(F.col("appointment_status_cat")),
            "slot_open": unfilled_label(),
        }
    )
    return labelled.select(SCHEMAS["working_slot"].names)


def _format_rules(clinic: ClinicRules, reason_first: bool) -> str:
    return f"{clinic}, {reason_first=}"


def _input_digests(warehouse: Warehouse) -> dict[str, str]:
    """Return a hash of the input file paths of each scheduling table in the warehouse."""
    return {
        table: hashlib.sha256(
            "\n".join(sorted(warehouse[table].inputFiles())).encode()
        ).hexdigest()
        for table in SCHEDULING_TABLES
        if table in warehouse
    }
