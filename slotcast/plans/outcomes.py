"""The outcome report: each slot's outcome and billed visit codes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.clock import half_day, hour_of_day, military_time
from slotcast.functions.dates import age_years, notice_days
from slotcast.functions.names import zip_first_five
from slotcast.functions.outcomes import COMPLETED_PREFIX, classify_outcome
from slotcast.functions.predicates import in_segment
from slotcast.operators.billing import get_claim_codes, filter_visit_codes
from slotcast.operators.eligibility import (
    get_eligible_appointments,
    apply_on_narrow_rows,
)
from slotcast.operators.joins import lookup_join
from slotcast.operators.slots import keep_flag, resolve_keeping_completed
from slotcast.periods import DateLike, Period, as_date, year_start
from slotcast.settings import CLINIC, RUN_DATE, ClinicRules
from slotcast.sources.schemas import WAREHOUSE_TABLES
from slotcast.sources.warehouse import Source, Warehouse

REPORT_YEARS = 2

# Outcome label for appointments that were neither cancelled nor attended.
UNFILLED_SLOT = "Unfilled Slot"

REPORT_COLUMNS = (
    "claimid",
    "appointmentdate",
    "appointmentstarttime",
    "parentappointmentid",
    "appointmentid",
    "appointmentstatus",
    "duration",
    "appointmentcreateddatetime",
    "departmentname",
    "patientid",
    "enterpriseid",
    "age",
    "sex",
    "zip",
    "schedulingname",
    "physician_name",
    "specialty",
    "providertypecategory",
    "providertype",
    "appointmenttypename",
    "appointmenttypeclass",
    "aptcancelleddate",
    "timetocancel",
    "appointmentcancelreason",
    "frozenyn",
    "appointmentfrozenreason",
    "keep",
    "appointmentstarttime_military",
    "appointmentstarttime_hour",
    "ampmflag",
    "appointment_status_cat",
    "procedurecode",
    "procedurecodedescription",
    "procedurecodegroup",
)

VISIT_COLUMNS = (
    "appointmentid",
    "appointmentdate",
    "appointmentstarttime",
    "schedulingname",
    "physician_name",
    "departmentname",
    "patientid",
    "appointmenttypename",
    "duration",
    "ampmflag",
    "appointment_status_cat",
    "claimid",
    "procedurecode",
    "procedurecodedescription",
    "procedurecodegroup",
)


def slot_outcome_report(
    spark: SparkSession,
    source: Source,
    *,
    reason_first: bool = False,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Report each slot's outcome with its patient, provider, AM/PM flag and visit codes.

    Covers the previous two calendar years and the current year through the run date. Each completed
    visit appears once per visit code; a slot's other rows are deduplicated to the one that
    determines its outcome. With ``reason_first``, a row with a no-show reason is classified as a
    no-show regardless of when the reason was recorded.
    """
    warehouse = Warehouse(spark, source)
    period = Period(year_start(run_date, REPORT_YEARS), as_date(run_date))
    df = apply_on_narrow_rows(
        _get_report_rows(warehouse, clinic, period.covers()),
        warehouse,
        clinic,
        lambda projected: _with_visit_codes(
            resolve_keeping_completed(projected), warehouse, period
        ),
    )
    return _with_report_columns(df, reason_first).select(*REPORT_COLUMNS)


def completed_visits_for_month(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike | None = None,
    end: DateLike | None = None,
    status_prefix: str = COMPLETED_PREFIX,
    provider: str | None = None,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Filter the outcome report by date range, status prefix and, optionally, provider calendar.

    Defaults to completed visits in the month before last, for which all charges have been entered.
    """
    warehouse = Warehouse(spark, source)
    period = Period.of(start, end, default=Period.month_of(run_date, months_back=2))
    condition = period.covers() & F.col("appointmentstatus").startswith(status_prefix)
    df = _get_report_rows(warehouse, clinic, condition).filter(
        in_segment(schedulingname=provider)
    )
    if not status_prefix.startswith(COMPLETED_PREFIX):
        df = resolve_keeping_completed(df)
    return _with_report_columns(_with_visit_codes(df, warehouse, period)).select(
        *VISIT_COLUMNS
    )


def _get_report_rows(
    warehouse: Warehouse, clinic: ClinicRules, condition: Column
) -> DataFrame:
    warehouse.check(*WAREHOUSE_TABLES)
    return get_eligible_appointments(
        warehouse, clinic, condition, ("enterpriseid", "dob", "sex", "zip")
    )


def _with_visit_codes(df: DataFrame, warehouse: Warehouse, period: Period) -> DataFrame:
    """Join visit codes by claim, giving one row per code. Rows without a claim skip the shuffle."""
    codes = get_claim_codes(
        warehouse["claim_transaction"], filter_visit_codes(warehouse["procedurecode"])
    )
    has_claim = F.isnotnull("claimid")
    appointments_with_claims = warehouse["appointment"].filter(
        period.covers() & has_claim
    )
    joined = lookup_join(
        df.filter(has_claim), codes, ["claimid"], like=appointments_with_claims
    )
    return joined.unionByName(df.filter(~has_claim), allowMissingColumns=True)


def _with_report_columns(df: DataFrame, reason_first: bool = False) -> DataFrame:
    """Add the report's derived columns."""
    start_time = F.col("appointmentstarttime")
    hour = hour_of_day(start_time)
    return df.withColumns(
        {
            "departmentname": F.coalesce("departmentname", "raw_departmentname"),
            "age": age_years(),
            "zip": zip_first_five("zip"),
            "aptcancelleddate": F.col("appointmentcancelleddatetime"),
            "timetocancel": notice_days(),
            "keep": keep_flag(),
            "appointmentstarttime_military": military_time(start_time),
            "appointmentstarttime_hour": hour,
            "ampmflag": half_day(hour),
            "appointment_status_cat": classify_outcome(UNFILLED_SLOT, reason_first),
        }
    )
