"""Slot features: timing, patient demographics and patient no-show history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions import bins
from slotcast.functions.clock import hour_of_day, military_time, time_category
from slotcast.functions.dates import age_years, calendar_parts, lead_days
from slotcast.functions.demographics import DEMOGRAPHIC_COLUMNS, patient_codes
from slotcast.functions.numbers import coalesce_zero
from slotcast.functions.outcomes import NO_SHOW
from slotcast.operators.eligibility import with_patient
from slotcast.operators.history import with_noshow_history, with_noshow_count
from slotcast.operators.working import get_working_slots
from slotcast.periods import Period
from slotcast.settings import STANDARD_FEATURES, ClinicRules, FeatureRules
from slotcast.sources.folders import materialize
from slotcast.sources.warehouse import Warehouse

FEATURE_INPUTS = (
    "appointmentid",
    "appointmentdate",
    "appointmentstarttime",
    "appointmentcreateddatetime",
    "appointmentstatus",
    "appointment_status_cat",
    "slot_noshow",
    "patientid",
    "specialty",
)


def time_features() -> dict[str, Column]:
    """Return time-of-day, calendar, age and lead-time features. Requires the patient's ``dob``."""
    start_time = F.col("appointmentstarttime")
    age = age_years()
    lead_time = lead_days()
    return {
        "time_military": military_time(start_time),
        "appointmentstarttime_hour": hour_of_day(start_time),
        **calendar_parts(),
        "age": age,
        "age_category": bins.AGE.label(age),
        **bins.age_spline(age),
        "date_diff": lead_time,
        "date_diff_category": bins.LEAD_TIME.label(lead_time),
    }


def select_patient_feature_inputs(patients: DataFrame) -> DataFrame:
    """Select the patient columns needed to derive features."""
    return patients.select("patientid", "dob", *DEMOGRAPHIC_COLUMNS)


def derive_features(
    df: DataFrame, rules: FeatureRules = STANDARD_FEATURES
) -> DataFrame:
    """Add all features. The input must already have the patient columns and ``noshow_count``."""
    time_cols = time_features()
    noshow_count = coalesce_zero("noshow_count")
    return df.withColumns(
        {
            **time_cols,
            **patient_codes(rules.unknown_ethnicity),
            "time_category": time_category(
                time_cols["appointmentstarttime_hour"], rules.ends_of_day
            ),
            "noshow_count": noshow_count,
            "previous_noshow": bins.NOSHOW_HISTORY.label(noshow_count),
        }
    )


def build_slot_features(
    warehouse: Warehouse,
    period: Period,
    clinic: ClinicRules,
    rules: FeatureRules = STANDARD_FEATURES,
    keep: Column | None = None,
    history_period: Period | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build all features for the period's working slots that match the ``keep`` filter.

    No-show history is counted over all slots regardless of ``keep``, limited to ``history_period``
    if given. The slots are materialized once for both uses, as narrow rows: patient columns are
    joined last, and other ``get_working_slots`` columns are retained only if listed in ``carry``.
    """
    keep = F.lit(True) if keep is None else keep
    is_noshow = (F.col("appointment_status_cat") == NO_SHOW) & (
        history_period or period
    ).covers()
    slots = get_working_slots(warehouse, period, clinic, rules.reason_first)
    slots = materialize(slots.filter(keep | is_noshow).select(*FEATURE_INPUTS, *carry))
    patients = select_patient_feature_inputs(warehouse["patient"])
    if rules.history == "all":
        df = with_patient(
            slots.filter(keep), with_noshow_count(patients, slots.filter(is_noshow))
        )
    else:
        df = with_noshow_history(
            with_patient(slots.filter(keep), patients), slots, is_noshow
        )
        df = df.withColumnRenamed("prior_noshows", "noshow_count").drop("all_noshows")
    return derive_features(df, rules)
