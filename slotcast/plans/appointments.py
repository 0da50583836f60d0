"""Row-level appointment and patient views that expose the reports' intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.dates import notice_days
from slotcast.functions.demographics import patient_codes
from slotcast.functions.numbers import coalesce_zero
from slotcast.functions.outcomes import noshow_label, classify_outcome, unfilled_label
from slotcast.operators.eligibility import get_eligible_appointments
from slotcast.operators.features import time_features
from slotcast.operators.joins import lookup_join
from slotcast.settings import CLINIC, ClinicRules
from slotcast.sources.warehouse import Source, Warehouse


def eligible_appointments(
    spark: SparkSession, source: Source, *, clinic: ClinicRules = CLINIC
) -> DataFrame:
    """Return appointments at clinic sites with a valid provider, excluding invalid patients."""
    return get_eligible_appointments(
        Warehouse(spark, source), clinic, F.lit(True)
    ).select(
        "appointmentid",
        "appointmentdate",
        "appointmentstarttime",
        "appointmentstatus",
        "frozenyn",
        "patientid",
        "schedulingname",
        "physician_name",
        "specialty",
        "departmentname",
        "raw_departmentname",
        coalesce_zero("type_known").alias("type_known"),
    )


def appointment_outcomes(
    spark: SparkSession, source: Source, *, reason_first: bool = False
) -> DataFrame:
    """Return each appointment's outcome with its no-show and unfilled labels."""
    outcome = classify_outcome(reason_first=reason_first)
    return Warehouse(spark, source)["appointment"].select(
        "appointmentid",
        notice_days().alias("timetocancel"),
        outcome.alias("appointment_status_cat"),
        noshow_label(outcome).alias("slot_noshow"),
        unfilled_label().alias("slot_open"),
    )


def appointment_time_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw and binned time-of-day, calendar, age and lead-time features per appointment."""
    warehouse = Warehouse(spark, source)
    features = time_features()
    birth_dates = warehouse["patient"].select("patientid", "dob")
    appointments = lookup_join(warehouse["appointment"], birth_dates, ["patientid"])
    return appointments.withColumns(features).select("appointmentid", *features)


def patient_feature_codes(
    spark: SparkSession, source: Source, *, unknown_ethnicity: str | None = None
) -> DataFrame:
    """Encode each patient's demographics as the model's categorical features."""
    codes = patient_codes(unknown_ethnicity)
    return (
        Warehouse(spark, source)["patient"]
        .withColumns(codes)
        .select("patientid", *codes)
    )
