"""Feature tables with one row per past working slot, and the no-show datasets derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.outcomes import FINISHED_STATUSES
from slotcast.functions.predicates import in_cohort
from slotcast.operators.distance import with_travel_distance
from slotcast.operators.features import build_slot_features
from slotcast.operators.working import SITE_COLUMNS, build_working_slot_table
from slotcast.periods import DateLike, Period, year_start
from slotcast.settings import (
    CLINIC,
    LOOKBACK_YEARS,
    MODEL_SPECIALTY,
    RUN_DATE,
    STANDARD_FEATURES,
    ClinicRules,
    FeatureRules,
)
from slotcast.sources.folders import resolve_output_folder
from slotcast.sources.tables import save
from slotcast.sources.warehouse import Source, Warehouse

SLOT_FEATURE_COLUMNS = (
    "appointmentid",
    "patientid",
    "year",
    "dayofyear",
    "dayofmonth",
    "dayofweek",
    "month",
    "appointmentstarttime_hour",
    "specialty",
    "age",
    "sex",
    "language",
    "race",
    "ethnicity",
    "patient_zip",
    "department_longitude",
    "department_latitude",
    "maritalstatus",
    "smsoptin",
    "noshow_count",
    "appointmentcreateddatetime",
    "appointmentdate",
    "appointmentstatus",
    "appointment_status_cat",
    "date_diff",
    "date_diff_category",
    "age_category",
    "age_after75",
    "age_before75",
)

DISTANCE_COLUMNS = (
    "departmentname",
    "patient_longitude",
    "patient_latitude",
    "distance_miles",
    "distance_imputed",
)

DATASET_COLUMNS = (
    "appointmentid",
    "appointmentdate",
    "dayofweek",
    "month",
    "time_category",
    "specialty",
    "age_category",
    "sex",
    "language",
    "ethnicity",
    "race",
    "maritalstatus",
    "smsoptin",
    "previous_noshow",
    "date_diff_category",
    "slot_noshow",
)


def store_working_slots(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    reason_first: bool = False,
) -> DataFrame:
    """Precompute past and future working slots and save them as ``working_slot``.

    Feature, rate and model jobs with ``[output, source]`` as their source read this table instead
    of the appointments. If the appointment files change, the table is stale and is ignored.
    """
    start_date = year_start(run_date, LOOKBACK_YEARS)
    slots = build_working_slot_table(
        Warehouse(spark, source), start_date, clinic, reason_first
    )
    return save(
        slots,
        f"{resolve_output_folder(spark, output, 'store_working_slots')}/working_slot",
    )


def slot_features(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    rules: FeatureRules = STANDARD_FEATURES,
) -> DataFrame:
    """Build calendar, patient, lead-time and no-show history features for each past working slot.

    Working slots are those on weekdays from 07:00 to 17:00 at a physical site, in the current and
    previous three calendar years.
    """
    period = Period.lookback(run_date)
    slots = build_slot_features(
        Warehouse(spark, source), period, clinic, rules, carry=SITE_COLUMNS
    )
    return slots.select(*SLOT_FEATURE_COLUMNS)


def slot_distance_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Save the slot features with each patient's travel distance, and return the distances.

    The ``slot_distances`` table excludes the ZIP code and is overwritten on each run.
    """
    warehouse = Warehouse(spark, source)
    centroids = warehouse["zip_centroid"]
    slots = build_slot_features(
        warehouse, Period.lookback(run_date), clinic, carry=SITE_COLUMNS
    )
    slot_distances = with_travel_distance(slots, centroids)
    snapshot = slot_distances.select(*SLOT_FEATURE_COLUMNS, *DISTANCE_COLUMNS).drop(
        "patient_zip"
    )
    folder = resolve_output_folder(spark, output, "slot_distance_snapshot")
    saved_snapshot = save(snapshot, f"{folder}/slot_distances")
    return saved_snapshot.select(
        "appointmentid", "appointmentdate", "patientid", *DISTANCE_COLUMNS
    )


def noshow_dataset(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    specialty: str | None = MODEL_SPECIALTY,
    statuses: Sequence[str] = FINISHED_STATUSES,
    clinic: ClinicRules = CLINIC,
    rules: FeatureRules = STANDARD_FEATURES,
) -> DataFrame:
    """Build the model input: 13 categorical features and the no-show label per finished booking.

    Specialty and status filters are applied after slots are resolved and no-shows are counted.
    """
    period = Period.lookback(run_date)
    cohort_filter = in_cohort(specialty, statuses)
    slots = build_slot_features(
        Warehouse(spark, source), period, clinic, rules, cohort_filter
    )
    return slots.select(*DATASET_COLUMNS)


def noshow_extract_for_dates(
    spark: SparkSession,
    source: Source,
    start: DateLike | None = None,
    end: DateLike | None = None,
    *,
    run_date: DateLike = RUN_DATE,
    specialty: str | None = MODEL_SPECIALTY,
    clinic: ClinicRules = CLINIC,
    rules: FeatureRules = STANDARD_FEATURES,
) -> DataFrame:
    """Build the model input for a date range, defaulting to last month.

    The standard history mode counts no-shows within the range, so nothing outside it is read.
    The prior history mode counts them from the start of the lookback period.
    """
    lookback = Period.since(year_start(run_date, LOOKBACK_YEARS))
    period = Period.of(start, end, default=Period.month_of(run_date, months_back=1))
    history_period = lookback.within(
        period if rules.history == "all" else Period(end=period.end)
    )
    cohort_filter = in_cohort(specialty) & period.covers()
    slots = build_slot_features(
        Warehouse(spark, source), history_period, clinic, rules, cohort_filter
    )
    return slots.select(*DATASET_COLUMNS)
