"""No-show analysis by patient demographics, time and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.bins import AGE_BANDS, DISTANCE_BANDS
from slotcast.functions.clock import hour_of_day
from slotcast.functions.dates import (
    MONTH_NAMES,
    age_years,
    lead_days,
    month_start,
    notice_days,
)
from slotcast.functions.outcomes import CANCELLED, has_noshow_reason, has_status
from slotcast.functions.predicates import in_cohort
from slotcast.operators.distance import with_travel_distance
from slotcast.operators.eligibility import with_provider
from slotcast.operators.features import build_slot_features
from slotcast.operators.history import label_bookings
from slotcast.operators.joins import lookup_join
from slotcast.operators.rates import (
    BOOKING_NOSHOW_RATE,
    SLOT_NOSHOW_RATE,
    rank_segments,
    stack_segments,
)
from slotcast.operators.smoothing import smooth_trend
from slotcast.operators.working import SITE_COLUMNS, get_working_slots
from slotcast.periods import DateLike, Period
from slotcast.settings import (
    CLINIC,
    MODEL_SPECIALTY,
    RUN_DATE,
    STANDARD_FEATURES,
    ClinicRules,
    FeatureRules,
)
from slotcast.sources.warehouse import Source, Warehouse

RATE_DIMENSIONS = (
    "dayofweek",
    "month",
    "appointmentstarttime_hour",
    "specialty",
    "sex",
    "language",
    "ethnicity",
    "race",
    "maritalstatus",
    "smsoptin",
    "previous_noshow",
    "date_diff_category",
    "age_category",
    "date_diff",
)

MAX_CHARTED_LEAD_DAYS = 364
LEAD_TIME_PERCENTILES = (25, 50, 75, 95)


def noshow_rate_by_weekday(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    specialty: str | None = MODEL_SPECIALTY,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Compute the model cohort's no-show rate by weekday, with Monday as ``position`` 1."""
    slots = get_working_slots(
        Warehouse(spark, source), Period.lookback(run_date), clinic
    )
    position = (F.weekday("appointmentdate") + 1).alias("position")
    day_name = F.dayname("appointmentdate").alias("dayofweek")
    return SLOT_NOSHOW_RATE.by(slots.filter(in_cohort(specialty)), position, day_name)


def noshow_rate_report(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    specialty: str | None = MODEL_SPECIALTY,
    clinic: ClinicRules = CLINIC,
    rules: FeatureRules = STANDARD_FEATURES,
) -> DataFrame:
    """Compute the model cohort's no-show rate for each segment of 14 slot and patient dimensions.

    Age groups cover the last complete year, and lead days are limited to under a year. Months,
    hours and lead days use their natural order; all other segments are ranked by ascending rate.
    """
    period = Period.lookback(run_date)
    cohort = build_slot_features(
        Warehouse(spark, source), period, clinic, rules, in_cohort(specialty)
    )
    scope_flags = {
        "in_year": Period.complete_years(run_date).covers(),
        "is_charted": F.col("date_diff").between(0, MAX_CHARTED_LEAD_DAYS),
    }
    stacked = stack_segments(
        cohort.withColumns(scope_flags), RATE_DIMENSIONS, ["slot_noshow", *scope_flags]
    )
    dimension = F.col("dimension")
    segment = F.col("segment")
    in_scope = (
        F.when(dimension == "age_category", F.col("in_year"))
        .when(dimension == "date_diff", F.col("is_charted"))
        .otherwise(True)
    )
    sort_key = (
        F.when(
            dimension == "month", F.array_position(F.lit(list(MONTH_NAMES)), segment)
        )
        .when(
            dimension.isin("appointmentstarttime_hour", "date_diff"),
            segment.try_cast("int"),
        )
        .otherwise(F.col("noshow_rate"))
    )
    return rank_segments(
        SLOT_NOSHOW_RATE.by(stacked.filter(in_scope), dimension, segment), sort_key
    )


def noshow_rate_by_distance_band(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    specialty: str | None = MODEL_SPECIALTY,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Compute the model cohort's no-show rate for last year by home-to-clinic distance band."""
    warehouse = Warehouse(spark, source)
    miles = F.col("distance_miles")
    slots = build_slot_features(
        warehouse, Period.lookback(run_date), clinic, carry=SITE_COLUMNS
    )
    cohort_filter = in_cohort(specialty) & Period.complete_years(run_date).covers()
    slot_distances = with_travel_distance(slots, warehouse["zip_centroid"])
    in_range_slots = slot_distances.filter(
        cohort_filter & (miles <= DISTANCE_BANDS.edges[-1])
    )
    return SLOT_NOSHOW_RATE.by(
        in_range_slots, DISTANCE_BANDS.label(miles).alias("distance_band")
    )


def noshow_rate_by_age_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute no-show rates by specialty and five-year age band to check the model's age bins."""
    warehouse = Warehouse(spark, source)
    bookings = label_bookings(warehouse["appointment"])
    enriched = with_provider(bookings, warehouse["provider"], "specialty")
    birth_dates = warehouse["patient"].select("patientid", "dob")
    enriched = lookup_join(enriched, birth_dates, ["patientid"], like=bookings)
    return BOOKING_NOSHOW_RATE.by(
        enriched, "specialty", AGE_BANDS.label(age_years()).alias("age_band")
    )


def same_day_noshow_undercount(spark: SparkSession, source: Source) -> DataFrame:
    """Count no-shows the label misses because they were recorded the same day, by site and month.

    Bookings with a null date cannot be assigned to a month and are excluded.
    """
    appointments = Warehouse(spark, source)["appointment"].filter(
        F.isnotnull("appointmentdate")
    )
    bookings = label_bookings(appointments)
    is_same_day_noshow = (
        has_status(CANCELLED) & (notice_days() == 0) & has_noshow_reason()
    )
    total = F.count("*")
    noshows = F.sum("slot_noshow")
    undercount = F.count_if(is_same_day_noshow)
    return bookings.groupBy("departmentid", month_start().alias("month_start")).agg(
        total.alias("bookings"),
        noshows.alias("noshows"),
        undercount.alias("same_day_noshows"),
        (noshows / total).alias("noshow_rate"),
        ((noshows + undercount) / total).alias("corrected_rate"),
    )


def noshow_hour_curve(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    specialty: str | None = MODEL_SPECIALTY,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Compute the model cohort's smoothed no-show rate by slot start hour."""
    slots = get_working_slots(
        Warehouse(spark, source), Period.lookback(run_date), clinic
    )
    return smooth_trend(hour_points(slots, specialty), "x", "y")


def hour_points(slots: DataFrame, specialty: str | None) -> DataFrame:
    """Aggregate working slots into the cohort's no-show rate (``y``) by start hour (``x``)."""
    hour = hour_of_day(F.col("appointmentstarttime")).alias("x")
    rates = SLOT_NOSHOW_RATE.by(slots.filter(in_cohort(specialty)), hour)
    return rates.select("x", F.col("noshow_rate").alias("y"))


def noshow_lead_time_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the smoothed no-show rate by days from booking creation to appointment date."""
    return smooth_trend(
        lead_time_points(Warehouse(spark, source)["appointment"]), "x", "y"
    )


def lead_time_points(appointments: DataFrame) -> DataFrame:
    """Compute the booking no-show rate (``y``) by lead time in days (``x``), up to a year."""
    bookings = label_bookings(appointments).filter(
        lead_days().between(0, MAX_CHARTED_LEAD_DAYS)
    )
    rates = BOOKING_NOSHOW_RATE.by(bookings, lead_days().alias("x"))
    return rates.select("x", F.col("noshow_rate").alias("y"))


def approx_lead_time_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate lead-time percentiles by specialty and no-show label to help choose bin edges.

    Estimates come from merged per-task sketches, with relative rank error at most ``1 / accuracy``.
    """
    warehouse = Warehouse(spark, source)
    lead_time = lead_days()
    bookings = label_bookings(warehouse["appointment"]).filter(lead_time.isNotNull())
    percentiles = F.percentile_approx(
        lead_time, [p / 100 for p in LEAD_TIME_PERCENTILES], accuracy
    )
    return (
        with_provider(bookings, warehouse["provider"], "specialty")
        .groupBy("specialty", "slot_noshow")
        .agg(
            F.count("*").alias("bookings"),
            *(
                percentiles[index].alias(f"p{p}")
                for index, p in enumerate(LEAD_TIME_PERCENTILES)
            ),
        )
    )
