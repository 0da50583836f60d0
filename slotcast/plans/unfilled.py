"""Jobs that report the unfilled rate of working slots over time and by segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.clock import military_time
from slotcast.functions.dates import month_start
from slotcast.operators.rates import UNFILLED_RATE, rank_segments, stack_segments
from slotcast.operators.smoothing import smooth_trend
from slotcast.operators.working import get_working_slots
from slotcast.periods import DateLike, Period
from slotcast.settings import CLINIC, RUN_DATE, ClinicRules
from slotcast.sources.warehouse import Source, Warehouse


def unfilled_rate_over_time(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    min_slots: int = 0,
) -> DataFrame:
    """Compute the unfilled rate for each day, month and hour with at least ``min_slots`` slots."""
    slots = get_working_slots(
        Warehouse(spark, source), Period.lookback(run_date), clinic
    )
    day = F.col("appointmentdate").cast("string")
    grains = {
        "day": day,
        "month": F.substring_index(day, "-", 2),
        "hour": F.substring_index(military_time(F.col("appointmentstarttime")), ":", 1),
    }
    stacked = stack_segments(slots, grains, ["slot_open"], ("grain", "period"))
    return UNFILLED_RATE.by(stacked, "grain", "period").filter(
        F.col("total_slots") >= min_slots
    )


def unfilled_rate_by_segment(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    small_department: int = 100,
) -> DataFrame:
    """Rank specialties and departments by unfilled rate.

    Departments with ``small_department`` slots or fewer are excluded.
    """
    slots = get_working_slots(
        Warehouse(spark, source), Period.lookback(run_date), clinic
    )
    stacked = stack_segments(slots, ["specialty", "departmentname"], ["slot_open"])
    is_eligible = (F.col("dimension") == "specialty") | (
        F.col("total_slots") > small_department
    )
    rates = UNFILLED_RATE.by(stacked, "dimension", "segment").filter(is_eligible)
    return rank_segments(rates, "open_percentage")


def unfilled_trend_curve(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Fit a smoothed trend to the daily unfilled rate, weighting each day equally."""
    slots = get_working_slots(
        Warehouse(spark, source), Period.lookback(run_date), clinic
    )
    return smooth_trend(unfilled_points(slots), "x", "y")


def unfilled_points(slots: DataFrame) -> DataFrame:
    """Return the unfilled rate ``y`` of working slots per day ``x`` (days since the Unix epoch)."""
    daily_rates = UNFILLED_RATE.by(slots, F.unix_date("appointmentdate").alias("x"))
    return daily_rates.select("x", F.col("open_percentage").alias("y"))


def unfilled_seasonal_curve(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Smooth the unfilled rate by month of year, using one data point per year-month."""
    slots = get_working_slots(
        Warehouse(spark, source), Period.lookback(run_date), clinic
    )
    monthly_rates = UNFILLED_RATE.by(slots, month_start().alias("month_start"))
    return smooth_trend(monthly_rates, F.month("month_start"), "open_percentage")
