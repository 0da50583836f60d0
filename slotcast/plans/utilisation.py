"""Utilisation and fill rate reports for provider calendars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.names import slot_label
from slotcast.functions.numbers import flag
from slotcast.functions.predicates import in_segment, is_unfrozen
from slotcast.operators.eligibility import get_bookable_appointments
from slotcast.operators.fill import (
    AWAITING_CHARGES_STATUSES,
    PROVIDER_DAY_KEY,
    FillRule,
    first_opening,
    provider_days,
    slot_fill,
    compute_fill_totals_with_ties,
    tied_slot_fill,
    was_unbooked,
    with_first_opening,
    with_half_day_flags,
)
from slotcast.operators.slots import HISTORY_COLUMNS
from slotcast.operators.smoothing import smooth_trend
from slotcast.periods import DateLike, Period, as_date, year_start
from slotcast.settings import CLINIC, LOOKBACK_YEARS, RUN_DATE, ClinicRules
from slotcast.sources.folders import materialize
from slotcast.sources.warehouse import Source, Warehouse

FILL_SHARES = ("percent_scheduledahead", "percent_attended")

_SPECIALTY_DEPARTMENT_KEY = ("specialty", "departmentname")


def slot_availability_report(
    spark: SparkSession,
    source: Source,
    *,
    awaiting: Sequence[str] = AWAITING_CHARGES_STATUSES,
    keep_ties: bool = False,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Report each slot's pre-booked, same-day and used flags, and the day's first opening.

    Covers unfrozen slots in the previous three calendar years, the current year and future dates.

    Args:
        awaiting: Statuses for which a recent visit counts as used before it is charged.
        keep_ties: When a slot's rows tie on creation time, return one row per distinct result
            instead of breaking the tie by highest ID.
    """
    df = get_offered_rows(Warehouse(spark, source), run_date, clinic)
    rule = FillRule.by_scheduling(run_date, awaiting)
    slots = with_half_day_flags(
        (tied_slot_fill if keep_ties else slot_fill)(
            df, rule, _SPECIALTY_DEPARTMENT_KEY
        )
    )
    return with_first_opening(slots).select(
        slot_label().alias("slot_id"),
        "appointmentstarttime",
        "appointmentdate",
        "schedulingname",
        "filled_before",
        "filled_after",
        "filled_dayof",
        *_SPECIALTY_DEPARTMENT_KEY,
        "time_military",
        "am",
        "pm",
        "first_open",
    )


def half_day_capacity_report(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Report capacity, unbooked AM and PM slots, and the same-day fill rate per provider-day."""
    df = get_offered_rows(Warehouse(spark, source), run_date, clinic)
    slots = with_half_day_flags(
        slot_fill(df, FillRule.by_scheduling(run_date), _SPECIALTY_DEPARTMENT_KEY)
    )
    half_day_cols = ("am", "pm")
    is_unbooked = flag(was_unbooked())
    daily_df = provider_days(
        slots,
        *(F.sum(name).alias(f"total_{name}") for name in half_day_cols),
        *(
            F.sum(F.col(name) * is_unbooked).alias(f"unfilled_{name}")
            for name in half_day_cols
        ),
        first_opening().alias("first_open"),
    )
    open_slots = F.col("total_slots") - F.col("pre_booked")
    return daily_df.withColumn(
        "same_day_fill_rate", F.try_divide("scheduled_sameday", open_slots)
    )


def before_after_fill_report(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    provider_pattern: str | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Count slots filled at the start of each provider-day and used by its end, in long format.

    ``provider_pattern`` is a SQL LIKE pattern matched against ``schedulingname``.
    """
    period = Period(year_start(run_date, LOOKBACK_YEARS), as_date(run_date))
    date_filter = period.within(Period.of(start, end)).covers()
    df = get_bookable_appointments(Warehouse(spark, source), clinic, date_filter)
    if provider_pattern is not None:
        df = df.filter(F.col("schedulingname").like(provider_pattern))
    group_cols = ["schedulingname", "appointmentdate"]
    flag_cols = ["filled_before", "filled_after"]
    slots = slot_fill(df, FillRule.by_status())
    totals = slots.groupBy(group_cols).agg(
        *(F.sum(name).alias(name) for name in flag_cols)
    )
    return totals.unpivot(group_cols, flag_cols, "variable", "value")


def day_of_fill_report(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    department: str | None = None,
    specialty: str | None = None,
    long_form: bool = False,
) -> DataFrame:
    """Report booking and attendance rates per provider-day for the last three complete years.

    ``long_form`` unpivots the two rates into ``variable`` and ``value`` columns for charting.
    """
    period = Period.complete_years(run_date, LOOKBACK_YEARS)
    df = get_bookable_appointments(Warehouse(spark, source), clinic, period.covers())
    daily_df = provider_days(
        slot_fill(df, FillRule.by_status(), _SPECIALTY_DEPARTMENT_KEY)
    )
    daily_df = daily_df.filter(
        in_segment(departmentname=department, specialty=specialty)
    )
    return (
        daily_df.unpivot(PROVIDER_DAY_KEY, FILL_SHARES, "variable", "value")
        if long_form
        else daily_df
    )


def tied_fill_report(
    spark: SparkSession,
    source: Source,
    *,
    start: DateLike | None = None,
    end: DateLike | None = None,
    same_day_once: bool = False,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Report fill totals without tie-breaking, to reconcile with reports joined on creation time.

    Those reports count a slot again for every row with the same creation time, and for every
    same-day booking unless ``same_day_once`` is set. The default date range matches
    ``day_of_fill_report``, which counts each slot once.
    """
    period = Period.of(
        start, end, default=Period.complete_years(run_date, LOOKBACK_YEARS)
    )
    df = get_bookable_appointments(Warehouse(spark, source), clinic, period.covers())
    projected = df.select(
        *HISTORY_COLUMNS, "appointmentcancelleddatetime", *_SPECIALTY_DEPARTMENT_KEY
    )
    return compute_fill_totals_with_ties(
        materialize(projected), FillRule.by_status(), same_day_once
    )


def fill_share_trend_curves(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Compute smoothed trends of the pre-booking and attendance rates per specialty."""
    rates = day_of_fill_report(
        spark, source, run_date=run_date, clinic=clinic, long_form=True
    )
    return smooth_trend(
        rates, F.unix_date("appointmentdate"), "value", ["specialty", "variable"]
    )


def get_offered_rows(
    warehouse: Warehouse, run_date: DateLike, clinic: ClinicRules
) -> DataFrame:
    """Return unfrozen, bookable rows from the previous three calendar years onwards."""
    predicate = (
        Period.since(year_start(run_date, LOOKBACK_YEARS)).covers() & is_unfrozen()
    )
    return get_bookable_appointments(warehouse, clinic, predicate)
