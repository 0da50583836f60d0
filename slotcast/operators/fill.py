"""Schedule fill metrics: advance bookings, same-day bookings and attendance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.clock import hour_of_day, is_morning, military_time
from slotcast.functions.dates import days_ahead, lead_days, notice_days
from slotcast.functions.numbers import flag
from slotcast.functions.outcomes import CANCELLED, CHARGED, CHECKED_OUT, has_status
from slotcast.functions.predicates import all_not_null
from slotcast.operators.slots import (
    CREATED_COLUMN,
    RECENCY_COLUMNS,
    SLOT_KEY,
    get_slot_snapshots,
)
from slotcast.periods import DateLike, add_days
from slotcast.settings import CHARGE_ENTRY_DAYS

PROVIDER_DAY_KEY = ("appointmentdate", "schedulingname", "specialty", "departmentname")

# Statuses of a visit that took place but has not been charged yet.
AWAITING_CHARGES_STATUSES = (CHECKED_OUT, "3 - Checked In")


@dataclass(frozen=True)
class FillRule:
    """Predicates that determine whether a slot counts as filled.

    Attributes:
        booked: Evaluated on the slot's latest row created before the appointment date.
        used: Evaluated on the slot's latest row.
        booked_on_day: Evaluated on all of the slot's rows.
    """

    booked: Column
    used: Column
    booked_on_day: Column

    @classmethod
    def by_scheduling(
        cls,
        run_date: DateLike | None = None,
        pending_statuses: Sequence[str] = AWAITING_CHARGES_STATUSES,
    ) -> FillRule:
        """Build a rule from scheduling times. With ``run_date``, recent uncharged visits count."""
        is_used = has_status(CHARGED)
        if run_date is not None:
            is_used |= may_await_charges(run_date) & has_status(*pending_statuses)
        scheduled_at = F.col("appointmentscheduleddatetime")
        return cls(scheduled_at.isNotNull(), is_used, days_ahead(scheduled_at) == 0)

    @classmethod
    def by_status(cls, booked_statuses: Sequence[str] = (CHARGED,)) -> FillRule:
        """Build a rule from statuses. Same-day or later cancellations still count as pre-booked."""
        is_booked = has_status(*booked_statuses) | (
            has_status(CANCELLED) & (notice_days() <= 0)
        )
        return cls(
            is_booked, has_status(CHARGED), has_status(CHARGED) & (lead_days() == 0)
        )


def may_await_charges(run_date: DateLike) -> Column:
    """Return whether the appointment date is recent enough that charges may still be pending."""
    return F.col("appointmentdate") > add_days(run_date, -CHARGE_ENTRY_DAYS)


def slot_fill(
    rows: DataFrame, rule: FillRule, describe: Sequence[str] = ()
) -> DataFrame:
    """Return one row per slot, with three fill flags and its latest row's ``describe`` columns.

    ``filled_before`` is null for a slot first created on the appointment date, and ``filled_dayof``
    is 1 or null. Rows without a start time belong to no slot and collapse to one row per date, with
    all other columns null.
    """
    return extract_fill_flags(
        merge_fill_states(derive_fill_states(rows, rule, describe))
    )


def tied_slot_fill(
    rows: DataFrame, rule: FillRule, describe: Sequence[str] = ()
) -> DataFrame:
    """Like ``slot_fill``, but return one row per distinct result among rows tied for latest.

    Partial aggregation first reduces each slot to its distinct results and their latest timestamps,
    which limits skew from slots with many rows. The output is partitioned by date and calendar.
    """
    result_cols = ["filled_after", *describe]
    states = derive_fill_states(rows, rule, describe)
    flattened = states.select(
        *SLOT_KEY, "before.filled_before", "filled_dayof", "final.*"
    )
    # Rows with a null creation time or an incomplete slot key never tie: the highest id wins.
    tie_break = F.when(
        ~all_not_null([*SLOT_KEY, CREATED_COLUMN]),
        F.struct("appointmentid", *result_cols),
    )
    recency_key = F.struct(CREATED_COLUMN, tie_break.alias("tie_break"))
    max_inputs = {
        "_given": recency_key,
        "_free": F.when(F.col("filled_before") == 0, recency_key),
        "_booked": F.when(F.col("filled_before") == 1, recency_key),
        "filled_dayof": F.col("filled_dayof"),
    }
    distinct_results = flattened.groupBy(*SLOT_KEY, *result_cols).agg(
        *(F.max(value).alias(name) for name, value in max_inputs.items())
    )
    slots = distinct_results.repartition("appointmentdate", "schedulingname").select(
        *SLOT_KEY,
        *result_cols,
        F.col("_given").alias("_own"),
        *(
            F.max(name).over(Window.partitionBy(*SLOT_KEY)).alias(name)
            for name in max_inputs
        ),
    )

    last_free = F.col("_free")
    last_booked = F.col("_booked")
    latest_flag = F.when(last_booked == F.greatest(last_free, last_booked), 1).when(
        last_free.isNotNull(), 0
    )
    prebooked_flags = F.when(last_free == last_booked, F.lit([0, 1])).otherwise(
        F.array(latest_flag)
    )
    return slots.filter(F.col("_own") == F.col("_given")).select(
        *SLOT_KEY,
        F.explode(prebooked_flags).alias("filled_before"),
        "filled_dayof",
        *result_cols,
    )


def derive_fill_states(
    rows: DataFrame, rule: FillRule, describe: Sequence[str] = ()
) -> DataFrame:
    """Derive each row's fill state, encoded so that ``max`` gives the slot's effective state."""
    prior_state = F.struct(*RECENCY_COLUMNS, flag(rule.booked).alias("filled_before"))
    final_state = F.struct(
        *RECENCY_COLUMNS, flag(rule.used).alias("filled_after"), *describe
    )
    has_start_time = F.isnotnull("appointmentstarttime")
    return rows.select(
        "appointmentdate",
        F.when(has_start_time, F.col("schedulingname")).alias("schedulingname"),
        "appointmentstarttime",
        F.when(has_start_time & (lead_days() > 0), prior_state).alias("before"),
        F.when(has_start_time, final_state).alias("final"),
        F.when(has_start_time & rule.booked_on_day, 1).alias("filled_dayof"),
    )


def merge_fill_states(states: DataFrame) -> DataFrame:
    """Reduce states to one per slot using partial aggregation. Results can be merged again."""
    state_cols = ("before", "final", "filled_dayof")
    return states.groupBy(*SLOT_KEY).agg(
        *(F.max(name).alias(name) for name in state_cols)
    )


def extract_fill_flags(states: DataFrame) -> DataFrame:
    """Flatten merged state structs into top-level columns."""
    return states.select(
        *SLOT_KEY, "before.filled_before", "filled_dayof", "final.*"
    ).drop(*RECENCY_COLUMNS)


def was_unbooked() -> Column:
    """Return whether a ``slot_fill`` slot was free or not yet created at the start of its day."""
    return ~F.col("filled_before").eqNullSafe(1)


def with_half_day_flags(slots: DataFrame) -> DataFrame:
    """Add ``time_military`` and the flags ``am`` and ``pm``, both 0 for an unparseable time."""
    start_time = F.col("appointmentstarttime")
    is_am = is_morning(hour_of_day(start_time))
    return slots.withColumns(
        {
            "time_military": military_time(start_time),
            "am": flag(is_am),
            "pm": flag(~is_am),
        }
    )


def first_opening() -> Column:
    """Aggregate to a provider-day's earliest unbooked time; null if any key column is null."""
    return F.min(
        F.when(was_unbooked() & all_not_null(PROVIDER_DAY_KEY), F.col("time_military"))
    )


def with_first_opening(slots: DataFrame) -> DataFrame:
    """Add ``first_open`` to each slot. Each provider-day window has one slot per start time."""
    return slots.withColumn(
        "first_open", first_opening().over(Window.partitionBy(*PROVIDER_DAY_KEY))
    )


def fill_totals() -> list[Column]:
    """Return aggregate expressions for total, pre-booked, same-day and attended slots."""
    return [
        F.count("schedulingname").alias("total_slots"),
        F.sum("filled_before").alias("pre_booked"),
        F.sum("filled_dayof").alias("scheduled_sameday"),
        F.sum("filled_after").alias("attended"),
    ]


def provider_days(slots: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute fill totals per provider-day, with the pre-booked and attended fractions."""
    daily_totals = slots.groupBy(*PROVIDER_DAY_KEY).agg(*fill_totals(), *extra_aggs)
    return daily_totals.withColumns(
        {
            "percent_scheduledahead": F.try_divide("pre_booked", "total_slots"),
            "percent_attended": F.try_divide("attended", "total_slots"),
        }
    )


def compute_fill_totals_with_ties(
    rows: DataFrame, rule: FillRule, dedupe_same_day: bool = False
) -> DataFrame:
    """Compute fill totals per provider-day, counting a slot once per combination of tied rows.

    Combinations are the cross product of rows tied for latest before the appointment date, rows
    tied for latest overall and, unless ``dedupe_same_day`` is set, same-day bookings. They are
    counted without being materialized.
    """
    is_final = F.col("snapshot") == "final"
    tied_rows = get_slot_snapshots(rows.filter(all_not_null(SLOT_KEY)))
    tie_counts = tied_rows.groupBy(*PROVIDER_DAY_KEY, "appointmentstarttime").agg(
        F.count_if(is_final).alias("finals"),
        F.count_if(is_final & rule.used).alias("used"),
        F.count_if(~is_final).alias("earlier"),
        F.sum(F.when(~is_final, flag(rule.booked))).alias("booked"),
    )
    # After aggregation, a slot has one row per specialty and site among its tied rows.
    slot_window = Window.partitionBy(*SLOT_KEY)
    tie_counts = tie_counts.withColumns(
        {name: F.sum(name).over(slot_window) for name in ("earlier", "booked")}
    )
    same_day_counts = (
        rows.filter(rule.booked_on_day)
        .groupBy(*SLOT_KEY)
        .agg(F.count("*").alias("on_day"))
    )
    slots = tie_counts.filter(F.col("finals") > 0).join(
        same_day_counts, list(SLOT_KEY), "left"
    )

    same_day_bookings = (
        F.when(F.isnotnull("on_day"), 1) if dedupe_same_day else F.col("on_day")
    )
    final_factor = F.col("finals")
    prior_factor = F.greatest("earlier", F.lit(1))
    same_day_factor = F.coalesce(same_day_bookings, F.lit(1))
    return slots.groupBy(*PROVIDER_DAY_KEY).agg(
        F.sum(prior_factor * final_factor * same_day_factor).alias("total_slots"),
        F.sum(F.col("booked") * final_factor * same_day_factor).alias("pre_booked"),
        F.sum(prior_factor * final_factor * same_day_bookings).alias(
            "scheduled_sameday"
        ),
        F.sum(prior_factor * F.col("used") * same_day_factor).alias("attended"),
    )
