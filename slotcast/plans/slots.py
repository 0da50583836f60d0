"""Jobs that report on slot outcomes, status history and availability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.bins import NOTICE_BANDS
from slotcast.functions.clock import is_valid_time, military_time
from slotcast.functions.dates import days_ahead, lead_days, month_start, notice_days
from slotcast.functions.names import slot_label
from slotcast.functions.numbers import flag
from slotcast.functions.outcomes import (
    CANCELLED,
    CHARGED,
    OPEN,
    has_status,
    is_completed,
)
from slotcast.functions.predicates import is_unfrozen
from slotcast.operators.joins import lookup_join
from slotcast.operators.ranking import top_n_per_group
from slotcast.operators.rates import RateSpec
from slotcast.operators.slots import (
    HISTORY_COLUMNS,
    SLOT_KEY,
    get_slot_rows,
    flag_refills,
    get_latest_slot_rows,
    number_versions,
    resolve_slots,
    count_rows_per_slot,
    get_slot_snapshots,
)
from slotcast.periods import DateLike, Period, as_date
from slotcast.settings import RUN_DATE
from slotcast.sources.warehouse import Source, Warehouse

HORIZON_DAYS = (0, 1, 7, 14, 30, 90)


def resolved_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate each slot to the row recording its outcome, and add its original row count."""
    warehouse = Warehouse(spark, source)
    slot_rows = get_slot_rows(warehouse["appointment"], warehouse["provider"])
    resolved = resolve_slots(slot_rows).select(
        *SLOT_KEY, "appointmentid", "appointmentstatus", "patientid", "slot_idx"
    )
    return resolved.join(count_rows_per_slot(slot_rows), list(SLOT_KEY))


def slot_history_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Number each slot's versions from newest to oldest and add each version's next status."""
    warehouse = Warehouse(spark, source)
    history = get_slot_rows(warehouse["appointment"], warehouse["provider"]).select(
        *HISTORY_COLUMNS
    )
    return number_versions(history).select(
        "appointmentid",
        slot_label().alias("slot_id"),
        "slot_idx",
        "appointmentstatus",
        "next_status",
    )


def slot_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each slot's start-of-day and final snapshots, keeping all tied rows."""
    warehouse = Warehouse(spark, source)
    snapshots = get_slot_snapshots(
        get_slot_rows(warehouse["appointment"], warehouse["provider"])
    )
    return snapshots.select(
        "snapshot", "appointmentid", *SLOT_KEY, "appointmentstatus", "tied_rows"
    )


def double_booked_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Find slots with multiple completed visits, which one-row-per-slot reports undercount."""
    warehouse = Warehouse(spark, source)
    visits = get_slot_rows(
        warehouse["appointment"].filter(is_completed()), warehouse["provider"]
    )
    # The distinct aggregations triple the row count, so filter to the few affected slots first.
    duplicate_keys = (
        count_rows_per_slot(visits).filter(F.col("slot_rows") > 1).select(*SLOT_KEY)
    )
    return (
        lookup_join(visits, duplicate_keys, SLOT_KEY, "left_semi")
        .groupBy(*SLOT_KEY)
        .agg(
            F.count("*").alias("completed_rows"),
            F.count_distinct("patientid").alias("patients"),
            F.count_distinct("claimid").alias("claims"),
            F.count_distinct("departmentid").alias("departments"),
        )
    )


def cancellation_refill_rate(
    spark: SparkSession, source: Source, *, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute the refill rate of cancelled slots by department and notice period."""
    cancellations = flag_refills(
        _get_past_slot_rows(Warehouse(spark, source), run_date)
    )
    notice_band = F.coalesce(NOTICE_BANDS.label(notice_days()), F.lit("unknown"))
    refill_rate = RateSpec("refilled", "cancellations", "refilled", "refill_rate")
    return refill_rate.by(cancellations, "departmentid", notice_band.alias("notice"))


def booking_curve(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Count offered and booked slots per month at each horizon, in days before the appointment."""
    created_lead = lead_days()
    cancelled_lead = notice_days()
    scheduled_lead = days_ahead("appointmentscheduleddatetime")
    flag_aggs, curve_points = [], []
    for horizon in sorted(set(horizons)):
        not_yet_cancelled = cancelled_lead.isNull() | (cancelled_lead <= horizon)
        was_booked = (
            (created_lead > horizon) & (scheduled_lead > horizon) & not_yet_cancelled
        )
        flag_aggs.append(
            F.max(flag(created_lead > horizon)).alias(f"offered_{horizon}")
        )
        flag_aggs.append(F.max(flag(was_booked)).alias(f"booked_{horizon}"))
        curve_points.append(
            F.struct(
                F.lit(horizon).alias("days_ahead"),
                F.count("*").alias("total_slots"),
                F.sum(f"offered_{horizon}").alias("offered_slots"),
                F.sum(f"booked_{horizon}").alias("booked_slots"),
            )
        )
    slots = (
        _get_past_slot_rows(Warehouse(spark, source), run_date)
        .groupBy(*SLOT_KEY)
        .agg(*flag_aggs)
    )
    monthly = slots.groupBy(month_start().alias("month_start")).agg(
        F.array(*curve_points).alias("curve")
    )
    curves = monthly.select("month_start", F.inline("curve"))
    return curves.withColumn(
        "booked_share", F.col("booked_slots") / F.col("total_slots")
    )


def next_open_slots(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    openings: int = 3,
) -> DataFrame:
    """Return the earliest bookable slots per specialty and department."""
    warehouse = Warehouse(spark, source)
    start_time = F.col("appointmentstarttime")
    is_eligible = (
        Period.since(run_date).covers() & is_unfrozen() & is_valid_time(start_time)
    )
    slot_rows = get_slot_rows(
        warehouse["appointment"].filter(is_eligible), warehouse["provider"], "specialty"
    )
    latest = get_latest_slot_rows(slot_rows).withColumn(
        "time_military", military_time(start_time)
    )
    open_slots = latest.filter(has_status(OPEN))
    earliest_first = ["appointmentdate", "time_military", "appointmentid"]
    return top_n_per_group(
        open_slots, ["specialty", "departmentid"], earliest_first, openings
    ).select(
        "specialty",
        "departmentid",
        "position",
        "appointmentid",
        "schedulingname",
        "appointmentdate",
        "time_military",
        days_ahead(F.lit(as_date(run_date))).alias("wait_days"),
    )


def unfilled_causes_by_type(
    spark: SparkSession, source: Source, *, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Count past slots per appointment type as never booked, cancelled, attended or other."""
    warehouse = Warehouse(spark, source)
    status_by_column = {
        "open_slots": OPEN,
        "cancelled_slots": CANCELLED,
        "attended_slots": CHARGED,
    }
    count_aggs = {
        "total_slots": F.count("*"),
        **{
            name: F.count_if(has_status(status))
            for name, status in status_by_column.items()
        },
        "other_slots": F.count("*")
        - F.count_if(has_status(*status_by_column.values())),
    }
    resolved = resolve_slots(_get_past_slot_rows(warehouse, run_date))
    counts_by_type = (
        resolved.groupBy("appointmenttypeid")
        .agg(*(count.alias(name) for name, count in count_aggs.items()))
        .join(warehouse["appointmenttype"], "appointmenttypeid", "left")
        .groupBy("appointmenttypename")
        .agg(*(F.sum(name).alias(name) for name in count_aggs))
    )
    return counts_by_type.withColumns(
        {
            "open_share": F.col("open_slots") / F.col("total_slots"),
            "cancelled_share": F.col("cancelled_slots") / F.col("total_slots"),
        }
    )


def _get_past_slot_rows(warehouse: Warehouse, run_date: DateLike) -> DataFrame:
    past_appointments = warehouse["appointment"].filter(
        Period.before(run_date).covers()
    )
    return get_slot_rows(past_appointments, warehouse["provider"])
