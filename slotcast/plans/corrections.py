"""Audit how correcting questionable business rules changes the outcome and availability reports."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.numbers import flag
from slotcast.functions.outcomes import CHECKED_IN, CHECKED_OUT, classify_outcome
from slotcast.functions.predicates import all_not_null
from slotcast.operators.fill import FillRule, may_await_charges
from slotcast.operators.joins import lookup_join
from slotcast.operators.slots import (
    HISTORY_COLUMNS,
    SLOT_KEY,
    get_latest_slot_rows,
    get_slot_snapshots,
)
from slotcast.periods import DateLike
from slotcast.plans.outcomes import UNFILLED_SLOT, slot_outcome_report
from slotcast.plans.utilisation import get_offered_rows, slot_availability_report
from slotcast.session import run_concurrently
from slotcast.settings import CLINIC, RUN_DATE, ClinicRules
from slotcast.sources.folders import materialize, resolve_output_folder
from slotcast.sources.tables import save
from slotcast.sources.warehouse import Source, Warehouse

# Statuses of visits awaiting charge entry, spelled as they appear in the scheduling system.
CORRECTED_AWAITING_STATUSES = (CHECKED_OUT, CHECKED_IN)


def report_correction_audit(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Return the outcomes and fill flags that each rule correction would change.

    ``reason_first`` gives a no-show reason precedence when classifying the outcome, and
    ``checked_in`` counts a recent check-in as a used slot. ``tied_before`` and ``tied_after`` show
    conflicting flags from rows with the same creation timestamp as the selected row. Both reports
    are also saved with all corrections applied, as ``outcome_report`` and ``availability_report``.
    """
    common_kwargs = {"run_date": run_date, "clinic": clinic}
    corrected_reports = {
        "outcome_report": slot_outcome_report(
            spark, source, reason_first=True, **common_kwargs
        ),
        "availability_report": slot_availability_report(
            spark,
            source,
            awaiting=CORRECTED_AWAITING_STATUSES,
            keep_ties=True,
            **common_kwargs,
        ),
    }
    folder = resolve_output_folder(spark, output, "report_correction_audit")
    offered = get_offered_rows(Warehouse(spark, source), run_date, clinic).filter(
        all_not_null(SLOT_KEY)
    )
    projected = offered.select(*HISTORY_COLUMNS, "appointmentscheduleddatetime")
    save_tasks = [
        partial(save, report, f"{folder}/{name}")
        for name, report in corrected_reports.items()
    ]
    outcomes, _, slot_history = run_concurrently(
        spark, [*save_tasks, partial(materialize, projected)]
    )

    rule = FillRule.by_scheduling(run_date)
    corrected_used = flag(
        FillRule.by_scheduling(run_date, CORRECTED_AWAITING_STATUSES).used
    )
    outcome_report = outcomes.withColumnRenamed(
        "aptcancelleddate", "appointmentcancelleddatetime"
    )
    # Older slots count as used only if charged, so the awaiting statuses do not affect them.
    recent_slots = get_latest_slot_rows(
        slot_history.filter(may_await_charges(run_date))
    )
    diffs = (
        _changes(
            outcome_report,
            F.lit("reason_first"),
            classify_outcome(UNFILLED_SLOT),
            F.col("appointment_status_cat"),
        ).distinct(),
        _changes(recent_slots, F.lit("checked_in"), flag(rule.used), corrected_used),
        _tie_break_changes(slot_history, rule),
    )
    return reduce(DataFrame.unionByName, diffs)


def _tie_break_changes(df: DataFrame, rule: FillRule) -> DataFrame:
    is_final = F.col("snapshot") == "final"
    snapshot_key = [*SLOT_KEY, "snapshot"]
    fill_flag = F.when(is_final, flag(rule.used)).otherwise(flag(rule.booked))
    tied = materialize(
        get_slot_snapshots(df).filter("tied_rows > 1").withColumn("says", fill_flag)
    )
    selected = tied.groupBy(snapshot_key).agg(
        F.max_by("says", "appointmentid").alias("decided")
    )
    correction = F.when(is_final, "tied_after").otherwise("tied_before")
    return _changes(
        lookup_join(tied, selected, snapshot_key, "inner"),
        correction,
        F.col("decided"),
        F.col("says"),
    )


def _changes(
    df: DataFrame, correction: Column, old_value: Column, new_value: Column
) -> DataFrame:
    return df.filter(old_value != new_value).select(
        correction.alias("correction"),
        "appointmentid",
        *SLOT_KEY,
        old_value.cast("string").alias("old_value"),
        new_value.cast("string").alias("new_value"),
    )
