"""Streaming jobs over appointment rows, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.bins import NOSHOW_HISTORY
from slotcast.functions.predicates import is_unfrozen
from slotcast.operators.fill import (
    FillRule,
    extract_fill_flags,
    derive_fill_states,
    fill_totals,
    merge_fill_states,
)
from slotcast.operators.history import booking_totals, label_bookings
from slotcast.operators.slots import (
    RECENCY_COLUMNS,
    SLOT_KEY,
    get_slot_rows,
    flag_effective_rows,
)
from slotcast.sources.folders import resolve_output_folder
from slotcast.sources.tables import KeyedTable
from slotcast.sources.warehouse import Source, Warehouse
from slotcast.streaming.runner import CATCH_UP, Pace

_SLOT_COLUMNS = ("appointmentdate", "appointmentstarttime", "schedulingproviderid")
_VERSION_COLUMNS = (*RECENCY_COLUMNS, "appointmentstatus")
_CALENDAR_DAY_KEY = ("appointmentdate", "schedulingname")


def stream_resolved_slots(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``resolved_slots``: the effective row and row count for each slot.

    Only a slot's two latest rows can ever be effective, so the table stores the other one as
    ``runner_up`` and discards the rest.
    """
    warehouse = Warehouse(spark, source)
    appointments = pace.read(warehouse, "appointment").select(
        *_SLOT_COLUMNS, *_VERSION_COLUMNS
    )

    def to_slot_states(df: DataFrame) -> DataFrame:
        null_runner_up = F.when(F.lit(False), F.struct(*_VERSION_COLUMNS)).alias(
            "runner_up"
        )
        initial_count = F.lit(1).cast("long").alias("slot_rows")
        return get_slot_rows(df, warehouse["provider"]).select(
            *SLOT_KEY, *_VERSION_COLUMNS, null_runner_up, initial_count
        )

    folder = resolve_output_folder(spark, output, "stream_resolved_slots")
    table = KeyedTable(
        spark, f"{folder}/resolved_slots", SLOT_KEY, to_slot_states(appointments).schema
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(to_slot_states(batch_df), _merge_slot_states, label)

    pace.run(appointments, folder, write_batch)
    return table.read().select(
        *SLOT_KEY, "appointmentid", "appointmentstatus", "slot_rows"
    )


def stream_provider_day_fill(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``provider_days``: total, advance-booked, same-day-booked and attended slot counts.

    Incoming rows are merged into one state per slot in the ``slot_states`` table, from which the
    affected provider-days are re-aggregated.
    """
    warehouse = Warehouse(spark, source)
    rule = FillRule.by_scheduling()
    unfrozen = pace.read(warehouse, "appointment").filter(is_unfrozen())
    appointments = unfrozen.select(
        *_SLOT_COLUMNS, *_VERSION_COLUMNS, "appointmentscheduleddatetime"
    )

    def to_fill_states(df: DataFrame) -> DataFrame:
        return derive_fill_states(get_slot_rows(df, warehouse["provider"]), rule)

    folder = resolve_output_folder(spark, output, "stream_provider_day_fill")
    slot_states = KeyedTable(spark, f"{folder}/slot_states", SLOT_KEY)
    schema = _aggregate_daily_fill(to_fill_states(appointments)).schema
    provider_days = KeyedTable(
        spark, f"{folder}/provider_days", _CALENDAR_DAY_KEY, schema
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        states = to_fill_states(batch_df)
        slot_states.merge(states, merge_fill_states, label)
        provider_days.upsert(
            _aggregate_daily_fill(
                slot_states.matching(states.select(*_CALENDAR_DAY_KEY))
            ),
            label,
        )

    pace.run(appointments, folder, write_batch)
    return provider_days.read()


def stream_patient_noshow_counts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``patient_histories``: each patient's bookings, no-shows and latest no-show date."""
    bookings = label_bookings(pace.read(Warehouse(spark, source), "appointment"))
    totals = (
        bookings.filter(F.isnotnull("patientid"))
        .groupBy("patientid")
        .agg(*booking_totals())
    )
    histories = totals.select(
        "patientid",
        "bookings",
        F.col("noshows").alias("noshow_count"),
        NOSHOW_HISTORY.label(F.col("noshows")).alias("previous_noshow"),
        "last_noshow_date",
    )
    folder = resolve_output_folder(spark, output, "stream_patient_noshow_counts")
    table = KeyedTable(
        spark, f"{folder}/patient_histories", ["patientid"], histories.schema
    )
    pace.run(histories, folder, table.upsert)
    return table.read()


def _merge_slot_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one state per slot."""
    row = F.struct(*_VERSION_COLUMNS)
    is_effective = F.col("wins")
    candidates = states.select(
        *SLOT_KEY, F.inline(F.array_compact(F.array(row, "runner_up")))
    )
    top_two = (
        flag_effective_rows(candidates)
        .groupBy(*SLOT_KEY)
        .agg(
            F.max(F.when(is_effective, row)).alias("winner"),
            F.max(F.when(~is_effective, row)).alias("runner_up"),
        )
    )
    row_counts = states.groupBy(*SLOT_KEY).agg(F.sum("slot_rows").alias("slot_rows"))
    return top_two.join(row_counts, list(SLOT_KEY)).select(
        *SLOT_KEY, "winner.*", "runner_up", "slot_rows"
    )


def _aggregate_daily_fill(states: DataFrame) -> DataFrame:
    slots = extract_fill_flags(states)
    return (
        slots.groupBy("schedulingname", "appointmentdate").agg(*fill_totals()).fillna(0)
    )
