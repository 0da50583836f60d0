"""Streaming jobs over the appointment change feed."""

from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.numbers import flag
from slotcast.functions.outcomes import (
    CANCELLED,
    CHARGED,
    OPEN,
    has_status,
    noshow_label,
    classify_outcome,
)
from slotcast.operators.changes import change_order, is_deletion
from slotcast.sources.folders import ScratchFolder, resolve_output_folder
from slotcast.sources.tables import KeyedTable
from slotcast.sources.warehouse import Source, Warehouse
from slotcast.streaming.runner import CATCH_UP, Pace

_CHANGE_COLUMNS = (
    "changeid",
    "changeddatetime",
    "deleted",
    "appointmentdate",
    "appointmentstarttime",
    "appointmentstatus",
    "patientid",
)

_DEPARTMENT_DAY_KEY = ("departmentid", "appointmentdate")
_COUNT_COLUMNS = ("appointments", "open_rows", "attended", "cancelled", "noshows")


def stream_feed_upsert(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``current_changes``: the latest change and change count per changed appointment.

    The ``change_log`` table stores each change once and is used to deduplicate redeliveries.
    """
    feed = pace.read(Warehouse(spark, source), "appointment_feed")
    flagged_feed = feed.withColumn("deleted", flag(is_deletion()))
    initial_count = F.lit(1).cast("long").alias("change_count")
    changes = flagged_feed.select("appointmentid", *_CHANGE_COLUMNS, initial_count)

    folder = resolve_output_folder(spark, output, "stream_feed_upsert")
    change_log = KeyedTable(spark, f"{folder}/change_log", ["changeid"])
    current_changes = KeyedTable(
        spark, f"{folder}/current_changes", ["appointmentid"], changes.schema
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        current_changes.merge(
            change_log.append_new(batch_df, label), _merge_changes, label
        )

    pace.run(changes, folder, write_batch)
    return current_changes.read()


def stream_daily_outcome_counts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``daily_counts``: open, attended, cancelled and no-show counts per department-day.

    The ``contributions`` table records what each appointment adds to the counts. A change retracts
    the previous contribution and adds the new one, so only the affected partitions are rewritten.
    """
    warehouse = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output, "stream_daily_outcome_counts")
    contributions = KeyedTable(spark, f"{folder}/contributions", ["appointmentid"])
    counts = KeyedTable(spark, f"{folder}/daily_counts", _DEPARTMENT_DAY_KEY)
    if not contributions.exists():
        initial_contributions = warehouse["appointment"].select(
            "appointmentid", *_count_contributions(F.lit(True))
        )
        contributions.replace(initial_contributions)
    if not counts.exists():
        counts.replace(_sum_by_department_day(contributions.read()))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        previous = contributions.matching(batch_df.select("appointmentid"))
        retractions = previous.withColumns(
            {name: -F.col(name) for name in _COUNT_COLUMNS}
        )
        # Write the counts first: a retried batch needs the old contributions until the counts commit.
        with closing(ScratchFolder(spark)) as scratch:
            deltas = scratch.hold(
                _sum_by_department_day(batch_df.unionByName(retractions))
            )
            counts.merge(
                deltas,
                lambda df: _sum_by_department_day(df).filter("appointments > 0"),
                label,
            )
        contributions.upsert(batch_df, label)

    contribution = F.struct(*_count_contributions(~is_deletion()))
    latest = (
        pace.read(warehouse, "appointment_feed")
        .groupBy("appointmentid")
        .agg(F.max_by(contribution, change_order()).alias("last"))
    )
    pace.run(latest.select("appointmentid", "last.*"), folder, write_batch)
    return counts.read()


def _merge_changes(changes: DataFrame) -> DataFrame:
    merged = changes.groupBy("appointmentid").agg(
        F.max_by(F.struct(*_CHANGE_COLUMNS), change_order()).alias("last"),
        F.sum("change_count").alias("change_count"),
    )
    return merged.select("appointmentid", "last.*", "change_count")


def _count_contributions(exists: Column) -> list[Column]:
    """Return a row's department-day key columns and its 0/1 contribution to each count."""
    conditions = (
        F.lit(True),
        has_status(OPEN),
        has_status(CHARGED),
        has_status(CANCELLED),
        noshow_label(classify_outcome()) == 1,
    )
    indicators = (
        flag(exists & condition).alias(name)
        for name, condition in zip(_COUNT_COLUMNS, conditions, strict=True)
    )
    return [*map(F.col, _DEPARTMENT_DAY_KEY), *indicators]


def _sum_by_department_day(df: DataFrame) -> DataFrame:
    return df.groupBy(*_DEPARTMENT_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
