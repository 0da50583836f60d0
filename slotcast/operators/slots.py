"""Calendar slots and their version history.

A slot is keyed by date, calendar name and raw start time. Every opening, booking and reopening
adds a row, and a walk-in slot can have any number of rows, so these operators avoid processing a
skewed slot in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.dates import lead_days
from slotcast.functions.numbers import flag
from slotcast.functions.outcomes import (
    CANCELLED,
    CHARGED,
    OPEN,
    has_status,
    is_completed,
)
from slotcast.functions.predicates import all_not_null
from slotcast.operators.eligibility import with_provider
from slotcast.operators.joins import lookup_join, split_skewed_keys
from slotcast.operators.ranking import with_row_number_and_lag, top_n_per_group

SLOT_KEY = ("appointmentdate", "schedulingname", "appointmentstarttime")

CREATED_COLUMN = "appointmentcreateddatetime"

# Sort keys for rows within a slot. A row with a null creation time is treated as the oldest.
RECENCY_COLUMNS = (CREATED_COLUMN, "appointmentid")

# Columns required to resolve a slot.
HISTORY_COLUMNS = (*SLOT_KEY, *RECENCY_COLUMNS, "appointmentstatus")


def newest_first() -> list[Column]:
    """Return sort expressions that order a slot's rows from newest to oldest."""
    return [F.desc_nulls_last(name) for name in RECENCY_COLUMNS]


def get_slot_rows(
    appointments: DataFrame, providers: DataFrame, *provider_columns: str
) -> DataFrame:
    """Add the calendar name and other provider columns, keeping rows with a complete slot key."""
    enriched = with_provider(
        appointments, providers, "schedulingname", *provider_columns
    )
    return enriched.filter(all_not_null(SLOT_KEY))


def get_latest_slot_rows(df: DataFrame, n: int = 1) -> DataFrame:
    """Return the latest ``n`` rows of each slot, numbered from 1 in ``slot_idx``."""
    return top_n_per_group(
        df.filter(all_not_null(SLOT_KEY)), SLOT_KEY, newest_first(), n, "slot_idx"
    )


def flag_effective_rows(df: DataFrame) -> DataFrame:
    """Return the latest two rows of each slot, with ``wins`` true on the effective row.

    The effective row determines the slot's outcome. It is the latest row, unless that row only
    reopens the slot after a cancellation, in which case it is the cancellation.
    """

    def is_reopening(newer_status: Column, older_status: Column) -> Column:
        return newer_status.eqNullSafe(OPEN) & older_status.eqNullSafe(CANCELLED)

    window = Window.partitionBy(*SLOT_KEY).orderBy(*newest_first())
    status = F.col("appointmentstatus")
    latest_is_effective = ~is_reopening(status, F.lead(status).over(window))
    second_is_effective = is_reopening(F.lag(status).over(window), status)
    is_effective = F.when(F.col("slot_idx") == 1, latest_is_effective).otherwise(
        second_is_effective
    )
    return get_latest_slot_rows(df, 2).withColumn("wins", is_effective)


def resolve_slots(df: DataFrame) -> DataFrame:
    """Return each slot's effective row. ``slot_idx`` is 1 if it is the latest row, otherwise 2."""
    return flag_effective_rows(df).filter("wins").drop("wins")


def keep_flag() -> Column:
    """Return ``"1"`` for completed visits, which are reported regardless of the slot's other rows."""
    return F.when(is_completed(), "1")


def resolve_keeping_completed(df: DataFrame) -> DataFrame:
    """Keep every completed visit and resolve each slot's remaining rows to one effective row."""
    resolved = resolve_slots(df.filter(keep_flag().isNull())).drop("slot_idx")
    return df.filter(is_completed()).unionByName(resolved)


def count_rows_per_slot(df: DataFrame) -> DataFrame:
    """Return the row count of each slot as ``slot_rows``."""
    return df.groupBy(*SLOT_KEY).agg(F.count("*").alias("slot_rows"))


def number_versions(df: DataFrame) -> DataFrame:
    """Add ``slot_idx`` (1 for a slot's latest row) and ``next_status``, the next version's status.

    For the latest row, ``next_status`` is its own status.
    """
    numbered = with_row_number_and_lag(
        df, SLOT_KEY, RECENCY_COLUMNS, "appointmentstatus"
    )
    is_latest = F.col("position") == 1
    next_status = F.when(is_latest, F.col("appointmentstatus")).otherwise(
        F.col("previous")
    )
    return numbered.select(
        *df.columns,
        F.col("position").cast("int").alias("slot_idx"),
        next_status.alias("next_status"),
    )


def get_slot_snapshots(df: DataFrame) -> DataFrame:
    """Return each slot's latest rows overall (``final``) and before its date (``before_day``).

    All rows tied on creation time are kept and counted in ``tied_rows``. Non-skewed slots need one
    shuffle. Only skewed slots use the costlier join, which distributes them across tasks.
    """
    non_skewed, skewed = split_skewed_keys(
        df.filter(all_not_null([*SLOT_KEY, CREATED_COLUMN])), SLOT_KEY
    )
    return _snapshots_via_join(skewed).unionByName(_snapshots_via_window(non_skewed))


def flag_refills(df: DataFrame) -> DataFrame:
    """Return cancelled rows, with ``refilled`` set to 1 if a newer row in the slot was charged."""
    recency = F.struct(*RECENCY_COLUMNS)
    latest_charges = (
        df.filter(has_status(CHARGED))
        .groupBy(*SLOT_KEY)
        .agg(F.max(recency).alias("_charge"))
    )
    cancellations = lookup_join(
        df.filter(has_status(CANCELLED)), latest_charges, SLOT_KEY
    )
    return cancellations.withColumn("refilled", flag(F.col("_charge") > recency)).drop(
        "_charge"
    )


def _snapshots_via_window(df: DataFrame) -> DataFrame:
    created_at = F.col(CREATED_COLUMN)
    window = Window.partitionBy(*SLOT_KEY)
    snapshot_names = F.array(
        F.when(
            created_at == F.max(F.when(lead_days() > 0, created_at)).over(window),
            "before_day",
        ),
        F.when(created_at == F.max(created_at).over(window), "final"),
    )
    # Apply the coarser window first so that the finer one reuses its shuffle.
    return (
        df.withColumn("snapshot", snapshot_names)
        .withColumn(
            "tied_rows",
            F.count("*").over(Window.partitionBy(*SLOT_KEY, CREATED_COLUMN)),
        )
        .withColumn("snapshot", F.explode("snapshot"))
        .filter(F.isnotnull("snapshot"))
    )


def _snapshots_via_join(df: DataFrame) -> DataFrame:
    tie_counts = df.groupBy(*SLOT_KEY, CREATED_COLUMN).agg(
        F.count("*").alias("tied_rows")
    )
    version = F.struct(CREATED_COLUMN, "tied_rows")
    latest = tie_counts.groupBy(*SLOT_KEY).agg(
        F.max(F.when(lead_days() > 0, version)).alias("before_day"),
        F.max(version).alias("final"),
    )
    snapshots = latest.unpivot(
        list(SLOT_KEY), ["before_day", "final"], "snapshot", "moment"
    )
    return lookup_join(
        df,
        snapshots.select(*SLOT_KEY, "snapshot", "moment.*"),
        [*SLOT_KEY, CREATED_COLUMN],
        "inner",
    )
