"""Patient no-show history, pre-aggregated so that placeholder patients do not cause skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.numbers import coalesce_zero
from slotcast.functions.outcomes import (
    FINISHED_STATUSES,
    has_status,
    noshow_label,
    classify_outcome,
)
from slotcast.operators.joins import lookup_join


def label_bookings(appointments: DataFrame) -> DataFrame:
    """Filter to charged or cancelled appointments and add the ``slot_noshow`` label."""
    finished = appointments.filter(has_status(*FINISHED_STATUSES))
    return finished.withColumn("slot_noshow", noshow_label(classify_outcome()))


def booking_totals() -> list[Column]:
    """Return aggregates for labelled bookings: row count, no-show count and latest no-show date."""
    noshow_date = F.when(F.col("slot_noshow") == 1, F.col("appointmentdate"))
    return [
        F.count("*").alias("bookings"),
        F.sum("slot_noshow").alias("noshows"),
        F.max(noshow_date).alias("last_noshow_date"),
    ]


def with_noshow_count(patients: DataFrame, noshows: DataFrame) -> DataFrame:
    """Add ``noshow_count``, the number of rows in ``noshows`` for each patient."""
    counts = noshows.groupBy("patientid").agg(F.count("*").alias("noshow_count"))
    return patients.join(counts, "patientid", "left").fillna(0, ["noshow_count"])


def with_noshow_history(
    df: DataFrame, history: DataFrame, is_noshow: Column
) -> DataFrame:
    """Add per-patient counts: ``all_noshows`` (any date) and ``prior_noshows`` (earlier dates).

    No-shows are counted in ``history``, which must contain ``df``. The running count uses one row
    per patient and day, so window size is bounded by the number of days. Rows with a null date
    neither have nor count as prior no-shows. Both counts are 0 when ``patientid`` is null.
    """
    join_keys = ["patientid", "appointmentdate"]
    patient_history = history.filter(F.isnotnull("patientid"))
    daily_counts = patient_history.groupBy(join_keys).agg(
        F.count_if(is_noshow).alias("n")
    )
    by_date = Window.partitionBy("patientid").orderBy(
        F.asc_nulls_last("appointmentdate")
    )
    all_days = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prior_days = by_date.rowsBetween(Window.unboundedPreceding, -1)
    counts = daily_counts.select(
        *join_keys,
        F.sum("n").over(all_days).alias("all_noshows"),
        F.when(F.isnotnull("appointmentdate"), F.sum("n").over(prior_days)).alias(
            "prior_noshows"
        ),
    )
    nonzero_counts = counts.filter(F.col("all_noshows") > 0)
    joined = lookup_join(df, nonzero_counts, join_keys, nulls_match=True, like=history)
    return joined.withColumns(
        {name: coalesce_zero(name) for name in ("all_noshows", "prior_noshows")}
    )
