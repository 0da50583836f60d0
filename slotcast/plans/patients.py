"""Patient history and attribute reports, computed over all appointment rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.bins import NOSHOW_HISTORY, NOSHOW_HISTORY_BANDS
from slotcast.functions.dates import month_start
from slotcast.functions.outcomes import noshow_label, classify_outcome
from slotcast.functions.predicates import all_not_null
from slotcast.operators.history import (
    booking_totals,
    label_bookings,
    with_noshow_history,
)
from slotcast.operators.ranking import top_n_per_group
from slotcast.operators.rates import compute_value_frequencies
from slotcast.sources.warehouse import Source, Warehouse

PROFILED_ATTRIBUTES = (
    "sex",
    "language",
    "ethnicity",
    "cdcracecode",
    "race",
    "maritalstatus",
    "donotcallyn",
)

# HyperLogLog sketches with 2**13 registers have a standard error of about 1.2%.
_SKETCH_BITS = 13


def patient_noshow_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the patient's all-time and prior-date no-show counts for each appointment."""
    appointments = Warehouse(spark, source)["appointment"]
    prior_noshows = F.col("prior_noshows")
    return with_noshow_history(
        appointments, appointments, noshow_label(classify_outcome()) == 1
    ).select(
        "appointmentid",
        "patientid",
        "all_noshows",
        prior_noshows,
        NOSHOW_HISTORY.label(prior_noshows).alias("previous_noshow"),
        NOSHOW_HISTORY_BANDS.label(prior_noshows).alias("history_band"),
    )


def top_noshow_patients(
    spark: SparkSession, source: Source, *, patients: int = 10
) -> DataFrame:
    """Return the patients with the most no-shows in each department.

    Used for outreach and to identify placeholder patient records.
    """
    group_keys = ["departmentid", "patientid"]
    bookings = label_bookings(Warehouse(spark, source)["appointment"]).filter(
        all_not_null(group_keys)
    )
    noshow_patients = (
        bookings.groupBy(group_keys).agg(*booking_totals()).filter(F.col("noshows") > 0)
    )
    sort_order = [F.desc("noshows"), "bookings", "patientid"]
    return top_n_per_group(
        noshow_patients, ["departmentid"], sort_order, patients
    ).select(
        "departmentid",
        "position",
        "patientid",
        "bookings",
        "noshows",
        (F.col("noshows") / F.col("bookings")).alias("noshow_rate"),
        "last_noshow_date",
    )


def patient_value_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw patient attribute values across bookings to find categories to merge or drop."""
    warehouse = Warehouse(spark, source)
    bookings = label_bookings(warehouse["appointment"])
    booking_counts = bookings.groupBy("patientid").agg(F.count("*").alias("bookings"))
    patients = warehouse["patient"].join(booking_counts, "patientid")
    frequencies = compute_value_frequencies(patients, PROFILED_ATTRIBUTES, "bookings")
    return frequencies.withColumnRenamed("holders", "patients")


def approx_distinct_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct booked and no-show patients by department and month, with totals.

    A null department or month marks a total row. Totals merge the per-group HyperLogLog sketches,
    so the bookings are scanned only once.
    """
    bookings = label_bookings(Warehouse(spark, source)["appointment"])
    valid_bookings = bookings.filter(
        all_not_null(["patientid", "departmentid", "appointmentdate"])
    )
    distinct_exprs = {
        "patients": F.col("patientid"),
        "noshow_patients": F.when(F.col("slot_noshow") == 1, F.col("patientid")),
    }
    sketches = valid_bookings.groupBy(
        "departmentid", month_start().alias("month_start")
    ).agg(
        F.count("*").alias("bookings"),
        *(
            F.hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
            for name, expr in distinct_exprs.items()
        ),
    )
    return sketches.cube("departmentid", "month_start").agg(
        F.sum("bookings").alias("bookings"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_exprs
        ),
    )
