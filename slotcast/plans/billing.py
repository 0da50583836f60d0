"""Billing reports on visit codes, visit levels and unbilled visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.dates import days_ahead, month_start
from slotcast.functions.numbers import coalesce_zero
from slotcast.functions.outcomes import is_completed, was_seen
from slotcast.operators.billing import (
    aggregate_claim_lines,
    get_claim_codes,
    filter_visit_codes,
    visit_level,
)
from slotcast.operators.joins import lookup_join
from slotcast.periods import DateLike, Period, as_date
from slotcast.settings import RUN_DATE
from slotcast.sources.folders import materialize
from slotcast.sources.warehouse import Source, Warehouse


def claim_visit_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct office-visit codes for each claim."""
    warehouse = Warehouse(spark, source)
    return get_claim_codes(
        warehouse["claim_transaction"], filter_visit_codes(warehouse["procedurecode"])
    )


def provider_visit_level(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the average billed visit level by provider and month, with the specialty average."""
    warehouse = Warehouse(spark, source)
    codes = filter_visit_codes(warehouse["procedurecode"])
    code_levels = codes.select("procedurecode", visit_level().alias("level")).dropna()
    claims = (
        get_claim_codes(warehouse["claim_transaction"], code_levels)
        .groupBy("claimid")
        .agg(F.count("*").alias("codes"), F.sum("level").alias("levels"))
    )
    visits = warehouse["appointment"].filter(
        is_completed() & F.isnotnull("appointmentdate")
    )
    monthly_totals = (
        lookup_join(visits, claims, ["claimid"], "inner")
        .withColumnRenamed("schedulingproviderid", "providerid")
        .groupBy("providerid", month_start().alias("month_start"))
        .agg(
            F.count("*").alias("visits"),
            F.sum("codes").alias("coded_pairs"),
            F.sum("levels").alias("levels"),
        )
    )
    specialties = warehouse["provider"].select("providerid", "specialty")
    monthly_totals = materialize(monthly_totals.join(specialties, "providerid"))

    group_keys = ["specialty", "month_start"]
    avg_level = F.sum("levels") / F.sum("coded_pairs")
    specialty_avgs = monthly_totals.groupBy(group_keys).agg(
        avg_level.alias("specialty_avg_level")
    )
    return lookup_join(
        monthly_totals,
        specialty_avgs,
        group_keys,
        nulls_match=True,
        spread_by="providerid",
    ).select(
        "providerid",
        "month_start",
        "specialty",
        "visits",
        "coded_pairs",
        (F.col("levels") / F.col("coded_pairs")).alias("avg_level"),
        "specialty_avg_level",
    )


def unbilled_completed_visits(
    spark: SparkSession, source: Source, *, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return visits past the charge-entry deadline with no office-visit code, and the reason."""
    warehouse = Warehouse(spark, source)
    claims = aggregate_claim_lines(
        warehouse["claim_transaction"], filter_visit_codes(warehouse["procedurecode"])
    )
    overdue = warehouse["appointment"].filter(
        Period.settled(run_date).covers() & was_seen()
    )
    unbilled = lookup_join(overdue, claims, ["claimid"]).filter(
        ~F.col("has_code").eqNullSafe(True)
    )
    gap_kind = (
        F.when(~is_completed(), "not_charged")
        .when(F.isnull("claimid"), "no_claim")
        .when(F.isnull("billing_lines"), "no_lines")
        .otherwise("no_visit_code")
    )
    return unbilled.select(
        "appointmentid",
        "schedulingproviderid",
        "appointmentdate",
        "claimid",
        coalesce_zero("billing_lines").alias("billing_lines"),
        gap_kind.alias("gap_kind"),
        (-days_ahead(F.lit(as_date(run_date)))).alias("days_waiting"),
    )
