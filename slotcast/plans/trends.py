"""Confidence bands for the smoothed trends."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.smoothing import compute_trend_bands
from slotcast.operators.working import get_working_slots
from slotcast.periods import DateLike, Period
from slotcast.plans.forecasting import accuracy_points, daily_accuracy
from slotcast.plans.noshows import hour_points, lead_time_points
from slotcast.plans.unfilled import unfilled_points
from slotcast.settings import CLINIC, MODEL_SPECIALTY, RUN_DATE, ClinicRules
from slotcast.sources.folders import materialize
from slotcast.sources.warehouse import Source, Warehouse


def trend_confidence_bands(
    spark: SparkSession,
    source: Source,
    *,
    confidence: float = 0.95,
    specialty: str | None = MODEL_SPECIALTY,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Compute confidence bands for the unfilled, hour, lead-time and accuracy trends."""
    warehouse = Warehouse(spark, source)
    slots = get_working_slots(warehouse, Period.lookback(run_date), clinic)
    time_cols = ("appointmentdate", "appointmentstarttime")
    slots = materialize(
        slots.select(
            *time_cols, "appointmentstatus", "specialty", "slot_open", "slot_noshow"
        )
    )
    accuracy = daily_accuracy(spark, source, run_date=run_date)
    charts = {
        "unfilled_trend_curve": unfilled_points(slots),
        "noshow_hour_curve": hour_points(slots, specialty),
        "noshow_lead_time_curve": lead_time_points(warehouse["appointment"]),
        "daily_accuracy_trend_curves": accuracy_points(accuracy),
    }
    chart_dfs = (
        points.withColumn("chart", F.lit(chart)) for chart, points in charts.items()
    )
    points = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), chart_dfs
    )
    return compute_trend_bands(points, ["chart", "modelname"], confidence)
