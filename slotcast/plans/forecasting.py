"""Forecast and backtest daily no-show counts from logged model predictions.

Unless noted otherwise, each job covers the last six months, excluding the most recent 14 days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.numbers import flag
from slotcast.models.score_log import logged_cases
from slotcast.models.volume import (
    backtest_period,
    calibrate_at_cutoff,
    calibrate_trailing,
    daily_counts,
    default_cutoff,
    compute_forecast_errors,
    filter_noshow_days,
    weekly_ratio,
)
from slotcast.operators.rates import RateSpec
from slotcast.operators.smoothing import smooth_trend
from slotcast.periods import DateLike, Period
from slotcast.settings import RUN_DATE
from slotcast.sources.warehouse import Source, Warehouse


def daily_accuracy(
    spark: SparkSession, source: Source, *, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute daily prediction accuracy for each logged model."""
    cases = logged_cases(Warehouse(spark, source)).filter(
        backtest_period(run_date).covers()
    )
    evaluated = cases.withColumn(
        "is_correct", flag(F.col("prediction") == F.col("actual"))
    )
    accuracy = RateSpec("is_correct", "cases", "correct", "correct_perc")
    return accuracy.by(evaluated, "modelname", "appointmentdate")


def daily_accuracy_trend_curves(
    spark: SparkSession, source: Source, *, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute each logged model's smoothed daily accuracy trend to monitor model drift."""
    accuracy_by_day = daily_accuracy(spark, source, run_date=run_date)
    return smooth_trend(accuracy_points(accuracy_by_day), "x", "y", ["modelname"])


def accuracy_points(df: DataFrame) -> DataFrame:
    """Map ``daily_accuracy`` rows to days since the epoch (``x``) and model accuracy (``y``)."""
    epoch_day = F.unix_date("appointmentdate")
    accuracy = F.col("correct_perc")
    return df.select("modelname", epoch_day.alias("x"), accuracy.alias("y"))


def daily_actual_vs_predicted(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    complete_days: bool = False,
) -> DataFrame:
    """Count actual and predicted no-shows per day for each logged model.

    By default, only days with a no-show are returned, with a null if none were predicted.
    ``complete_days`` returns every day with cases and uses zeros instead of nulls.
    """
    cases = logged_cases(Warehouse(spark, source)).filter(
        backtest_period(run_date).covers()
    )
    counts = daily_counts(cases, ["modelname"])
    return counts if complete_days else filter_noshow_days(counts)


def weekly_prediction_ratio(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    complete_days: bool = False,
    with_year: bool = False,
) -> DataFrame:
    """Compute the ratio of predicted to actual no-shows per logged model and ISO week."""
    counts = daily_actual_vs_predicted(
        spark, source, run_date=run_date, complete_days=complete_days
    )
    return weekly_ratio(counts, ["modelname"], with_year)


def forecast_error(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    cutoff: DateLike | None = None,
) -> DataFrame:
    """Calibrate each logged model on the four months before a cutoff and compute holdout error."""
    cutoff = cutoff or default_cutoff(run_date)
    counts = daily_counts(logged_cases(Warehouse(spark, source)), ["modelname"])
    forecast_period = Period.since(cutoff).within(Period.settled(run_date))
    return compute_forecast_errors(
        calibrate_at_cutoff(counts, cutoff, ["modelname"]),
        forecast_period,
        ["modelname"],
    )


def trailing_calibrated_forecast(
    spark: SparkSession, source: Source, *, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Forecast no-shows per department and settled day, calibrated on the trailing four months."""
    group_keys = ["modelname", "departmentid"]
    cases = logged_cases(Warehouse(spark, source)).filter(
        Period.settled(run_date).covers()
    )
    return calibrate_trailing(daily_counts(cases, group_keys), group_keys)
