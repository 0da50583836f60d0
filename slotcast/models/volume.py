"""Aggregate booking-level predictions into a daily no-show forecast.

Rebalanced models predict several times as many no-shows as actually occur, so their daily counts
are divided by the recent ratio of predicted to actual no-shows. After ``daily_counts`` each group
has one row per day, so the number of days bounds the size of every window partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.dates import iso_week
from slotcast.models.metrics import count_cases
from slotcast.periods import DateLike, Period, add_months

BACKTEST_MONTHS = 6
CALIBRATION_MONTHS = 4


def backtest_period(run_date: DateLike, months: int = BACKTEST_MONTHS) -> Period:
    """Return the trailing months, excluding recent days whose no-shows may not be recorded yet."""
    return Period.months_before(run_date, months).within(Period.settled(run_date))


def default_cutoff(run_date: DateLike) -> DateLike:
    """Return the 15th of the month before last, leaving a month of final outcomes to forecast."""
    return add_months(run_date, -2).replace(day=15)


def daily_counts(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate cases into ``total_noshows`` and ``number_predicted`` for each day with cases."""
    return cases.groupBy(*by, "appointmentdate").agg(
        count_cases(F.col("actual") == 1).alias("total_noshows"),
        count_cases(F.col("prediction") == 1).alias("number_predicted"),
    )


def filter_noshow_days(daily: DataFrame) -> DataFrame:
    """Keep days with at least one no-show, replacing a ``number_predicted`` of zero with null."""
    noshow_days = daily.filter(F.col("total_noshows") > 0)
    return noshow_days.withColumn("number_predicted", F.nullifzero("number_predicted"))


def weekly_ratio(
    daily: DataFrame, by: Sequence[str] = (), with_year: bool = False
) -> DataFrame:
    """Compute the predicted-to-actual ratio per ISO week; null if any daily prediction is null."""
    is_complete = F.count("number_predicted") == F.count("*")
    weekly = daily.groupBy(*by, iso_week(with_year).alias("week_num")).agg(
        F.sum("total_noshows").alias("total_noshows"),
        F.when(is_complete, F.sum("number_predicted")).alias("number_predicted"),
    )
    return weekly.withColumn("ratio", F.try_divide("number_predicted", "total_noshows"))


def calibrate_at_cutoff(
    daily: DataFrame,
    cutoff: DateLike,
    by: Sequence[str] = (),
    months: int = CALIBRATION_MONTHS,
) -> DataFrame:
    """Calibrate predictions on or after a cutoff using the months before it.

    Adds ``calibration_factor`` (the mean daily ratio of predicted to actual no-shows), the
    calibrated ``suggested`` count and its ``percentage`` of the actual count.
    """
    ratio = F.try_divide("number_predicted", "total_noshows")
    prior_ratio = F.when(Period.months_before(cutoff, months).covers(), ratio)
    calibrated = F.try_divide("number_predicted", "calibration_factor")
    return (
        daily.withColumn(
            "calibration_factor", F.avg(prior_ratio).over(Window.partitionBy(*by))
        )
        .withColumn("suggested", F.when(Period.since(cutoff).covers(), calibrated))
        .withColumn(
            "percentage", F.try_divide(100 * F.col("suggested"), "total_noshows")
        )
    )


def calibrate_trailing(
    daily: DataFrame, by: Sequence[str], months: int = CALIBRATION_MONTHS
) -> DataFrame:
    """Calibrate each day by the mean daily predicted-to-actual ratio over the preceding months.

    A window frame cannot express variable-length calendar months, so the trailing sums are
    computed as the difference between the running totals at the two window boundaries.
    """
    day = F.col("appointmentdate")
    boundaries = daily.withColumn(
        "at", F.explode(F.array(day, F.add_months(day, -months)))
    )
    is_window_end = F.col("at") == day
    ratio = F.when(is_window_end, F.try_divide("number_predicted", "total_noshows"))
    date_window = Window.partitionBy(*by).orderBy(F.unix_date("at"))
    preceding_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
    sign = F.when(is_window_end, 1).otherwise(-1)
    running_totals = boundaries.withColumns(
        {
            "sum": sign * F.sum(ratio).over(preceding_window),
            "days": sign * F.count(ratio).over(preceding_window),
        }
    )
    factors = running_totals.groupBy(*daily.columns).agg(
        F.try_divide(F.sum("sum"), F.sum("days")).alias("calibration_factor")
    )
    return factors.withColumn(
        "suggested", F.try_divide("number_predicted", "calibration_factor")
    )


def compute_forecast_errors(
    calibrated: DataFrame, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the forecast's MAE and MAPE over the days in the period with at least one no-show."""
    is_eval_day = period.covers() & (F.col("total_noshows") > 0)
    abs_error = F.abs(F.col("suggested") - F.col("total_noshows"))
    return calibrated.groupBy(*by).agg(
        F.max("calibration_factor").alias("calibration_factor"),
        F.count_if(is_eval_day).alias("forecast_days"),
        F.avg(F.when(is_eval_day, abs_error)).alias("mean_abs_error"),
        F.avg(F.when(is_eval_day, F.abs(F.col("percentage") - 100))).alias(
            "mean_abs_pct_error"
        ),
    )
