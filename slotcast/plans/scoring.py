"""Batch scoring jobs for stored models.

These jobs never refit a model. Each builds its input using the specialty and feature rules that
the model was trained with.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.functions.outcomes import FILLED
from slotcast.functions.predicates import in_cohort
from slotcast.models.metrics import (
    as_cases,
    confusion_counts,
    report_metrics,
    summary_metrics,
)
from slotcast.models.serving import (
    ALL_MODELS,
    SERVED_MODEL,
    StoredModel,
    score,
    score_or_quarantine,
)
from slotcast.models.volume import (
    backtest_period,
    calibrate_at_cutoff,
    daily_counts,
    default_cutoff,
    compute_forecast_errors,
)
from slotcast.models.weights import ModelWeights, term_name
from slotcast.operators.features import build_slot_features
from slotcast.periods import DateLike, Period, TemporalSplit
from slotcast.plans.features import noshow_dataset, noshow_extract_for_dates
from slotcast.settings import CLINIC, RUN_DATE, ClinicRules
from slotcast.sources.folders import resolve_output_folder
from slotcast.sources.tables import save
from slotcast.sources.warehouse import Source, Warehouse

_BOOKING_COLUMNS = (
    "appointmentid",
    "appointmentdate",
    "schedulingname",
    "patientid",
    "previous_noshow",
)


def score_noshow_slots(
    spark: SparkSession,
    source: Source,
    *,
    rows: DataFrame | None = None,
    model: StoredModel = SERVED_MODEL,
    output: str | None = None,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Add a no-show probability and prediction to ``rows``, or to the full dataset by default.

    Rows with a missing feature are dropped. Rows with an unseen categorical level are excluded
    from the result and quarantined in ``set_aside``.
    """
    weights = model.load(spark, source)
    if rows is None:
        feature_options = {"rules": weights.spec.rules, "specialty": weights.specialty}
        rows = noshow_dataset(
            spark, source, run_date=run_date, clinic=clinic, **feature_options
        )
    return score_or_quarantine(
        rows, weights, resolve_output_folder(spark, output, "score_noshow_slots")
    )


def score_upcoming_bookings(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    model: StoredModel = SERVED_MODEL,
    output: str | None = None,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Score upcoming bookings and rank them within each provider-day for reminder calls.

    Bookings with an unseen categorical level are quarantined in ``set_aside``.
    """
    weights = model.load(spark, source)
    lookback = Period.lookback(run_date)
    slots = build_slot_features(
        Warehouse(spark, source),
        Period.since(lookback.start),
        clinic,
        weights.spec.rules,
        keep=in_cohort(weights.specialty, [FILLED]) & Period.since(run_date).covers(),
        history_period=lookback,
        carry=["schedulingname"],
    )
    columns = dict.fromkeys((*_BOOKING_COLUMNS, "specialty", *weights.spec.features))
    folder = resolve_output_folder(spark, output, "score_upcoming_bookings")
    scored = score_or_quarantine(slots.select(*columns), weights, folder)
    # Window partitions stay small: a provider-day has at most one booking per start time.
    provider_day_window = Window.partitionBy("schedulingname", "appointmentdate")
    rank_window = provider_day_window.orderBy(
        F.round("probability", 9).desc(), "appointmentid"
    )
    rank = F.row_number().over(rank_window).alias("call_rank")
    return scored.select(*_BOOKING_COLUMNS, "probability", "prediction", rank)


def scored_month_confusion_report(
    spark: SparkSession,
    source: Source,
    start: DateLike | None = None,
    end: DateLike | None = None,
    *,
    model: StoredModel = SERVED_MODEL,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Score a date range (last month by default) and return its confusion matrix and metrics."""
    weights = model.load(spark, source)
    feature_options = {"rules": weights.spec.rules, "specialty": weights.specialty}
    df = noshow_extract_for_dates(
        spark, source, start, end, run_date=run_date, clinic=clinic, **feature_options
    )
    cases = as_cases(score(df, weights), "slot_noshow")
    return confusion_counts(cases).withColumns(report_metrics())


def stored_model_holdout_metrics(
    spark: SparkSession,
    source: Source,
    *,
    model: StoredModel = ALL_MODELS,
    output: str | None = None,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Evaluate all stored models on the last six months and write their ``coefficients``."""
    weights = model.load(spark, source)
    folder = resolve_output_folder(spark, output, "stored_model_holdout_metrics")
    save(
        weights.to_table(spark).withColumn("term", term_name()),
        f"{folder}/coefficients",
    )

    holdout = TemporalSplit.rolling(run_date).test
    cases = _score_cohort(Warehouse(spark, source), weights, holdout, run_date, clinic)
    return confusion_counts(cases, ["modelname", "threshold"]).withColumns(
        summary_metrics()
    )


def stored_model_volume_backtest(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    cutoff: DateLike | None = None,
    model: StoredModel = SERVED_MODEL,
    output: str | None = None,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Backtest a stored model's calibrated daily no-show forecast against actual counts.

    Only days with at least one no-show are included. Writes those days to ``daily_forecast`` and
    the mean errors from the cutoff onwards to ``forecast_error``.
    """
    weights = model.load(spark, source)
    cutoff = cutoff or default_cutoff(run_date)
    period = backtest_period(run_date)
    cases = _score_cohort(Warehouse(spark, source), weights, period, run_date, clinic)
    daily_totals = daily_counts(cases).filter(F.col("total_noshows") > 0)
    folder = resolve_output_folder(spark, output, "stored_model_volume_backtest")
    forecast = save(
        calibrate_at_cutoff(daily_totals, cutoff), f"{folder}/daily_forecast"
    )
    save(
        compute_forecast_errors(forecast, Period.since(cutoff)),
        f"{folder}/forecast_error",
    )
    return forecast


def _score_cohort(
    warehouse: Warehouse,
    weights: ModelWeights,
    period: Period,
    run_date: DateLike,
    clinic: ClinicRules,
) -> DataFrame:
    cohort_filter = in_cohort(weights.specialty) & period.covers()
    df = build_slot_features(
        warehouse, Period.lookback(run_date), clinic, weights.spec.rules, cohort_filter
    )
    return as_cases(score(df, weights), "slot_noshow")
