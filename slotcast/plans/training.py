"""Training jobs.

Each job writes its models to the ``model_weight`` table in its output folder, alongside any
reports, and returns the training and test rows scored by the stored models.
"""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.clock import hour_of_day
from slotcast.functions.dates import calendar_parts
from slotcast.functions.numbers import coalesce_zero
from slotcast.functions.predicates import all_not_null
from slotcast.models.encoding import LEVEL_KEY
from slotcast.models.experiment import DEFAULT_EXPERIMENT, Experiment
from slotcast.models.fitting import ClassCounts, count_terms, fit_balanced
from slotcast.models.newton import DEFAULT_SOLVER, Solver
from slotcast.models.resampling import DEFAULT_REBALANCING, Rebalancing, fit_rebalanced
from slotcast.models.trained import TrainedModels, count_patterns_by_split
from slotcast.models.weights import (
    INTERCEPT,
    INTERCEPT_LEVEL,
    RESAMPLED,
    RESAMPLED_THRESHOLD,
    WEIGHTED,
    WEIGHTED_THRESHOLD,
    ModelSpec,
    ModelWeights,
    term_name,
)
from slotcast.operators.working import get_working_slots
from slotcast.periods import (
    DateLike,
    Period,
    TemporalSplit,
    is_test_split,
    is_training_split,
)
from slotcast.session import run_concurrently
from slotcast.settings import CLINIC, RUN_DATE, ClinicRules
from slotcast.sources.folders import materialize, resolve_output_folder
from slotcast.sources.schemas import SCHEMAS
from slotcast.sources.small import create_small_dataframe
from slotcast.sources.tables import save
from slotcast.sources.warehouse import Source, Warehouse

# Predicts that a slot goes unfilled when its probability is strictly greater than 0.5.
UNFILLED_MODEL = ModelSpec(
    features=(
        "month",
        "dayofweek",
        "appointmentstarttime_hour",
        "specialty",
        "departmentname",
    ),
    threshold=math.nextafter(0.5, 1),
    specialty=None,
)

_SCORE_COLUMNS = ("probability", "prediction")
_UNFITTED_INTERCEPT = (WEIGHTED, INTERCEPT, INTERCEPT_LEVEL, None)


def train_weighted_model(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    threshold: float = WEIGHTED_THRESHOLD,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    solver: Solver = DEFAULT_SOLVER,
) -> DataFrame:
    """Train the class-weighted no-show model.

    Also writes ``training_rows``, ``test_rows``, ``test_metrics`` and the ``best_threshold`` found
    on the training set.
    """
    df = experiment.rows(Warehouse(spark, source), run_date, clinic)
    folder = resolve_output_folder(spark, output, "train_weighted_model")
    splits = {"training_rows": is_training_split(), "test_rows": is_test_split()}
    writes = (
        partial(save, df.filter(predicate), f"{folder}/{name}")
        for name, predicate in splits.items()
    )
    train_df, test_df = run_concurrently(spark, writes)
    df = train_df.unionByName(test_df).withColumn("modelname", F.lit(WEIGHTED))
    model = TrainedModels.fit_balanced(
        df, "slot_noshow", experiment.model_spec(threshold), folder, solver
    )
    model.store_reports(
        test_metrics=model.holdout_metrics, best_threshold=model.best_threshold
    )
    return model.score(df).select(
        "appointmentid", "split", "slot_noshow", *_SCORE_COLUMNS
    )


def train_resampled_model(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    threshold: float = RESAMPLED_THRESHOLD,
    rebalancing: Rebalancing = DEFAULT_REBALANCING,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    solver: Solver = DEFAULT_SOLVER,
) -> DataFrame:
    """Train the served no-show model on rows rebalanced by oversampling and undersampling.

    Also writes ``class_counts`` before and after rebalancing, and ``test_metrics``.
    """
    features = experiment.features
    label = "slot_noshow"
    df = experiment.rows(Warehouse(spark, source), run_date, clinic)
    df = materialize(df).withColumn("modelname", F.lit(RESAMPLED))
    train_df = df.filter(is_training_split())
    original = ClassCounts.of(train_df, label)
    resampled = rebalancing.result(original)
    weights = fit_rebalanced(train_df, features, label, original, rebalancing, solver)
    model_weights = ModelWeights(weights, experiment.model_spec(threshold))
    folder = resolve_output_folder(spark, output, "train_resampled_model")
    model = TrainedModels.store(
        model_weights, count_patterns_by_split(df, features, label), folder
    )
    counts = [
        (1, original.positives, resampled.positives),
        (0, original.negatives, resampled.negatives),
    ]
    schema = f"{label} int, training_rows long, resampled_rows long"
    model.store_reports(
        class_counts=lambda: create_small_dataframe(spark, counts, schema),
        test_metrics=model.holdout_metrics,
    )
    return model.score(df).select("appointmentid", "split", label, *_SCORE_COLUMNS)


def train_prior_history_model(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    threshold: float = WEIGHTED_THRESHOLD,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    solver: Solver = DEFAULT_SOLVER,
) -> DataFrame:
    """Train the class-weighted model using only the no-show history known before each visit.

    A row's features exclude its own outcome, so target leakage does not inflate ``test_metrics``.
    """
    experiment = experiment.with_prior_history()
    df = experiment.rows(Warehouse(spark, source), run_date, clinic)
    df = materialize(df).withColumn("modelname", F.lit(WEIGHTED))
    folder = resolve_output_folder(spark, output, "train_prior_history_model")
    model = TrainedModels.fit_balanced(
        df, "slot_noshow", experiment.model_spec(threshold), folder, solver
    )
    model.store_reports(test_metrics=model.holdout_metrics)
    scored = model.score(df)
    return scored.select(
        "appointmentid", "split", "previous_noshow", "slot_noshow", *_SCORE_COLUMNS
    )


def train_specialty_models(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    threshold: float = WEIGHTED_THRESHOLD,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    solver: Solver = DEFAULT_SOLVER,
) -> DataFrame:
    """Train one class-weighted no-show model per specialty, stored under the specialty's name."""
    df = materialize(
        experiment.rows_by_specialty(Warehouse(spark, source), run_date, clinic)
    )
    folder = resolve_output_folder(spark, output, "train_specialty_models")
    spec = replace(experiment.model_spec(threshold), per_specialty=True)
    models = TrainedModels.fit_balanced(df, "slot_noshow", spec, folder, solver)
    return models.score(df).select(
        "appointmentid", "specialty", "split", "slot_noshow", *_SCORE_COLUMNS
    )


def rolling_retrain_backtest(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    threshold: float = WEIGHTED_THRESHOLD,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    solver: Solver = DEFAULT_SOLVER,
) -> DataFrame:
    """Run a walk-forward backtest, retraining for each test month on the preceding twelve.

    History features use only data known before each visit. Each fold's model and its row in
    ``test_metrics`` are named after the start date of its test period.
    """
    folds = TemporalSplit.monthly_folds(
        run_date, experiment.train_months, experiment.test_months
    )
    fold_assignments = (
        F.struct(F.lit(fold.test.start).alias("fold_month"), fold.side().alias("split"))
        for fold in folds
    )
    experiment = experiment.with_prior_history()
    df = experiment.rows(Warehouse(spark, source), run_date, clinic)
    df = (
        materialize(df.drop("split"))
        .select("*", F.inline(F.array(*fold_assignments)))
        .filter(F.isnotnull("split"))
        .withColumn("modelname", F.col("fold_month").cast("string"))
    )
    folder = resolve_output_folder(spark, output, "rolling_retrain_backtest")
    models = TrainedModels.fit_balanced(
        df, "slot_noshow", experiment.model_spec(threshold), folder, solver
    )
    models.store_reports(test_metrics=models.holdout_metrics)
    scored = models.score(df)
    return scored.select(
        "fold_month", "appointmentid", "split", "slot_noshow", *_SCORE_COLUMNS
    )


def train_unfilled_slot_model(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    solver: Solver = DEFAULT_SOLVER,
) -> DataFrame:
    """Train a model that predicts unfilled slots from time, specialty and department only."""
    split = TemporalSplit.rolling(run_date)
    period = split.span.within(Period.lookback(run_date))
    hour = hour_of_day(F.col("appointmentstarttime"))
    slots = get_working_slots(Warehouse(spark, source), period, clinic).withColumns(
        {**calendar_parts(), "appointmentstarttime_hour": hour}
    )
    df = slots.filter(all_not_null(UNFILLED_MODEL.features)).select(
        "appointmentid",
        *UNFILLED_MODEL.features,
        "slot_open",
        split.side().alias("split"),
    )
    df = materialize(df).withColumn("modelname", F.lit("unfilled"))
    folder = resolve_output_folder(spark, output, "train_unfilled_slot_model")
    model = TrainedModels.fit_balanced(df, "slot_open", UNFILLED_MODEL, folder, solver)
    return model.score(df).select(
        "appointmentid", "split", "slot_open", *_SCORE_COLUMNS
    )


def model_coefficients(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    solver: Solver = DEFAULT_SOLVER,
) -> DataFrame:
    """Fit the class-weighted model and return each term's coefficient and training row counts."""
    df = experiment.rows(Warehouse(spark, source), run_date, clinic)
    train_df = df.filter(is_training_split()).withColumn("modelname", F.lit(WEIGHTED))
    patterns = count_patterns_by_split(train_df, experiment.features, "slot_noshow")
    weight_rows = fit_balanced(patterns, experiment.features, solver)
    weights = create_small_dataframe(
        spark, weight_rows or [_UNFITTED_INTERCEPT], SCHEMAS["model_weight"]
    )
    term_counts = count_terms(patterns, experiment.features)
    return term_counts.join(weights, ["modelname", *LEVEL_KEY], "full").select(
        term_name().alias("term"),
        coalesce_zero("cases").alias("train_rows"),
        coalesce_zero("positives").alias("train_noshows"),
        "coefficient",
    )
