"""Model validation jobs: evaluation curves, cross-validation, backtests and feature drift."""

from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.dates import month_start
from slotcast.functions.numbers import flag, coalesce_zero
from slotcast.functions.outcomes import NO_SHOW
from slotcast.functions.predicates import in_cohort
from slotcast.models.curves import compute_curve_points, compute_exact_auc
from slotcast.models.experiment import DEFAULT_EXPERIMENT, Experiment
from slotcast.models.fitting import ClassCounts, count_patterns, fit_balanced
from slotcast.models.metrics import as_cases, sweep_thresholds
from slotcast.models.newton import DEFAULT_SOLVER, Solver
from slotcast.models.resampling import DEFAULT_REBALANCING, Rebalancing, fit_rebalanced
from slotcast.models.serving import ALL_MODELS, StoredModel, with_model_names
from slotcast.models.trained import TrainedModels, count_patterns_by_split
from slotcast.models.volume import (
    calibrate_at_cutoff,
    daily_counts,
    default_cutoff,
    compute_forecast_errors,
    weekly_ratio,
)
from slotcast.models.weights import (
    RESAMPLED,
    WEIGHTED,
    WEIGHTED_THRESHOLD,
    ModelWeights,
    prediction,
)
from slotcast.operators.eligibility import with_patient
from slotcast.operators.features import (
    FEATURE_INPUTS,
    derive_features,
    select_patient_feature_inputs,
)
from slotcast.operators.history import with_noshow_count
from slotcast.operators.joins import lookup_join
from slotcast.operators.ranking import with_random_row_number
from slotcast.operators.rates import stack_segments
from slotcast.operators.working import get_working_slots
from slotcast.periods import DateLike, Period, is_test_split, is_training_split
from slotcast.settings import (
    CLINIC,
    MODEL_FEATURES,
    MODEL_SPECIALTY,
    RUN_DATE,
    SEED,
    ClinicRules,
)
from slotcast.sources.folders import materialize, resolve_output_folder
from slotcast.sources.small import typed_literal, create_small_dataframe
from slotcast.sources.tables import save
from slotcast.sources.warehouse import Source, Warehouse

_LABEL = "slot_noshow"
_TRIALS_TYPE = "array<struct<modelname:string,penalty:int,held_out:int>>"
_SEARCH_SCHEMA = (
    "penalty int, appointmentid long, fold int, slot_noshow int, probability double,"
    " roc_auc double, best int"
)


def trained_model_evaluation(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    rebalancing: Rebalancing = DEFAULT_REBALANCING,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    solver: Solver = DEFAULT_SOLVER,
) -> DataFrame:
    """Train and save both no-show models, then compute their curves and select their thresholds.

    Returns the same output and writes the same reports as ``stored_model_evaluation``.
    """
    features = experiment.features
    df = materialize(experiment.rows(Warehouse(spark, source), run_date, clinic))
    per_model_df = df.withColumn("modelname", F.explode(F.lit([WEIGHTED, RESAMPLED])))
    patterns = count_patterns_by_split(per_model_df, features, _LABEL)
    weighted_patterns = patterns.filter(
        is_training_split() & (F.col("modelname") == WEIGHTED)
    )
    train_df = df.filter(is_training_split())
    class_counts = ClassCounts.of(train_df, _LABEL)
    fitted = fit_balanced(weighted_patterns, features, solver)
    fitted += fit_rebalanced(
        train_df, features, _LABEL, class_counts, rebalancing, solver
    )
    folder = resolve_output_folder(spark, output, "trained_model_evaluation")
    weights = ModelWeights(fitted, experiment.model_spec(threshold=None))
    return _evaluate(TrainedModels.store(weights, patterns, folder), per_model_df)


def stored_model_evaluation(
    spark: SparkSession,
    source: Source,
    *,
    model: StoredModel = ALL_MODELS,
    output: str | None = None,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Return each row's ROC and precision-recall point, and the best training-split threshold.

    The stored model is not refitted, and unseen feature levels contribute nothing to a score.
    Writes ``threshold_sweep`` for both splits. For the test split, writes ``test_curves``,
    ``test_metrics``, ``daily_accuracy`` and ``weekly_ratio``, using the model's own threshold.
    """
    weights = model.load(spark, source)
    experiment = Experiment(
        weights.spec.features, weights.specialty, weights.spec.rules
    )
    df = materialize(experiment.rows(Warehouse(spark, source), run_date, clinic))
    per_model_df = with_model_names(df, weights)
    folder = resolve_output_folder(spark, output, "stored_model_evaluation")
    patterns = count_patterns_by_split(per_model_df, experiment.features, _LABEL)
    return _evaluate(TrainedModels(folder, weights, patterns), per_model_df)


def specialty_model_backtest(
    spark: SparkSession,
    source: Source,
    *,
    specialties: Sequence[str] | None = None,
    cutoff: DateLike | None = None,
    output: str | None = None,
    threshold: float = WEIGHTED_THRESHOLD,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    solver: Solver = DEFAULT_SOLVER,
) -> DataFrame:
    """Train, save and reload each specialty's model, and backtest its calibrated daily forecast.

    Also writes ``test_metrics``, ``forecast_error`` from the cutoff onwards, and ``without_model``,
    which lists the specialties whose training data is missing a class.
    """
    df = experiment.rows_by_specialty(
        Warehouse(spark, source), run_date, clinic, specialties
    )
    folder = resolve_output_folder(spark, output, "specialty_model_backtest")
    spec = replace(experiment.model_spec(threshold), per_specialty=True)
    df = materialize(df)
    models = TrainedModels.fit_balanced(df, _LABEL, spec, folder, solver)

    cutoff = cutoff or default_cutoff(run_date)
    has_model = F.col("modelname").isin(models.weights.names)
    scored = models.score(
        df.filter(has_model & is_test_split() & Period.settled(run_date).covers())
    )
    daily_df = scored.groupBy("specialty", "appointmentdate").agg(
        F.count("*").alias("bookings"),
        F.sum(_LABEL).alias("total_noshows"),
        F.sum("prediction").alias("number_predicted"),
        F.sum(F.col("prediction") * F.col(_LABEL)).alias("tp"),
    )
    forecast = save(
        calibrate_at_cutoff(daily_df, cutoff, ["specialty"]), f"{folder}/daily_forecast"
    )
    unfitted = models.patterns.filter(~has_model).select(
        F.col("modelname").alias("specialty")
    )
    models.store_reports(
        test_metrics=models.holdout_metrics,
        forecast_error=lambda: compute_forecast_errors(
            forecast, Period.since(cutoff), ["specialty"]
        ),
        without_model=unfitted.distinct,
    )
    return forecast.drop("percentage")


def cross_validated_penalty_search(
    spark: SparkSession,
    source: Source,
    *,
    penalties: Sequence[int] = (1, 10, 100, 1000),
    folds: int = 5,
    seed: int = SEED,
    output: str | None = None,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    solver: Solver = DEFAULT_SOLVER,
) -> DataFrame:
    """Tune the penalty by stratified cross-validation, then refit and save the best model.

    History features use only data from before each visit. Returns each training row's out-of-fold
    probability for every penalty; all candidate models are fitted in the same passes over the data.
    Also writes ``fold_areas`` (AUC per fold) and the best model's ``test_metrics``. The test
    metrics are not used for model selection.
    """
    if folds < 2 or min(penalties, default=0) <= 0:
        raise ValueError(
            "cross-validation needs two folds or more, and positive penalties"
        )
    experiment, penalties = experiment.with_prior_history(), sorted(set(penalties))
    features = experiment.features
    spec = experiment.model_spec(WEIGHTED_THRESHOLD)
    df = materialize(experiment.rows(Warehouse(spark, source), run_date, clinic))
    class_counts = ClassCounts.of(df.filter(is_training_split()), _LABEL)
    if min(class_counts.positives, class_counts.negatives) < folds:
        return create_small_dataframe(spark, [], _SEARCH_SCHEMA)

    ranked = with_random_row_number(
        df.filter(is_training_split()), "appointmentid", [_LABEL], seed
    )
    fold = ((F.col("position") - 1) % folds + 1).cast("int")
    train_df = materialize(ranked.withColumn("fold", fold).drop("position"))
    trials = [
        {"modelname": f"{penalty}/{held_out}", "penalty": penalty, "held_out": held_out}
        for penalty in penalties
        for held_out in range(1, folds + 1)
    ]
    exploded_trials = F.inline(typed_literal(trials, _TRIALS_TYPE))
    patterns = materialize(count_patterns(train_df, features, _LABEL, ["fold"]))
    patterns = patterns.select("*", exploded_trials)
    is_held_out = F.col("fold") == F.col("held_out")
    penalty_by_model = {trial["modelname"]: trial["penalty"] for trial in trials}
    fitted = fit_balanced(
        patterns.filter(~is_held_out), features, solver, penalty_by_model
    )
    probability = (
        ModelWeights(fitted, spec).probability(ignore_unseen=True).alias("probability")
    )

    folder = resolve_output_folder(spark, output, "cross_validated_penalty_search")
    aucs = compute_exact_auc(
        patterns.filter(is_held_out).select("*", probability), ["penalty", "fold"]
    )
    aucs = save(aucs, f"{folder}/fold_areas").collect()
    mean_aucs = {
        p: fmean(row.roc_auc for row in aucs if row.penalty == p) for p in penalties
    }
    best_penalty = max(penalties, key=lambda penalty: (mean_aucs[penalty], penalty))
    refit_solver = replace(solver, c=solver.c / best_penalty)
    refit_df = df.withColumn("modelname", F.lit(WEIGHTED))
    best_model = TrainedModels.fit_balanced(
        refit_df, _LABEL, spec, folder, refit_solver
    )
    best_model.store_reports(test_metrics=best_model.holdout_metrics)

    mean_auc = F.element_at(
        typed_literal(mean_aucs, "map<string,double>"), F.col("penalty").cast("string")
    )
    held_out_df = train_df.select("*", exploded_trials).filter(is_held_out)
    return held_out_df.select(
        "penalty",
        "appointmentid",
        "fold",
        _LABEL,
        probability,
        mean_auc.alias("roc_auc"),
        flag(F.col("penalty") == best_penalty).alias("best"),
    )


def feature_drift_report(
    spark: SparkSession,
    source: Source,
    *,
    months: int = 6,
    specialty: str | None = MODEL_SPECIALTY,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
) -> DataFrame:
    """Report feature drift in each recent month's serving data against the last complete year.

    Each month's rows match ``noshow_extract_for_dates``, so no-show history is counted within that
    month. Slots are resolved once for all months and the baseline.
    """
    warehouse = Warehouse(spark, source)
    month_starts = [
        Period.month_of(run_date, offset).start for offset in range(months, 0, -1)
    ]
    is_served = Period(month_starts[0], Period.month_of(run_date, 1).end).covers()
    is_baseline = Period.complete_years(run_date).covers()
    is_noshow = F.col("appointment_status_cat") == NO_SHOW
    in_scope = in_cohort(specialty) & (is_served | is_baseline)
    slots = get_working_slots(warehouse, Period.lookback(run_date), clinic)
    slots = materialize(slots.filter(in_scope | is_noshow).select(*FEATURE_INPUTS))
    slots = slots.withColumn("month_start", month_start())

    noshows = slots.filter(is_noshow)
    patients = with_noshow_count(
        select_patient_feature_inputs(warehouse["patient"]), noshows
    )
    monthly_counts = (
        noshows.filter(is_served).groupBy("patientid", "month_start").count()
    )
    joined = with_patient(slots.filter(in_scope), patients)
    df = lookup_join(
        joined,
        monthly_counts,
        ["patientid", "month_start"],
        like=slots.filter(in_scope),
    )
    monthly_noshow_count = F.col("count").alias("noshow_count")
    comparison_groups = F.array(
        F.when(
            is_baseline,
            F.struct(F.lit(None).cast("date").alias("served"), "noshow_count"),
        ),
        F.when(
            is_served, F.struct(month_start().alias("served"), monthly_noshow_count)
        ),
    )
    df = df.withColumn("role", F.explode(F.array_compact(comparison_groups))).drop(
        "noshow_count"
    )
    features_df = derive_features(df.select("*", "role.*"))
    levels = stack_segments(
        features_df, MODEL_FEATURES, ["served"], ("feature", "level")
    )
    return _compute_drift_metrics(
        materialize(levels.groupBy("served", "feature", "level").count())
    )


def _compute_drift_metrics(counts: DataFrame) -> DataFrame:
    """Compute drift metrics from feature level counts. Baseline rows have a null ``served``."""
    totals = counts.groupBy("served", "feature").agg(F.sum("count").alias("total"))
    shares = lookup_join(
        counts, totals, ["served", "feature"], nulls_match=True, spread_by="level"
    )
    shares = shares.withColumn("share", F.col("count") / F.col("total"))
    share = F.col("share")
    expected = F.col("was")
    row_count = F.col("count")
    baseline = shares.filter(F.isnull("served")).select(
        "feature", "level", share.alias("was")
    )
    served = shares.filter(F.isnotnull("served")).join(baseline, "feature", "left_semi")
    joined = lookup_join(
        served, baseline, ["feature", "level"], nulls_match=True, spread_by="level"
    )
    return joined.groupBy(F.col("served").alias("month_start"), "feature").agg(
        F.sum(row_count).alias("served_rows"),
        F.sum(row_count * flag(F.isnull("level"))).alias("null_rows"),
        F.sum(row_count * flag(F.isnotnull("level") & expected.isNull())).alias(
            "unseen_rows"
        ),
        # Both distributions sum to 1, so the positive differences sum to half the L1 distance.
        F.sum(F.greatest(share - coalesce_zero(expected), F.lit(0))).alias(
            "total_variation"
        ),
        coalesce_zero(F.sum((share - expected) * F.log(share / expected))).alias(
            "stability_index"
        ),
    )


def _evaluate(models: TrainedModels, df: DataFrame) -> DataFrame:
    """Write the models' evaluation reports, and return scored rows joined to their curve points."""
    keys = ["modelname", "split"]
    cases = models.cases(F.lit(True))
    metrics = ("tpr", "fpr", "precision")
    points = materialize(
        compute_curve_points(cases, keys).select(
            *keys, "threshold", *metrics, "no_skill"
        )
    )
    sweep = save(sweep_thresholds(cases, keys), f"{models.folder}/threshold_sweep")
    scored = models.score(df).select(
        *keys, "appointmentid", "appointmentdate", _LABEL, "probability", "prediction"
    )
    scored = materialize(scored)
    test_df = as_cases(
        scored.filter(is_test_split() & F.isnotnull("probability")), _LABEL
    )
    accuracy = F.avg(flag(F.col("prediction") == F.col("actual"))).alias("accuracy")
    models.store_reports(
        test_curves=lambda: points.filter(is_test_split()).drop("split"),
        test_metrics=models.holdout_metrics,
        daily_accuracy=lambda: test_df.groupBy("modelname", "appointmentdate").agg(
            accuracy
        ),
        weekly_ratio=lambda: weekly_ratio(
            daily_counts(test_df, ["modelname"]), ["modelname"], True
        ),
    )
    best_df = sweep.filter(is_training_split() & (F.col("best_auc") == 1))
    thresholds = typed_literal(
        dict(best_df.select("modelname", "threshold").collect()), "map<string,double>"
    )
    curve_lookup = points.withColumnRenamed("threshold", "probability")
    return (
        lookup_join(scored, curve_lookup, [*keys, "probability"])
        .select("modelname", "appointmentid", "split", _LABEL, "probability", *metrics)
        .withColumn("chosen_threshold", F.try_element_at(thresholds, "modelname"))
        .withColumn("prediction", prediction(F.col("chosen_threshold")))
    )
