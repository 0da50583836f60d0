"""Jobs that expose each model preparation step as a DataFrame for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.numbers import flag, deterministic_uniform
from slotcast.models.encoding import Levels
from slotcast.models.experiment import DEFAULT_EXPERIMENT, Experiment
from slotcast.models.fitting import ClassCounts
from slotcast.models.metrics import (
    as_cases,
    confusion_counts,
    hard_label_pr_auc,
    summary_metrics,
)
from slotcast.models.neighbours import NEIGHBOURS, PatternEncoder, with_neighbours
from slotcast.models.resampling import (
    DEFAULT_REBALANCING,
    Rebalancing,
    oversample,
    sample_exactly,
    with_interpolated_inputs,
)
from slotcast.periods import DateLike, is_test_split, is_training_split
from slotcast.settings import CLINIC, RUN_DATE, SEED, ClinicRules
from slotcast.sources.folders import materialize, resolve_output_folder
from slotcast.sources.tables import save
from slotcast.sources.warehouse import Source, Warehouse


def temporal_split_weights(
    spark: SparkSession,
    source: Source,
    *,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Split the model input by date and add balanced class weights to the training rows."""
    df = experiment.rows(Warehouse(spark, source), run_date, clinic)
    df = materialize(
        df.select("appointmentid", "appointmentdate", "split", "slot_noshow")
    )
    weights = F.lit(
        ClassCounts.of(df.filter(is_training_split()), "slot_noshow").balanced_weights
    )
    return df.withColumn(
        "class_weight", F.when(is_training_split(), F.get(weights, "slot_noshow"))
    )


def one_hot_features(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """One-hot encode the features as active indices and write the training levels to ``levels``."""
    df = materialize(experiment.rows(Warehouse(spark, source), run_date, clinic))
    levels = Levels.learn(df.filter(is_training_split()), experiment.features)
    save(
        levels.to_table(spark),
        f"{resolve_output_folder(spark, output, 'one_hot_features')}/levels",
    )
    encoded = df.select(
        "appointmentid",
        "split",
        F.lit(len(levels.pairs)).alias("vector_size"),
        F.array_compact(levels.positions()).alias("active_positions"),
    )
    unseen_count = len(experiment.features) - F.size("active_positions")
    return encoded.withColumn("unseen_levels", unseen_count)


def minority_neighbours(
    spark: SparkSession,
    source: Source,
    *,
    neighbours: int = NEIGHBOURS,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Find each training no-show's nearest no-show neighbours by Hamming distance."""
    df = experiment.rows(Warehouse(spark, source), run_date, clinic)
    noshows = materialize(df.filter(is_training_split() & (F.col("slot_noshow") == 1)))
    encoder = PatternEncoder(Levels.learn(noshows, experiment.features))
    neighbour_pairs = with_neighbours(noshows, encoder, neighbours).select(
        "appointmentid", F.posexplode("neighbours").alias("index", "near")
    )
    return neighbour_pairs.select(
        "appointmentid",
        (F.col("index") + 1).alias("neighbour_rank"),
        F.col("near.appointmentid").alias("neighbour_id"),
        "near.distance",
    )


def smote_oversample(
    spark: SparkSession,
    source: Source,
    *,
    rebalancing: Rebalancing = DEFAULT_REBALANCING,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Generate training no-shows with SMOTE, by default up to 30% of the majority class size."""
    df = experiment.rows(Warehouse(spark, source), run_date, clinic)
    train_df = materialize(df.filter(is_training_split()))
    noshows = train_df.filter(F.col("slot_noshow") == 1)
    levels = Levels.learn(noshows, experiment.features)
    samples = oversample(
        noshows, ClassCounts.of(train_df, "slot_noshow"), levels, rebalancing
    )
    terms = F.map_from_arrays(F.transform("positions", levels.term), "values")
    features = F.map_filter(terms, lambda _, value: value > 0).alias("features")
    return with_interpolated_inputs(samples).select(
        "sample_id", "source_id", "neighbour_id", "gap", features
    )


def majority_undersample(
    spark: SparkSession,
    source: Source,
    *,
    rebalancing: Rebalancing = DEFAULT_REBALANCING,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Randomly undersample the majority class of the training set.

    By default, the ratio of oversampled no-shows to sampled majority rows is 0.9.
    """
    df = experiment.rows(Warehouse(spark, source), run_date, clinic).filter(
        is_training_split()
    )
    train_df = materialize(df.select("appointmentid", "appointmentdate", "slot_noshow"))
    sample_size = rebalancing.kept_negatives(ClassCounts.of(train_df, "slot_noshow"))
    return sample_exactly(
        train_df.filter(F.col("slot_noshow") == 0), sample_size, rebalancing.seed
    )


def stratified_baseline(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = SEED,
    run_date: DateLike = RUN_DATE,
    clinic: ClinicRules = CLINIC,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Compute baseline test metrics from random predictions at the training no-show rate."""
    df = experiment.rows(Warehouse(spark, source), run_date, clinic)
    df = materialize(df.select("appointmentid", "split", "slot_noshow"))
    rate = F.lit(
        df.filter(is_training_split()).agg(F.avg("slot_noshow")).first()[0]
    ).cast("double")
    prediction = flag(deterministic_uniform("appointmentid", seed, "guess") < rate)
    scored = as_cases(df.filter(is_test_split()), "slot_noshow").withColumn(
        "prediction", prediction
    )
    test_noshows = F.col("tp") + F.col("fn")
    metrics = confusion_counts(scored).withColumns(summary_metrics())
    report = metrics.select(
        rate.alias("train_prevalence"),
        (test_noshows + F.col("fp") + F.col("tn")).alias("test_rows"),
        test_noshows.alias("test_noshows"),
        "tp",
        "fp",
        "precision",
        "recall",
        "f1",
        hard_label_pr_auc().alias("pr_auc"),
    )
    return report.filter(F.isnotnull("train_prevalence") & (F.col("test_rows") > 0))
