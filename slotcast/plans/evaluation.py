"""Evaluate logged model scores against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.functions.dates import month_start
from slotcast.models.curves import (
    calibration_by_rank,
    compute_curve_points,
    estimate_roc_auc,
    compute_exact_auc,
)
from slotcast.models.metrics import confusion_counts, summary_metrics, sweep_thresholds
from slotcast.models.score_log import logged_cases
from slotcast.models.weights import most_likely_class
from slotcast.operators.joins import lookup_join
from slotcast.operators.rates import stack_segments
from slotcast.sources.warehouse import Source, Warehouse

PROTECTED_ATTRIBUTES = ("sex", "cdcracecode", "ethnicity", "language")


def prediction_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return logged scores with actual labels and predictions at tuned and default thresholds."""
    return logged_cases(Warehouse(spark, source)).select(
        "modelname",
        "appointmentid",
        "appointmentdate",
        "probability",
        "prediction",
        most_likely_class().alias("default_prediction"),
        "actual",
    )


def classification_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each logged model's confusion matrix and metrics at tuned and default thresholds."""
    prediction_cols = {"tuned": F.col("prediction"), "default": most_likely_class()}
    cases = logged_cases(Warehouse(spark, source)).withColumns(prediction_cols)
    id_cols = ["modelname", "actual", "cases"]
    unpivoted = cases.unpivot(id_cols, list(prediction_cols), "decision", "prediction")
    return confusion_counts(unpivoted, ["modelname", "decision"]).withColumns(
        summary_metrics()
    )


def roc_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each logged model's ROC curve, with one point per distinct score."""
    points = compute_curve_points(logged_cases(Warehouse(spark, source)), ["modelname"])
    return points.select("modelname", "threshold", "tp", "fp", "tpr", "fpr")


def precision_recall_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each logged model's precision and recall per score, with the no-skill baseline."""
    points = compute_curve_points(logged_cases(Warehouse(spark, source)), ["modelname"])
    recall = F.col("tpr").alias("recall")
    return points.select(
        "modelname", "threshold", "flagged", "precision", recall, "no_skill"
    )


def curve_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC and precision-recall AUC for each logged model."""
    auc_scores = compute_exact_auc(
        logged_cases(Warehouse(spark, source)), ["modelname"]
    )
    return auc_scores.withColumnRenamed("positives", "noshows")


def approx_monthly_roc_area(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each logged model's monthly ROC AUC to within 0.005 to monitor ranking quality."""
    cases = logged_cases(Warehouse(spark, source)).withColumn(
        "month_start", month_start()
    )
    auc_scores = estimate_roc_auc(
        cases.dropna(subset="month_start"), ["modelname", "month_start"]
    )
    return auc_scores.withColumnRenamed("positives", "noshows")


def threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate 20 thresholds per logged model and flag the best by F1 and by hard-label ROC AUC."""
    return sweep_thresholds(logged_cases(Warehouse(spark, source)), ["modelname"])


def segment_error_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each logged model's flag rate and error rates by sex, race, ethnicity and language.

    ``flag_rate_ratio`` is a segment's positive prediction rate divided by the model's overall rate.
    """
    warehouse = Warehouse(spark, source)
    demographics = warehouse["patient"].select("patientid", *PROTECTED_ATTRIBUTES)
    cases = lookup_join(
        logged_cases(warehouse),
        demographics,
        ["patientid"],
        like=warehouse["appointment"],
    )
    stacked = stack_segments(
        cases, PROTECTED_ATTRIBUTES, ["modelname", "prediction", "actual", "cases"]
    )
    group_keys = ["modelname", "dimension", "segment"]
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    total, flagged = tp + fp + tn + fn, tp + fp
    dimension_window = Window.partitionBy("modelname", "dimension")
    overall_rate = F.sum(flagged).over(dimension_window) / F.sum(total).over(
        dimension_window
    )
    return confusion_counts(stacked, group_keys).select(
        *group_keys,
        total.alias("cases"),
        (tp + fn).alias("noshows"),
        flagged.alias("flagged"),
        (flagged / total).alias("flag_rate"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(fp, fp + tn).alias("false_positive_rate"),
        F.try_divide(flagged / total, overall_rate).alias("flag_rate_ratio"),
    )


def score_decile_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Compare predicted and actual no-show rates by score decile for each logged model."""
    deciles = calibration_by_rank(logged_cases(Warehouse(spark, source)), ["modelname"])
    return deciles.withColumnsRenamed(
        {"part": "decile", "positives": "noshows", "actual_rate": "noshow_rate"}
    )
