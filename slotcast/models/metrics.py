"""Binary classification metrics.

Inputs are scored rows with ``probability``, ``prediction``, the true label ``actual``, and
``cases``, the number of cases that the row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.numbers import flag, coalesce_zero, ratio_or_zero

SWEEP_STEPS = 20

_CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}


def as_cases(df: DataFrame, label_col: str) -> DataFrame:
    """Add the ``actual`` and ``cases`` columns that the metrics require, with one case per row."""
    return df.withColumns({"actual": F.col(label_col), "cases": F.lit(1)})


def count_cases(condition: Column) -> Column:
    """Return an aggregate expression that counts the cases matching ``condition``."""
    return coalesce_zero(F.sum(F.when(condition, F.col("cases"))))


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tn`` and ``fn`` per group, with 1 as the positive class."""
    return scored_df.groupBy(*by).agg(
        *(
            count_cases(
                (F.col("prediction") == predicted) & (F.col("actual") == actual)
            ).alias(name)
            for name, (predicted, actual) in _CONFUSION_CELLS.items()
        )
    )


def summary_metrics() -> dict[str, Column]:
    """Return summary metric expressions over confusion counts, keyed by column name.

    ``hard_label_auc`` is the ROC AUC of the 0/1 predictions, which equals their balanced accuracy.
    """
    tp, fp, tn, fn = map(F.col, _CONFUSION_CELLS)
    return {
        "accuracy": F.try_divide(tp + tn, tp + fp + tn + fn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "hard_label_auc": (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2,
    }


def report_metrics() -> dict[str, Column]:
    """Return the full confusion matrix report, keyed by column name. Undefined metrics are null."""
    tp, fp, tn, fn = (F.col(name).cast("double") for name in _CONFUSION_CELLS)
    n = tp + fp + tn + fn
    sensitivity = F.try_divide(tp, tp + fn)
    specificity = F.try_divide(tn, tn + fp)
    chance_disagreement = (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
    return {
        "accuracy": F.try_divide(tp + tn, n),
        "kappa": F.try_divide(2 * (tp * tn - fp * fn), chance_disagreement),
        "no_information_rate": F.try_divide(F.greatest(tp + fn, tn + fp), n),
        "sensitivity": sensitivity,
        "specificity": specificity,
        "pos_pred_value": F.try_divide(tp, tp + fp),
        "neg_pred_value": F.try_divide(tn, tn + fn),
        "prevalence": F.try_divide(tp + fn, n),
        "detection_rate": F.try_divide(tp, n),
        "detection_prevalence": F.try_divide(tp + fp, n),
        "balanced_accuracy": (sensitivity + specificity) / 2,
    }


def hard_label_pr_auc() -> Column:
    """Compute the precision-recall AUC of 0/1 predictions from confusion counts."""
    tp, fp, tn, fn = map(F.col, _CONFUSION_CELLS)
    prevalence = F.try_divide(tp + fn, tp + fp + tn + fn)
    recall = ratio_or_zero(tp, tp + fn)
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(1.0))
    return (recall * (1 + precision) + (1 - recall) * (precision + prevalence)) / 2


def sweep_thresholds(
    scored_df: DataFrame, by: Sequence[str], steps: int = SWEEP_STEPS
) -> DataFrame:
    """Compute confusion counts at each threshold ``i / steps`` and flag the best by F1 and ROC AUC.

    Cases are binned in a single pass by the highest threshold they meet. Ties for the best
    threshold go to the lowest one.
    """
    probability = F.col("probability")
    nearest_index = F.floor(probability * steps + 0.5)
    score_bin = (nearest_index - flag(probability < nearest_index / steps)).alias(
        "reached"
    )
    binned_df = scored_df.groupBy(*by, score_bin, "actual").agg(
        F.sum("cases").alias("cases")
    )
    grid_df = binned_df.withColumn(
        "grid_index", F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))
    )
    grid_df = grid_df.withColumn(
        "prediction", flag(F.col("reached") >= F.col("grid_index"))
    )

    metrics = summary_metrics()
    f1, auc = metrics["f1"], metrics["hard_label_auc"]
    # Rank by the exact AUC numerator over a common denominator, so equal AUCs compare as equal.
    tp, fp, tn, fn = (F.col(name).cast("decimal(17,0)") for name in _CONFUSION_CELLS)
    auc_numerator = tp * (tn + fp) + tn * (tp + fn)

    def is_best_by(metric: Column) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*by).orderBy(metric.desc(), "grid_index")
            )
            == 1
        )

    return confusion_counts(grid_df, [*by, "grid_index"]).select(
        *by,
        "grid_index",
        (F.col("grid_index") / steps).alias("threshold"),
        *_CONFUSION_CELLS,
        f1.alias("f1"),
        auc.alias("hard_label_auc"),
        flag(is_best_by(f1)).alias("best_f1"),
        flag(is_best_by(auc_numerator) & auc.isNotNull()).alias("best_auc"),
    )
