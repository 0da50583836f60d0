"""Ranking metrics: ROC and precision-recall curves, AUC and decile calibration.

Inputs use the same schema as ``metrics``. A model's scores are never sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.models.metrics import count_cases
from slotcast.operators.joins import lookup_join
from slotcast.operators.ranking import with_cumulative_sums
from slotcast.sources.folders import materialize

ESTIMATE_BANDS = 1000
ESTIMATE_TOLERANCE = 0.005


def compute_curve_points(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one curve point per group and distinct score, using that score as the ``threshold``.

    Cases at or above the threshold are predicted positive. Each point has ``tp``, ``fp``,
    ``flagged``, ``tpr``, ``fpr``, ``precision`` and the group's prevalence as ``no_skill``.
    """
    counts_df = _count_by_class(scored_df, *by, F.col("probability").alias("threshold"))
    cumulative_df = with_cumulative_sums(
        counts_df, by, [F.desc("threshold")], ["positives", "negatives"]
    )
    tp = F.col("cum_positives")
    fp = F.col("cum_negatives")
    positives = F.col("total_positives")
    negatives = F.col("total_negatives")
    return cumulative_df.withColumns(
        {
            "tp": tp,
            "fp": fp,
            "flagged": tp + fp,
            "tpr": F.try_divide(tp, positives),
            "fpr": F.try_divide(fp, negatives),
            "precision": F.try_divide(tp, tp + fp),
            "no_skill": F.try_divide(positives, positives + negatives),
        }
    )


def compute_exact_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``cases``, ``positives``, ``roc_auc`` and ``pr_auc`` per group from unrounded scores.

    Both AUCs use the trapezoidal rule. The precision-recall curve starts at recall 0, precision 1.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    prev_precision = F.try_divide(
        F.col("tp") - positives, F.col("flagged") - positives - negatives
    )
    mean_precision = (F.coalesce(prev_precision, F.lit(1.0)) + F.col("precision")) / 2
    pr_auc = F.try_divide(F.sum(positives * mean_precision), F.sum(positives))
    return (
        compute_curve_points(scored_df, by)
        .groupBy(*by)
        .agg(*_roc_summary(), pr_auc.alias("pr_auc"))
    )


def estimate_roc_auc(
    scored_df: DataFrame,
    by: Sequence[str],
    tolerance: float = ESTIMATE_TOLERANCE,
    num_bins: int = ESTIMATE_BANDS,
) -> DataFrame:
    """Return ``cases``, ``positives`` and a ``roc_auc`` accurate to ``tolerance``, per group.

    Scores are counted in equal-width bins. Only pairs in the same bin can be misordered, which
    bounds the error. Groups whose error bound exceeds the tolerance fall back to the exact AUC.
    """
    is_mixed = (F.min("probability") < F.max("probability")).alias("is_mixed")
    score_bin = F.floor(F.col("probability") * num_bins).alias("band")
    binned_df = scored_df.groupBy(*by, score_bin).agg(*_class_totals(), is_mixed)
    desc_window = Window.partitionBy(*by).orderBy(F.desc("band"))
    pairs_in_bin = F.col("positives").cast("double") * F.col("negatives")
    max_error = F.try_divide(
        F.sum(F.when(F.col("is_mixed"), pairs_in_bin)) / 2,
        _positive_negative_pair_count(),
    )
    estimates_df = materialize(
        binned_df.withColumn("tp", F.sum("positives").over(desc_window))
        .groupBy(*by)
        .agg(
            *_roc_summary(), (max_error > tolerance).eqNullSafe(True).alias("is_coarse")
        )
    )
    within_tolerance_df = estimates_df.filter(~F.col("is_coarse")).drop("is_coarse")
    fallback_keys_df = estimates_df.filter("is_coarse").select(*by)
    if fallback_keys_df.isEmpty():
        return within_tolerance_df
    counts_df = scored_df.groupBy(*by, "probability", "actual").agg(
        F.sum("cases").alias("cases")
    )
    fallback_df = lookup_join(
        counts_df,
        fallback_keys_df,
        by,
        "left_semi",
        nulls_match=True,
        spread_by="probability",
    )
    return within_tolerance_df.unionByName(
        compute_exact_auc(fallback_df, by).drop("pr_auc")
    )


def calibration_by_rank(
    scored_df: DataFrame,
    by: Sequence[str],
    key: str = "appointmentid",
    num_quantiles: int = 10,
) -> DataFrame:
    """Compare the mean score with the actual rate per quantile (``part``), highest scores first.

    Each row must be a single case, and ties are broken by ``key``. ``captured_share`` is the
    cumulative gain: the share of all positives in this quantile and the higher-scoring ones.
    """
    projected_df = scored_df.select(*by, key, "probability", "actual", "cases")
    ranked_df = with_cumulative_sums(
        projected_df, by, [F.desc("probability"), key], ["cases"]
    )
    quantile = (
        F.expr(f"{int(num_quantiles)} * (cum_cases - 1) div total_cases").cast("int")
        + 1
    )
    totals_df = ranked_df.groupBy(*by, quantile.alias("part")).agg(
        F.count("*").alias("cases"),
        F.sum("actual").alias("positives"),
        F.avg("probability").alias("mean_probability"),
        F.avg("actual").alias("actual_rate"),
    )
    window = Window.partitionBy(*by)
    positives = F.sum("positives")
    captured_share = F.try_divide(
        positives.over(window.orderBy("part")), positives.over(window)
    )
    return totals_df.withColumn("captured_share", captured_share)


def _class_totals() -> list[Column]:
    return [
        count_cases(F.col("actual") == 1).alias("positives"),
        count_cases(F.col("actual") == 0).alias("negatives"),
    ]


def _count_by_class(scored_df: DataFrame, *keys: Column | str) -> DataFrame:
    return scored_df.groupBy(*keys).agg(*_class_totals())


def _positive_negative_pair_count() -> Column:
    return F.sum("positives").cast("double") * F.sum("negatives")


def _roc_summary() -> list[Column]:
    """Build ROC aggregates over per-score rows, where ``tp`` counts positives at or above each."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    concordant_pairs = F.sum(negatives * (F.col("tp") - positives / 2))
    return [
        F.sum(positives + negatives).alias("cases"),
        F.sum(positives).alias("positives"),
        F.try_divide(concordant_pairs, _positive_negative_pair_count()).alias(
            "roc_auc"
        ),
    ]
