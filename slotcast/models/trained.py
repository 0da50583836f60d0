"""Persistence, scoring and evaluation reports for newly trained models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.models.curves import compute_exact_auc
from slotcast.models.fitting import count_patterns, fit_balanced
from slotcast.models.metrics import confusion_counts, summary_metrics, sweep_thresholds
from slotcast.models.newton import Solver
from slotcast.models.weights import ModelSpec, ModelWeights, prediction
from slotcast.periods import is_test_split, is_training_split
from slotcast.session import run_concurrently
from slotcast.sources.folders import materialize
from slotcast.sources.tables import save

_log = logging.getLogger(__name__)


def count_patterns_by_split(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Count identical rows per model and split, materialized for both fitting and evaluation."""
    return materialize(count_patterns(df, features, label, by=("modelname", "split")))


@dataclass(frozen=True)
class TrainedModels:
    """Saved models and the pattern counts of their training and test data."""

    folder: str
    weights: ModelWeights
    patterns: DataFrame

    @classmethod
    def fit_balanced(
        cls, df: DataFrame, label: str, spec: ModelSpec, folder: str, solver: Solver
    ) -> TrainedModels:
        """Fit and save one class-weighted model per ``modelname``, using its training split."""
        patterns = count_patterns_by_split(df, spec.features, label)
        weights = fit_balanced(
            patterns.filter(is_training_split()), spec.features, solver
        )
        return cls.store(ModelWeights(weights, spec), patterns, folder)

    @classmethod
    def store(
        cls, weights: ModelWeights, patterns: DataFrame, folder: str
    ) -> TrainedModels:
        """Save the ``model_weight`` table and reload the weights, as downstream jobs will."""
        table = save(weights.to_table(patterns.sparkSession), f"{folder}/model_weight")
        _log.info("stored the models %s in %s", weights.names, folder)
        return cls(folder, ModelWeights.from_table(table), patterns)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``; both are null where no model could be fitted."""
        scored = df.withColumn(
            "probability", self.weights.probability(ignore_unseen=True)
        )
        return scored.withColumn(
            "prediction", prediction(self.weights.spec.flags_from())
        )

    def holdout_metrics(self) -> DataFrame:
        """Compute each model's confusion counts, summary metrics and AUCs on the test split."""
        cases = self.cases(is_test_split())
        counts = confusion_counts(cases, ["modelname"]).withColumns(summary_metrics())
        auc = compute_exact_auc(cases, ["modelname"]).select(
            "modelname", "roc_auc", "pr_auc"
        )
        return counts.join(auc, "modelname")

    def best_threshold(self) -> DataFrame:
        """Return each model's threshold that maximises balanced accuracy on the training split."""
        sweep = sweep_thresholds(self.cases(is_training_split()), ["modelname"])
        return sweep.filter(F.col("best_auc") == 1).select(
            "modelname", "threshold", F.col("hard_label_auc").alias("balanced_accuracy")
        )

    def store_reports(self, **reports: Callable[[], DataFrame]) -> None:
        """Compute small reports concurrently, save each by name next to the models, and log it."""

        def save_report(name: str) -> None:
            report = save(reports[name](), f"{self.folder}/{name}")
            if _log.isEnabledFor(logging.INFO):
                _log.info("%s: %s", name, [row.asDict() for row in report.collect()])

        run_concurrently(
            self.patterns.sparkSession, (partial(save_report, name) for name in reports)
        )

    def cases(self, split: Column) -> DataFrame:
        """Score the patterns in a split, skipping model names that have no fitted model."""
        return self.score(
            self.patterns.filter(split & F.col("modelname").isin(self.weights.names))
        )
