"""Fit sparse logistic regression models on categorical features.

Categorical features have a bounded number of combinations. Identical rows are aggregated into one
weighted row before fitting, so the cost of a solver pass does not grow with the table size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from slotcast.models.encoding import LEVEL_KEY, Levels, collect_levels, look_up_levels
from slotcast.models.newton import DEFAULT_SOLVER, Solver
from slotcast.models.weights import INTERCEPT, INTERCEPT_LEVEL, Weight
from slotcast.operators.rates import stack_segments
from slotcast.sources.small import typed_literal


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the positive (label 1) and negative (label 0) classes."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame, label_col: str) -> ClassCounts:
        """Count both classes in a single pass."""
        return cls(
            *df.agg(
                *(F.count_if(F.col(label_col) == value) for value in (1, 0))
            ).first()
        )

    @property
    def has_both(self) -> bool:
        """Whether both classes are present, as required to fit a model."""
        return self.positives > 0 and self.negatives > 0

    @property
    def balanced_weights(self) -> list[float]:
        """Class weights for labels 0 and 1 that give each class half of the total weight."""
        half_total = (self.positives + self.negatives) / 2
        return [
            half_total / max(count, 1) for count in (self.negatives, self.positives)
        ]


def count_patterns(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    by: Sequence[str] = ("modelname",),
) -> DataFrame:
    """Count ``cases`` per group for each combination of features and label (``actual``)."""
    group_cols = [*by, *features, F.col(label_col).alias("actual")]
    return df.groupBy(group_cols).agg(F.count("*").alias("cases"))


def count_terms(patterns_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count ``cases`` and ``positives`` per model for each feature level and the intercept."""
    terms = {
        INTERCEPT: F.lit(INTERCEPT_LEVEL),
        **{name: F.col(name) for name in features},
    }
    stacked_df = stack_segments(
        patterns_df, terms, ["modelname", "actual", "cases"], LEVEL_KEY
    )
    return stacked_df.groupBy("modelname", *LEVEL_KEY).agg(
        F.sum("cases").alias("cases"),
        F.sum(F.col("cases") * F.col("actual")).alias("positives"),
    )


def fit_balanced(
    patterns_df: DataFrame,
    features: Sequence[str],
    solver: Solver = DEFAULT_SOLVER,
    penalties: Mapping[str, float] | None = None,
) -> list[Weight]:
    """Fit a class-weighted model per ``modelname`` on pattern counts with no null features.

    Each model uses only the levels in its own patterns. Models with only one class are skipped.
    ``penalties`` maps model names to multipliers for the regularization penalty.
    """
    class_counts, level_pairs = {}, defaultdict(list)
    for term in collect_levels(count_terms(patterns_df, features)):
        if term.feature == INTERCEPT:
            class_counts[term.modelname] = _get_class_counts(term)
        else:
            level_pairs[term.modelname].append((term.feature, term.featurelevel))
    model_names = sorted(
        name for name, counts in class_counts.items() if counts.has_both
    )
    if not model_names:
        return []

    levels = {name: Levels.of(level_pairs[name], features) for name in model_names}
    level_maps = [levels[name].position_tables() for name in model_names]
    class_weights = [
        [
            weight / (penalties or {}).get(name, 1)
            for weight in class_counts[name].balanced_weights
        ]
        for name in model_names
    ]
    model_index = (
        F.array_position(
            typed_literal(model_names, "array<string>"), F.col("modelname")
        ).cast("int")
        - 1
    )
    model_level_maps = F.get(
        typed_literal(level_maps, "array<array<map<string,int>>>"), "model"
    )
    model_class_weights = F.get(
        typed_literal(class_weights, "array<array<double>>"), "model"
    )
    indexed_df = patterns_df.withColumn("model", model_index).filter(
        F.col("model") >= 0
    )
    design_df = indexed_df.select(
        "model",
        look_up_levels(model_level_maps, features).alias("positions"),
        F.array_repeat(F.lit(1.0), len(features)).alias("values"),
        "actual",
        (F.col("cases") * F.get(model_class_weights, "actual")).alias("weight"),
    )
    return fit_design(design_df, levels, solver)


def fit_design(
    design_df: DataFrame, levels: Mapping[str, Levels], solver: Solver
) -> list[Weight]:
    """Fit each model named in ``levels`` to a design matrix in the ``Solver.minimise`` format."""
    solutions = solver.minimise(
        design_df, [len(model_levels.pairs) for model_levels in levels.values()]
    )
    return [
        Weight(name, *term, coefficient)
        for (name, model_levels), solution in zip(levels.items(), solutions)
        for term, coefficient in zip(
            [*model_levels.pairs, (INTERCEPT, INTERCEPT_LEVEL)], solution.tolist()
        )
    ]


def _get_class_counts(term: Row) -> ClassCounts:
    return ClassCounts(term.positives, term.cases - term.positives)
