"""Logistic regression models stored as a coefficient table, and their scoring expressions.

A model has one coefficient per feature level plus an intercept. The table therefore also records
the levels and can be read by any tool. Scoring is a column expression that needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.numbers import coalesce_zero
from slotcast.models.encoding import collect_levels, look_up_levels
from slotcast.settings import (
    MODEL_FEATURES,
    MODEL_SPECIALTY,
    STANDARD_FEATURES,
    FeatureRules,
)
from slotcast.sources.schemas import SCHEMAS, conform_to_schema
from slotcast.sources.small import typed_literal, create_small_dataframe

INTERCEPT, INTERCEPT_LEVEL = "intercept", "1"

WEIGHTED, RESAMPLED = "weighted", "resampled"

# Minimum probability at which each model type predicts a no-show.
WEIGHTED_THRESHOLD = 0.2
RESAMPLED_THRESHOLD = 0.3

_SPEC_METADATA = "model_spec"


def tuned_threshold(weighted_name: str = WEIGHTED) -> Column:
    """Return the threshold for the row's ``modelname``, defaulting to the resampled threshold."""
    is_weighted = F.col("modelname") == weighted_name
    return F.when(is_weighted, WEIGHTED_THRESHOLD).otherwise(RESAMPLED_THRESHOLD)


def prediction(threshold: Column | float) -> Column:
    """Return 1 if ``probability`` is at least the threshold, else 0. Nulls propagate."""
    return (F.col("probability") >= threshold).cast("int")


def most_likely_class() -> Column:
    """Return 1 if ``probability`` is above 0.5, else 0. Nulls propagate."""
    return (F.col("probability") > 0.5).cast("int")


def term_name() -> Column:
    """Return the model term's name: ``<feature>_<level>`` or ``intercept``."""
    feature_term = F.concat_ws("_", "feature", "featurelevel")
    return F.when(F.col("feature") == INTERCEPT, INTERCEPT).otherwise(feature_term)


class Weight(NamedTuple):
    """The log-odds coefficient of one feature level in one model."""

    modelname: str
    feature: str
    featurelevel: str
    coefficient: float


@dataclass(frozen=True)
class ModelSpec:
    """Settings needed alongside the weights to keep scoring consistent with training.

    Attributes:
        features: Input feature columns.
        rules: Rules used to build the feature columns.
        threshold: Decision threshold, or ``None`` to derive it from the model name.
        specialty: The specialty whose bookings are scored, or ``None`` for all.
        per_specialty: Whether each model instead scores the specialty that it is named after.
    """

    features: tuple[str, ...] = MODEL_FEATURES
    rules: FeatureRules = STANDARD_FEATURES
    threshold: float | None = None
    specialty: str | None = MODEL_SPECIALTY
    per_specialty: bool = False

    @classmethod
    def from_json(cls, text: str) -> ModelSpec:
        """Deserialize a spec produced by ``to_json``."""
        payload = json.loads(text)
        features = tuple(payload.pop("features"))
        rules = FeatureRules(**payload.pop("rules"))
        return cls(features, rules, **payload)

    def to_json(self) -> str:
        """Serialize the spec to JSON."""
        return json.dumps(asdict(self))

    def flags_from(self) -> Column:
        """Return the configured threshold, or the tuned threshold for the row's ``modelname``."""
        return tuned_threshold() if self.threshold is None else F.lit(self.threshold)


@dataclass(frozen=True)
class ModelWeights:
    """The weights of one or more named models that share a specification."""

    weights: Sequence[Weight]
    spec: ModelSpec

    @classmethod
    def from_table(cls, df: DataFrame) -> ModelWeights:
        """Load models from a weights table, using the default spec if its metadata has none."""
        df = conform_to_schema(df, "model_weight")
        spec_json = df.schema["coefficient"].metadata.get(_SPEC_METADATA)
        weights = [Weight(*row) for row in collect_levels(df)]
        return cls(
            weights, ModelSpec.from_json(spec_json) if spec_json else ModelSpec()
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per weight, with the spec in column metadata to keep them together."""
        df = create_small_dataframe(
            spark, self.weights, SCHEMAS["model_weight"]
        ).coalesce(1)
        return df.withMetadata("coefficient", {_SPEC_METADATA: self.spec.to_json()})

    @property
    def names(self) -> list[str]:
        """The sorted model names."""
        return sorted({weight.modelname for weight in self.weights})

    @property
    def specialty(self) -> str | None:
        """The specialty that these models score, or ``None`` if they score several."""
        if not self.spec.per_specialty:
            return self.spec.specialty
        return self.names[0] if len(self.names) == 1 else None

    def probability(self, ignore_unseen: bool = False) -> Column:
        """Return the probability predicted by the row's ``modelname``; null for an unknown model.

        Unseen feature levels also yield null unless ``ignore_unseen`` is set.
        """
        intercepts = dict.fromkeys(self.names, 0.0) | {
            weight.modelname: weight.coefficient
            for weight in self.weights
            if (weight.feature, weight.featurelevel) == (INTERCEPT, INTERCEPT_LEVEL)
        }

        def add_term(acc: Column, term: Column) -> Column:
            return acc + (coalesce_zero(term) if ignore_unseen else term)

        log_odds = F.aggregate(
            self._coefficients(), _lookup_by_model_name(intercepts, "double"), add_term
        )
        return 1 / (1 + F.exp(-log_odds))

    def unknown_levels(self) -> Column:
        """Return the row's feature levels that have no coefficient, as ``<feature>_<value>``."""
        terms = F.array(
            *(F.concat(F.lit(f"{name}_"), name) for name in self.spec.features)
        )
        unseen_terms = F.zip_with(
            terms, self._coefficients(), lambda term, coef: F.when(coef.isNull(), term)
        )
        return F.array_compact(unseen_terms)

    def _coefficients(self) -> Column:
        lookups = {
            name: {feature: {} for feature in self.spec.features} for name in self.names
        }
        for name, feature, level, coefficient in self.weights:
            if feature in self.spec.features:
                lookups[name][feature][level] = coefficient
        maps_by_model = {
            name: [*by_feature.values()] for name, by_feature in lookups.items()
        }
        coefficient_maps = _lookup_by_model_name(
            maps_by_model, "array<map<string,double>>"
        )
        return look_up_levels(coefficient_maps, self.spec.features)


def _lookup_by_model_name(
    values_by_model: dict[str, object], value_type: str
) -> Column:
    return F.try_element_at(
        typed_literal(values_by_model, f"map<string,{value_type}>"), "modelname"
    )
