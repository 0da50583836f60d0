"""Modelling dataset definition: cohort, features and train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.predicates import in_cohort, all_not_null
from slotcast.models.weights import ModelSpec
from slotcast.operators.features import build_slot_features
from slotcast.periods import DateLike, Period, TemporalSplit
from slotcast.settings import (
    MODEL_FEATURES,
    MODEL_SPECIALTY,
    STANDARD_FEATURES,
    ClinicRules,
    FeatureRules,
)
from slotcast.sources.warehouse import Warehouse

_REQUIRED_COLUMNS = (
    "appointmentid",
    "appointmentdate",
    "slot_noshow",
    "specialty",
    "previous_noshow",
)


@dataclass(frozen=True)
class Experiment:
    """Training and test data configuration for a no-show model.

    Attributes:
        features: The model's input features. Several defaults are protected attributes; pass a
            subset to train without them.
        specialty: The specialty whose bookings are modelled, or ``None`` for all.
        train_year: Calendar year to train on, instead of a rolling window based on the run date.
    """

    features: tuple[str, ...] = MODEL_FEATURES
    specialty: str | None = MODEL_SPECIALTY
    rules: FeatureRules = STANDARD_FEATURES
    train_months: int = 12
    test_months: int = 6
    train_year: int | None = None

    def with_prior_history(self) -> Experiment:
        """Return a copy that counts only the no-shows known before each visit."""
        return replace(self, rules=replace(self.rules, history="prior"))

    def model_spec(self, threshold: float | None) -> ModelSpec:
        """Build the model metadata for this experiment with the given decision threshold."""
        return ModelSpec(self.features, self.rules, threshold, self.specialty)

    def split(self, run_date: DateLike) -> TemporalSplit:
        """Return the training and test periods for a run date."""
        if self.train_year is not None:
            return TemporalSplit.calendar_year(self.train_year)
        return TemporalSplit.rolling(run_date, self.train_months, self.test_months)

    def rows(
        self, warehouse: Warehouse, run_date: DateLike, clinic: ClinicRules
    ) -> DataFrame:
        """Return finished bookings with no null features, with ``split`` and ``slot_noshow``."""
        split = self.split(run_date)
        cohort = in_cohort(self.specialty) & split.span.covers()
        slots_df = build_slot_features(
            warehouse, Period.lookback(run_date), clinic, self.rules, cohort
        )
        columns = dict.fromkeys((*_REQUIRED_COLUMNS, *self.features))
        return slots_df.filter(all_not_null(self.features)).select(
            *columns, split.side().alias("split")
        )

    def rows_by_specialty(
        self,
        warehouse: Warehouse,
        run_date: DateLike,
        clinic: ClinicRules,
        specialties: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return rows for ``specialties`` (all by default), with the specialty as ``modelname``."""
        specialty = F.col("specialty")
        is_selected = (
            specialty.isNotNull()
            if specialties is None
            else specialty.isin(*specialties)
        )
        df = replace(self, specialty=None).rows(warehouse, run_date, clinic)
        return df.filter(is_selected).withColumn("modelname", specialty)


DEFAULT_EXPERIMENT = Experiment()
