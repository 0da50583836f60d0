"""Load stored models and use them to score model-input rows."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.predicates import in_segment, all_not_null
from slotcast.models.weights import RESAMPLED, ModelWeights, prediction
from slotcast.sources.folders import materialize
from slotcast.sources.tables import save
from slotcast.sources.warehouse import Source, Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredModel:
    """A reference to a stored model, with optional scoring overrides.

    Attributes:
        name: The ``modelname`` in the weights table, or ``None`` for all models.
        source: The location of the ``model_weight`` table, such as a training job's output folder.
            Defaults to the source of the job's other tables.
        threshold: Overrides the model's decision threshold.
        specialty: Overrides the specialty whose bookings the model scores.
    """

    name: str | None = RESAMPLED
    source: Source | None = None
    threshold: float | None = None
    specialty: str | None = None

    def load(self, spark: SparkSession, default_source: Source) -> ModelWeights:
        """Load the stored weights without refitting.

        A model selected by name or source must exist. Only the default model may be missing, as in
        a new warehouse, in which case no rows are scored.
        """
        table = Warehouse(spark, self.source or default_source)["model_weight"]
        models = ModelWeights.from_table(table.filter(in_segment(modelname=self.name)))
        if not models.names and (self.source or self.name not in (RESAMPLED, None)):
            stored = ModelWeights.from_table(table).names
            raise LookupError(
                f"there is no stored model {self.name!r}; those stored are {stored}"
            )
        if not models.names:
            _log.warning(
                "found no stored model %s, so no row is scored", self.name or "at all"
            )
        options = {"threshold": self.threshold, "specialty": self.specialty}
        overrides = {
            name: value for name, value in options.items() if value is not None
        }
        return replace(models, spec=replace(models.spec, **overrides))


SERVED_MODEL = StoredModel()
ALL_MODELS = StoredModel(name=None)


def score(df: DataFrame, models: ModelWeights) -> DataFrame:
    """Score each row per ``modelname``, adding ``probability``, ``threshold`` and ``prediction``.

    Rows with a null feature or a level unknown to the model are dropped.
    """
    threshold = models.spec.flags_from()
    scored = _with_probability(df, models).filter(F.isnotnull("probability"))
    return scored.withColumns(
        {"threshold": threshold, "prediction": prediction(threshold)}
    )


def score_or_quarantine(df: DataFrame, models: ModelWeights, folder: str) -> DataFrame:
    """Add ``probability`` and ``prediction`` to rows with no null features, scoring only once.

    Rows with a level unknown to the model are instead quarantined in the ``set_aside`` table, with
    those levels listed in ``unknown_levels``.
    """
    scored = materialize(
        _with_probability(df.filter(all_not_null(models.spec.features)), models)
    )
    unscored = scored.filter(F.isnull("probability")).drop("probability")
    quarantined = unscored.withColumn("unknown_levels", models.unknown_levels())
    if row_count := save(quarantined, f"{folder}/set_aside").count():
        _log.warning(
            "%d rows have a level that the model lacks: %s/set_aside", row_count, folder
        )
    prediction_col = prediction(models.spec.flags_from()).alias("prediction")
    return scored.filter(F.isnotnull("probability")).select(
        *df.columns, "probability", prediction_col
    )


def with_model_names(df: DataFrame, models: ModelWeights) -> DataFrame:
    """Return one row per input row and applicable model, identified by ``modelname``."""
    names = models.names
    if models.spec.per_specialty:
        matched = df.filter(F.col("specialty").isin(names))
        return matched.withColumn("modelname", F.col("specialty"))
    # A literal name lets the optimiser resolve the model's weights once instead of per row.
    name_col = (
        F.lit(names[0])
        if len(names) == 1
        else F.explode(F.lit(names).cast("array<string>"))
    )
    return df.withColumn("modelname", name_col)


def _with_probability(df: DataFrame, models: ModelWeights) -> DataFrame:
    # Wrap the score in a generator expression so that downstream filters do not recompute it.
    probability = F.explode(F.array(models.probability()))
    return with_model_names(df, models).withColumn("probability", probability)
