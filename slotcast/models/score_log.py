"""Helpers for the score log, which contains duplicates and invalid values but no outcome labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.models.metrics import as_cases
from slotcast.models.weights import prediction, tuned_threshold
from slotcast.operators.history import label_bookings
from slotcast.sources.warehouse import Warehouse

LOGGED_WEIGHTED_MODEL = "legacy_weighted"


def is_valid_score() -> Column:
    """Return whether ``probability`` is non-null and between 0 and 1 inclusive."""
    return F.isnotnull("probability") & F.col("probability").between(0, 1)


def logged_prediction() -> Column:
    """Return whether a logged score meets its model's threshold, as 0 or 1."""
    return prediction(tuned_threshold(LOGGED_WEIGHTED_MODEL))


def logged_cases(warehouse: Warehouse) -> DataFrame:
    """Deduplicate valid logged scores and join them to finished bookings and their outcomes."""
    valid_scores = warehouse["risk_score"].filter(is_valid_score())
    scores = valid_scores.select("appointmentid", "modelname", "probability").distinct()
    cases = scores.join(label_bookings(warehouse["appointment"]), "appointmentid")
    return as_cases(cases, "slot_noshow").withColumn("prediction", logged_prediction())
