"""Streaming jobs that score new bookings and monitor logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotcast.functions.numbers import flag
from slotcast.functions.outcomes import FILLED, NO_SHOW, has_status, classify_outcome
from slotcast.functions.predicates import in_segment
from slotcast.models.score_log import is_valid_score, logged_prediction
from slotcast.models.serving import SERVED_MODEL, StoredModel, score
from slotcast.models.weights import ModelWeights
from slotcast.operators.changes import is_deletion
from slotcast.operators.eligibility import with_patient, with_provider
from slotcast.operators.features import derive_features, select_patient_feature_inputs
from slotcast.operators.history import with_noshow_count
from slotcast.sources.folders import materialize, resolve_output_folder
from slotcast.sources.tables import KeyedTable
from slotcast.sources.warehouse import Source, Warehouse
from slotcast.streaming.runner import CATCH_UP, Pace

_BOOKING_COLUMNS = (
    "changeid",
    "appointmentid",
    "schedulingproviderid",
    "patientid",
    "appointmentdate",
    "appointmentstarttime",
    "appointmentcreateddatetime",
)
_SCORE_SCHEMA = "changeid long, appointmentid long, previous_noshow string, probability double, prediction int"
_SCORE_KEY = ("scoreddatetime", "appointmentid", "modelname")
_WINDOW_KEY = ("modelname", "span_start")
_WINDOW_SUM_COLUMNS = ("scores", "bad_scores", "flagged", "probability_sum")


def stream_score_bookings(
    spark: SparkSession,
    source: Source,
    *,
    model: StoredModel = SERVED_MODEL,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``booking_scores``: a no-show score for each booking event in the change feed.

    Patient attributes and no-show counts come from a snapshot taken at the start of the call.
    """
    warehouse = Warehouse(spark, source)
    weights = model.load(spark, source)
    rules = weights.spec.rules
    noshows = warehouse["appointment"].filter(
        classify_outcome(reason_first=rules.reason_first) == NO_SHOW
    )
    patients = materialize(
        with_noshow_count(select_patient_feature_inputs(warehouse["patient"]), noshows)
    )
    providers = warehouse["provider"]

    folder = resolve_output_folder(spark, output, "stream_score_bookings")
    schema = StructType.fromDDL(_SCORE_SCHEMA)
    scores = KeyedTable(spark, f"{folder}/booking_scores", ["changeid"], schema)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        bookings = batch_df.distinct()
        if scores.exists():
            already_scored = scores.matching(batch_df.select("changeid"))
            bookings = bookings.join(already_scored, "changeid", "left_anti")
        scored = score_changes(bookings, providers, patients, weights)
        scores.append(scored.select(schema.names), label)

    changes = pace.read(warehouse, "appointment_feed").filter(
        has_status(FILLED) & ~is_deletion()
    )
    pace.run(changes.select(*_BOOKING_COLUMNS), folder, write_batch)
    return scores.read()


def score_changes(
    changes: DataFrame, providers: DataFrame, patients: DataFrame, weights: ModelWeights
) -> DataFrame:
    """Score bookings from the feed. Join keys may be skewed, so rows are spread by ``changeid``."""
    bookings = with_provider(changes, providers, "specialty", spread_by="changeid")
    specialty_bookings = bookings.filter(in_segment(specialty=weights.specialty))
    enriched = with_patient(
        specialty_bookings, patients, like=changes, spread_by="changeid"
    )
    return score(derive_features(enriched, weights.spec.rules), weights)


def stream_score_monitor(
    spark: SparkSession,
    source: Source,
    *,
    span_days: int = 7,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``score_spans``: volume, invalid scores and flag rate per model and sliding window.

    The ``seen_scores`` table stores each score once and is used to deduplicate redeliveries.
    """
    scores = pace.read(Warehouse(spark, source), "risk_score")
    folder = resolve_output_folder(spark, output, "stream_score_monitor")
    seen_scores = KeyedTable(spark, f"{folder}/seen_scores", _SCORE_KEY)
    window_metrics = KeyedTable(
        spark,
        f"{folder}/score_spans",
        _WINDOW_KEY,
        _aggregate_by_window(scores, span_days).schema,
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_scores = seen_scores.append_new(batch_df, label)
        window_metrics.merge(
            _aggregate_by_window(new_scores, span_days), _merge_window_totals, label
        )

    pace.run(scores, folder, write_batch)
    return window_metrics.read().drop("probability_sum")


def _aggregate_by_window(scores: DataFrame, span_days: int) -> DataFrame:
    """Compute metrics per model and window, pre-aggregating by day before exploding into windows."""
    is_valid = is_valid_score()
    is_flagged = is_valid & (logged_prediction() == 1)
    daily_totals = scores.groupBy(
        "modelname", F.to_date("scoreddatetime").alias("day")
    ).agg(
        F.count("*").alias("scores"),
        F.sum(flag(~is_valid)).alias("bad_scores"),
        F.sum(flag(is_flagged)).alias("flagged"),
        F.sum(F.when(is_valid, F.col("probability"))).alias("probability_sum"),
    )
    window_starts = F.sequence(F.date_sub("day", span_days - 1), F.col("day"))
    return _merge_window_totals(
        daily_totals.withColumn("span_start", F.explode(window_starts))
    )


def _merge_window_totals(parts: DataFrame) -> DataFrame:
    totals = parts.groupBy(*_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in _WINDOW_SUM_COLUMNS)
    )
    valid_count = F.col("scores") - F.col("bad_scores")
    return totals.withColumns(
        {
            "mean_probability": F.try_divide("probability_sum", valid_count),
            "flag_rate": F.try_divide("flagged", valid_count),
        }
    )
