"""Supervised binning and feature selection jobs for the no-show model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.functions.bins import LEAD_TIME
from slotcast.functions.dates import lead_days
from slotcast.functions.predicates import in_cohort, all_not_null
from slotcast.operators.binning import MIN_BIN_SHARE, find_bins
from slotcast.operators.evidence import (
    count_in_bins,
    build_woe_table,
    compute_information_values,
)
from slotcast.operators.features import build_slot_features
from slotcast.operators.history import label_bookings
from slotcast.periods import DateLike, Period
from slotcast.settings import (
    CLINIC,
    MODEL_FEATURES,
    MODEL_SPECIALTY,
    RUN_DATE,
    STANDARD_FEATURES,
    ClinicRules,
    FeatureRules,
)
from slotcast.sources.warehouse import Source, Warehouse

NUMERIC_VARIABLES = ("age", "date_diff", "noshow_count", "appointmentstarttime_hour")


def supervised_bins(
    spark: SparkSession,
    source: Source,
    *,
    variables: Sequence[str] = NUMERIC_VARIABLES,
    min_share: float = MIN_BIN_SHARE,
    run_date: DateLike = RUN_DATE,
    specialty: str | None = MODEL_SPECIALTY,
    clinic: ClinicRules = CLINIC,
    rules: FeatureRules = STANDARD_FEATURES,
) -> DataFrame:
    """Find the bins of each numeric variable that best separate last year's no-shows."""
    cohort = _get_last_year_cohort(
        Warehouse(spark, source), run_date, specialty, clinic, rules
    )
    bins = find_bins(
        cohort.filter(all_not_null(variables)), variables, "slot_noshow", min_share
    )
    return _rename_to_noshow_columns(bins, "slots")


def supervised_bin_evidence(
    spark: SparkSession,
    source: Source,
    *,
    variables: Sequence[str] = NUMERIC_VARIABLES,
    min_share: float = MIN_BIN_SHARE,
    run_date: DateLike = RUN_DATE,
    specialty: str | None = MODEL_SPECIALTY,
    clinic: ClinicRules = CLINIC,
    rules: FeatureRules = STANDARD_FEATURES,
) -> DataFrame:
    """Compute weight of evidence and information value for the bins from ``supervised_bins``."""
    cohort = _get_last_year_cohort(
        Warehouse(spark, source), run_date, specialty, clinic, rules
    )
    bins = find_bins(
        cohort.filter(all_not_null(variables)), variables, "slot_noshow", min_share
    )
    labelled_bins = bins.withColumns(
        {"position": F.col("bin"), "bin": F.concat_ws(" to ", "min_value", "max_value")}
    )
    return _rename_to_noshow_columns(
        build_woe_table(labelled_bins, ["variable"]), "slots"
    )


def woe_iv_table(spark: SparkSession, source: Source) -> DataFrame:
    """Compute counts, odds, weight of evidence and information value per lead-time bin."""
    bookings = label_bookings(Warehouse(spark, source)["appointment"])
    woe_table = build_woe_table(
        count_in_bins(bookings, lead_days(), "slot_noshow", LEAD_TIME)
    )
    return _rename_to_noshow_columns(woe_table, "bookings")


def feature_information_value(
    spark: SparkSession,
    source: Source,
    *,
    features: Sequence[str] = MODEL_FEATURES,
    run_date: DateLike = RUN_DATE,
    specialty: str | None = MODEL_SPECIALTY,
    clinic: ClinicRules = CLINIC,
    rules: FeatureRules = STANDARD_FEATURES,
) -> DataFrame:
    """Rank the model's features by information value over the last complete year."""
    cohort = _get_last_year_cohort(
        Warehouse(spark, source), run_date, specialty, clinic, rules
    )
    # An unpartitioned window is safe here because there is only one row per feature.
    rank_window = Window.orderBy(F.round("information_value", 9).desc(), "feature")
    information_values = compute_information_values(cohort, features, "slot_noshow")
    return information_values.withColumn("position", F.row_number().over(rank_window))


def _rename_to_noshow_columns(df: DataFrame, count_col: str) -> DataFrame:
    event_renames = {
        "events": "noshows",
        "cum_events": "cum_noshows",
        "event_rate": "noshow_rate",
    }
    return df.withColumnsRenamed(
        {"rows": count_col, "cum_rows": f"cum_{count_col}", **event_renames}
    )


def _get_last_year_cohort(
    warehouse: Warehouse,
    run_date: DateLike,
    specialty: str | None,
    clinic: ClinicRules,
    rules: FeatureRules,
) -> DataFrame:
    cohort_filter = in_cohort(specialty) & Period.complete_years(run_date).covers()
    return build_slot_features(
        warehouse, Period.lookback(run_date), clinic, rules, cohort_filter
    )
