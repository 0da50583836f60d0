"""Weight of evidence (WoE) and information value (IV) of levels or bins for a binary label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.bins import Bins
from slotcast.functions.numbers import coalesce_zero
from slotcast.operators.rates import stack_segments
from slotcast.sources.small import create_small_dataframe

MISSING, TOTAL = "Missing", "Total"


def count_in_bins(
    df: DataFrame, value: Column, label_col: str, bins: Bins
) -> DataFrame:
    """Count ``rows`` and ``events`` per ``bin``, including empty bins and a missing-value bin."""
    bin_labels = [*filter(None, bins.labels), MISSING]
    counts = df.groupBy(F.coalesce(bins.label(value), F.lit(MISSING)).alias("bin")).agg(
        F.count("*").alias("rows"), F.sum(label_col).alias("events")
    )
    all_bins = create_small_dataframe(
        df.sparkSession, enumerate(bin_labels, 1), "position int, bin string"
    )
    return all_bins.join(counts, "bin", "left").fillna(0, ["rows", "events"])


def build_woe_table(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add rates, odds, ``woe`` and ``iv`` to counts per bin, and a ``Total`` row to each group.

    Window partitions are small, with one row per bin.
    """
    totals = counts.groupBy(*group_cols).agg(
        (F.max("position") + 1).alias("position"),
        F.lit(TOTAL).alias("bin"),
        F.sum("rows").alias("rows"),
        F.sum("events").alias("events"),
    )
    with_totals = counts.select(totals.columns).unionByName(totals)

    window = Window.partitionBy(*group_cols)
    is_bin = F.col("bin") != TOTAL
    rows, events = F.col("rows"), F.col("events")
    non_events = rows - events
    share, event_share, non_event_share = (
        F.try_divide(count, F.max(count).over(window))
        for count in (rows, events, non_events)
    )
    odds = F.try_divide(events, non_events)
    bin_stats = with_totals.select(
        *group_cols,
        "position",
        "bin",
        rows,
        events,
        non_events.alias("others"),
        F.sum(F.when(is_bin, rows)).over(window.orderBy("position")).alias("cum_rows"),
        F.sum(F.when(is_bin, events))
        .over(window.orderBy("position"))
        .alias("cum_events"),
        share.alias("share"),
        F.try_divide(events, rows).alias("event_rate"),
        odds.alias("odds"),
        F.log(odds).alias("log_odds"),
        _weight_of_evidence(event_share, non_event_share).alias("woe"),
        _iv_contribution(event_share, non_event_share).alias("iv"),
    )
    total_iv = coalesce_zero(F.sum(F.when(is_bin, F.col("iv"))).over(window))
    return bin_stats.withColumn("iv", F.when(is_bin, F.col("iv")).otherwise(total_iv))


def compute_information_values(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each feature's IV. Null counts as a level; single-class levels are skipped."""
    level_counts = (
        stack_segments(df, features, [label_col], ("feature", "level"))
        .groupBy("feature", "level")
        .agg(
            F.sum(label_col).alias("events"),
            F.sum(1 - F.col(label_col)).alias("others"),
        )
    )
    window = Window.partitionBy("feature")
    shares = (
        F.try_divide(count, F.sum(count).over(window)) for count in ("events", "others")
    )
    return (
        level_counts.withColumn("information", _iv_contribution(*shares))
        .groupBy("feature")
        .agg(
            F.count("*").alias("level_count"),
            F.count_if(F.isnull("information")).alias("pure_levels"),
            coalesce_zero(F.sum("information")).alias("information_value"),
        )
    )


def _weight_of_evidence(event_share: Column, non_event_share: Column) -> Column:
    return F.log(F.try_divide(event_share, non_event_share))


def _iv_contribution(event_share: Column, non_event_share: Column) -> Column:
    return (event_share - non_event_share) * _weight_of_evidence(
        event_share, non_event_share
    )
