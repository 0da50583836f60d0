"""Supervised binning of numeric variables against a binary label.

A bin is split at the cut point with the highest chi-square when the variable and the label are
significantly correlated within it. This follows the conditional inference trees of Hothorn,
Hornik and Zeileis (2006).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from slotcast.operators.ranking import with_cumulative_sums
from slotcast.sources.folders import materialize
from slotcast.sources.small import create_small_dataframe

# Critical value for one degree of freedom at the 5% significance level.
CHI_SQUARE_CRITICAL_VALUE = 3.841
MIN_BIN_SHARE = 0.05


class _Bin(NamedTuple):
    """A range of one variable's sorted rows. ``anchor`` is a nearby value used to centre sums."""

    variable: str
    rows_before: int
    events_before: int
    bin_rows: int
    bin_events: int
    anchor: float
    min_rows: int

    def split(self, cut: Row) -> tuple[_Bin, _Bin]:
        """Split into left and right bins. The left bin includes the cut point."""
        left = self._replace(bin_rows=cut.rows, bin_events=cut.events, anchor=cut.value)
        right = left._replace(
            rows_before=self.rows_before + cut.rows,
            events_before=self.events_before + cut.events,
            bin_rows=self.bin_rows - cut.rows,
            bin_events=self.bin_events - cut.events,
        )
        return left, right


_BIN_SCHEMA = (
    "variable string, rows_before long, events_before long, bin_rows long, bin_events long,"
    " anchor double, min_rows long"
)


def find_bins(
    df: DataFrame,
    variables: Sequence[str],
    label_col: str,
    min_share: float = MIN_BIN_SHARE,
) -> DataFrame:
    """Bin each variable so that every bin holds at least ``min_share`` of its non-null rows.

    Returns ``variable``, ``bin`` (1-based), ``min_value``, ``max_value``, ``rows`` and ``events``.
    The input is scanned once to compute cumulative counts per distinct value. Each tree level then
    runs one aggregation over all variables and collects at most ``1 / min_share`` rows for each.
    """
    if not 0 < min_share <= 0.5:
        raise ValueError("min_share must lie in (0, 0.5]")
    value_counts = _compute_cumulative_counts(df, variables, label_col)
    totals = value_counts.groupBy("variable").agg(
        F.sum("rows"), F.sum("events"), F.min("value")
    )
    pending = [
        _Bin(
            name,
            0,
            0,
            n,
            events,
            float(min_value),
            math.ceil(Fraction(str(min_share)) * n),
        )
        for name, n, events, min_value in totals.collect()
    ]

    leaf_bins = []
    while pending:
        bin_stats = _evaluate_splits(value_counts, pending)
        pending = []
        for stats in bin_stats:
            current_bin = _Bin(*(stats[name] for name in _Bin._fields))
            if stats.cut and stats.is_significant:
                pending.extend(current_bin.split(stats.cut))
            else:
                leaf_bins.append(
                    (
                        stats.variable,
                        stats.low,
                        stats.high,
                        stats.bin_rows,
                        stats.bin_events,
                    )
                )

    dtype = value_counts.schema["value"].dataType.simpleString()
    schema = (
        f"variable string, min_value {dtype}, max_value {dtype}, rows long, events long"
    )
    bin_number = F.row_number().over(
        Window.partitionBy("variable").orderBy("min_value")
    )
    return create_small_dataframe(df.sparkSession, leaf_bins, schema).select(
        "variable", bin_number.alias("bin"), "min_value", "max_value", "rows", "events"
    )


def _compute_cumulative_counts(
    df: DataFrame, variables: Sequence[str], label_col: str
) -> DataFrame:
    unpivoted = df.unpivot(label_col, list(variables), "variable", "value").dropna()
    counts = unpivoted.groupBy("variable", "value").agg(
        F.count("*").alias("rows"), F.sum(label_col).alias("events")
    )
    return materialize(
        with_cumulative_sums(counts, ["variable"], ["value"], ["rows", "events"])
    )


def _evaluate_splits(value_counts: DataFrame, bins: list[_Bin]) -> list[Row]:
    """Return each bin's value range, best valid cut point and significance test result."""
    bins_df = F.broadcast(
        create_small_dataframe(value_counts.sparkSession, bins, _BIN_SCHEMA)
    )
    left_rows = F.col("cum_rows") - F.col("rows_before")
    left_events = F.col("cum_events") - F.col("events_before")
    binned = value_counts.join(bins_df, "variable").filter(
        left_rows.between(1, F.col("bin_rows"))
    )

    n = F.col("bin_rows").cast("double")
    events = F.col("bin_events").cast("double")
    value = F.col("value").cast("double")
    # The score equals chi-square up to a factor that is constant within a bin.
    deviation = n * left_events - events * left_rows
    split_score = F.try_divide(deviation * deviation, (n - left_rows) * left_rows)
    meets_min_size = F.least(left_rows, F.col("bin_rows") - left_rows) >= F.col(
        "min_rows"
    )
    cut = F.struct(
        value.alias("value"), left_rows.alias("rows"), left_events.alias("events")
    )

    x = value - F.col("anchor")
    sum_x = F.sum(x * F.col("rows"))
    ss_xx = F.sum(x * x * F.col("rows")) - sum_x * sum_x / n
    ss_xy = F.sum(x * F.col("events")) - sum_x * events / n
    correlation_sq = F.try_divide(ss_xy * ss_xy, ss_xx * events * (n - events) / n)
    return (
        binned.groupBy(*_Bin._fields)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.max_by(
                cut, F.when(meets_min_size, F.struct(split_score, -left_rows))
            ).alias("cut"),
            ((n - 1) * correlation_sq > CHI_SQUARE_CRITICAL_VALUE).alias(
                "is_significant"
            ),
        )
        .collect()
    )
