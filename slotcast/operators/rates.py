"""Per-group rates of a binary label, computed over multiple dimensions in one pass."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class RateSpec(NamedTuple):
    """A label column and the output column names for its row count, event count and rate."""

    label: str
    rows: str
    events: str
    rate: str

    def by(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Compute the row count, event count and rate for each group present in ``df``."""
        totals = df.groupBy(*keys).agg(
            F.count("*").alias(self.rows), F.sum(self.label).alias(self.events)
        )
        return totals.withColumn(self.rate, F.col(self.events) / F.col(self.rows))


UNFILLED_RATE = RateSpec("slot_open", "total_slots", "open_slots", "open_percentage")
SLOT_NOSHOW_RATE = RateSpec("slot_noshow", "slots", "noshows", "noshow_rate")
BOOKING_NOSHOW_RATE = RateSpec("slot_noshow", "bookings", "noshows", "noshow_rate")


def stack_segments(
    df: DataFrame,
    dimensions: Mapping[str, Column] | Sequence[str],
    id_columns: Sequence[str],
    output_names: tuple[str, str] = ("dimension", "segment"),
) -> DataFrame:
    """Unpivot each row into one row per dimension, with the dimension's name and string value."""
    if not isinstance(dimensions, Mapping):
        dimensions = {name: F.col(name) for name in dimensions}
    string_columns = [
        value.cast("string").alias(name) for name, value in dimensions.items()
    ]
    return df.select(*id_columns, *string_columns).unpivot(
        list(id_columns), list(dimensions), *output_names
    )


def rank_segments(segments: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``position`` within each dimension, breaking ties by segment with nulls last."""
    window = Window.partitionBy("dimension").orderBy(
        *order_by, F.asc_nulls_last("segment")
    )
    return segments.withColumn("position", F.row_number().over(window))


def compute_value_frequencies(
    df: DataFrame, columns: Sequence[str], weight: str
) -> DataFrame:
    """Compute total ``weight``, its ``share`` and row count (``holders``) per non-null column value."""
    output_names = ("column_name", "column_value")
    values = stack_segments(df, columns, [weight], output_names).filter(
        F.isnotnull("column_value")
    )
    counts = values.groupBy(*output_names).agg(
        F.sum(weight).alias(weight), F.count("*").alias("holders")
    )
    column_total = F.sum(weight).over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col(weight) / column_total)
