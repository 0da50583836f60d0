"""One-hot encoding of categorical features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.rates import stack_segments
from slotcast.session import get_setting
from slotcast.sources.small import (
    collect_bounded,
    typed_literal,
    create_small_dataframe,
)

LEVEL_KEY = ("feature", "featurelevel")


def collect_levels(df: DataFrame) -> list[Row]:
    """Fetch a table with a row per level, raising if it exceeds ``spark.slotcast.maxLevels``.

    Levels travel with the query plan, so a feature that is not a category has to be caught here.
    """
    limit = int(get_setting(df.sparkSession, "maxLevels"))
    return collect_bounded(df, limit, "feature levels (spark.slotcast.maxLevels)")


def look_up_levels(level_maps: Column, features: Iterable[str]) -> Column:
    """Look up each of the row's feature values in an array with one map per feature.

    Iterating over arrays keeps the generated code small. One expression per feature would produce
    a method that the JVM is slow to compile, or does not compile at all.
    """
    values = F.array(*(F.col(name).cast("string") for name in features))
    return F.zip_with(level_maps, values, F.try_element_at)


@dataclass(frozen=True)
class Levels:
    """The levels of each feature seen in training. No reference level is dropped.

    Positions are zero-based and follow feature order, then each feature's sorted values.
    """

    values: Mapping[str, tuple[str, ...]]

    @classmethod
    def of(cls, pairs: Iterable[Sequence[str]], features: Sequence[str]) -> Levels:
        """Build sorted, deduplicated levels from ``(feature, value)`` pairs."""
        values_by_feature: dict[str, set[str]] = {
            feature: set() for feature in features
        }
        for feature, value in pairs:
            values_by_feature[feature].add(value)
        return cls(
            {
                feature: tuple(sorted(values))
                for feature, values in values_by_feature.items()
            }
        )

    @classmethod
    def learn(cls, df: DataFrame, features: Sequence[str]) -> Levels:
        """Collect the distinct non-null levels of each feature in ``df``."""
        pairs_df = stack_segments(df, features, [], LEVEL_KEY).dropna().distinct()
        return cls.of(collect_levels(pairs_df), features)

    @classmethod
    def from_table(cls, df: DataFrame, features: Sequence[str]) -> Levels:
        """Load levels from the output of ``to_table`` or from a single model's weights."""
        pairs_df = df.filter(F.col("feature").isin(*features)).select(*LEVEL_KEY)
        return cls.of(collect_levels(pairs_df), features)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per level, including its position."""
        rows = [(position, *pair) for position, pair in enumerate(self.pairs)]
        return create_small_dataframe(
            spark, rows, "position int, feature string, featurelevel string"
        )

    @property
    def pairs(self) -> list[tuple[str, str]]:
        """All ``(feature, value)`` pairs, ordered by position."""
        return [
            (feature, value)
            for feature, values in self.values.items()
            for value in values
        ]

    def position_tables(self) -> list[dict[str, int]]:
        """Return a value-to-position map for each feature."""
        level_maps: dict[str, dict[str, int]] = {feature: {} for feature in self.values}
        for position, (feature, value) in enumerate(self.pairs):
            level_maps[feature][value] = position
        return [*level_maps.values()]

    def positions(self) -> Column:
        """Encode a row as an array of positions, one per feature, with null for unseen values."""
        level_maps = typed_literal(self.position_tables(), "array<map<string,int>>")
        return look_up_levels(level_maps, self.values)

    def term(self, position: Column) -> Column:
        """Return the ``<feature>_<value>`` term name for a position."""
        names = [f"{feature}_{value}" for feature, value in self.pairs]
        return F.get(typed_literal(names, "array<string>"), position)
