"""Class rebalancing: SMOTE oversampling (Chawla et al., 2002), then random undersampling.

Random values are hashes of the row key and seed, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.numbers import deterministic_uniform
from slotcast.models.encoding import Levels
from slotcast.models.fitting import ClassCounts, count_patterns, fit_design
from slotcast.models.neighbours import NEIGHBOURS, PatternEncoder, with_neighbours
from slotcast.models.newton import Solver
from slotcast.models.weights import RESAMPLED, Weight
from slotcast.operators.joins import lookup_join
from slotcast.operators.ranking import with_random_row_number
from slotcast.settings import SEED
from slotcast.sources.small import create_small_dataframe

_SAMPLE_SCHEMA = (
    "sample_id long, source_id long, neighbour_id long, gap double,"
    " source array<int>, neighbour array<int>"
)
_HISTOGRAM_BINS = 4096


@dataclass(frozen=True)
class Rebalancing:
    """Target positive-to-negative ratios for oversampling and the subsequent undersampling."""

    oversample_to: float = 0.3
    undersample_to: float = 0.9
    neighbours: int = NEIGHBOURS
    seed: int = SEED

    def synthetic_rows(self, counts: ClassCounts) -> int:
        """Return the number of synthetic positives to add, or 0 with fewer than two real ones."""
        return self._target(counts) - counts.positives if counts.positives >= 2 else 0

    def kept_negatives(self, counts: ClassCounts) -> int:
        """Return the number of negatives to keep after undersampling."""
        target_count = math.floor(
            self._target(counts) / Fraction(str(self.undersample_to))
        )
        return min(counts.negatives, target_count)

    def result(self, counts: ClassCounts) -> ClassCounts:
        """Return the class counts after oversampling and undersampling."""
        positives = counts.positives + self.synthetic_rows(counts)
        return ClassCounts(positives, self.kept_negatives(counts))

    def _target(self, counts: ClassCounts) -> int:
        target_count = math.floor(Fraction(str(self.oversample_to)) * counts.negatives)
        return max(counts.positives, target_count)


DEFAULT_REBALANCING = Rebalancing()


def oversample(
    positives: DataFrame, counts: ClassCounts, levels: Levels, config: Rebalancing
) -> DataFrame:
    """Generate synthetic positives by interpolating between real ones and their nearest neighbours.

    ``source`` and ``neighbour`` hold the encoded positions of the two endpoints, and ``gap`` is the
    interpolation fraction.
    """
    spark = positives.sparkSession
    num_samples = config.synthetic_rows(counts)
    if not num_samples:
        return create_small_dataframe(spark, [], _SAMPLE_SCHEMA)
    encoder = PatternEncoder(levels)
    numbered = with_random_row_number(
        positives.select("appointmentid"), "appointmentid"
    )
    sources = with_neighbours(positives, encoder, config.neighbours).join(
        numbered, "appointmentid"
    )

    def sample_index(num_choices: Column | int, salt: str) -> Column:
        return F.floor(
            deterministic_uniform("sample_id", config.seed, salt) * num_choices
        )

    samples = spark.range(num_samples).toDF("sample_id")
    samples = samples.withColumn(
        "position", sample_index(counts.positives, "source") + 1
    )
    joined = lookup_join(samples, sources, ["position"], "inner", spread_by="sample_id")
    neighbour = F.get(
        "neighbours", sample_index(F.size("neighbours"), "neighbour").cast("int")
    )
    return joined.withColumn("near", neighbour).select(
        "sample_id",
        F.col("appointmentid").alias("source_id"),
        F.col("near.appointmentid").alias("neighbour_id"),
        deterministic_uniform("sample_id", config.seed, "gap").alias("gap"),
        encoder.positions(F.col("pattern")).alias("source"),
        encoder.positions(F.col("near.pattern")).alias("neighbour"),
    )


def with_interpolated_inputs(samples: DataFrame) -> DataFrame:
    """Add each synthetic row's interpolated sparse vector as ``positions`` and ``values``."""

    def interpolate(position: Column) -> Column:
        endpoints = ("source", "neighbour")
        start, end = (
            F.array_contains(name, position).cast("double") for name in endpoints
        )
        return start + F.col("gap") * (end - start)

    with_positions = samples.withColumn(
        "positions", F.array_union("source", "neighbour")
    )
    return with_positions.withColumn("values", F.transform("positions", interpolate))


def sample_exactly(
    df: DataFrame, count: int, seed: int, key: str = "appointmentid"
) -> DataFrame:
    """Return a simple random sample of exactly ``count`` rows, or all rows if there are fewer.

    Successively finer histograms of the rows' random values locate the cutoff, the value of the
    first excluded row. Sampling is then a filter, so the table is never shuffled or sorted.
    """
    rand = deterministic_uniform(key, seed, "sample")
    low = 0.0
    width = 1.0
    remaining = count
    while True:
        in_range = df.filter((rand >= low) & (rand < low + width))
        width /= _HISTOGRAM_BINS
        for bin_index, size in sorted(
            in_range.groupBy(F.floor((rand - low) / width)).count().collect()
        ):
            if size > remaining:
                low += bin_index * width
                break
            remaining -= size
        else:
            return df
        if size <= _HISTOGRAM_BINS:
            cutoff_bin = df.filter((rand >= low) & (rand < low + width)).select(
                rand, key
            )
            cutoff, cutoff_key = sorted(cutoff_bin.collect())[remaining]
            return df.filter(
                (rand < cutoff) | (rand == cutoff) & (F.col(key) < cutoff_key)
            )


def fit_rebalanced(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    counts: ClassCounts,
    config: Rebalancing,
    solver: Solver,
) -> list[Weight]:
    """Fit the resampled model on training rows. Return no weights if either class is missing."""
    if not counts.has_both:
        return []
    levels = Levels.learn(df, features)
    design = build_resampled_design_matrix(df, label, counts, levels, config)
    return fit_design(design, {RESAMPLED: levels}, solver)


def build_resampled_design_matrix(
    df: DataFrame, label: str, counts: ClassCounts, levels: Levels, config: Rebalancing
) -> DataFrame:
    """Encode all real and synthetic positives and the sampled negatives for the solver.

    Duplicate rows are aggregated into one weighted row.
    """
    positives, negatives = (df.filter(F.col(label) == value) for value in (1, 0))
    sampled_negatives = sample_exactly(
        negatives, config.kept_negatives(counts), config.seed
    )
    real = count_patterns(
        positives.unionByName(sampled_negatives), list(levels.values), label, by=()
    ).select(
        levels.positions().alias("positions"),
        F.array_repeat(F.lit(1.0), len(levels.values)).alias("values"),
        "actual",
        F.col("cases").alias("weight"),
    )
    effective_gap = F.when(F.col("source") == F.col("neighbour"), 0.0).otherwise(
        F.col("gap")
    )
    synthetic = (
        oversample(positives, counts, levels, config)
        .groupBy("source", "neighbour", effective_gap.alias("gap"))
        .agg(F.lit(1).alias("actual"), F.count("*").alias("weight"))
    )
    design = real.unionByName(with_interpolated_inputs(synthetic).select(real.columns))
    return design.withColumn("model", F.lit(0))
