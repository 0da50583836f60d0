"""Exact k-nearest-neighbour search over categorical features, without an all-pairs comparison.

Rows are compared by Hamming distance, the number of features in which they differ. Two rows are
within distance ``r`` if and only if masking some ``r`` features makes them equal. The search
therefore groups rows by masked pattern and keeps the top ``k`` per group, since all members are
within the radius. Duplicate patterns are searched once, and the radius grows only for those that
still have too few neighbours. When no more patterns remain than there are masks, the search falls
back to a brute-force comparison with the candidates.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.models.encoding import Levels
from slotcast.operators.joins import lookup_join
from slotcast.operators.ranking import top_n_per_group
from slotcast.session import get_shuffle_partitions
from slotcast.sources.folders import materialize
from slotcast.sources.small import typed_literal

NEIGHBOURS = 5

# A pass covers several radii at once while the masked row counts for the query patterns and the
# candidates stay within these limits. They only affect performance.
_SEARCHES_PER_PASS = 400_000
_CANDIDATES_PER_PASS = 20_000_000
# Approximate number of patterns embedded as literals in one brute-force query plan.
_PATTERNS_PER_BLOCK = 4096
_WORD_BITS = 63


class _BitField(NamedTuple):
    """A feature's bit field: word index, bit offset, maximum value and position encoded as 0."""

    word: int
    shift: int
    ones: int
    first_position: int


class PatternEncoder:
    """Bit-packs a row's levels into one integer, or an array of integers if they do not fit.

    The all-ones value of each field is reserved for a masked feature.
    """

    def __init__(self, levels: Levels) -> None:
        self.levels = levels
        self._fields, word, shift, position = [], 0, 0, 0
        for count in map(len, levels.values.values()):
            if shift + count.bit_length() > _WORD_BITS:
                word, shift = word + 1, 0
            self._fields.append(
                _BitField(word, shift, (1 << count.bit_length()) - 1, position)
            )
            shift = shift + count.bit_length()
            position = position + count
        self._words = range(word + 1)
        self._varying = [field for field in self._fields if field.ones > 1]
        self.kind = "array<long>" if word else "long"

    @property
    def max_distance(self) -> int:
        """The number of non-constant features."""
        return len(self._varying)

    def pack(self) -> Column:
        """Encode the row's features as a bit-packed pattern."""

        def pack_word(word: int) -> Column:
            bits_by_position = [
                (index << field.shift) * (field.word == word)
                for field, values in zip(self._fields, self.levels.values.values())
                for index in range(len(values))
            ]
            bits = typed_literal(bits_by_position, "array<long>")
            zero = F.lit(0).cast("long")
            return F.aggregate(
                self.levels.positions(), zero, lambda acc, i: acc + F.get(bits, i)
            )

        return self._join([pack_word(word) for word in self._words])

    def positions(self, code: Column) -> Column:
        """Unpack a pattern into the encoded positions of its levels, one per feature."""
        indices = [
            self._read(code, field) + field.first_position for field in self._fields
        ]
        return F.array(indices).cast("array<int>")

    def distance(self, code: Column, other: Column) -> Column:
        """Return the Hamming distance between two patterns, counted in features."""
        differences = (
            self._read(code, bits) != self._read(other, bits) for bits in self._varying
        )
        return sum((differs.cast("int") for differs in differences), F.lit(0))

    def blank(self, code: Column, mask: Column) -> Column:
        """Apply a mask to a pattern, setting the masked fields to all ones."""
        words = (
            self._word(code, word).bitwiseOR(self._word(mask, word))
            for word in self._words
        )
        return self._join(list(words))

    def mask_count(self, radii: range) -> int:
        """Return the total number of masks for the given radii."""
        return sum(math.comb(self.max_distance, radius) for radius in radii)

    def masks(self, radii: range) -> Column:
        """Return all masks for the given radii as structs of ``mask`` and ``distance``."""

        def build_mask(fields: Sequence[_BitField]) -> int | list[int]:
            words = [
                sum(f.ones << f.shift for f in fields if f.word == i)
                for i in self._words
            ]
            return words if len(words) > 1 else words[0]

        mask_entries = [
            {"mask": build_mask(masked_fields), "distance": radius}
            for radius in radii
            for masked_fields in combinations(self._varying, radius)
        ]
        return typed_literal(
            mask_entries, f"array<struct<mask:{self.kind},distance:int>>"
        )

    def _read(self, code: Column, field: _BitField) -> Column:
        return F.shiftright(self._word(code, field.word), field.shift).bitwiseAND(
            field.ones
        )

    def _word(self, code: Column, word: int) -> Column:
        return code[word] if len(self._words) > 1 else code

    def _join(self, words: list[Column]) -> Column:
        return F.array(words) if len(words) > 1 else words[0]


def with_neighbours(
    rows: DataFrame, code: PatternEncoder, k: int = NEIGHBOURS
) -> DataFrame:
    """Return each ``appointmentid`` with its encoded ``pattern`` and ``k`` nearest other rows.

    ``neighbours`` lists their ``distance``, ``appointmentid`` and ``pattern``, nearest first.
    Ties are broken by a hash of the id, which is deterministic and avoids date bias.
    """
    encoded = rows.select("appointmentid", code.pack().alias("pattern"))
    # Search for k + 1 neighbours, because a row is among the nearest to its own pattern.
    joined = lookup_join(
        encoded, _find_nearest_by_pattern(encoded, code, k + 1), ["pattern"], "inner"
    )
    others = F.filter("nearest", lambda x: x["appointmentid"] != F.col("appointmentid"))
    return joined.select(
        "appointmentid", "pattern", F.slice(others, 1, k).alias("neighbours")
    )


def _tie_break() -> Column:
    return F.xxhash64("appointmentid")


def _find_nearest_by_pattern(
    encoded: DataFrame, code: PatternEncoder, wanted: int
) -> DataFrame:
    """Return each distinct pattern with its ``nearest`` rows."""
    candidates = materialize(
        top_n_per_group(encoded, ["pattern"], [_tie_break()], wanted)
    )
    is_first = F.col("position") == 1
    candidate_count, pending_count = candidates.agg(
        F.count("*"), F.count_if(is_first)
    ).first()
    pending = candidates.filter(is_first).select("pattern")
    is_complete = F.size("nearest") == min(wanted, candidate_count)

    completed, previous, last_radius = [], [], -1
    while pending_count or not completed:
        radii = _next_radii(last_radius, code, pending_count, candidate_count)
        query_count = pending_count * code.mask_count(radii)
        if 0 < pending_count <= code.mask_count(radii[:1]):
            matches = _brute_force_search(
                pending, pending_count, candidates, code, wanted
            )
            last_radius = code.max_distance
        else:
            can_broadcast = query_count <= _SEARCHES_PER_PASS
            matches = [
                *previous,
                _search(pending, candidates, code, radii, wanted, can_broadcast),
            ]
            last_radius = radii[-1]
        top_k = materialize(
            _aggregate_nearest(reduce(DataFrame.unionByName, matches), wanted)
        )
        completed.append(top_k.filter(is_complete))
        pending = top_k.filter(~is_complete).select("pattern")
        incomplete = top_k.filter(~is_complete).select(
            F.col("pattern").alias("origin"), "nearest"
        )
        previous = [incomplete.select("origin", F.inline("nearest")).drop("position")]
        pending_count = pending.count() if last_radius < code.max_distance else 0
    return reduce(DataFrame.unionByName, completed)


def _next_radii(
    last_radius: int, code: PatternEncoder, patterns: int, candidates: int
) -> range:
    """Return the next radius to search, plus any further radii that fit the per-pass limits."""

    def is_within_limits(radii: range) -> bool:
        masks = code.mask_count(radii)
        return (
            patterns * masks <= _SEARCHES_PER_PASS
            and candidates * masks <= _CANDIDATES_PER_PASS
        )

    radii = range(last_radius + 1, last_radius + 2)
    while radii[-1] < code.max_distance and is_within_limits(
        wider := range(radii.start, radii.stop + 1)
    ):
        radii = wider
    return radii


def _search(
    patterns: DataFrame,
    candidates: DataFrame,
    code: PatternEncoder,
    radii: range,
    wanted: int,
    broadcast: bool,
) -> DataFrame:
    """Return the top matching candidates for each query pattern (``origin``) and mask.

    Spark's size estimates ignore the row fan-out from exploding the masks, so the caller uses its
    own row counts to decide whether the queries can be broadcast.
    """
    strategy = "broadcast" if broadcast else "merge"
    num_partitions = get_shuffle_partitions(patterns.sparkSession)

    def apply_masks(rows: DataFrame) -> DataFrame:
        exploded = rows.repartition(num_partitions, "pattern").select(
            "*", F.inline(code.masks(radii))
        )
        return exploded.withColumn("rest", code.blank(F.col("pattern"), F.col("mask")))

    queries = apply_masks(patterns).select(
        "rest", F.col("pattern").alias("origin"), "distance"
    )
    masked_candidates = apply_masks(candidates).select(
        "rest", "appointmentid", "pattern"
    )
    matches = masked_candidates.join(
        queries.select("rest").distinct().hint(strategy), "rest", "left_semi"
    )
    top_matches = top_n_per_group(matches, ["rest"], [_tie_break()], wanted)
    return top_matches.join(queries.hint(strategy), "rest").drop("rest", "position")


def _brute_force_search(
    patterns: DataFrame,
    count: int,
    candidates: DataFrame,
    code: PatternEncoder,
    wanted: int,
) -> list[DataFrame]:
    """Compare a few patterns with all candidates, in blocks. Each task keeps its top matches."""
    num_blocks = math.ceil(count / _PATTERNS_PER_BLOCK)
    repartitioned = candidates.repartition(
        get_shuffle_partitions(patterns.sparkSession), "appointmentid"
    )
    nearest = []
    for block in range(num_blocks):
        queries = patterns.filter(
            F.pmod(F.xxhash64("pattern"), F.lit(num_blocks)) == block
        ).collect()
        origins = F.explode(
            typed_literal([row.pattern for row in queries], f"array<{code.kind}>")
        )
        pairs = repartitioned.select(
            "appointmentid", "pattern", origins.alias("origin")
        )
        distances = pairs.withColumn(
            "distance", code.distance(F.col("origin"), F.col("pattern"))
        )
        top_k = top_n_per_group(
            distances, ["origin"], ["distance", _tie_break()], wanted
        ).drop("position")
        nearest.append(materialize(top_k) if num_blocks > 1 else top_k)
    return nearest


def _aggregate_nearest(matches: DataFrame, wanted: int) -> DataFrame:
    deduplicated = matches.groupBy("origin", "appointmentid", "pattern").agg(
        F.min("distance").alias("distance")
    )
    nearest = top_n_per_group(
        deduplicated, ["origin"], ["distance", _tie_break()], wanted
    )
    entry = F.struct("position", "distance", "appointmentid", "pattern")
    grouped = nearest.groupBy("origin").agg(
        F.sort_array(F.collect_list(entry)).alias("nearest")
    )
    return grouped.withColumnRenamed("origin", "pattern")
