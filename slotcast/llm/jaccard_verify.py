"""Exact verification of Jaccard candidates in tiles of bounded size.

Candidate pairs are never materialized. Probing sets with the same anchor form the rows of a tile,
and the members of their posting lists form its columns. A large group is split into many tiles,
each of which computes intersection sizes by matrix multiplication and emits only a spanning forest.

Counting a group's links takes a quadratic number of tiles, but finding the group does not. A first
pass over a few tiles finds large connected components (the ``crowd`` column). Links within these
cannot change the final components, so only the remaining candidates need to be verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import (
    to_binary_array,
    find_run_offsets,
    from_binary_array,
    segment_ids,
)
from slotcast.llm.components import find_connected_components, find_local_components
from slotcast.llm.jaccard_filter import Candidates
from slotcast.llm.shingles import ShingleSets
from slotcast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_sorted_groups,
    chunk_text_batches,
)
from slotcast.operators.joins import lookup_join
from slotcast.session import get_shuffle_partitions
from slotcast.sources.folders import materialize

# Minimum weight of a set, in shingles, when sizing tiles. This also caps the sets per tile side.
_MIN_WEIGHT = 1000
_MATRIX_CELLS = 1 << 22
# The large-component pass is worthwhile once a probed list fills more than this many tile sides.
_LONG_LIST_SALTS = 4


@dataclass(frozen=True)
class Verifier:
    """Verifies candidates against their ``texts`` (set_id, n_shingles, copies, text).

    Results have a row (set_id, root, links) per set and tile. ``root`` is the smallest set id
    connected to it in that tile, and ``links`` counts the linked documents from other sets.
    """

    texts: DataFrame
    width: int
    threshold: Fraction
    tile_shingles: int

    def all_links(self, candidates: Candidates) -> DataFrame:
        """Verify every candidate. Each of a set's links is counted in one tile only."""
        return self._compare(self._strips(candidates.probes), candidates.members)

    def connecting_links(self, candidates: Candidates) -> DataFrame:
        """Return enough links to form the components of ``all_links``. Link counts are invalid."""
        long_probes = candidates.probes.join(self._weights(), "set_id").filter(
            F.col("length") * F.col("weight") > _LONG_LIST_SALTS * self.tile_shingles
        )
        if long_probes.isEmpty():
            return self.all_links(candidates)
        # Compare each strip with itself, and connect the strips of a list through its pivots.
        strips = self._strips(long_probes.drop("weight"))
        initial_links = self._compare(
            strips.withColumn("lists", F.array_append("lists", F.col("strip"))),
            self._pivots(candidates.members).union(
                strips.select("set_id", F.array("strip"))
            ),
        )
        return initial_links.union(
            self.all_links(candidates.not_within(self._crowds(initial_links)))
        )

    def _pivots(self, members: DataFrame) -> DataFrame:
        """Return the min and max set id of every posting list that is too long for one tile."""
        return (
            members.join(self._weights(), "set_id")
            .withColumn("list", F.explode("lists"))
            .groupBy("list")
            .agg(self._lanes(), F.array(F.min("set_id"), F.max("set_id")).alias("ends"))
            .filter("lanes > 1")
            .select(F.explode("ends").alias("set_id"), F.array("list").alias("lists"))
        )

    def _crowds(self, links: DataFrame) -> DataFrame:
        """Return rows (set_id, crowd) for the components of ``links`` too large for one tile."""
        roots = resolve_component_roots(links).toDF("set_id", "crowd")
        sets = materialize(roots.union(roots.select("crowd", "crowd")).distinct())
        component_sizes = (
            sets.join(self._weights(), "set_id").groupBy("crowd").agg(self._lanes())
        )
        large_components = component_sizes.filter("lanes > 1")
        return materialize(
            lookup_join(
                sets, large_components, ["crowd"], "left_semi", spread_by="set_id"
            )
        )

    def _compare(self, strips: DataFrame, members: DataFrame) -> DataFrame:
        width, threshold = self.width, self.threshold

        def shingle_batches(batches: Batches) -> Batches:
            for chunk in chunk_text_batches(batches):
                sets = ShingleSets.of(chunk["text"], width)
                shingles = to_binary_array(sets.shingles, sets.bounds)
                yield chunk.drop_columns("text").append_column("shingles", shingles)

        def verify_tiles(batches: Batches) -> Iterator[Columns]:
            for tile in iter_sorted_groups(shingle_batches(batches), "tile"):
                yield _verify_tile(tile, threshold)

        tiles = (
            self._seats(strips, members)
            .join(self.texts.select("set_id", "copies", "text"), "set_id")
            .repartition(get_shuffle_partitions(self.texts.sparkSession), "tile")
            .sortWithinPartitions("tile", "set_id")
        )
        return materialize(
            map_batches(tiles, verify_tiles, "set_id long, root long, links long")
        )

    def _strips(self, probes: DataFrame) -> DataFrame:
        """Split each anchor's sets into strips of one tile side, as rows (strip, set_id, lists)."""
        sets = materialize(
            probes.groupBy("set_id")
            .agg(
                F.max(F.struct("length", "anchor"))["anchor"].alias("anchor"),
                F.flatten(F.collect_list("lists")).alias("lists"),
            )
            .join(self._weights(), "set_id")
        )
        salt_counts = sets.groupBy("anchor").agg(self._lanes())
        return materialize(
            lookup_join(sets, salt_counts, ["anchor"], spread_by="set_id").select(
                F.xxhash64("anchor", _salt_for_set("anchor")).alias("strip"),
                "set_id",
                "lists",
            )
        )

    def _seats(self, strips: DataFrame, members: DataFrame) -> DataFrame:
        """Assign sets to tiles, with one row (tile, set_id, is_row, is_column) per assignment."""
        probed_lists = strips.select(
            "strip", F.explode("lists").alias("list")
        ).distinct()
        postings = members.select("set_id", F.explode("lists").alias("list"))
        column_sets = materialize(
            lookup_join(postings, probed_lists, ["list"], "inner", spread_by="set_id")
            .select("strip", "set_id")
            .distinct()
            .join(self._weights(), "set_id")
        )
        assignments = strips.select(
            "strip", "set_id", F.lit(True).alias("is_row")
        ).union(column_sets.select("strip", "set_id", F.lit(False)))
        salt_counts = column_sets.groupBy("strip").agg(self._lanes())
        all_salts = F.sequence(F.lit(0), F.col("lanes") - 1)
        salt = F.explode(
            F.when(F.col("is_row"), all_salts).otherwise(
                F.array(_salt_for_set("strip"))
            )
        )
        return (
            lookup_join(
                assignments, salt_counts, ["strip"], "inner", spread_by="set_id"
            )
            .withColumn("lane", salt)
            .repartition("set_id")
            .groupBy(F.xxhash64("strip", "lane").alias("tile"), "set_id")
            .agg(
                F.max("is_row").alias("is_row"),
                F.max(~F.col("is_row")).alias("is_column"),
            )
        )

    def _weights(self) -> DataFrame:
        weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
        return self.texts.select("set_id", weight.alias("weight"))

    def _lanes(self) -> Column:
        """Return an aggregate for a group's salt count: the number of tile sides its sets fill."""
        return F.ceil(F.sum("weight") / self.tile_shingles).alias("lanes")


def resolve_component_roots(links: DataFrame) -> DataFrame:
    """Return rows (set_id, root) mapping each non-root set to its component's smallest set id."""
    edges = links.filter("root < set_id").select(F.col("set_id").alias("node"), "root")
    return find_connected_components(edges).withColumnRenamed("node", "set_id")


def _salt_for_set(group_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id", group_col), F.col("lanes"))


def _verify_tile(tile: pa.RecordBatch, threshold: Fraction) -> Columns:
    sets = ShingleSets(*from_binary_array(tile["shingles"], "<u8"))
    rows, columns = (
        np.flatnonzero(tile[name].to_numpy(zero_copy_only=False))
        for name in ("is_row", "is_column")
    )
    intersection_sizes = _count_intersections(sets, rows, columns)
    union_sizes = sets.sizes[rows, None] + sets.sizes[columns] - intersection_sizes
    is_linked = (
        threshold.denominator * intersection_sizes >= threshold.numerator * union_sizes
    )
    is_linked &= rows[:, None] != columns
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[rows] = is_linked @ tile["copies"].to_numpy()[columns]
    left, right = np.nonzero(is_linked)
    set_ids = tile["set_id"].to_numpy()
    roots = set_ids[find_local_components(len(tile), rows[left], columns[right])]
    output_mask = (roots != set_ids) | (link_counts > 0)
    return set_ids[output_mask], roots[output_mask], link_counts[output_mask]


def _count_intersections(
    sets: ShingleSets, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the shingles each set in ``rows`` shares with each other set in ``columns``."""
    order = np.argsort(sets.shingles)
    frequencies = np.diff(find_run_offsets(sets.shingles[order]))
    set_indices = segment_ids(sets.bounds)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    shingle_indices = np.repeat(
        np.arange(np.count_nonzero(frequencies > 1)), frequencies[frequencies > 1]
    )
    intersection_sizes = np.zeros((len(rows), len(columns)), np.int64)
    block_size = max(_MATRIX_CELLS // len(sets.sizes), 1)
    block_offsets = find_run_offsets(shingle_indices // block_size)
    for start, end in zip(block_offsets[:-1], block_offsets[1:], strict=True):
        incidence = np.zeros(
            (len(sets.sizes), shingle_indices[end - 1] % block_size + 1), np.float32
        )
        incidence[set_indices[start:end], shingle_indices[start:end] % block_size] = 1
        intersection_sizes += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return intersection_sizes
