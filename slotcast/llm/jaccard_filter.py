"""Candidate generation for the Jaccard join: selects the posting lists each set must probe.

A set that may differ from a match in ``d`` shingles must allocate ``d + 1`` probe units across its
segments. One unit probes the posting list of an identical subset. A second unit on the same segment
also probes the subsets one deletion away. Any such allocation finds every match, so each set uses
the one with the shortest lists.

The one-deletion index is several times larger than the whole-subset index, and it only lowers the
cost for a *crowded* set: one that cannot allocate all its units to short lists. Two similar sets
either share a short list or are both crowded, so indexing deletions only for crowded sets causes no
false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.arrays import (
    to_binary_array,
    find_run_offsets,
    from_binary_array,
    splitmix64,
    segment_ids,
)
from slotcast.llm.shingles import Segments, ShingleSets, SizeBands
from slotcast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    chunk_text_batches,
)
from slotcast.operators.joins import lookup_join
from slotcast.session import get_shuffle_partitions
from slotcast.sources.folders import materialize

_POSTINGS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class Candidates:
    """Implicit candidate pairs: each set is paired with the members of the lists it probes.

    Attributes:
        probes: Rows (set_id, length, anchor, lists), where ``length`` is the length of the longest
            probed posting list and ``anchor`` is one of its members.
        members: Rows (set_id, lists) giving the posting lists that contain each set.
    """

    probes: DataFrame
    members: DataFrame

    def __add__(self, other: "Candidates") -> "Candidates":
        return Candidates(
            self.probes.union(other.probes), self.members.union(other.members)
        )

    def not_within(self, components: DataFrame) -> "Candidates":
        """Exclude pairs that fall within a single one of ``components`` (set_id, crowd).

        A set outside these components keeps its probes, so it also finds its matches inside them.
        A set inside a component probes only the list members in components with a higher id.
        """
        postings = self.members.join(components, "set_id").withColumn(
            "list", F.explode("lists")
        )
        component_members = postings.select(
            "set_id", F.array(F.xxhash64("list", "crowd")).alias("lists")
        )
        list_components = materialize(
            postings.select("list", F.col("crowd").alias("other")).distinct()
        )
        component_probes = self.probes.join(components, "set_id").withColumn(
            "list", F.explode("lists")
        )
        cross_component_probes = (
            lookup_join(
                component_probes.drop("lists"),
                list_components,
                ["list"],
                "inner",
                spread_by="set_id",
            )
            .filter("crowd < other")
            .select(
                "set_id",
                "length",
                F.xxhash64("anchor", "crowd").alias("anchor"),
                F.array(F.xxhash64("list", "other")).alias("lists"),
            )
        )
        unassigned_probes = self.probes.join(components, "set_id", "left_anti")
        return Candidates(unassigned_probes, self.members) + Candidates(
            cross_component_probes, component_members
        )


@dataclass(frozen=True)
class PigeonholeFilter:
    """Finds candidates for one shingle width and threshold."""

    width: int
    bands: SizeBands
    short_list: int

    def shared_subsets(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return rows (set_id, side, spare, lists) for the subsets each set shares with another.

        Similar sets match on more segments than either one's spare count, so sets that share too
        few segments are pruned.
        """
        num_postings = sets.agg(F.sum("segments")).first()[0] or 0
        num_buckets = max(
            math.ceil(num_postings / _POSTINGS_PER_BUCKET),
            get_shuffle_partitions(texts.sparkSession),
        )
        blocks = self._posting_blocks(texts, num_buckets)
        shared_postings = map_groups(
            blocks, "route", _drop_lone_postings, "set_id long, list long"
        )
        side = F.col("list").bitwiseAND(1).cast("int").alias("side")
        return materialize(
            shared_postings.groupBy("set_id", side)
            .agg(F.collect_set("list").alias("lists"))
            .join(sets.select("set_id", "spares"), "set_id")
            .withColumn("spare", F.get("spares", "side"))
            .filter(F.size("lists") > F.col("spare"))
            .drop("spares")
        )

    def allocate_whole(self, shared_subsets: DataFrame) -> tuple[Candidates, DataFrame]:
        """Select each set's cheapest posting lists and flag the sets that need long ones.

        Returns the candidates from the selected short lists, and a DataFrame with a row
        (set_id, crowded_sides) for every set that has at least one probe.
        """
        postings = shared_subsets.select(
            "set_id", "side", "spare", F.explode("lists").alias("list")
        )
        list_stats = materialize(
            postings.groupBy("list")
            .agg(F.count("*").alias("length"), F.min("set_id").alias("anchor"))
            .filter("length > 1")
        )
        postings_with_stats = lookup_join(
            postings, list_stats, ["list"], "inner", spread_by="set_id"
        )
        length_desc_window = Window.partitionBy("set_id", "side").orderBy(
            F.desc("length"), "list"
        )
        ranked = postings_with_stats.withColumn(
            "rank", F.row_number().over(length_desc_window)
        )
        selected = materialize(ranked.filter("rank > spare").drop("rank", "spare"))
        is_long = F.col("length") > self.short_list
        probing_sets = selected.groupBy("set_id").agg(
            F.bit_or(F.when(is_long, F.col("side") + 1).otherwise(0)).alias(
                "crowded_sides"
            )
        )
        probes = selected.filter(~is_long).select(
            "set_id", "length", "anchor", F.array("list").alias("lists")
        )
        return (
            Candidates(probes, shared_subsets.select("set_id", "lists")),
            probing_sets,
        )

    def _posting_blocks(self, texts: DataFrame, num_buckets: int) -> DataFrame:
        """Pack the (list, set) postings of all whole subsets into one row per chunk and bucket.

        A list id is a bucket followed by 32 bits, the lowest of which is the side. Each chunk sends
        at most two postings per list to its bucket, enough to show that the list is shared. The
        rest skip that check and use a separate shuffle key, so a hot subset does not cause skew.
        """

        def pack_postings(batches: Batches) -> Iterator[Columns]:
            for chunk in chunk_text_batches(batches):
                list_ids, set_ids = self._whole_postings(chunk["text"], num_buckets)
                is_overflow = np.zeros(len(list_ids), bool)
                is_overflow[2:] = list_ids[2:] == list_ids[:-2]
                chunk_salt = np.uint64(xxhash.xxh3_64_intdigest(set_ids))
                for mask, is_known_shared in (
                    (~is_overflow, False),
                    (is_overflow, True),
                ):
                    offsets = find_run_offsets(list_ids[mask] >> 32)
                    bucket = list_ids[mask][offsets[:-1]] >> 32
                    shuffle_key = (
                        splitmix64(bucket + chunk_salt) | 1 << 63
                        if is_known_shared
                        else bucket
                    )
                    yield (
                        shuffle_key.view(np.int64),
                        bucket,
                        to_binary_array(list_ids[mask].astype("<u4"), offsets),
                        to_binary_array(set_ids[mask], offsets),
                    )

        schema = "route long, bucket long, lists binary, sets binary"
        return map_batches(texts.select("text"), pack_postings, schema)

    def _whole_postings(
        self, texts: pa.Array, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted posting list ids of the texts' subsets and the set id of each."""
        sets = ShingleSets.of(texts, self.width)
        set_ids, first_indices = np.unique(sets.fingerprints(), return_index=True)
        sets = sets.take(first_indices)
        list_ids, members = [], []
        for side in (0, 1):
            placement = self.bands.place(sets.sizes, side)
            segments = Segments(sets, placement)
            keys = segments.keys()
            list_ids.append((keys >> 32) % num_buckets << 32 | keys & 0xFFFFFFFE | side)
            members.append(set_ids[placement.sets][segments.owner])
        order = np.argsort(np.concatenate(list_ids))
        return np.concatenate(list_ids)[order], np.concatenate(members)[order]


def _drop_lone_postings(blocks: pa.RecordBatch) -> Iterator[Columns]:
    list_ids = from_binary_array(blocks["lists"], "<u4")[0]
    set_ids = from_binary_array(blocks["sets"], "<i8")[0]
    if blocks["route"][0].as_py() >= 0:
        order = np.argsort(list_ids)
        list_ids = list_ids[order]
        set_ids = set_ids[order]
        run_ids = segment_ids(find_run_offsets(list_ids))
        is_shared = np.zeros(len(list_ids), bool)
        is_shared[
            run_ids[1:][(run_ids[1:] == run_ids[:-1]) & (set_ids[1:] != set_ids[:-1])]
        ] = True
        list_ids = list_ids[is_shared[run_ids]]
        set_ids = set_ids[is_shared[run_ids]]
    yield set_ids, list_ids.astype(np.int64) | blocks["bucket"][0].as_py() << 32
