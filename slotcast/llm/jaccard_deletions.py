"""The Jaccard filter's one-deletion index and the allocation of probe units over it.

Crowded sets (those that must probe long posting lists) are hash-partitioned into batches. Each
batch pre-aggregates its counts to one record per key, receives global counts for the shared keys
only, and then allocates units locally. Individual index entries are therefore never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    find_run_offsets,
    find_in_sorted,
    from_binary_array,
    segment_sums,
)
from slotcast.llm.jaccard_filter import Candidates, PigeonholeFilter
from slotcast.llm.shingles import Segments, ShingleSets
from slotcast.llm.tasks import Columns, map_groups
from slotcast.sources.folders import materialize

# Per key: the counts of whole subsets and one-deletion neighbours, and their smallest set id.
_KEY_COUNTS_DTYPE = np.dtype(
    [("key", "<u8"), ("wholes", "<i8"), ("deletions", "<i8"), ("anchor", "<i8")]
)
_BATCH_SHINGLES = 100_000


def allocate_with_deletions(
    texts: DataFrame, pigeonhole: PigeonholeFilter
) -> Candidates:
    """Select the cheapest probes for crowded sets in (set_id, n_shingles, crowded_sides, text)."""
    crowded_sets = texts.filter("crowded_sides > 0")
    num_batches = math.ceil(
        (crowded_sets.agg(F.sum("n_shingles")).first()[0] or 1) / _BATCH_SHINGLES
    )
    batched_sets = crowded_sets.select(
        F.pmod("set_id", F.lit(num_batches)).alias("batch"),
        "set_id",
        "crowded_sides",
        "text",
    )

    def compute_partial_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
        key_counts = _merge_key_counts(
            np.concatenate(
                [
                    signatures.tallies()
                    for signatures in _iter_side_signatures(batch, pigeonhole)
                ]
            )
        )
        buckets = (key_counts["key"] >> 33) * num_batches >> 31
        offsets = find_run_offsets(buckets)
        batch_ids = np.full(len(offsets) - 1, batch["batch"][0].as_py())
        yield buckets[offsets[:-1]], batch_ids, to_binary_array(key_counts, offsets)

    def compute_global_counts(bucket: pa.RecordBatch) -> Iterator[Columns]:
        key_counts, offsets = from_binary_array(bucket["tallies"], _KEY_COUNTS_DTYPE)
        totals = _merge_key_counts(key_counts)
        totals = totals[find_in_sorted(totals["key"].copy(), key_counts["key"])]
        is_shared = (totals["wholes"] > 0) & (
            totals["wholes"] + totals["deletions"] > 1
        )
        sizes = segment_sums(is_shared, offsets, np.int64)
        yield bucket["batch"], to_binary_array(
            totals[is_shared], sizes_to_offsets(sizes)
        )

    def allocate_probes(batch: pa.RecordBatch) -> Iterator[Columns]:
        totals = _merge_key_counts(
            from_binary_array(batch["tallies"].drop_null(), _KEY_COUNTS_DTYPE)[0]
        )
        for signatures in _iter_side_signatures(
            batch.filter(batch["text"].is_valid()), pigeonhole
        ):
            yield signatures.allocate(totals)

    partial_counts = map_groups(
        batched_sets,
        "batch",
        compute_partial_counts,
        "bucket long, batch long, tallies binary",
    )
    global_counts = map_groups(
        partial_counts, "bucket", compute_global_counts, "batch long, tallies binary"
    )
    allocated = materialize(
        map_groups(
            batched_sets.unionByName(global_counts, allowMissingColumns=True),
            "batch",
            allocate_probes,
            "set_id long, length long, anchor long, lists array<long>, member_of array<long>",
        )
    )
    probes = allocated.filter("length > 0").drop("member_of")
    return Candidates(
        probes, allocated.select("set_id", F.col("member_of").alias("lists"))
    )


class _DeletionSignatures:
    """Whole-subset and one-deletion signatures for a batch's sets that are crowded on one side.

    The posting list id is the key for whole subsets, and the key's bitwise complement for
    one-deletion neighbours.
    """

    def __init__(
        self, set_ids: np.ndarray, spare_units: np.ndarray, segments: Segments
    ) -> None:
        self._set_ids = set_ids
        self._spare_units = spare_units
        self._owner = segments.owner
        self._wholes = segments.keys()
        self._shortened, self._source = segments.deletion_keys()

    def tallies(self) -> np.ndarray:
        key_counts = np.zeros(
            len(self._wholes) + len(self._shortened), _KEY_COUNTS_DTYPE
        )
        key_counts["key"] = np.concatenate([self._wholes, self._shortened])
        key_counts["wholes"][: len(self._wholes)] = 1
        key_counts["deletions"][len(self._wholes) :] = 1
        key_counts["anchor"] = self._set_ids[
            np.concatenate([self._owner, self._owner[self._source]])
        ]
        return key_counts

    def allocate(self, totals: np.ndarray) -> Columns:
        """Return each set's id, longest probed list (length, anchor), probes and memberships."""
        keys = totals["key"].copy()
        padded_totals = np.append(totals, np.zeros(1, _KEY_COUNTS_DTYPE))
        whole_counts = padded_totals[find_in_sorted(keys, self._wholes)]
        deletion_counts = padded_totals[find_in_sorted(keys, self._shortened)]
        n_exact = whole_counts["wholes"] - 1
        n_supersets = whole_counts["deletions"]
        n_subsets = deletion_counts["wholes"]
        n_neighbours = n_supersets + np.bincount(
            self._source, n_subsets, len(whole_counts)
        )
        has_first_unit, has_second_unit = self._cheapest_units(
            np.maximum(n_exact, 0), n_neighbours
        )

        source_owner = self._owner[self._source]
        is_deletion_probed = has_second_unit[self._source]
        lengths = np.concatenate(
            [
                n_exact * has_first_unit,
                n_supersets * has_second_unit,
                n_subsets * is_deletion_probed,
            ]
        )
        list_ids = np.concatenate([self._wholes, ~self._wholes, self._shortened]).view(
            np.int64
        )
        anchors = np.concatenate(
            [whole_counts["anchor"], whole_counts["anchor"], deletion_counts["anchor"]]
        )
        probe_indices, probe_offsets = self._by_set(
            [self._owner, self._owner, source_owner], lengths
        )
        longest_indices = np.append(probe_indices, 0)[probe_offsets[1:] - 1]

        member_list_ids = np.concatenate([self._wholes, ~self._shortened]).view(
            np.int64
        )
        match_counts = np.concatenate([whole_counts["wholes"], n_subsets])
        member_indices, member_offsets = self._by_set(
            [self._owner, source_owner], match_counts
        )
        return (
            self._set_ids,
            lengths[longest_indices] * (np.diff(probe_offsets) > 0),
            anchors[longest_indices],
            to_list_array(list_ids[probe_indices], probe_offsets),
            to_list_array(member_list_ids[member_indices], member_offsets),
        )

    def _cheapest_units(
        self, n_exact: np.ndarray, n_neighbours: np.ndarray
    ) -> np.ndarray:
        """Return first- and second-unit subset masks after dropping each set's costliest units.

        A second unit's cost includes the first, so it is never selected without the first.
        """
        owner = np.tile(self._owner, 2)
        by_cost_desc = np.lexsort(
            [-np.concatenate([n_exact + n_neighbours, n_exact]), owner]
        )
        owner = owner[by_cost_desc]
        is_selected = np.empty(len(owner), bool)
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        is_selected[by_cost_desc] = rank >= self._spare_units[owner]
        return is_selected.reshape(2, -1)[::-1]

    def _by_set(
        self, owners: list[np.ndarray], sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of positive sizes, sorted by set then size, and per-set offsets."""
        indices = np.flatnonzero(sizes > 0)
        owner = np.concatenate(owners)[indices]
        counts = np.bincount(owner, minlength=len(self._set_ids))
        return indices[np.lexsort([sizes[indices], owner])], sizes_to_offsets(counts)


def _iter_side_signatures(
    batch: pa.RecordBatch, pigeonhole: PigeonholeFilter
) -> Iterator[_DeletionSignatures]:
    sets = ShingleSets.of(batch["text"], pigeonhole.width)
    for side in (0, 1):
        is_crowded = batch["crowded_sides"].to_numpy() >> side & 1
        placement = pigeonhole.bands.place(sets.sizes * is_crowded, side)
        set_ids = batch["set_id"].to_numpy()[placement.sets]
        yield _DeletionSignatures(
            set_ids, placement.segments + placement.spare, Segments(sets, placement)
        )


def _merge_key_counts(key_counts: np.ndarray) -> np.ndarray:
    """Aggregate the counts into one record per key, sorted by key."""
    key_counts = key_counts[np.argsort(key_counts["key"])]
    run_starts = find_run_offsets(key_counts["key"])[:-1]
    merged = key_counts[run_starts]
    for field, ufunc in (
        ("wholes", np.add),
        ("deletions", np.add),
        ("anchor", np.minimum),
    ):
        merged[field] = ufunc.reduceat(key_counts[field], run_starts)
    return merged
