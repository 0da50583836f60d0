"""Shingle sets and the universe partitioning used by the pigeonhole filter.

Two sets with Jaccard similarity at least ``t`` differ in at most ``d`` shingles, where ``d`` is
derived from their sizes. If shingles are hash-partitioned into more than ``d`` segments, the two
sets must be identical in at least one segment (Deng, Li, Wen and Feng, VLDB 2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.arrays import (
    sizes_to_offsets,
    splitmix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from slotcast.llm.words import Words, window_hashes

# Wider bands over-partition their smallest sets; narrower bands assign more sets to two bands.
_BAND_RATIO = Fraction(8, 5)
_MAX_SET_SIZE = 1 << 32


@dataclass(frozen=True)
class ShingleSets:
    """A batch of sets, each stored as a sorted slice of 64-bit shingle hashes."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of ``width``-word shingles. A shorter text forms one shingle."""
        words = Words.split(pc.ascii_lower(texts))
        word_counts = words.counts
        sizes = np.maximum(word_counts - width + 1, 0)
        short_indices = np.flatnonzero((word_counts > 0) & (word_counts < width))
        short_hashes = [
            window_hashes(
                words.hashes[words.bounds[i] :][: word_counts[i]], word_counts[i]
            )[0]
            for i in short_indices
        ]
        shingles = np.insert(
            words.windows(width)[0],
            sizes_to_offsets(sizes)[short_indices],
            np.uint64(short_hashes),
        )
        sizes[short_indices] = 1
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return cls(
            shingles[is_first[:-1]],
            sizes_to_offsets(segment_sums(is_first, offsets, np.int64)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a signed 64-bit hash of each set. Equal sets have equal hashes."""
        return splitmix64(segment_sums(self.shingles, self.bounds)).view(np.int64)

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.shingles[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )


@dataclass(frozen=True)
class BandAssignment:
    """Sets assigned to size bands. ``spare`` counts the segments a set can skip when probing."""

    sets: np.ndarray
    band: np.ndarray
    segments: np.ndarray
    spare: np.ndarray


class SizeBands:
    """Ranges of set sizes, each with its own partitioning of the shingle universe.

    A pair is compared in the band of its smaller set. Each set is therefore assigned to its own
    band, and to the band below if that could contain a match. One of the two bands is even and the
    other odd, so they are selected by parity.
    """

    def __init__(self, threshold: Fraction) -> None:
        self._shared = threshold.numerator
        self._whole = threshold.denominator
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                math.floor((upper_bounds[-1] + 1) * max(_BAND_RATIO, 1 / threshold))
            )
        self._tops = np.minimum(upper_bounds, _MAX_SET_SIZE)
        max_distance = self._distance_to_larger(self._tops)
        # Add a few extra segments so that even the largest set can skip its most expensive probes.
        self._segments = max_distance + 1 + max_distance // 10 + 2

    def place(self, sizes: np.ndarray, parity: int) -> BandAssignment:
        """Assign each set to its band of this ``parity`` if a non-identical match is possible."""
        own_band = np.searchsorted(self._tops, sizes)
        band = np.maximum(own_band - (own_band + parity) % 2, 0)
        upper_bound = self._tops[band]
        distance_to_smaller = (
            (sizes + upper_bound)
            * (self._whole - self._shared)
            // (self._whole + self._shared)
        )
        max_distance = np.where(
            band == own_band, self._distance_to_larger(sizes), distance_to_smaller
        )
        indices = np.flatnonzero(
            (max_distance > 0) & (sizes * self._shared <= upper_bound * self._whole)
        )
        n_segments = self._segments[band[indices]]
        return BandAssignment(
            indices, band[indices], n_segments, n_segments - max_distance[indices] - 1
        )

    def _distance_to_larger(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (self._whole - self._shared) // self._shared


class Segments:
    """The subsets of each assigned set under its band's partitioning, including empty subsets."""

    def __init__(self, sets: ShingleSets, assignment: BandAssignment) -> None:
        assigned_sets = sets.take(assignment.sets)
        offsets = sizes_to_offsets(assignment.segments)
        n_segments = np.repeat(assignment.segments, assigned_sets.sizes)
        self._shingles = assigned_sets.shingles
        self._segment_of = (self._shingles >> 33).view(np.int64) * n_segments >> 31
        self._segment_of += np.repeat(offsets[:-1], assigned_sets.sizes)
        self.owner = segment_ids(offsets)
        self.number = np.arange(offsets[-1]) - offsets[self.owner]
        self._sums = splitmix64(assignment.band[self.owner] << 40 | self.number)
        np.add.at(self._sums, self._segment_of, self._shingles)

    def keys(self) -> np.ndarray:
        """Return a join key for each subset, hashed from its band, segment and shingles."""
        return splitmix64(self._sums)

    def deletion_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and source subset index of every single-shingle deletion."""
        return (
            splitmix64(self._sums[self._segment_of] - self._shingles),
            self._segment_of,
        )
