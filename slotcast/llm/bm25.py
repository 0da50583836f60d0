"""BM25 inverted index with block-max WAND retrieval (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from slotcast.llm.arrays import (
    distinct,
    find_run_offsets,
    find_in_sorted,
    segment_ids,
    concat_ranges,
)

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_BLOCK_ITEMS = 16
# Prevents rounding error from pruning an upper bound that equals the threshold.
_SCORE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CollectionStats:
    """Item count, mean item length, and document frequencies (``holders``) of sorted ``words``."""

    items: int
    mean_length: float
    words: np.ndarray
    holders: np.ndarray


class Bm25Index:
    """Inverted index that stores each term's maximum weight per block of consecutive items.

    Scores are normalised: an item scores 1 for a query of exactly its reference words, so a single
    threshold works for both long and short items.
    """

    def __init__(
        self,
        word_hashes: np.ndarray,
        bounds: np.ndarray,
        reference_mask: np.ndarray,
        stats: CollectionStats | None = None,
    ) -> None:
        """Build the index from the word hashes of each item. Items must not be empty.

        When indexing a shard, ``stats`` must describe the full collection and cover every word in
        the shard.
        """
        num_items = len(bounds) - 1
        lengths = np.diff(bounds)
        self._terms, term_ids = np.unique(word_hashes, return_inverse=True)
        postings, posting_ids, term_freqs = np.unique(
            term_ids * num_items + segment_ids(bounds),
            return_inverse=True,
            return_counts=True,
        )
        self._pairs, self._items = postings, num_items
        term_ids, self._item = np.divmod(postings, num_items)
        stats = stats or CollectionStats(
            num_items, lengths.mean(), self._terms, np.bincount(term_ids)
        )
        doc_freqs = stats.holders[find_in_sorted(stats.words, self._terms)][term_ids]
        idf = np.log1p((stats.items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * lengths / stats.mean_length)
        weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm[self._item])
        ref_postings = np.unique(posting_ids[reference_mask])
        self._weight = (
            weights
            / np.bincount(self._item[ref_postings], weights[ref_postings])[self._item]
        )

        # An entry holds one term's postings in one block. Each list ends with an empty sentinel.
        self._end = -(-num_items // _BLOCK_ITEMS)
        keys = term_ids * (self._end + 1) + self._item // _BLOCK_ITEMS
        self._keys = np.union1d(
            keys, np.arange(len(self._terms)) * (self._end + 1) + self._end
        )
        self._postings = np.append(np.searchsorted(keys, self._keys), len(keys))
        entry_terms, self._block = np.divmod(self._keys, self._end + 1)
        self._block_max = np.zeros(len(self._keys))
        np.maximum.at(self._block_max, segment_ids(self._postings), self._weight)
        self._first_entry = find_run_offsets(entry_terms)[:-1]
        self._list_max = np.maximum.reduceat(self._block_max, self._first_entry)[
            entry_terms
        ]
        self._by_block = np.argsort(self._block, kind="stable")
        self._rank_by_block = np.argsort(self._by_block)

    def terms_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each word hash, or -1 for out-of-vocabulary words."""
        unique_hashes, inverse = distinct(word_hashes)
        return find_in_sorted(self._terms, unique_hashes)[inverse]

    def score(self, term_ids: np.ndarray, item: int) -> float:
        """Score one item against a query's terms without applying a threshold."""
        postings = find_in_sorted(
            self._pairs, np.unique(term_ids[term_ids >= 0]) * self._items + item
        )
        return float(self._weight[postings[postings >= 0]].sum())

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all (query, item, score) matches at or above a positive ``threshold``.

        Queries are given as (query, term) pairs and advance their cursors in lockstep. A query's
        pivot is the first block at which the cumulative maximum weights of its posting lists reach
        the threshold. Lagging cursors skip to the pivot, which is scored only if the sum of its
        block maxima also reaches the threshold.
        """
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[find_run_offsets(pairs)[:-1]]
        queries = pairs >> 32
        cursors = self._first_entry[pairs & 0xFFFFFFFF]
        results = [(queries[:0], queries[:0], np.zeros(0))]
        while len(cursors):
            sorted_keys = np.sort(queries << 32 | self._rank_by_block[cursors])
            cursors = self._by_block[sorted_keys & 0xFFFFFFFF]
            bounds = find_run_offsets(queries)
            query_idx = segment_ids(bounds)
            pivots = self._pivots(cursors, bounds, threshold)
            target_blocks = pivots[query_idx]

            lag = target_blocks - self._block[cursors]
            lagging = np.flatnonzero((lag > 0) & (target_blocks < self._end))
            cursors[lagging] = np.searchsorted(
                self._keys, self._keys[cursors[lagging]] + lag[lagging]
            )
            at_pivot = np.flatnonzero(self._block[cursors] == target_blocks)
            upper_bounds = np.bincount(
                query_idx[at_pivot], self._block_max[cursors[at_pivot]], len(pivots)
            )
            candidates = at_pivot[
                upper_bounds[query_idx[at_pivot]] >= threshold - _SCORE_TOLERANCE
            ]
            scores = self._score_blocks(
                query_idx[candidates], cursors[candidates], len(pivots)
            )
            hit_rows, hit_offsets = np.nonzero(scores >= threshold)
            items = pivots[hit_rows] * _BLOCK_ITEMS + hit_offsets
            results.append(
                (queries[bounds[hit_rows]], items, scores[hit_rows, hit_offsets])
            )

            cursors[at_pivot] += 1
            is_active = (target_blocks < self._end) & (self._block[cursors] < self._end)
            queries = queries[is_active]
            cursors = cursors[is_active]
        return tuple(np.concatenate(arrays) for arrays in zip(*results, strict=True))

    def _pivots(
        self, cursors: np.ndarray, bounds: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return each query's pivot block, or the end sentinel if the threshold is unreachable."""
        prefix_sums = np.concatenate([[0], np.cumsum(self._list_max[cursors])])
        pivot_idx = (
            np.searchsorted(
                prefix_sums, prefix_sums[bounds[:-1]] + threshold - _SCORE_TOLERANCE
            )
            - 1
        )
        clipped_idx = np.clip(pivot_idx, bounds[:-1], bounds[1:] - 1)
        return np.where(
            pivot_idx < bounds[1:], self._block[cursors[clipped_idx]], self._end
        )

    def _score_blocks(
        self, query_idx: np.ndarray, entries: np.ndarray, num_queries: int
    ) -> np.ndarray:
        sizes = self._postings[entries + 1] - self._postings[entries]
        postings = concat_ranges(self._postings[entries], sizes)
        flat_idx = np.repeat(query_idx * _BLOCK_ITEMS, sizes) + (
            self._item[postings] & _BLOCK_ITEMS - 1
        )
        scores = np.bincount(
            flat_idx, self._weight[postings], num_queries * _BLOCK_ITEMS
        )
        return scores.reshape(num_queries, _BLOCK_ITEMS)
