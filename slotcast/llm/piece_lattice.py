"""Subword segmentation lattices for fitting and scoring unigram models over a fixed vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from slotcast.llm import files
from slotcast.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    concat_ranges,
    segment_sums,
)

# Longer words are scored in spans of this many bytes. Together with the per-byte scaling factor and
# the probability floor, this keeps all sums within float64 range.
_MAX_SPAN_BYTES = 40
_GAIN_PER_BYTE = 1e4
_MIN_PROBABILITY = 1e-10
_PSEUDO_COUNT = 0.01
# Number of cells (spans x languages) processed per block.
_BLOCK_CELLS = 1 << 16

Edges = tuple[int, int, np.ndarray, np.ndarray]


class PieceVocabulary:
    """A vocabulary stored as a byte trie. Every byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Iterable[str]) -> None:
        single_bytes = (bytes([byte]) for byte in range(256))
        self.spellings = sorted({*single_bytes, *(piece.encode() for piece in pieces)})

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceVocabulary:
        """Load a SentencePiece model's lowercase pieces. A leading space marks a word start."""
        with files.open_file(path) as stream:
            model = SentencePieceProcessor(model_proto=stream.read())
        pieces = (
            model.id_to_piece(idx).replace("▁", " ")
            for idx in range(model.vocab_size())
            if not (
                model.is_control(idx) or model.is_unknown(idx) or model.is_byte(idx)
            )
        )
        return cls(
            piece for piece in pieces if piece == piece.lower() and " " not in piece[1:]
        )

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each column of piece probabilities."""
        weights = probabilities * self._gains[:, None]
        data, span_offsets, word_offsets = _split_into_spans(words)
        scores = np.empty((len(span_offsets) - 1, weights.shape[1]))
        for lattice in self._lattices(
            data, span_offsets, _BLOCK_CELLS // weights.shape[1] + 1
        ):
            totals = lattice.totals(lattice.forward(weights))
            scores[lattice.members] = np.log(
                totals / _GAIN_PER_BYTE ** lattice.sizes[:, None]
            )
        return segment_sums(scores, word_offsets)

    def fit(self, words: pa.Array, counts: np.ndarray, iterations: int) -> np.ndarray:
        """Estimate piece probabilities from word counts using expectation maximisation (EM)."""
        data, span_offsets, word_offsets = _split_into_spans(words)
        lattices = list(self._lattices(data, span_offsets, _BLOCK_CELLS))
        counts = np.repeat(counts, np.diff(word_offsets))
        probabilities = np.full(len(self.spellings), 1 / len(self.spellings))
        for _ in range(iterations):
            expected_counts = np.full(len(self.spellings), _PSEUDO_COUNT)
            for lattice in lattices:
                lattice.add_uses(
                    expected_counts,
                    probabilities * self._gains,
                    counts[lattice.members],
                )
            probabilities = np.maximum(
                expected_counts / expected_counts.sum(), _MIN_PROBABILITY
            )
        return probabilities

    @cached_property
    def _gains(self) -> np.ndarray:
        return _GAIN_PER_BYTE ** np.array(
            [min(len(piece), _MAX_SPAN_BYTES + 3) for piece in self.spellings]
        )

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The (node, byte) transition table (0 if no child) and each node's piece id (or -1)."""
        prefixes = {
            piece[:size] for piece in self.spellings for size in range(len(piece) + 1)
        }
        node_ids = {prefix: idx for idx, prefix in enumerate(sorted(prefixes, key=len))}
        transitions = np.zeros(256 * len(node_ids), np.min_scalar_type(len(node_ids)))
        edge_indices = [
            256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in node_ids if prefix
        ]
        transitions[edge_indices] = np.arange(1, len(node_ids))
        node_to_piece = np.full(len(node_ids), -1)
        node_to_piece[[node_ids[piece] for piece in self.spellings]] = np.arange(
            len(self.spellings)
        )
        return transitions, node_to_piece

    def _lattices(
        self, data: np.ndarray, offsets: np.ndarray, block_size: int
    ) -> Iterator[_Lattice]:
        longest_first = np.argsort(-np.diff(offsets).astype(np.int8), kind="stable")
        for start in range(0, len(longest_first), block_size):
            yield _Lattice(
                self, data, offsets, longest_first[start : start + block_size]
            )


class _Lattice:
    """A lattice of all piece matches in a block of spans sorted by descending length."""

    def __init__(
        self,
        vocab: PieceVocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        span_ids: np.ndarray,
    ) -> None:
        self.members = span_ids
        starts = offsets[span_ids]
        self.sizes = offsets[span_ids + 1] - starts
        # _reach[i] is the number of spans with at least i bytes.
        self._reach = np.searchsorted(
            -self.sizes, -np.arange(self.sizes[0] + 2), "right"
        )
        self._edges: list[Edges] = []
        transitions, node_to_piece = vocab.trie
        for begin in range(self.sizes[0]):
            active = np.arange(self._reach[begin + 1])
            nodes, end = np.zeros_like(active), begin
            while len(active):
                nodes = transitions[256 * nodes + data[starts[active] + end]].astype(
                    np.int64
                )
                end += 1
                piece_ids = node_to_piece[nodes]
                matches = np.flatnonzero(piece_ids >= 0)
                self._edges.append((begin, end, active[matches], piece_ids[matches]))
                extendable = np.flatnonzero(
                    nodes[: np.searchsorted(active, self._reach[end + 1])] > 0
                )
                active = active[extendable]
                nodes = nodes[extendable]

    def forward(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return, for each position, the total weight of all segmentations ending there."""
        alpha = [np.zeros((count, *weights.shape[1:])) for count in self._reach[:-1]]
        alpha[0][:] = 1
        for begin, end, active, piece_ids in self._edges:
            incoming = weights.take(piece_ids, axis=0)
            if len(active) == len(alpha[end]):
                alpha[end] += incoming * alpha[begin][: len(active)]
            else:
                incoming *= alpha[begin].take(active, axis=0)
                alpha[end][active] = incoming + alpha[end].take(active, axis=0)
        return alpha

    def totals(self, alpha: list[np.ndarray]) -> np.ndarray:
        """Return the forward sum at the end of each span."""
        final_sums = [
            sums[n_longer:]
            for sums, n_longer in zip(alpha, self._reach[1:], strict=True)
        ]
        return np.concatenate(final_sums[::-1])

    def add_uses(
        self, expected_counts: np.ndarray, weights: np.ndarray, counts: np.ndarray
    ) -> None:
        """Accumulate expected piece counts in place using the forward-backward algorithm."""
        alpha = self.forward(weights)
        scale = counts / self.totals(alpha)
        beta = [
            np.where(self.sizes[:count] == position, scale[:count], 0)
            for position, count in enumerate(self._reach[:-1])
        ]
        for begin, end, active, piece_ids in reversed(self._edges):
            outgoing = weights[piece_ids] * beta[end][active]
            beta[begin][active] += outgoing
            np.add.at(expected_counts, piece_ids, alpha[begin][active] * outgoing)


def _split_into_spans(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-prefixed word bytes, span byte offsets and per-word offsets into the spans."""
    data, offsets = from_binary_array(pc.binary_replace_slice(words, 0, 0, " "))
    sizes = np.diff(offsets)
    n_spans = -(-sizes // _MAX_SPAN_BYTES)
    starts = np.repeat(offsets[:-1], n_spans) + _MAX_SPAN_BYTES * concat_ranges(
        np.zeros_like(n_spans), n_spans
    )
    for _ in range(3):
        starts -= data[starts] & 0xC0 == 0x80
    return data, np.append(starts, len(data)), sizes_to_offsets(n_spans)
