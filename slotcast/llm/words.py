"""Vectorized word tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from slotcast.llm.arrays import from_binary_array, splitmix64, segment_ids

WHITE_SPACE = string.whitespace.encode()

# Words up to this many bytes are hashed in 8-byte chunks, vectorized across the batch.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words. Word ``i`` is ``data[starts[i]:ends[i]]``.

    ``bounds`` holds the word offsets of each text. Every word is preceded by a separator.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split texts on runs of the ASCII ``separators``, which must include a space."""
        padded, offsets = from_binary_array(pc.binary_replace_slice(texts, 0, 0, " "))
        data = padded.tobytes() + b" " * 8
        in_word = np.frombuffer(
            data.translate(_build_non_separator_table(separators)), bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            np.frombuffer(data, np.uint8),
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(first_chunk ^ lengths.view(np.uint64) * _ODD_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of each word n-gram that lies within a single text."""
        hashes = window_hashes(self.hashes, ngram_size)
        ngram_starts = np.flatnonzero(
            self.text_of[: len(hashes)] == self.text_of[ngram_size - 1 :]
        )
        return hashes[ngram_starts], ngram_starts


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= _ODD_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return splitmix64(combined)


def _build_non_separator_table(separators: bytes) -> bytes:
    return bytes(byte not in separators for byte in range(256))
