"""Extract the main content of web pages by classifying text blocks with a bidirectional LSTM."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.numbers import deterministic_uniform
from slotcast.llm.arrays import to_list_array, sizes_to_offsets, segment_sums
from slotcast.llm.bilstm import BiLstm
from slotcast.llm.html_blocks import (
    ARTICLE_BIT,
    CONTENT,
    FURNITURE,
    PATH_BITS,
    Leaf,
    parse_leaves,
)
from slotcast.llm.html_examples import Example, SyntheticPageGenerator, self_labelled
from slotcast.llm.tasks import Columns, add_text_derived_columns, text_or_empty
from slotcast.llm.words import Words

_WORD_BUCKETS = 32
_PATH_BYTES = -(-PATH_BITS // 8)
# Longer pages are split into windows of this many leaves to keep each training step cheap.
_TRAINING_WINDOW = 64
# Oversample during the scan, since some pages are duplicates or exceed the size limit.
_OVERSAMPLING_FACTOR = 4


@dataclass(frozen=True)
class BlockLabeller:
    """Classifies a page's leaves as main content or boilerplate with a bidirectional LSTM.

    A leaf's features are the tags and hashed class/id/role words on its path, a hashed bag of
    words, and a few length and position features.
    """

    network: BiLstm

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        sample_pages: int = 300,
        sample_page_bytes: int = 200_000,
        layouts: int = 1200,
        steps: int = 300,
        seed: int = 0,
    ) -> BlockLabeller:
        """Train on a bounded sample of ``pages.html``. No labels are required.

        Up to ``sample_pages`` distinct pages of at most ``sample_page_bytes`` are sampled by hash.
        Pages whose markup identifies the main content provide weak labels, and their paragraphs
        are used to generate ``layouts`` synthetic pages. If there are no such pages, the synthetic
        pages use placeholder text.
        """
        sample_key = deterministic_uniform("html", seed, "page")
        fraction = _OVERSAMPLING_FACTOR * sample_pages / (pages.count() + 1)
        is_sampled = F.octet_length("html").between(1, sample_page_bytes) & (
            sample_key < fraction
        )
        sampled_df = pages.select(text_or_empty("html")).filter(is_sampled).distinct()
        sample = [row.html for row in sampled_df.orderBy(sample_key).take(sample_pages)]
        examples = list(filter(None, map(self_labelled, sample)))
        paragraphs = [
            leaf.text
            for leaves, labels in examples
            for leaf, is_main in zip(leaves, labels, strict=True)
            if is_main
        ]
        generator = SyntheticPageGenerator(paragraphs, seed)
        examples += [generator.example() for _ in range(layouts)]
        examples += [generator.bare_example() for _ in range(layouts // 10 + 1)]
        return cls.from_examples(examples, steps, seed)

    @classmethod
    def from_examples(
        cls, examples: Sequence[Example], steps: int, seed: int = 0
    ) -> BlockLabeller:
        """Train on (leaves, labels) pairs, one per page."""
        features, bounds, _ = _extract_features([leaves for leaves, _ in examples])
        labels = np.fromiter(
            chain.from_iterable(labels for _, labels in examples), np.float32
        )
        window_starts = [
            window_start
            for start, end in zip(bounds[:-1], bounds[1:], strict=True)
            for window_start in range(start, end, _TRAINING_WINDOW)
        ]
        network = BiLstm(features.shape[1], seed=seed)
        windows = zip(
            np.split(features, window_starts[1:]),
            np.split(labels, window_starts[1:]),
            strict=True,
        )
        network.fit(list(windows), steps)
        return cls(network)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main content of the full ``html`` as ``text`` and its length as ``n_chars``.

        Each block is written on its own line, with HTML entities decoded and whitespace collapsed.
        Scripts, styles and HTML comments are always excluded. No shuffle is required.

        Null or empty pages and pages without main content produce an empty string. Malformed HTML
        is parsed on a best-effort basis. Each input row produces one output row regardless of its
        ID, and existing ``text`` and ``n_chars`` columns are overwritten.
        """

        def extract_main_text(html_pages: pa.Array) -> Columns:
            texts = self.main_texts(html_pages.to_pylist())
            return texts, pc.utf8_length(texts)

        schema = "text string, n_chars long"
        return add_text_derived_columns(
            pages, "html", extract_main_text, schema, chunk_bytes=1 << 20
        )

    def main_texts(self, pages: Sequence[str]) -> pa.Array:
        """Return the main text of each HTML page."""
        features, bounds, texts = _extract_features(
            [parse_leaves(page) for page in pages]
        )
        is_main = self.network.logits(features, bounds) > 0
        counts = segment_sums(is_main, bounds, np.int64)
        return pc.binary_join(
            to_list_array(texts.filter(is_main), sizes_to_offsets(counts)), "\n"
        )


def _extract_features(
    pages: Sequence[list[Leaf]],
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the feature matrix (one row per leaf), each page's row offsets, and the leaf texts."""
    leaves = list(chain.from_iterable(pages))
    texts = pa.array([leaf.text for leaf in leaves], pa.string())
    packed_paths = b"".join(leaf.path.to_bytes(_PATH_BYTES) for leaf in leaves)
    path_bits = np.unpackbits(np.frombuffer(packed_paths, np.uint8)).reshape(
        -1, 8 * _PATH_BYTES
    )

    words = Words.split(pc.ascii_lower(texts))
    flat_idx = words.text_of * _WORD_BUCKETS + (words.hashes % _WORD_BUCKETS).astype(
        np.int64
    )
    bag_of_words = np.bincount(flat_idx, minlength=len(leaves) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    ends_sentence = pc.match_substring_regex(texts, r"[.!?。][\pP]?$")
    columns = (
        path_bits,
        bag_of_words / (words.counts[:, None] + 8),
        np.log1p(words.counts) / 2 - 1,
        ends_sentence.to_numpy(zero_copy_only=False),
        np.array(
            [row for page in pages for row in _compute_position_features(page)]
        ).reshape(-1, 11),
    )
    features = np.column_stack([column.astype(np.float32) for column in columns])
    return (
        features,
        sizes_to_offsets(np.array([len(page) for page in pages], np.int64)),
        texts,
    )


def _compute_position_features(leaves: list[Leaf]) -> list[tuple[float, ...]]:
    """Compute each leaf's position relative to the page and the container with the top text score."""
    if not leaves:
        return []
    text_scores, page_bits = Counter(), 0
    for leaf in leaves:
        is_candidate = not leaf.path & FURNITURE
        text_scores[leaf.container] += (
            is_candidate * (1 - leaf.link_share) * len(leaf.text) ** 0.5
        )
        page_bits |= is_candidate * leaf.path
    ((top_container, top_score),) = text_scores.most_common(1)
    top_container_end = (
        len(leaves) if top_container.end_leaf is None else top_container.end_leaf
    )
    return [
        (
            leaf.link_share,
            i / len(leaves),
            text_scores[leaf.container] / (top_score + 1),
            leaf.container is top_container,
            i < top_container.first_leaf,
            i >= top_container_end,
            i > 0 and leaf.container is leaves[i - 1].container,
            i == leaf.container.first_leaf,
            min(max(leaf.container.depth - top_container.depth, -2), 2) / 2,
            bool(page_bits & ARTICLE_BIT & ~leaf.path),
            bool(page_bits & CONTENT & ~leaf.path),
        )
        for i, leaf in enumerate(leaves)
    ]
