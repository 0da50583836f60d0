"""Corpus-wide token counts and the size-limited vocabulary that is broadcast to every task."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import distinct, find_in_sorted, splitmix64
from slotcast.llm.tasks import Batches, Columns, map_batches, chunk_text_batches
from slotcast.llm.words import Words
from slotcast.sources.folders import materialize

# Number of classes that words are hashed into by their first two bytes and trailing punctuation.
SPELLING_CLASSES = 192

_END_TOKEN = 0
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_MAX_PENDING_COUNTS = 1_500_000


@dataclass(frozen=True)
class Tokens:
    """A batch of ASCII-lowercased, tokenized texts, each followed by an end token.

    ``words`` and ``classes`` describe the distinct tokens. ``uses`` holds an index into them for
    each token occurrence.
    """

    words: np.ndarray
    classes: np.ndarray
    uses: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize texts on ASCII whitespace, identifying each word by its 64-bit hash."""
        split = Words.split(pc.ascii_lower(texts))
        words, word_indices = distinct(split.hashes.view(np.int64))
        sample_positions = np.empty(len(words), np.int64)
        sample_positions[word_indices] = np.arange(len(word_indices))
        starts = split.starts[sample_positions]
        ends = split.ends[sample_positions]
        first, second, last = (
            split.data[offsets].astype(np.int64)
            for offsets in (starts, np.minimum(starts + 1, ends - 1), ends - 1)
        )
        classes = (
            splitmix64(first << 16 | second << 8 | last * _IS_PUNCTUATION[last])
            % SPELLING_CLASSES
        )
        return cls(
            np.append(words, _END_TOKEN),
            np.append(classes.astype(np.int64), 0),
            np.insert(word_indices.astype(np.int64), split.bounds[1:], len(words)),
            split.bounds + np.arange(len(texts) + 1),
        )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Count all tokens in ``texts`` and return a materialized (word, class, count) table."""

    def merge_counts(partials: list[tuple[np.ndarray, ...]]) -> Columns:
        words, classes, counts = map(np.concatenate, zip(*partials, strict=True))
        unique_words, word_indices = distinct(words)
        word_classes = np.empty(len(unique_words), np.int32)
        word_classes[word_indices] = classes
        return (
            unique_words,
            word_classes,
            np.bincount(word_indices, counts).astype(np.int64),
        )

    def count_partition(batches: Batches) -> Iterator[Columns]:
        partials = []
        for chunk in chunk_text_batches(batches):
            tokens = Tokens.of(chunk["text"])
            partials.append(
                (
                    tokens.words,
                    tokens.classes.astype(np.uint8),
                    np.bincount(tokens.uses),
                )
            )
            if sum(len(words) for words, *_ in partials) > _MAX_PENDING_COUNTS:
                yield merge_counts(partials)
                partials = []
        if partials:
            yield merge_counts(partials)

    partial_counts = map_batches(
        texts, count_partition, "word long, class int, count long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(
            F.min("class").alias("class"), F.sum("count").alias("count")
        )
    )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their mapping to a neural model's inputs and outcomes.

    The top ``outcome_words`` words each have their own outcome, and the top ``input_words`` each
    have their own input embedding. All other words fall back to their spelling class.
    ``masses`` is each outcome's unnormalized prior: the sum of its words' add-one smoothed counts,
    plus one per class for unseen words.
    """

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    masses: np.ndarray
    input_words: int
    total_tokens: int
    different_tokens: int

    @classmethod
    def of(
        cls,
        counts: DataFrame,
        max_vocab_size: int,
        input_words: int,
        outcome_words: int,
    ) -> Lexicon:
        """Collect the totals and at most ``max_vocab_size`` rows of a ``count_tokens`` table."""
        class_totals = (
            counts.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
        )
        top_words = counts.filter(
            F.col("count") > _find_count_cutoff(counts, max_vocab_size)
        ).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        words, classes, word_counts = (
            column.to_numpy() for column in top_words.columns
        )
        masses = np.concatenate(
            [np.ones(SPELLING_CLASSES), word_counts[:outcome_words] + 1]
        )
        for class_id, n_tokens, n_distinct in class_totals:
            masses[class_id] += n_tokens + n_distinct
        np.subtract.at(masses, classes[:outcome_words], word_counts[:outcome_words] + 1)
        ranks = np.argsort(words)
        return cls(
            words[ranks],
            word_counts[ranks],
            ranks,
            masses,
            min(input_words, len(words)),
            sum(n_tokens for _, n_tokens, _ in class_totals),
            sum(n_distinct for *_, n_distinct in class_totals),
        )

    @property
    def inputs(self) -> int:
        """The number of input embeddings: classes, frequent words and a start-of-text token."""
        return SPELLING_CLASSES + self.input_words + 1

    def encode(
        self, tokens: Tokens, context_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's context and outcome, and each word's count (0 if not in the lexicon)."""
        vocab_indices = find_in_sorted(self.words, tokens.words)
        word_ids = (
            SPELLING_CLASSES
            + np.append(self.ranks, np.iinfo(np.int32).max)[vocab_indices]
        )
        inputs = np.where(word_ids < self.inputs - 1, word_ids, tokens.classes).astype(
            np.int32
        )[tokens.uses]
        outcomes = np.where(word_ids < len(self.masses), word_ids, tokens.classes)[
            tokens.uses
        ]
        contexts = np.empty((len(inputs), context_size), np.int32)
        for lag in range(context_size):
            inputs = np.roll(inputs, 1)
            inputs[tokens.bounds[:-1]] = self.inputs - 1
            contexts[:, lag] = inputs
        return contexts, outcomes, np.append(self.counts, 0)[vocab_indices]


def _find_count_cutoff(counts: DataFrame, max_vocab_size: int) -> int:
    """Return the count threshold that at most ``max_vocab_size`` words exceed.

    The histogram is safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct counts.
    """
    vocab_size = 0
    for count, n_words in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        vocab_size += n_words
        if vocab_size > max_vocab_size:
            return count
    return 0
