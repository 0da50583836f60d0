"""Language identification using unigram models marginalized over all segmentations.

Each language has its own probabilities for the subword pieces of one public vocabulary. A text's
likelihood is the sum over all its segmentations into those pieces. No piece spans whitespace, so
the sum factorizes over words, and each distinct word in a batch is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.arrays import sizes_to_offsets, segment_sums
from slotcast.llm.piece_lattice import PieceVocabulary
from slotcast.llm.tasks import (
    Batches,
    Columns,
    add_text_derived_columns,
    map_batches,
    iter_sorted_groups,
    chunk_text_batches,
    text_or_empty,
)
from slotcast.session import get_shuffle_partitions
from slotcast.sources.small import collect_bounded, create_small_dataframe

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
# Approximate number of scores (words times languages) gathered at once.
_GATHER_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with piece ``probabilities`` (a column per language) and log priors."""

    pieces: PieceVocabulary
    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary: PieceVocabulary,
        texts_per_language: int = 2000,
        words_per_language: int = 100_000,
        iterations: int = 5,
    ) -> LanguageIdentifier:
        """Train on the ``text`` and non-null ``lang`` of ``docs``, with one task per language.

        The priors count all distinct texts. The piece probabilities come from a bounded sample:
        the ``words_per_language`` most frequent words in at most ``texts_per_language`` distinct
        texts, sampled by hash. Languages with no words are excluded from the model.
        """
        labelled = docs.select(F.col("lang").cast("string"), text_or_empty()).dropna(
            subset="lang"
        )
        text_counts_df = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
        text_counts = dict(collect_bounded(text_counts_df, _MAX_LANGUAGES, "languages"))
        word_counts = _sample_words(
            labelled, text_counts, texts_per_language, words_per_language
        )
        broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

        def fit_languages(batches: Batches) -> Iterator[Columns]:
            for group in iter_sorted_groups(batches, "lang_key"):
                probabilities = broadcast_vocabulary.value.fit(
                    group["word"], group["count"].to_numpy(), iterations
                )
                yield group["lang"][:1], [probabilities.astype(np.float32).tobytes()]

        by_language = (
            word_counts.withColumn("lang_key", F.xxhash64("lang"))
            .repartition(get_shuffle_partitions(docs.sparkSession), "lang")
            .sortWithinPartitions("lang_key", "word")
        )
        models = sorted(
            map_batches(by_language, fit_languages, "lang string, fit binary").collect()
        )
        return cls(
            vocabulary,
            [lang for lang, _ in models],
            np.log([text_counts[lang] for lang, _ in models]),
            np.array(
                [np.frombuffer(model_bytes, np.float32) for _, model_bytes in models]
            ).T.copy(),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, using the full ``text``.

        Texts that are null, empty or have no letters are labelled ``und`` with score 0, as are all
        texts if the model has no languages. Ties go to the language that sorts first. Each input
        row yields one output row regardless of its id. Existing columns with these names are
        overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def identify_language(texts: pa.Array) -> Columns:
            return broadcast_model.value.predict(texts)

        schema = "lang_pred string, score double"
        return add_text_derived_columns(
            docs, "text", identify_language, schema, chunk_bytes=8 << 20
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(
            has_letter, log_joint.argmax(axis=1), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            posterior * has_letter,
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each lowercased text under each language."""
        words, offsets = _split_lowercase_words(texts)
        encoded = words.dictionary_encode()
        word_indices = encoded.indices.to_numpy().astype(np.int64)
        block_size = _GATHER_CELLS // (len(encoded.dictionary) + 1) + 1
        columns = []
        for start in range(0, len(self.languages), block_size):
            block_probabilities = self.probabilities[:, start : start + block_size]
            scores = self.pieces.log_likelihoods(
                encoded.dictionary, block_probabilities
            ).T.copy()
            columns += [
                segment_sums(word_scores[word_indices], offsets)
                for word_scores in scores
            ]
        return np.stack(columns, axis=1)


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    is_nonempty = pc.binary_length(word_lists.values).to_numpy() > 0
    counts = segment_sums(is_nonempty, word_lists.offsets.to_numpy(), np.int64)
    return (
        word_lists.values
        if is_nonempty.all()
        else word_lists.values.filter(is_nonempty)
    ), sizes_to_offsets(counts)


def _sample_words(
    labelled: DataFrame, text_counts: dict[str, int], max_texts: int, max_words: int
) -> DataFrame:
    """Return the most frequent words (lang, word, count) in a sample of each language's texts."""

    def limit_per_language(df: DataFrame, limit: int, *order_by) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
        return df.withColumn("rank", rank).filter(F.col("rank") <= limit).drop("rank")

    def count_words(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_text_batches(batches):
            words, offsets = _split_lowercase_words(chunk["text"])
            langs = chunk["lang"].take(
                np.repeat(np.arange(len(chunk)), np.diff(offsets))
            )
            occurrences = pa.table({"lang": langs, "word": words})
            grouped = occurrences.group_by(["lang", "word"], use_threads=False)
            for batch in grouped.aggregate([([], "count_all")]).to_batches():
                yield batch["lang"], batch["word"], batch["count_all"]

    # Downsample before the shuffle, keeping slightly more than each language's sample size.
    fractions = [
        (lang, 1.25 * max_texts / max(count, 1)) for lang, count in text_counts.items()
    ]
    fractions_df = F.broadcast(
        create_small_dataframe(
            labelled.sparkSession, fractions, "lang string, share double"
        )
    )
    sample_key = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)
    downsampled = (
        labelled.join(fractions_df, "lang")
        .filter(sample_key < F.col("share"))
        .select("lang", "text")
    )
    sample = limit_per_language(downsampled.distinct(), max_texts, sample_key)
    partial_counts = map_batches(
        sample, count_words, "lang string, word string, count long"
    )
    word_counts = (
        partial_counts.repartition(
            get_shuffle_partitions(labelled.sparkSession), "lang"
        )
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    return limit_per_language(
        word_counts, max_words, F.desc("count"), F.xxhash64("word")
    )
