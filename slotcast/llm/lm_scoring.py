"""Score texts with a log-bilinear language model trained on the full corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    segment_sums,
)
from slotcast.llm.lexicon import SPELLING_CLASSES, Lexicon, Tokens, count_tokens
from slotcast.llm.log_bilinear import LogBilinear
from slotcast.llm.tasks import (
    Batches,
    Columns,
    add_text_derived_columns,
    map_batches,
    chunk_text_batches,
    text_or_empty,
)
from slotcast.operators.joins import lookup_join
from slotcast.sources.folders import materialize

# Training runs for one epoch, with model replicas averaged after these percentages of the texts.
# The short first round gives all replicas a common warm start.
_AVERAGING_SCHEDULE = (0, 5, 30, 100)
_STATE_BLOCKS = 256


@dataclass(frozen=True)
class CorpusModel:
    """A class-based log-bilinear model over an open vocabulary.

    The network predicts frequent words directly and rare words by spelling class. A class's
    probability is split among its words by their add-one smoothed corpus counts. ``counts`` covers
    every word and stays distributed; only the fixed-size lexicon and network are broadcast.
    """

    counts: DataFrame
    lexicon: Lexicon
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        context_size: int = 3,
        embedding_dim: int = 16,
        outcome_words: int = 192,
        input_words: int = 4096,
        held_words: int = 500_000,
    ) -> CorpusModel:
        """Count the tokens in ``docs.text``, then train for one epoch.

        A null text is treated as empty (a single end token). Duplicate rows are each counted.

        Args:
            context_size: Number of preceding words used for each prediction.
            embedding_dim: Dimension of the word embeddings.
            outcome_words: Number of words the network predicts directly rather than by class.
                The cost of normalization grows with this value.
            input_words: Number of words with their own input embedding.
            held_words: Maximum number of word counts to broadcast. The rest are looked up with a
                join, which gives the same results.
        """
        texts = docs.select(text_or_empty())
        counts = count_tokens(texts)
        lexicon = Lexicon.of(counts, held_words, input_words, outcome_words)
        network = LogBilinear(
            lexicon.inputs, lexicon.masses, context_size, embedding_dim
        )
        lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
        bucket = F.pmod(F.xxhash64("text"), F.lit(100))
        for low, high in pairwise(_AVERAGING_SCHEDULE):
            network = _train(
                texts.filter(bucket.between(low, high - 1)), lexicon_bc, network
            )
        return cls(counts, lexicon, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each row in ``docs`` (doc_id, text).

        Returns ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in
        training), ``base_score`` (log10 probability under an add-one smoothed unigram model) and
        ``score`` (log10 probability under this model).

        A null or empty text is scored as a single end token. Each input row produces one output
        row, even with a null or duplicate id, and empty input returns no rows. A model fitted on
        empty input treats all tokens as unknown but still returns finite scores. Other columns are
        ignored.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.lexicon, self.network)
        )

        def score_batch(texts: pa.Array) -> Columns:
            return _score_with_lexicon(texts, *model_bc.value)

        schema = "n_tokens long, log_counts double, score double, others array<long>"
        scored = add_text_derived_columns(
            docs.select("doc_id", "text"), "text", score_batch, schema
        )
        partial_scores = materialize(
            scored.drop("text").withColumn("row", F.monotonically_increasing_id())
        )

        oov_words = partial_scores.select("row", F.explode("others").alias("word"))
        rare_word_stats = (
            lookup_join(
                oov_words,
                self.counts.select("word", "count"),
                ["word"],
                "inner",
                spread_by="row",
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
            )
        )
        n_tokens = F.col("n_tokens")
        log_rare = F.col("log_rare")
        unigram_mass = self.lexicon.total_tokens + self.lexicon.different_tokens + 1
        return (
            partial_scores.withColumn("n_held", n_tokens - F.size("others"))
            .join(rare_word_stats, "row", "left")
            .fillna(0, ["n_rare", "log_rare"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_held") + F.col("n_rare")).alias("n_known"),
                (
                    F.col("log_counts") + log_rare - n_tokens * math.log10(unigram_mass)
                ).alias("base_score"),
                (F.col("score") + log_rare).alias("score"),
            )
        )


def _score_with_lexicon(
    texts: pa.Array, lexicon: Lexicon, network: LogBilinear
) -> Columns:
    """Score texts, treating words outside the lexicon as unseen, and also return those words."""
    tokens = Tokens.of(texts)
    contexts, outcomes, counts = lexicon.encode(tokens, network.context)
    log_counts = np.log10(counts + 1)[tokens.uses]
    in_class_log_probs = (log_counts - np.log10(lexicon.masses)[outcomes]) * (
        outcomes < SPELLING_CLASSES
    )
    scores = (
        network.log_probabilities(contexts, outcomes) / math.log(10)
        + in_class_log_probs
    )
    oov_indices = np.flatnonzero(log_counts == 0)
    return (
        np.diff(tokens.bounds),
        segment_sums(log_counts, tokens.bounds),
        segment_sums(scores, tokens.bounds),
        to_list_array(
            tokens.words[tokens.uses[oov_indices]],
            np.searchsorted(oov_indices, tokens.bounds),
        ),
    )


def _train(
    texts: DataFrame, lexicon_bc: Broadcast, network: LogBilinear
) -> LogBilinear:
    """Train one network replica per partition and average them, weighted by token count.

    Replica states are split into blocks that are summed on the executors, so the driver collects
    only one model.
    """
    network_bc = texts.sparkSession.sparkContext.broadcast(network)
    block_offsets = np.linspace(0, len(network.state), _STATE_BLOCKS + 1).astype(
        np.int64
    )

    def train_replica(batches: Batches) -> Iterator[Columns]:
        replica = network_bc.value.with_state(network_bc.value.state)
        n_tokens = 0
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for chunk in chunk_text_batches(batches):
            contexts, outcomes, _ = lexicon_bc.value.encode(
                Tokens.of(chunk["text"]), replica.context
            )
            replica.train(contexts, outcomes, rng)
            n_tokens += len(outcomes)
        if n_tokens:
            yield np.arange(_STATE_BLOCKS), [n_tokens] * _STATE_BLOCKS, to_binary_array(
                replica.state, block_offsets
            )

    def average_blocks(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for block, n_tokens, state in zip(
                *(c.to_pylist() for c in batch.columns), strict=True
            ):
                total_tokens, weighted_sum = sums.get(block, (0, 0))
                sums[block] = total_tokens + n_tokens, weighted_sum + np.float64(
                    n_tokens
                ) * np.frombuffer(state, "f4")
        for block, (total_tokens, weighted_sum) in sums.items():
            yield [block], [(weighted_sum / total_tokens).astype("f4").tobytes()]

    replicas = map_batches(
        texts, train_replica, "block int, tokens long, numbers binary"
    )
    averaged = map_batches(
        replicas.repartition("block"), average_blocks, "block int, numbers binary"
    ).toArrow()
    if not len(averaged):
        return network
    return network.with_state(
        from_binary_array(averaged.sort_by("block")[1].combine_chunks(), "f4")[0]
    )
