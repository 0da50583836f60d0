"""Detect benchmark contamination in training documents with BM25 retrieval and n-gram overlap."""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    find_run_offsets,
    find_in_sorted,
    segment_ids,
    concat_ranges,
)
from slotcast.llm.bm25 import Bm25Index, CollectionStats
from slotcast.llm.row_keys import broadcast_if_small, row_key
from slotcast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    chunk_text_batches,
    text_or_empty,
)
from slotcast.llm.words import WHITE_SPACE, Words, window_hashes
from slotcast.sources.folders import materialize, unique_name
from slotcast.sources.small import create_small_dataframe

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_MIN_OVERLAP_WORDS = 32
# Ensures a score equal to the threshold passes regardless of floating-point summation order.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a passage contains a benchmark item.

    A passage is a candidate if its BM25 score is at least ``min_score`` times the score of the
    question itself. A word in an item overlaps if it belongs to an n-gram of ``run_words`` words
    that also occurs in the passage; a shorter question or answer must match in full. The item has
    leaked if at least ``min_words`` words overlap and the overlap covers at least ``min_overlap``
    of either the question or the question and answer combined.

    A passage that shares ``long_run_words`` consecutive words with an item always matches,
    regardless of score or overlap ratio. That n-gram may span the question and the answer.
    """

    min_score: float = 0.5
    run_words: int = 5
    min_words: int = 8
    min_overlap: float = 0.6
    long_run_words: int = 13


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split benchmark items (item_id, text) into (item_id, question, answer).

    The answer is the text after ``Answer:``. Without that marker, the item is treated as a prompt
    and a continuation, with the last quarter of the words as the continuation.
    """
    marker_parts = F.split("text", r"(?i)\banswer:", 2)
    words = F.split(F.trim("text"), r"\s+")
    prompt_len = F.size(words) - F.floor(F.size(words) / 4).cast("int")
    prompt = F.slice(words, 1, prompt_len)
    continuation = F.slice(words, prompt_len + 1, F.size(words))
    parts = F.when(F.size(marker_parts) == 2, marker_parts).otherwise(
        F.array(F.array_join(prompt, " "), F.array_join(continuation, " "))
    )
    return benchmark.select("item_id", text_or_empty()).select(
        "item_id", parts[0].alias("question"), parts[1].alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    index_chars: int = 8_000_000,
) -> DataFrame:
    """Match documents (doc_id, text) to the items (item_id, question, answer) they contain.

    Words are case-insensitive sequences of letters and digits. The full text of each document is
    split into passages that overlap by the longest item's length, and each passage is used to query
    the item index. The index is broadcast, so no text is shuffled. If the items total more than
    about ``index_chars`` characters, the index is sharded and ``docs`` is scanned once per shard.
    BM25 statistics and passage length are computed over all items, so sharding does not change the
    result.

    Returns ``doc_id``, the ``row_key`` identifying the source row, ``item_id``, and the ``score``,
    ``question_overlap`` and ``answer_overlap`` of the best passage. An overlap is null if that part
    has no words.

    Null and empty texts never match. Rows with null or duplicate IDs in either table are processed
    independently. Items shorter than ``min_words`` are insufficient evidence and never match.
    If either table is empty, the result is empty. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), text_or_empty()
    )
    items = items.select("item_id", text_or_empty("question"), text_or_empty("answer"))
    schema = (
        f"doc_id long, row_key long, item_id {items.schema['item_id'].dataType.simpleString()},"
        " score double, question_overlap double, answer_overlap double"
    )
    total_chars = (
        items.agg(F.sum(F.length("question") + F.length("answer") + 1)).first()[0] or 0
    )
    num_shards = math.ceil(total_chars / index_chars)
    results = [create_small_dataframe(docs.sparkSession, [], schema)]
    if num_shards:
        results += (
            _search(texts, index, schema)
            for index in _build_indexes(items, num_shards, rules)
        )
    return reduce(DataFrame.union, results)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, preserving all columns."""
    join_key = unique_name("key")
    contaminated_keys = find_leaks(docs, items, rules).select(
        F.col("row_key").alias(join_key)
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(broadcast_if_small(contaminated_keys), join_key, "anti")
        .drop(join_key)
    )


def _build_indexes(
    items: DataFrame, num_shards: int, rules: LeakRules
) -> Iterator["_ItemIndex"]:
    """Yield an index for each non-empty shard, using statistics from the full benchmark."""

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            is_eligible, word_hashes, sizes = _tokenize_items(
                pa.Table.from_batches([batch]), rules
            )
            bounds = sizes_to_offsets(sizes.sum(axis=1))
            yield batch["shard"].filter(is_eligible), to_list_array(
                word_hashes.view(np.int64), bounds
            )

    items = items.withColumn(
        "shard", F.pmod(F.xxhash64(*items.columns), F.lit(num_shards))
    )
    tokenized = map_batches(
        items.drop("item_id"), tokenize_batches, "shard long, words array<long>"
    )
    tokenized = materialize(tokenized)
    word_count = F.size("words")
    num_items, total_words, max_item_words, non_empty_shards = tokenized.agg(
        F.count("*"), F.sum(word_count), F.max(word_count), F.collect_set("shard")
    ).first()
    vocabulary = materialize(
        tokenized.select("shard", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("holders"), F.collect_set("shard").alias("shards"))
    )
    for shard in sorted(non_empty_shards):
        shard_vocab = (
            vocabulary.filter(F.array_contains("shards", shard))
            .drop("shards")
            .toArrow()
        )
        word_hashes, order = np.unique(
            shard_vocab["word"].to_numpy().view(np.uint64), return_index=True
        )
        stats = CollectionStats(
            num_items,
            total_words / num_items,
            word_hashes,
            shard_vocab["holders"].to_numpy()[order],
        )
        yield _ItemIndex(
            items.filter(F.col("shard") == shard).toArrow(),
            rules,
            stats,
            max_item_words,
        )


def _tokenize_items(
    items: pa.Table, rules: LeakRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of items meeting ``min_words``, their word hashes and question/answer sizes."""
    texts = pa.concat_arrays(
        [items[column].combine_chunks() for column in ("question", "answer")]
    )
    words = _words(texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel()))
    sizes = words.counts.reshape(-1, 2)
    is_eligible = sizes.sum(axis=1) >= max(rules.min_words, 1)
    return (
        is_eligible,
        words.hashes[np.repeat(is_eligible, sizes.sum(axis=1))],
        sizes[is_eligible],
    )


class _ItemIndex:
    """Item index. Segments ``2 * i`` and ``2 * i + 1`` are item ``i``'s question and answer."""

    def __init__(
        self,
        items: pa.Table,
        rules: LeakRules,
        stats: CollectionStats,
        max_item_words: int,
    ) -> None:
        is_eligible, word_hashes, sizes = _tokenize_items(items, rules)
        self.ids = items["item_id"].combine_chunks().filter(is_eligible)
        self._words, self._rules = word_hashes, rules
        self._parts = sizes_to_offsets(sizes.ravel())
        self._overlap = max(max_item_words, _MIN_OVERLAP_WORDS)
        is_reference = np.stack([sizes[:, 0] > 0, sizes[:, 0] == 0], axis=1)
        self._bm25 = Bm25Index(
            word_hashes, self._parts[::2], np.repeat(is_reference, sizes.ravel()), stats
        )
        self._long_runs = _NgramIndex(
            word_hashes, self._parts[::2], rules.long_run_words
        )

    def leaks(self, texts: pa.Array) -> list[tuple]:
        """Return (text index, item index, score, question overlap, answer overlap) per leak."""
        words = _words(texts)
        stride = 2 * self._overlap
        passage_counts = np.maximum(-(-(words.counts - self._overlap) // stride), 1)
        text_idx = np.repeat(np.arange(len(texts)), passage_counts)
        starts = words.bounds[text_idx] + stride * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        ends = np.minimum(starts + stride + self._overlap, words.bounds[text_idx + 1])

        term_ids = self._bm25.terms_of(words.hashes)
        match_positions = np.flatnonzero(term_ids >= 0)
        lo = np.searchsorted(match_positions, starts)
        hi = np.searchsorted(match_positions, ends)
        hits = self._bm25.search(
            np.repeat(np.arange(len(text_idx)), hi - lo),
            term_ids[match_positions][concat_ranges(lo, hi - lo)],
            self._rules.min_score * (1 - _EPSILON),
        )
        bm25_matches = set(zip(hits[0].tolist(), hits[1].tolist(), strict=True))
        ngram_matches = self._long_runs.search(words.hashes, starts, ends)
        best_matches: dict[tuple[int, int], tuple] = {}
        for passage, item in sorted(bm25_matches | ngram_matches):
            span = slice(starts[passage], ends[passage])
            if overlap := self._verify(
                words.hashes[span], item, (passage, item) in ngram_matches
            ):
                score = self._bm25.score(term_ids[span], item)
                pair, metrics = (text_idx[passage], item), (
                    overlap[0],
                    score,
                    *overlap[1:],
                )
                best_matches[pair] = max(best_matches.get(pair, metrics), metrics)
        return [(*pair, *metrics[1:]) for pair, metrics in best_matches.items()]

    def _verify(
        self, passage: np.ndarray, item: int, has_long_ngram: bool
    ) -> tuple | None:
        """Return (matched word count, question overlap, answer overlap), or None if not a leak."""
        start, answer_start, end = self._parts[2 * item : 2 * item + 3]
        question = self._words[start:answer_start]
        answer = self._words[answer_start:end]
        question_hits = self._overlapping(question, passage)
        answer_hits = self._overlapping(answer, passage)
        overlap_ratio = max(
            question_hits / max(len(question), 1),
            (question_hits + answer_hits) / (end - start),
        )
        meets_thresholds = (
            question_hits + answer_hits >= self._rules.min_words
            and overlap_ratio >= self._rules.min_overlap
        )
        if not (meets_thresholds or has_long_ngram):
            return None
        return (
            question_hits + answer_hits,
            question_hits / len(question) if len(question) else None,
            answer_hits / len(answer) if len(answer) else None,
        )

    def _overlapping(self, segment: np.ndarray, passage: np.ndarray) -> int:
        width = min(self._rules.run_words, len(segment))
        if not width:
            return 0
        in_passage = (
            find_in_sorted(
                np.sort(window_hashes(passage, width)), window_hashes(segment, width)
            )
            >= 0
        )
        return np.count_nonzero(np.convolve(in_passage, np.ones(width)))


class _NgramIndex:
    """Inverted index from n-grams of ``width`` words to the items that contain them."""

    def __init__(self, word_hashes: np.ndarray, bounds: np.ndarray, width: int) -> None:
        ngrams = window_hashes(word_hashes, width)
        item_idx = segment_ids(bounds)
        valid_starts = np.flatnonzero(item_idx[: len(ngrams)] == item_idx[width - 1 :])
        self._runs, ngram_ids = np.unique(ngrams[valid_starts], return_inverse=True)
        ngram_ids, self._item = np.divmod(
            np.unique(ngram_ids << 32 | item_idx[valid_starts]), 1 << 32
        )
        self._bounds = find_run_offsets(ngram_ids)
        self._width = width

    def search(
        self, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> set[tuple]:
        """Return (passage, item) pairs sharing an n-gram, for passages ``word_hashes[start:end]``."""
        ngram_ids = find_in_sorted(self._runs, window_hashes(word_hashes, self._width))
        match_positions = np.flatnonzero(ngram_ids >= 0)
        lo, hi = np.searchsorted(match_positions, [starts, ends - self._width + 1])
        return {
            (passage, item)
            for passage in np.flatnonzero(lo < hi).tolist()
            for ngram_id in np.unique(
                ngram_ids[match_positions[lo[passage] : hi[passage]]]
            )
            for item in self._item[
                self._bounds[ngram_id] : self._bounds[ngram_id + 1]
            ].tolist()
        }


def _search(texts: DataFrame, index: _ItemIndex, schema: str) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_passages(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_text_batches(batches):
            if leaks := broadcast_index.value.leaks(chunk["text"]):
                row_idx, item_idx, *metrics = map(list, zip(*leaks, strict=True))
                keys = chunk.drop_columns("text").take(row_idx)
                yield *keys.columns, broadcast_index.value.ids.take(item_idx), *metrics

    leaks_df = materialize(map_batches(texts, search_passages, schema))
    broadcast_index.unpersist()
    return leaks_df


def _words(texts: pa.Array) -> Words:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return Words.split(normalised, _SEPARATORS)
