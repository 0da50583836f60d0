"""Deduplicate blocks of lines across documents using pairwise alignment."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    find_run_offsets,
    from_binary_array,
    segment_ids,
    concat_ranges,
)
from slotcast.llm.patience import common_blocks, moved_blocks
from slotcast.llm.row_keys import row_key
from slotcast.llm.tasks import (
    Batches,
    Columns,
    add_text_derived_columns,
    map_batches,
    text_or_empty,
)
from slotcast.operators.joins import lookup_join
from slotcast.sources.folders import materialize, unique_name

_BLOCK_SCHEMA = "struct<first_line: int, n_lines: int, source_id: long>"


def remove_duplicate_blocks(
    docs: DataFrame, min_block_chars: int = 100, min_line_words: int = 8
) -> DataFrame:
    """Remove blocks of lines from ``docs`` (doc_id, text) that appear in an earlier document.

    Documents are ordered by id. Lines are trimmed before comparison, and blank lines are ignored
    and do not break a block. Two documents overlap if they share a window: consecutive lines
    totaling at least ``min_block_chars``, one line of at least ``min_line_words``, or their entire
    text. Each minimal window pairs a document with a source, the first document containing that
    window. The number of pairs is therefore linear in the number of lines rather than quadratic in
    the size of a duplicate cluster, and no frequency cap is needed. Each pair is aligned with
    patience diff, and all common blocks are removed from the later document regardless of length,
    including moved and repeated ones. A short line, such as a heading, does not establish an
    overlap on its own, so it is kept unless a paired source contains it.

    Returns all rows and columns, with ``text`` cleaned, ``n_removed_lines``, and ``removed_blocks``
    as (first_line, n_lines, source_id) with zero-based line numbers. Input columns with those names
    are replaced. ``docs`` is read twice.

    Null or empty texts are unchanged, and exact duplicates become empty. Long texts are aligned
    without truncation. Rows with a null id cannot be ordered, so they are neither modified nor used
    as sources. Rows with the same id, including duplicate rows, are not deduplicated against each
    other. Empty input returns no rows.
    """
    lines = materialize(_hash_lines(docs, min_block_chars, min_line_words))
    pairs = materialize(_find_candidate_pairs(lines))
    key_col = unique_name("key")
    blocks_col = unique_name("blocks")
    blocks = materialize(_align_pairs(pairs, lines)).toDF(key_col, blocks_col)
    joined = docs.withColumn(key_col, row_key()).join(
        blocks.hint("shuffle_hash"), key_col, "left"
    )

    removed_blocks = F.coalesce(
        F.col(blocks_col), F.array().cast(f"array<{_BLOCK_SCHEMA}>")
    )
    removed_numbers = F.flatten(F.transform(removed_blocks, _line_numbers))
    lines_col = unique_name("lines")
    numbers_col = unique_name("numbers")
    with_lines = joined.withColumn(
        lines_col,
        F.when(
            F.col(blocks_col).isNotNull(), F.split(F.col("text").cast("string"), "\n")
        ),
    ).withColumn(
        numbers_col,
        F.array_except(F.transform(lines_col, lambda _, i: i), removed_numbers),
    )
    cleaned_text = F.array_join(
        F.transform(numbers_col, lambda i: F.get(lines_col, i)), "\n"
    )
    output_columns = {
        "text": F.coalesce(cleaned_text, "text"),
        "n_removed_lines": F.size(removed_numbers).cast("long"),
        "removed_blocks": removed_blocks,
    }
    return with_lines.withColumns(output_columns).drop(
        key_col, blocks_col, lines_col, numbers_col
    )


def _line_numbers(block: Column) -> Column:
    return F.sequence(block.first_line, block.first_line + block.n_lines - 1)


def _hash_lines(
    docs: DataFrame, min_block_chars: int, min_line_words: int
) -> DataFrame:
    """Return each distinct row's non-blank line numbers, line hashes and window hashes."""

    def hash_lines(texts: pa.Array) -> Columns:
        split = pc.split_pattern(texts, "\n")
        lines = pc.utf8_trim_whitespace(split.flatten())
        doc_offsets = split.offsets.to_numpy()
        line_lengths = pc.utf8_length(lines).to_numpy()
        non_blank = np.flatnonzero(line_lengths)
        data, byte_offsets = from_binary_array(lines)
        view = memoryview(data)
        ends = [0, *byte_offsets[non_blank + 1].tolist()]
        hashes = np.uint64(
            [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in pairwise(ends)]
        )
        line_numbers = non_blank - doc_offsets[segment_ids(doc_offsets)[non_blank]]
        bounds = np.searchsorted(non_blank, doc_offsets)
        sizes = line_lengths[non_blank].astype(np.int64)
        short_indices = np.flatnonzero(sizes < min_block_chars)
        word_counts = pc.list_value_length(
            pc.utf8_split_whitespace(lines.take(non_blank[short_indices]))
        )
        # A line with at least min_line_words words counts as a full block.
        sizes[short_indices[word_counts.to_numpy() >= min_line_words]] = min_block_chars
        starts, stops = _find_minimal_windows(sizes, bounds, min_block_chars)
        windows = zip(starts.tolist(), stops.tolist(), strict=True)
        window_hashes = np.uint64(
            [xxhash.xxh3_64_intdigest(hashes[a:b]) for a, b in windows]
        )
        return [
            *(
                to_list_array(values, bounds)
                for values in (line_numbers, hashes.view(np.int64))
            ),
            to_list_array(
                window_hashes.view(np.int64), np.searchsorted(starts, bounds)
            ),
        ]

    keyed = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), text_or_empty()
    )
    schema = "numbers array<int>, hashes array<long>, runs array<long>"
    hashed = add_text_derived_columns(
        keyed.dropna(subset="doc_id"), "text", hash_lines, schema
    )
    return hashed.drop("text").distinct()


def _find_minimal_windows(
    line_lengths: np.ndarray, bounds: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (starts, stops) of the shortest ``min_chars`` windows starting or ending at each line.

    Any block of that size is covered by the windows within it. A shorter document is one window.
    """
    line_idx = np.arange(len(line_lengths))
    doc_idx = segment_ids(bounds)
    offsets = sizes_to_offsets(line_lengths)
    doc_starts = bounds[doc_idx]
    doc_stops = bounds[doc_idx + 1]
    window_stops = np.searchsorted(offsets, offsets[:-1] + max(min_chars, 1))
    window_starts = (
        np.searchsorted(offsets, offsets[1:] - max(min_chars, 1), "right") - 1
    )
    packed_windows = [
        (line_idx << 32 | window_stops)[window_stops <= doc_stops],
        (window_starts << 32 | line_idx + 1)[window_starts >= doc_starts],
        (doc_starts << 32 | doc_stops)[
            offsets[doc_stops] - offsets[doc_starts] < min_chars
        ],
    ]
    return np.divmod(np.unique(np.concatenate(packed_windows)), 1 << 32)


def _find_candidate_pairs(lines: DataFrame) -> DataFrame:
    """Return (row_key, source_id) pairs where one of the row's windows first occurs in the source."""
    occurrences = lines.select("doc_id", "row_key", F.explode("runs").alias("run"))
    shared_windows = materialize(
        occurrences.groupBy("run")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .filter("source_id < last_id")
        .drop("last_id")
    )
    return (
        lookup_join(occurrences, shared_windows, ["run"], "inner", spread_by="row_key")
        .filter("source_id < doc_id")
        .select("row_key", "source_id")
        .distinct()
    )


def _align_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the blocks to remove for each ``row_key``.

    Each target document is shuffled once and sorted ahead of its sources.
    """
    sources = lines.select(F.col("doc_id").alias("source_id"), "hashes", "runs")
    paired_sources = lookup_join(
        pairs, sources, ["source_id"], "inner", spread_by="row_key"
    )
    sorted_docs = (
        lines.join(pairs.select("row_key").distinct(), "row_key")
        .drop("doc_id")
        .unionByName(paired_sources, allowMissingColumns=True)
        .repartition("row_key")
        .sortWithinPartitions("row_key", F.asc_nulls_first("source_id"), "hashes")
    )

    def align_partition(batches: Batches) -> Iterator[Columns]:
        target = None
        for batch in batches:
            keys, blocks = [], []
            for row, source_id in enumerate(batch["source_id"].to_pylist()):
                hashes = batch["hashes"][row].values.to_numpy().tolist()
                window_hashes = batch["runs"][row].values.to_numpy()
                if source_id is None:
                    target = _TargetDocument(
                        hashes, window_hashes, batch["numbers"][row].values.to_numpy()
                    )
                    continue
                for first_line, n_lines in target.take_blocks(hashes, window_hashes):
                    keys.append(batch["row_key"][row].as_py())
                    blocks.append((first_line, n_lines, source_id))
            yield keys, blocks

    aligned = map_batches(
        sorted_docs, align_partition, f"row_key long, block {_BLOCK_SCHEMA}"
    )
    return aligned.groupBy("row_key").agg(
        F.sort_array(F.collect_list("block")).alias("blocks")
    )


class _TargetDocument:
    """Tracks which of a document's non-blank lines have not yet been matched to a source."""

    def __init__(
        self, hashes: list[int], window_hashes: np.ndarray, line_numbers: np.ndarray
    ) -> None:
        self._hashes = hashes
        self._runs = set(window_hashes.tolist())
        self._numbers = line_numbers.tolist()
        self._free = np.ones(len(hashes), bool)

    def take_blocks(
        self, source_hashes: list[int], source_windows: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (first_line, n_lines) for each new duplicate block and mark its lines as matched."""
        # Ids may not be unique, so a row with the source's id does not necessarily overlap.
        if self._runs.isdisjoint(source_windows.tolist()):
            return
        aligned = common_blocks(self._hashes, source_hashes)
        for block in aligned + moved_blocks(self._hashes, source_hashes, aligned):
            run_offsets = (
                find_run_offsets(self._free[block.start : block.stop]) + block.start
            )
            for start, end in pairwise(run_offsets):
                if self._free[start]:
                    yield self._numbers[start], self._numbers[end - 1] - self._numbers[
                        start
                    ] + 1
            self._free[block.start : block.stop] = False
