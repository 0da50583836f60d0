"""Line-level quality filtering: drop failing lines, then flag documents that lose too much text."""

import re
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slotcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    distinct,
    from_binary_array,
    splitmix64,
    segment_ids,
    segment_sums,
)
from slotcast.llm.tasks import Columns, add_text_derived_columns
from slotcast.llm.words import WHITE_SPACE, Words

SYMBOLS = b"#*$%&|<>"

# Common website link and button labels.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "contact us",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Legal, technical and placeholder notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_MENU_SEPARATOR = r"\s[|>»›•·]\s"
_NON_WORD_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 5

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, n_punctuation_lines long, n_navigation_lines long,"
    " n_boilerplate_lines long, removed_share double, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for removing lines and rejecting documents.

    A line fails the *punctuation* check if it contains no sentence ending, or if its count of
    symbols and exclamation marks is at least ``min_marks`` and exceeds ``max_marks_per_word`` per
    word. It is *navigation* if it has two or more menu separators that make up more than
    ``max_separator_share`` of its words, or if it contains a navigation phrase and has at most
    ``navigation_words`` words. It is *boilerplate* if it duplicates an earlier line, or contains a
    boilerplate phrase and has at most ``boilerplate_words`` words.
    """

    min_marks: int = 3
    max_marks_per_word: float = 0.5
    max_separator_share: float = 0.2
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    navigation_words: int = 6
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_words: int = 30
    max_removed_share: float = 0.3
    min_words: int = 10
    max_repeat_percent: int = 20


def clean_lines(docs_df: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Apply line-level, then document-level quality rules to ``docs_df.text`` without a shuffle.

    Adds the following columns:

    - Raw text statistics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
      lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated
      5-gram). ``base_failed`` flags text that is too short or too repetitive.
    - The number of lines failing each rule category, ``removed_share`` (the fraction of word
      characters in those lines) and ``clean_text`` (the text without them). Blank lines are kept.
    - ``kept``: whether the document passes the base rules and loses at most ``max_removed_share``.

    Null text is treated as empty: all counts are 0 and ``kept`` is false. Long texts are not
    truncated. Each input row produces one output row regardless of its id, and existing columns
    with the same names as the new ones are overwritten.
    """

    def apply_quality_rules(texts: pa.Array) -> Columns:
        return _evaluate_quality(texts, rules)

    return add_text_derived_columns(
        docs_df, "text", apply_quality_rules, _RESULT_SCHEMA
    )


def _evaluate_quality(texts: pa.Array, rules: QualityRules) -> Columns:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    doc_offsets = lines_by_doc.offsets.to_numpy()
    words = Words.split(lines)
    char_counts = pc.binary_length(lines).to_numpy() - _count_bytes(
        lines, _NON_WORD_BYTES
    )
    n_symbols = _count_bytes(lines, SYMBOLS)
    is_duplicate = _flag_duplicate_lines(lines, doc_offsets) & (words.counts > 0)
    failures = _find_line_failures(lines, words.counts, n_symbols, is_duplicate, rules)
    is_removed = np.logical_or.reduce(failures)

    def sum_by_doc(line_values: np.ndarray) -> np.ndarray:
        return segment_sums(line_values, doc_offsets, np.int64)

    n_words = sum_by_doc(words.counts)
    word_chars = sum_by_doc(char_counts)
    n_repeat_words = _count_repeat_words(
        replace(words, bounds=words.bounds[doc_offsets])
    )
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    removed_share = sum_by_doc(char_counts * is_removed) / np.maximum(word_chars, 1)
    valid_lines = to_list_array(
        lines.filter(~is_removed), sizes_to_offsets(sum_by_doc(~is_removed))
    )
    return (
        n_words,
        word_chars,
        sum_by_doc(n_symbols),
        sum_by_doc(is_duplicate),
        n_repeat_words,
        base_failed,
        ~base_failed & (removed_share <= rules.max_removed_share),
        *map(sum_by_doc, failures),
        removed_share,
        pc.binary_join(valid_lines, pa.scalar("\n", lines.type)),
    )


def _find_line_failures(
    lines: pa.Array,
    n_words: np.ndarray,
    n_symbols: np.ndarray,
    is_duplicate: np.ndarray,
    rules: QualityRules,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of the lines that fail the punctuation, navigation and boilerplate checks."""
    ends_sentence = pc.match_substring_regex(lines, _SENTENCE_END).to_numpy(
        zero_copy_only=False
    )
    n_marks = n_symbols + _count_bytes(lines, b"!")
    is_noisy = (n_marks >= rules.min_marks) & (
        n_marks > rules.max_marks_per_word * n_words
    )
    n_separators = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    is_menu = (n_separators >= 2) & (n_separators > rules.max_separator_share * n_words)
    return (
        (n_words > 0) & (~ends_sentence | is_noisy),
        is_menu
        | _has_phrase(
            lines, n_words <= rules.navigation_words, rules.navigation_phrases
        ),
        is_duplicate
        | _has_phrase(
            lines, n_words <= rules.boilerplate_words, rules.boilerplate_phrases
        ),
    )


def _has_phrase(
    lines: pa.Array, mask: np.ndarray, phrases: tuple[str, ...]
) -> np.ndarray:
    found = np.zeros(len(lines), bool)
    if phrases:
        pattern = rf"(?i)(^|\PL)({'|'.join(map(re.escape, phrases))})(\PL|$)"
        matches = pc.match_substring_regex(lines.filter(mask), pattern)
        found[mask] = matches.to_numpy(zero_copy_only=False)
    return found


def _count_bytes(lines: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = from_binary_array(lines)
    is_target = data.tobytes().translate(
        bytes(byte in target_bytes for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(is_target, bool)), offsets)
    )


def _flag_duplicate_lines(lines: pa.Array, doc_offsets: np.ndarray) -> np.ndarray:
    line_keys = (
        segment_ids(doc_offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeat_words(words: Words) -> np.ndarray:
    hashes, starts = words.windows(_REPEAT_WINDOW)
    _, window_ids = distinct(
        hashes + splitmix64(np.arange(len(words.counts)))[words.text_of[starts]]
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return segment_sums(covered, words.bounds, np.int64)
