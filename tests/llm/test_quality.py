"""Test document quality metrics against a Python reference, and line filters on handwritten cases."""

import random
from collections import Counter

from slotcast.llm.quality import clean_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    generate_sentence,
)


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(5)}
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "A ", "é ", "\n", "\r\n", "<&> ", "a b c d e "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, *texts[:5], generate_sentence(rng, 60_000)]
    cleaned_df = clean_lines(
        documents(spark, [(None, text) for text in texts], ["n_words", "kept"])
    )
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    rows = cleaned_df.select(*columns).collect()
    assert [row[:-1] for row in rows] == [
        reference_counts(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_removes_failing_lines_and_rejects_documents_above_removal_threshold(spark):
    rng = random.Random(1)
    valid_lines = [
        generate_sentence(rng, 60),
        "",
        "“Is it 5% or $5?”",
        "これは文です。",
        generate_sentence(rng, 60) + " see note",
    ]
    # Synthetic non-content lines, two per rule type. One also fails the punctuation rule.
    punctuation = ["a heading without an end", "WIN!!! BIG!!! NOW!!!"]
    navigation = ["Home | News | About", "Click here."]
    boilerplate = ["© Example Ltd. All rights reserved.", valid_lines[2]]
    invalid_lines = punctuation + navigation + boilerplate
    rows = [
        (1, "\n".join(valid_lines + invalid_lines)),
        (2, "\n".join([generate_sentence(rng, 12), *invalid_lines])),
        (3, valid_lines[0]),
    ]
    long_doc, short_doc, clean_doc = clean_lines(documents(spark, rows)).collect()
    failure_counts = (
        long_doc.n_punctuation_lines,
        long_doc.n_navigation_lines,
        long_doc.n_boilerplate_lines,
    )
    assert failure_counts == (3, 2, 2)
    assert long_doc.kept and long_doc.clean_text == "\n".join(valid_lines)
    assert (
        not short_doc.kept
        and not short_doc.base_failed
        and short_doc.removed_share > 0.3
    )
    assert (
        clean_doc.kept
        and clean_doc.clean_text == clean_doc.text
        and clean_doc.removed_share == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).collect() == []
