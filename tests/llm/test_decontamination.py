"""Test Block-Max WAND against brute-force scoring, and detection of injected benchmark items."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from slotcast.llm.arrays import sizes_to_offsets
from slotcast.llm.bm25 import K1, B, Bm25Index
from slotcast.llm.decontamination import drop_contaminated, find_leaks, split_items
from slotcast.sources.small import create_small_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_sentence

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.95])
def test_bm25_search_matches_brute_force(threshold):
    rng = np.random.default_rng(0)
    items = [rng.zipf(1.3, size) % 900 for size in rng.integers(1, 30, 150)]
    queries = [set(rng.zipf(1.3, size) % 1000) for size in rng.integers(1, 120, 60)]
    queries += [set(item) for item in items[::10]]
    doc_freqs = Counter(word for item in items for word in set(item))
    avg_length = np.mean([len(item) for item in items])
    expected = {}
    for item_id, item in enumerate(items):
        weights = {
            word: math.log1p((150.5 - doc_freqs[word]) / (doc_freqs[word] + 0.5))
            * term_freq
            / (term_freq + K1 * (1 - B + B * len(item) / avg_length))
            for word, term_freq in Counter(item).items()
        }
        for query, words in enumerate(queries):
            score = sum(weights.get(word, 0) for word in words) / sum(weights.values())
            if score >= threshold:
                expected[query, item_id] = pytest.approx(score)

    words = np.concatenate(items)
    index = Bm25Index(
        words,
        sizes_to_offsets([len(item) for item in items]),
        np.ones(len(words), bool),
    )
    query_ids, query_words = np.array(
        [(n, word) for n, query in enumerate(queries) for word in query]
    ).T
    terms = index.terms_of(query_words.copy())
    hits = list(
        zip(
            *index.search(query_ids[terms >= 0], terms[terms >= 0], threshold),
            strict=True,
        )
    )
    assert len(hits) == len(expected)
    assert {(query, item): score for query, item, score in hits} == expected


@pytest.mark.parametrize("index_chars", [1_000_000, 6000])
def test_finds_injected_items_without_false_positives(spark, index_chars):
    rng = random.Random(0)
    items = [
        (item_id, generate_sentence(rng, 30), generate_sentence(rng, 4))
        for item_id in range(40)
    ]
    items += [
        (40, generate_sentence(rng, 20), None),
        (41, None, generate_sentence(rng, 20)),
        (42, "one", "Two words"),
    ]
    items += [(43, None, None), (None, generate_sentence(rng, 300), "")]

    def add_filler(text, prefix_length=50):
        return f"{generate_sentence(rng, prefix_length)} {text} {generate_sentence(rng, 50)}"

    reworded = items[3][1].split()
    reworded[14] = "changed"
    cases = [
        (add_filler(f"{items[0][1]}\n{items[0][2]}"), (0, 1, 1)),
        (add_filler(items[1][1].upper().replace(" ", " — “")), (1, 1, 0)),
        (add_filler(items[2][2]), None),
        (add_filler(" ".join(reworded)), (3, 29 / 30, 0)),
        (add_filler(" ".join(rng.sample(items[4][1].split(), 30))), None),
        (items[40][1], (40, 1, None)),
        (add_filler(items[41][2], prefix_length=60_000), (41, None, 1)),
        *(
            (add_filler(items[44][1], prefix_length), (None, 1, None))
            for prefix_length in range(1, 1300, 97)
        ),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    rows = [(doc_id or None, text) for doc_id, (text, _) in enumerate(cases)]
    docs = documents(spark, rows, ["item_id", "row_key"])
    items_df = create_small_dataframe(spark, items, ITEM_SCHEMA)
    actual = (
        find_leaks(docs, items_df, index_chars=index_chars)
        .drop("row_key", "score")
        .collect()
    )
    expected = [
        (doc_id or None, *leak) for doc_id, (_, leak) in enumerate(cases) if leak
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_flags_long_verbatim_match_regardless_of_coverage(spark):
    words = [f"word{i}" for i in range(59)]
    items = [(1, " ".join(words[:45]), " ".join(words[45:]))]
    items += [(2, generate_sentence(random.Random(2), 90), " ".join(words[:13]))]
    cases = [
        (words[24:], [1]),
        (words[39:52], [1]),
        (words[:13], [1, 2]),
        (words[20:32], []),
        (words[32:44], []),
        *(
            (["filler"] * offset + words[5:18] + ["filler"] * 9, [1])
            for offset in range(0, 700, 5)
        ),
    ]
    docs = documents(
        spark, [(doc_id, " ".join(text)) for doc_id, (text, _) in enumerate(cases)]
    )
    actual = sorted(
        find_leaks(docs, create_small_dataframe(spark, items, ITEM_SCHEMA))
        .drop("row_key")
        .collect()
    )
    expected = [
        (doc_id, item_id)
        for doc_id, (_, item_ids) in enumerate(cases)
        for item_id in item_ids
    ]
    assert [row[:2] for row in actual] == expected
    assert actual[0][3:] == (21 / 45, 1)
    assert 0 < actual[1].score < 0.5


def test_index_sharding_preserves_matches_and_scores(spark):
    rng = random.Random(3)
    items = [
        (item_id, generate_sentence(rng, 15 + 2 * item_id), generate_sentence(rng, 4))
        for item_id in range(30)
    ]
    rows = []
    for item_id, question, _ in items:
        # Build a synthetic partial match by replacing every ninth word of the question.
        edited = [
            word if i % 9 else "edited" for i, word in enumerate(question.split())
        ]
        rows.append(
            (
                item_id,
                " ".join(
                    [generate_sentence(rng, 150), *edited, generate_sentence(rng, 150)]
                ),
            )
        )
    docs = documents(spark, rows)
    items_df = create_small_dataframe(spark, [*items, (30, "one", None)], ITEM_SCHEMA)
    unsharded_leaks = sorted(find_leaks(docs, items_df).collect())
    assert len(unsharded_leaks) == len(items)
    assert (
        sorted(find_leaks(docs, items_df, index_chars=4000).collect())
        == unsharded_leaks
    )
    assert find_leaks(docs, items_df.filter("item_id = 30")).count() == 0


def test_drops_only_contaminated_rows(spark):
    item = generate_sentence(random.Random(1), 20)
    items_df = create_small_dataframe(spark, [(1, item, None)] * 2, ITEM_SCHEMA)
    rows = [
        (1, item),
        (1, item),
        (1, "same id"),
        (None, item),
        (None, None),
        (2, "b"),
        (2, "b"),
    ]
    clean_rows = drop_contaminated(
        documents(spark, rows, ["row_key"]), items_df
    ).collect()
    assert Counter(clean_rows) == Counter(
        (*row, "extra") for row in rows if row[1] != item
    )
    assert find_leaks(documents(spark, []), items_df).count() == 0
    assert drop_contaminated(documents(spark, rows), items_df.limit(0)).count() == len(
        rows
    )


def test_splits_plain_text_items_into_question_and_answer(spark):
    rows = [
        (1, "Why so? ANSWER: Because."),
        (2, "a b c\nd e f g h"),
        (3, "a"),
        (4, None),
    ]
    items = split_items(
        create_small_dataframe(spark, rows, "item_id long, text string")
    ).collect()
    assert items[:2] == [(1, "Why so? ", " Because."), (2, "a b c d e f", "g h")]
    assert items[2:] == [(3, "a", ""), (4, "", "")]
