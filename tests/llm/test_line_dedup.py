"""Test patience diff alignment and duplicate block removal."""

import random
from collections import Counter
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from slotcast.llm.line_dedup import remove_duplicate_blocks
from slotcast.llm.patience import align, common_blocks, moved_blocks
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_sentence


@given(st.text("abcdef", max_size=14), st.text("abcdef", max_size=14))
def test_alignment_is_strictly_increasing_and_matches_equal_items(left, right):
    matches = align(left, right)
    assert all(left[a] == right[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert align(left, left) == [(i, i) for i in range(len(left))]


def test_common_blocks_extend_from_unique_anchors():
    assert common_blocks("xAxxBxyC", "zzxAxxBxC") == [range(0, 6), range(7, 8)]
    assert common_blocks("DABC", "ABCD") == [range(1, 4)]
    assert common_blocks("xyxy", "qyxyxq") == []


@given(st.text("abcdef", max_size=14), st.text("abcdef", max_size=14))
def test_aligned_and_moved_blocks_cover_exactly_the_shared_items(left, right):
    aligned = common_blocks(left, right)
    blocks = aligned + moved_blocks(left, right, aligned)
    assert all(left[block.start : block.stop] in right for block in blocks)
    shared = {position for position, item in enumerate(left) if item in right}
    assert {position for block in blocks for position in block} == shared


def test_keeps_long_lines_only_in_first_document_regardless_of_order_or_count(spark):
    rng = random.Random(1)
    passages = [generate_sentence(rng, 60) for _ in range(40)]
    texts = [
        rng.choices(passages, k=8) + [generate_sentence(rng, 60) for _ in range(3)]
        for _ in range(30)
    ]
    expected, seen = {}, set()
    for doc_id, lines in enumerate(texts):
        rng.shuffle(lines)
        expected[doc_id] = "\n".join(line for line in lines if line not in seen)
        seen.update(lines)
    docs = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    )
    assert (
        dict(remove_duplicate_blocks(docs).select("doc_id", "text").collect())
        == expected
    )


def test_removes_duplicate_blocks_only_from_later_documents(at_scale):
    rng = random.Random(0)
    a, b, c, d, e, f = (generate_sentence(rng, 30) for _ in range(6))
    verse = [f"Line {i} of a short verse." for i in range(6)]
    long_lines = [generate_sentence(rng, 8) for _ in range(20_000)]
    cases = [
        (1, ["Home", a, b, *verse], None),
        (2, ["Home", c, "The end."], None),
        (3, [d, f"  {a}\r", "", b, "Mine."], [d, "Mine."]),
        (4, ["Intro.", *verse, "Outro."], ["Intro.", "Outro."]),
        (5, [verse[0], verse[2], verse[4], verse[1], verse[3], verse[5]], None),
        (6, [c, "Between.", d], ["Between."]),
        (7, ["Home", c, "The end."], []),
        (7, ["Home", c, "The end."], []),
        (8, [e], None),
        (8, [e, "Same id."], None),
        (None, [a, f], None),
        (9, [f, f], None),
        (10, long_lines, None),
        (11, [*long_lines[:9000], "Changed.", *long_lines[9001:]], ["Changed."]),
        *(
            (doc_id, [f"Own {doc_id}.", d], [f"Own {doc_id}."])
            for doc_id in range(100, 400)
        ),
    ]
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS, 20))
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines, _ in cases]
    expected = [
        (doc_id, "\n".join(lines if remaining is None else remaining))
        for doc_id, lines, remaining in cases
    ]
    docs = documents(
        at_scale, rows + edge_case_rows, ["hashes", "row_key", "n_removed_lines"]
    )
    actual = remove_duplicate_blocks(docs).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        expected + edge_case_rows
    )
    assert {row.hashes for row in actual} == {"extra"}
    removed = {row.doc_id: (row.n_removed_lines, row.removed_blocks) for row in actual}
    assert removed[1] == (0, [])
    assert removed[3] == (3, [(1, 3, 1)])
    assert removed[6] == (2, [(0, 1, 2), (2, 1, 3)])


def run_line_dedup(spark, texts):
    docs = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    )
    rows = sorted(remove_duplicate_blocks(docs).select("doc_id", "text").collect())
    return [text.splitlines() for _, text in rows]


def test_removes_duplicate_blocks_whose_lines_first_appear_separately(spark):
    verse = [f"Line {i} of a short verse." for i in range(6)]
    originals = [[line, f"Apart {i}."] for i, line in enumerate(verse)]
    originals += [verse[::-1], verse]
    unique_texts = [[f"Own {i}."] for i in range(200)]
    duplicates = [verse, *(lines + verse for lines in unique_texts)]
    assert run_line_dedup(spark, originals + duplicates) == [
        *originals,
        [],
        *unique_texts,
    ]


def test_empties_exact_duplicate_regardless_of_length(spark):
    texts = [["Home", "News", "Help"], ["Home", "News"], ["Home", "News"]]
    assert run_line_dedup(spark, texts) == [*texts[:2], []]


def test_removes_all_long_duplicate_blocks_and_keeps_unseen_lines(spark):
    rng = random.Random(2)
    line_pool = [
        letter * size
        for letter, size in zip("abcde", (5, 20, 35, 60, 110), strict=True)
    ]
    texts = [
        rng.choices([*line_pool, f"Own {i}."], k=rng.randint(1, 14)) for i in range(150)
    ]
    docs = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    )
    removed = dict(
        remove_duplicate_blocks(docs).select("doc_id", "removed_blocks").collect()
    )
    seen = set()
    for doc_id, lines in enumerate(texts):
        removed_line_sources = {
            n: source
            for start, size, source in removed[doc_id]
            for n in range(start, start + size)
        }
        assert all(
            source < doc_id and lines[n] in texts[source]
            for n, source in removed_line_sources.items()
        )
        blocks = {
            range(a, b): tuple(lines[a:b])
            for b in range(len(lines) + 1)
            for a in range(b)
        }
        for span, block in blocks.items():
            if block in seen and len("".join(block)) >= 100:
                assert removed_line_sources.keys() >= set(span)
        seen.update(blocks.values())


def test_removes_short_blocks_shared_by_overlapping_documents(spark):
    passage = generate_sentence(random.Random(3), 30)
    texts = [
        ["Title", "First.", passage, "More.", "The end."],
        ["Title", "Second.", passage, "Other.", "The end."],
        ["The end.", "Third.", passage, "Else.", "Title"],
        ["Title", "Unrelated.", "The end."],
    ]
    expected = [texts[0], ["Second.", "Other."], ["Third.", "Else."], texts[3]]
    assert run_line_dedup(spark, texts) == expected


def test_removes_standalone_duplicate_sentence_regardless_of_frequency(spark):
    rare = "The old mill by the river burned down."
    common = "Write to us if you have any questions."
    unique_texts = [[f"Own {i}."] for i in range(30)]
    texts = [
        [rare, "First.", common],
        ["Second.", rare],
        *([*lines, common] for lines in unique_texts),
    ]
    assert run_line_dedup(spark, texts) == [texts[0], ["Second."], *unique_texts]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_blocks(documents(spark, [])).count() == 0
