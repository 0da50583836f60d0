"""Test word tokenization and hashing against a plain Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm.words import Words
from tests.llm.samples import WORD_PATTERN

TEXTS = st.lists(st.text("ab é\n\t\x00\u00a0", max_size=90), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    expected = [WORD_PATTERN.findall(text) for text in texts]
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == [word for tokens in expected for word in tokens]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    word_hash_pairs = set(zip(actual, words.hashes.tolist(), strict=True))
    assert len(word_hash_pairs) == len(set(actual)) == len(set(words.hashes.tolist()))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * position + "y" + "x" * (69 - position) for position in range(70)]
    assert len(set(Words.split(pa.array(variants)).hashes.tolist())) == 70


def test_ngram_hashes_respect_text_boundaries_and_word_order():
    hashes, start_indices = Words.split(pa.array(["a b a", "b", "", "a b"])).windows(2)
    assert start_indices.tolist() == [0, 1, 4]
    assert hashes[0] == hashes[2] != hashes[1]
