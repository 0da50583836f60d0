"""Test encoding, the token store and sequence packing against full-text tokenization."""

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from slotcast.llm.arrays import splitmix64
from slotcast.llm.packing import assemble_sequences, pack_documents
from slotcast.llm.perfect_hash import hash_to_bucket, find_pilots, hash_to_slot
from slotcast.llm.token_store import TokenStore, write_token_store
from slotcast.llm.tokenizing import Encoder, vocabulary_path
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_sentence

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"ab Z1\n\t.,!?:;'=é×÷ßΣİ\u0301\u0338\u00a0\u0085\u2003漢😀",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def encoder(name):
    return Encoder(vocabulary_path(name), end_id=2)


def reference_token_ids(name, text, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def sample_corpus():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_sentence(rng, rng.randint(1, 90)) for _ in range(60)),
        generate_sentence(rng, 9000),
    ]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=200)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).by_fragment
    ids, offsets = encoder(name).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text, 2) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    prefix_tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_LEVEL))
    prefix_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(str(tmp_path / "other.json"))
    ids, _ = Encoder(str(tmp_path / "other.json"), 70_000).encode(
        pa.array(["Yes, it\ndoes."])
    )
    assert ids.tolist() == [*prefix_tokenizer.encode("Yes, it\ndoes.").ids, 70_000]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 100, 50_000])
def test_perfect_hash_uses_every_slot_once(count):
    keys = splitmix64(np.arange(count) - 3)
    slots = hash_to_slot(keys, find_pilots(keys)[hash_to_bucket(keys, count)], count)
    assert sorted(slots) == list(range(count))


def test_token_store_round_trip(at_scale, tmp_path):
    rows = [*sample_corpus(), (2**63 - 1, "the largest key")]
    edge_case_rows = [
        (None, "no key"),
        rows[5],
        (2**63 - 1, "the same key, sorting later"),
    ]
    docs = documents(at_scale, rows + edge_case_rows, ["bucket", "shard", "start"])
    write_token_store(
        docs, str(tmp_path), vocabulary_path(WORD_LEVEL), 2, keys_per_bucket=2
    )
    store = TokenStore.open(str(tmp_path))
    expected = [
        (doc_id, reference_token_ids(WORD_LEVEL, text, 2))
        for doc_id, text in sorted(rows)
    ]

    shard_bytes = b"".join((tmp_path / name).read_bytes() for name, _ in store.shards)
    assert len(store.shards) > 1
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token_id for _, ids in expected for token_id in ids
    ]
    assert [(doc_id, store.get(doc_id).tolist()) for doc_id, _ in expected] == expected
    assert all(store.get(missing_id) is None for missing_id in range(1000, 1200))

    offsets = np.cumsum([0, *(len(ids) for _, ids in expected)])
    lookup_rows = [(doc_id, None) for doc_id, _ in expected[::2] + expected[:4]]
    fetched = store.fetch(
        documents(at_scale, [*lookup_rows, (None, None), (999, None)])
    ).collect()
    assert sorted((*row[:3], unpack_token_ids(row.ids)) for row in fetched) == [
        (doc_id, offsets[i], len(ids), ids)
        for i, (doc_id, ids) in enumerate(expected)
        if (doc_id, None) in lookup_rows
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), vocabulary_path(WORD_LEVEL), 2)


def test_rolls_over_to_new_shard_when_full(spark, tmp_path):
    docs = documents(spark, [(doc_id, "ab " * 900_000) for doc_id in range(5)])
    store = write_token_store(
        docs, str(tmp_path), vocabulary_path(WORD_LEVEL), 2, shard_tokens=10
    )
    assert len(store.shards) > 1
    actual = store.fetch(docs).select("doc_id", "start", "n_tokens").collect()
    assert sorted(map(tuple, actual)) == [(n, n * 900_001, 900_001) for n in range(5)]


def test_packing_fills_sequences_and_preserves_document_tokens(spark):
    rows = sample_corpus()
    rows += [rows[12], (None, "no id")]
    docs = documents(spark, rows, ["partition", "ids", "offset"])
    pieces = pack_documents(docs, vocabulary_path(BYTE_LEVEL), 0, sequence_length=48)
    stream, tokens_by_doc = [], defaultdict(list)
    for piece in sorted(
        pieces.collect(), key=lambda row: (row.sequence_id, row.offset)
    ):
        assert divmod(len(stream), 48) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= 48 - piece.offset
        tokens_by_doc[
            piece.doc_id, len(stream) - piece.start, piece.doc_tokens
        ] += unpack_token_ids(piece.ids)
        stream += unpack_token_ids(piece.ids)
    expected = (
        (doc_id, reference_token_ids(BYTE_LEVEL, text, 0)) for doc_id, text in rows
    )
    assert Counter(
        (key[0], key[2], *ids) for key, ids in tokens_by_doc.items()
    ) == Counter((doc_id, len(ids), *ids) for doc_id, ids in expected)
    sequences = assemble_sequences(pieces, 7, 48).orderBy("sequence_id").collect()
    assert [
        token_id
        for row in sequences
        for token_id in unpack_token_ids(row.ids)[: row.n_tokens]
    ] == stream
    assert all(
        sum(part.length for part in row.boundaries) == row.n_tokens for row in sequences
    )


@pytest.mark.parametrize(("empty_texts", "padding"), [(3, 5), (4, 0)])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, empty_texts, padding):
    docs = documents(spark, [(doc_id, None) for doc_id in range(empty_texts)])
    pieces = pack_documents(docs, vocabulary_path(BYTE_LEVEL), 0, sequence_length=8)
    (sequence,) = assemble_sequences(pieces, 7, 8).collect()
    assert unpack_token_ids(sequence.ids) == [0] * empty_texts + [7] * padding


def test_empty_input_returns_empty_store_and_no_pieces(spark, tmp_path):
    docs = documents(spark, [])
    path = vocabulary_path(BYTE_LEVEL)
    store = write_token_store(docs, str(tmp_path), path, 2)
    assert store.get(1) is None
    assert store.fetch(documents(spark, [(1, None)])).count() == 0
    assert pack_documents(docs, path, 0).count() == 0
