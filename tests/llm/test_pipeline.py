"""Test the pipeline end to end on a corpus that exercises every stage."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from slotcast.llm.tokenizing import vocabulary_path
from slotcast.sources.small import create_small_dataframe
from tests.llm.samples import generate_sentence

CORPUS_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, score string, row string"
)


def write_corpus(spark, data_dir, rows, items):
    corpus_rows = [(*row, len(row[1] or ""), "extra", "extra") for row in rows]
    create_small_dataframe(spark, corpus_rows, CORPUS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = create_small_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input rows, keyed by stage name."""
    inputs_by_stage = {}

    def wrap_stage(name, stage):
        def run(spark, docs, data_dir):
            inputs_by_stage[name] = docs.collect()
            return stage(spark, docs, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return inputs_by_stage


def test_pipeline_applies_every_stage(spark, tmp_path, stage_inputs):
    rng = random.Random(0)
    clean_rows = [
        (n, generate_sentence(rng, 120, lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 4)
    ]
    clean_rows += [
        (None, generate_sentence(rng, 40), "aa"),
        (12, generate_sentence(rng, 5000), None),
    ]
    benchmark_item = generate_sentence(rng, 25)
    unique_text = generate_sentence(rng, 30)
    rows = [
        *clean_rows,
        (20, None, "aa"),
        (21, "", None),
        (22, "12345 !!", "aa"),
        (30, f"{unique_text}\n{clean_rows[0][1]}", "aa"),
        (31, clean_rows[0][1], "aa"),
        (40, clean_rows[1][1] + " ung", "bb"),
        clean_rows[2],
        (50, f"{generate_sentence(rng, 50)} {benchmark_item}", "aa"),
    ]
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [benchmark_item, None])
    ).collect()

    injected_ids_by_stage = {
        name: sorted(row.doc_id for row in input_rows if (row.doc_id or 0) >= 20)
        for name, input_rows in stage_inputs.items()
    }
    assert injected_ids_by_stage == {
        "language_id": [20, 21, 22, 30, 31, 40, 50],
        "line_dedup": [30, 31, 40, 50],
        "jaccard_join": [30, 40, 50],
        "decontamination": [30, 50],
        "packing": [30],
    }
    expected = [
        (*row, len(row[1]), "extra", "extra")
        for row in [*clean_rows, (30, unique_text, "aa")]
    ]
    assert sorted(map(tuple, stage_inputs["packing"]), key=str) == sorted(
        expected, key=str
    )
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    for doc_id, text, *_ in expected:
        parts = sorted(
            (piece.start, piece.ids) for piece in pieces if piece.doc_id == doc_id
        )
        ids = np.frombuffer(b"".join(ids for _, ids in parts), "<u4")
        assert ids.tolist() == [*tokenizer.encode(text).ids, 0]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
