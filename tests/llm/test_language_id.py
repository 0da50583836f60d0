"""Test segmentation likelihoods against brute-force enumeration, and held-out language ID accuracy."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm.jobs import load_language_vocabulary
from slotcast.llm.language_id import LanguageIdentifier
from slotcast.llm.piece_lattice import PieceVocabulary
from slotcast.sources.small import create_small_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_sentence

PIECES = PieceVocabulary([" a", "ab", "aba", " ab", "ba", "é", "bé", "abab"])
WORDS = ["a", "abab", "ababa", "béa", "zz", "b"]
LABELLED_SCHEMA = "lang string, text string"


def spellings(suffix: bytes):
    if not suffix:
        yield []
    for piece_id, piece in enumerate(PIECES.spellings):
        if suffix.startswith(piece):
            yield from (
                [piece_id, *tail_ids] for tail_ids in spellings(suffix[len(piece) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = (
        np.random.default_rng(0).dirichlet(np.ones(len(PIECES.spellings)), 2).T
    )
    expected = [
        sum(
            probabilities[segmentation].prod(axis=0)
            for segmentation in spellings(f" {word}".encode())
        )
        for word in WORDS
    ]
    assert PIECES.log_likelihoods(pa.array(WORDS), probabilities) == pytest.approx(
        np.log(expected)
    )


def test_single_em_iteration_matches_normalized_expected_counts():
    word_counts = np.arange(1, 7)
    piece_counts = np.full(len(PIECES.spellings), 0.01)
    for word, count in zip(WORDS, word_counts, strict=True):
        segmentations = list(spellings(f" {word}".encode()))
        weights = np.array(
            [len(piece_counts) ** -len(segmentation) for segmentation in segmentations]
        )
        for segmentation, posterior in zip(
            segmentations, weights / weights.sum(), strict=True
        ):
            np.add.at(piece_counts, segmentation, count * posterior)
    assert PIECES.fit(pa.array(WORDS), word_counts, iterations=1) == pytest.approx(
        piece_counts / piece_counts.sum()
    )


def test_identifies_held_out_texts_and_handles_edge_cases(spark):
    rng = random.Random(0)
    training = [
        (lang, generate_sentence(rng, 40, lang))
        for lang in SYLLABLES
        for _ in range(60)
    ]
    training += [
        (None, generate_sentence(rng, 40)),
        ("aa", None),
        ("never written", " "),
        *training[:1] * 200,
    ]
    model = LanguageIdentifier.fit(
        create_small_dataframe(spark, training, LABELLED_SCHEMA),
        load_language_vocabulary(),
        texts_per_language=20,
    )
    assert model.languages == list(SYLLABLES)

    labels = [*SYLLABLES] * 25
    texts = [generate_sentence(rng, 8, lang) for lang in labels[:-1]] + [
        generate_sentence(rng, 50_000, "dd").upper()
    ]
    rows = [*enumerate(texts), *((None, text) for text in EDGE_CASE_TEXTS)]
    predictions = model.identify(documents(spark, rows, ["lang", "score"])).collect()
    assert [row.lang_pred for row in predictions[:100]] == labels
    for row in predictions[100:]:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred in SYLLABLES) == has_letter
        assert (
            0.25 <= row.score <= 1
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_tie_resolves_to_first_language():
    equal_probabilities = np.full((len(PIECES.spellings), 2), 0.001)
    model = LanguageIdentifier(
        PIECES, ["aa", "bb"], np.full(2, math.log(3)), equal_probabilities
    )
    languages, scores = model.predict(pa.array(["abab"]))
    assert (languages.to_pylist(), scores.tolist()) == (["aa"], [0.5])
    assert model.predict(pa.array(["", " "]))[0].to_pylist() == ["und", "und"]


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageIdentifier.fit(
        create_small_dataframe(spark, [], LABELLED_SCHEMA), PIECES
    )
    assert model.identify(documents(spark, [(1, "words")])).first()[2:] == ("und", 0)
    assert model.identify(documents(spark, [])).count() == 0
