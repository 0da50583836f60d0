"""Test corpus counts against a Python reference, and the log-bilinear model against its definition."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from slotcast.llm.lm_scoring import CorpusModel
from slotcast.llm.log_bilinear import LogBilinear
from tests.llm.samples import EDGE_CASE_TEXTS, documents, lower_words, generate_sentence

VERSE = "red fox runs under old oak while owl sleeps".split()


def generate_verses(rng, count):
    """Generate texts that repeat VERSE, so each word predicts the next, and end with rare words."""
    return [
        " ".join(VERSE * rng.randint(5, 20) + generate_sentence(rng, 9).split())
        for _ in range(count)
    ]


def reference_tokens(text):
    return [*lower_words(text), None]


@pytest.fixture(scope="module")
def training():
    return list(
        enumerate(
            [
                *generate_verses(random.Random(0), 900),
                *EDGE_CASE_TEXTS[:6],
                "one",
                "one",
            ]
        )
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return CorpusModel.fit(documents(spark, training), outcome_words=12, held_words=40)


def test_counts_and_base_scores_match_reference(spark, training, model):
    counts = Counter(token for _, text in training for token in reference_tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    rng = random.Random(1)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *generate_verses(rng, 20),
                generate_sentence(rng, 40_000),
            ]
        ),
        (3, "one"),
        (None, "x"),
    ]
    scored = model.score(documents(spark, rows, ["row", "score", "word"])).collect()
    assert model.lexicon.total_tokens == counts.total()
    assert len(model.lexicon.words) <= 40 < len(counts)
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        tokens = reference_tokens(dict(rows)[row.doc_id])
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens)
        )
        assert -math.inf < row.score < 0


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    rng = random.Random(2)
    (text,) = generate_verses(rng, 1)
    shuffled_text = " ".join(rng.sample(text.split(), len(text.split())))
    original_row, shuffled_row = sorted(
        model.score(documents(spark, [(1, text), (2, shuffled_text)])).collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert original_row.score > 0.5 * original_row.base_score
    assert original_row.score > 0.5 * shuffled_row.score


def test_class_mass_equals_smoothed_rare_word_counts_plus_one(model):
    lexicon = model.lexicon
    frequent_words = set(lexicon.words[lexicon.ranks < 12].tolist())
    class_totals = Counter()
    for word, word_class, count in model.counts.collect():
        class_totals[word_class] += (count + 1) * (word not in frequent_words)
    assert all(
        lexicon.masses[word_class] == total + 1
        for word_class, total in class_totals.items()
    )


def random_network():
    network = LogBilinear(5, np.arange(1.0, 8), context=2, width=4)
    return network.with_state(
        np.random.default_rng(0).normal(0, 0.5, len(network.state))
    )


def test_probabilities_sum_to_one():
    log_probs = random_network().log_probabilities(
        np.tile([1, 4], (7, 1)), np.arange(7)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_contrastive_gradient_matches_finite_differences():
    network = random_network()
    contexts = np.array([[0, 1], [1, 1], [4, 2], [3, 0]])
    targets = np.array([6, 0, 6, 2])
    noise = np.array([[1, 6, 6], [0, 5, 3]])

    def objective(params):
        input_embeddings, position_weights, output_embeddings = (
            part.reshape(-1, 4) for part in np.split(params, [20, 52])
        )
        total = 0
        for i, target in enumerate(targets):
            predicted = np.append(
                (input_embeddings[contexts[i]].ravel() @ position_weights)[:-1], 1
            )
            probabilities = 1 / (1 + 3 * np.exp(-output_embeddings @ predicted))
            total += (
                np.log(probabilities[target])
                + np.log(1 - probabilities[noise[i // 2]]).sum()
            )
        return total

    weights = network.state[:80].astype(float)
    numerical_gradient = [
        (objective(weights + h) - objective(weights - h)) / 2e-5
        for h in 1e-5 * np.eye(80)
    ]
    assert network.gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = CorpusModel.fit(documents(spark, []))
    (row,) = model.score(documents(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert -math.inf < row.score < 0
    assert model.score(documents(spark, [])).count() == 0
