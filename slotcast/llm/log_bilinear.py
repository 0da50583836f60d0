"""A log-bilinear language model trained by noise-contrastive estimation (Mnih and Teh, 2012).

Context word embeddings are multiplied by position-specific matrices and summed into a predicted
vector. An outcome's score is the dot product of its embedding with that vector, plus its log
frequency.
"""

from __future__ import annotations

import numpy as np

_BATCH = 2048
# Each group of _SHARING tokens shares _NOISE noise samples, so scoring them is a matrix product.
_SHARING, _NOISE = 32, 16
_NOISE_TABLE_SIZE = 1 << 16
_LEARNING_RATE = 0.15
_SCORING_BATCH = 512


class LogBilinear:
    """A log-bilinear model stored in a single flat array.

    ``state`` holds all weights followed by their accumulated squared gradients. The last element
    of each output embedding is its bias.
    """

    def __init__(
        self,
        n_inputs: int,
        frequencies: np.ndarray,
        context: int,
        width: int,
        state: np.ndarray | None = None,
    ) -> None:
        self.context = context
        self._frequencies = frequencies / frequencies.sum()
        self._shapes = (
            (n_inputs, width),
            (context * width, width),
            (len(frequencies), width),
        )
        n_weights = sum(rows * columns for rows, columns in self._shapes)
        if state is None:
            state = np.concatenate(
                [np.random.default_rng(0).normal(0, 0.1, n_weights), np.ones(n_weights)]
            )
            # Zero the output embeddings so that the untrained model predicts the prior frequencies.
            self._split(state[:n_weights])[2][:] = 0
        self.state = state.astype(np.float32)

    def with_state(self, state: np.ndarray) -> LogBilinear:
        """Return a model of the same shape initialized with a copy of ``state``."""
        (n_inputs, width), *_ = self._shapes
        return LogBilinear(n_inputs, self._frequencies, self.context, width, state)

    def log_probabilities(
        self, contexts: np.ndarray, outcomes: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each outcome, using the full softmax."""
        input_embeddings, position_weights, output_embeddings = self._split(self.state)
        output_weights = output_embeddings.T.copy()
        output_weights[-1] += np.log(self._frequencies)
        ones = np.ones(len(output_embeddings), np.float32)
        log_probs = np.empty(len(outcomes))
        for start in range(0, len(outcomes), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            logits = (
                _predict(input_embeddings, position_weights, contexts[batch])[1]
                @ output_weights
            )
            np.clip(logits, -60, 60, out=logits)
            target_logits = logits[np.arange(len(logits)), outcomes[batch]]
            log_probs[batch] = target_logits - np.log(np.exp(logits, out=logits) @ ones)
        return log_probs

    def train(
        self, contexts: np.ndarray, outcomes: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one shuffled pass of mini-batch AdaGrad on the noise-contrastive objective."""
        weights, grad_sq_sums = np.split(self.state, 2)
        quantiles = (np.arange(_NOISE_TABLE_SIZE) + 0.5) / _NOISE_TABLE_SIZE
        noise_table = np.searchsorted(np.cumsum(self._frequencies), quantiles)
        # Pad the last group by repeating tokens, which are then trained on more than once.
        order = np.resize(
            rng.permutation(len(outcomes)), -(-len(outcomes) // _SHARING) * _SHARING
        )
        for start in range(0, len(order), _BATCH):
            batch = order[start : start + _BATCH]
            noise = noise_table[
                rng.integers(_NOISE_TABLE_SIZE, size=(len(batch) // _SHARING, _NOISE))
            ]
            gradient = self.gradient(
                contexts.take(batch, axis=0), outcomes[batch], noise
            )
            grad_sq_sums += np.square(gradient)
            gradient *= _LEARNING_RATE
            gradient /= np.sqrt(grad_sq_sums)
            weights += gradient

    def gradient(
        self, contexts: np.ndarray, outcomes: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient for classifying ``outcomes`` against ``noise``.

        Each row of ``noise`` is shared by an equal-sized group of tokens. Noise is sampled from the
        prior frequencies, so they cancel and the log odds reduce to ``score - log(n_samples)``.
        """
        input_embeddings, position_weights, output_embeddings = self._split(self.state)
        n_groups, n_samples = noise.shape
        context_embeddings, predicted = _predict(
            input_embeddings, position_weights, contexts
        )
        grouped = predicted.reshape(n_groups, -1, predicted.shape[1])
        positives = output_embeddings.take(outcomes, axis=0)
        negatives = output_embeddings.take(noise, axis=0)
        grad_pos_scores = (
            1
            - _nce_posterior(np.einsum("ij,ij->i", predicted, positives), n_samples)[
                :, None
            ]
        )
        grad_neg_scores = -_nce_posterior(
            grouped @ negatives.transpose(0, 2, 1), n_samples
        )
        grad_predicted = grad_pos_scores * positives + (
            grad_neg_scores @ negatives
        ).reshape(predicted.shape)
        grad_predicted[:, -1] = 0

        gradient = np.zeros(len(self.state) // 2, np.float32)
        grad_inputs, grad_positions, grad_outputs = self._split(gradient)
        _scatter_add_rows(grad_inputs, contexts, grad_predicted @ position_weights.T)
        grad_positions += context_embeddings.T @ grad_predicted
        _scatter_add_rows(grad_outputs, outcomes, grad_pos_scores * predicted)
        _scatter_add_rows(
            grad_outputs, noise, grad_neg_scores.transpose(0, 2, 1) @ grouped
        )
        return gradient

    def _split(self, flat_params: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, stacked position matrices and output embeddings."""
        parts = np.split(
            flat_params, np.cumsum([rows * columns for rows, columns in self._shapes])
        )
        return [
            part.reshape(shape)
            for shape, part in zip(self._shapes, parts, strict=False)
        ]


def _predict(
    input_embeddings: np.ndarray, position_weights: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    context_embeddings = input_embeddings.take(contexts, axis=0).reshape(
        len(contexts), -1
    )
    predicted = context_embeddings @ position_weights
    predicted[:, -1] = 1
    return context_embeddings, predicted


def _nce_posterior(scores: np.ndarray, n_samples: int) -> np.ndarray:
    return 1 / (1 + n_samples * np.exp(np.minimum(-scores, 60)))


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    width = table.shape[1]
    flat_indices = (
        width * row_indices.reshape(-1, 1).astype(np.int64) + np.arange(width)
    ).ravel()
    np.add.at(table.reshape(-1), flat_indices, updates.ravel())
