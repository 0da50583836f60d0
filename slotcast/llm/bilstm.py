"""A bidirectional LSTM for binary sequence labelling."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from slotcast.llm.arrays import sizes_to_offsets, concat_ranges

_BATCH_SEQUENCES = 32
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.02


class BiLstm:
    """A dense layer, forward and backward LSTMs, and a logistic output layer over all three.

    Sequences are concatenated and processed as a packed batch, without padding.
    """

    def __init__(
        self, features: int, width: int = 24, hidden: int = 12, seed: int = 0
    ) -> None:
        self._rng = np.random.default_rng(seed)
        shapes = {
            "embed": (features, width),
            "input": (2, width, 4 * hidden),
            "recur": (2, hidden, 4 * hidden),
            "output": (2, hidden, 1),
            "direct": (width, 1),
        }
        weights = {
            name: self._rng.normal(0, 0.1, shape) for name, shape in shapes.items()
        }
        # Gate order is input, forget, output, candidate. The forget gate bias starts at 1.
        weights["gate_bias"] = np.tile(np.repeat([0, 1, 0, 0], hidden), (2, 1, 1))
        weights |= {"embed_bias": np.zeros(width), "bias": np.zeros(1)}
        self.weights = {
            name: array.astype(np.float32) for name, array in weights.items()
        }

    def logits(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each time step."""
        return _ForwardPass(self.weights, features, bounds).logits

    def gradients(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        return _ForwardPass(self.weights, features, bounds).backward(labels)

    def fit(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train with Adam on random batches of (features, labels) sequences."""
        first_moments = {
            name: np.zeros_like(array) for name, array in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(array) for name, array in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch_indices = self._rng.integers(len(examples), size=_BATCH_SEQUENCES)
            features, labels = zip(
                *(examples[index] for index in batch_indices), strict=True
            )
            bounds = sizes_to_offsets(
                np.array([len(seq_labels) for seq_labels in labels])
            )
            gradients = self.gradients(
                np.concatenate(features), bounds, np.concatenate(labels)
            )
            lr = _LEARNING_RATE * min(1, 2 * (steps + 1 - step) / steps)
            for name, gradient in gradients.items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-7
                self.weights[name] *= 1 - lr * _WEIGHT_DECAY
                self.weights[name] -= (
                    lr * first_moments[name] / (1 - 0.9**step) / denominator
                )


class _ForwardPass:
    """One forward pass. LSTM state is ordered by direction, time step, then descending length."""

    def __init__(
        self, weights: dict[str, np.ndarray], features: np.ndarray, bounds: np.ndarray
    ):
        self._weights, self._features = weights, features
        lengths = np.diff(bounds)
        length_order = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[length_order], -np.arange(lengths.max(initial=0))
        )
        seq_ids = length_order[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
        time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self._order = np.stack(
            [bounds[seq_ids] + time_steps, bounds[seq_ids + 1] - 1 - time_steps]
        )
        self._steps = [
            slice(*span) for span in pairwise(sizes_to_offsets(batch_sizes).tolist())
        ]

        self._embedded = np.tanh(features @ weights["embed"] + weights["embed_bias"])
        self._gates = (
            self._embedded[self._order] @ weights["input"] + weights["gate_bias"]
        )
        hidden_size = weights["recur"].shape[1]
        self._cells, self._hidden = np.zeros(
            (2, 2, len(features), hidden_size), self._gates.dtype
        )
        cell = hidden = np.zeros((2, len(lengths), hidden_size), self._gates.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(
            self._gates, 4, axis=2
        )
        # Sigmoid is a scaled and shifted tanh, so one tanh call activates all four gates.
        scale = np.repeat(np.float32([0.5, 0.5, 0.5, 1]), hidden_size)
        for step in self._steps:
            batch_size = step.stop - step.start
            preactivations = (
                self._gates[:, step] + hidden[:, :batch_size] @ weights["recur"]
            )
            self._gates[:, step] = np.tanh(preactivations * scale) * scale + (1 - scale)
            cell = (
                forget_gate[:, step] * cell[:, :batch_size]
                + input_gate[:, step] * candidate[:, step]
            )
            hidden = output_gate[:, step] * np.tanh(cell)
            self._cells[:, step], self._hidden[:, step] = cell, hidden
        context = self._in_place(self._hidden @ weights["output"])
        self.logits = (context + self._embedded @ weights["direct"] + weights["bias"])[
            :, 0
        ]

    def backward(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        weights = self._weights
        d_logits = ((np.tanh(self.logits / 2) + 1) / 2 - labels)[:, None] / len(labels)
        prev_cells, prev_hidden = np.zeros((2, *self._cells.shape), self._cells.dtype)
        step_pairs = [
            (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
            for prev_step, step in pairwise(self._steps)
        ]
        for prev_step, step in step_pairs:
            prev_cells[:, step] = self._cells[:, prev_step]
            prev_hidden[:, step] = self._hidden[:, prev_step]

        input_gate, forget_gate, output_gate, candidate = np.split(
            self._gates, 4, axis=2
        )
        tanh_cells = np.tanh(self._cells)
        dh_dc = output_gate * (1 - tanh_cells**2)
        gate_derivatives = (
            candidate * input_gate * (1 - input_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        )
        d_gates = np.concatenate(gate_derivatives, axis=2)
        d_hidden = d_logits[self._order] * weights["output"].mT
        d_cells = np.zeros_like(self._cells)
        for prev_step, step in [*reversed(step_pairs), (None, self._steps[0])]:
            d_cell = d_cells[:, step] + d_hidden[:, step] * dh_dc[:, step]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_hidden[:, step], d_cell], axis=2
            )
            if prev_step:
                d_cells[:, prev_step] = d_cell * forget_gate[:, step]
                d_hidden[:, prev_step] += d_gates[:, step] @ weights["recur"].mT

        d_embedded = (
            self._in_place(d_gates @ weights["input"].mT)
            + d_logits * weights["direct"].T
        )
        d_embedded *= 1 - self._embedded**2
        return {
            "embed": self._features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": self._embedded[self._order].mT @ d_gates,
            "recur": prev_hidden.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": self._hidden.mT @ d_logits[self._order],
            "direct": self._embedded.T @ d_logits,
            "bias": d_logits.sum(axis=0),
        }

    def _in_place(self, by_direction: np.ndarray) -> np.ndarray:
        """Restore both directions' rows to input order and return their sum."""
        total = np.empty_like(by_direction[0])
        total[self._order[0]] = by_direction[0]
        total[self._order[1]] += by_direction[1]
        return total
