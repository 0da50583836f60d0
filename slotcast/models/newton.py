"""L1-penalised logistic regression by Newton's method, fitting many models in shared passes.

Each pass is one Spark aggregation of every model's loss, gradient and non-zero Hessian entries.
About ten passes usually suffice, regardless of the number of models. MLlib's first-order solver
reaches the same optimum but needs hundreds of passes per model here, because the full one-hot
encodings are collinear and one level of the history feature almost perfectly separates the classes.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.sources.folders import materialize

# Block size and ADMM stopping criteria for each Newton step. A less accurate step only costs extra
# passes, because convergence is determined from the gradient.
_BLOCK_INPUTS = 256
_ADMM_STEPS = 2000
_ADMM_TOLERANCE = 1e-7


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class Solver:
    """Minimises the L1 norm of the coefficients plus ``c`` times the weighted log loss.

    A fit converges when neither the Newton step nor the optimality residual predicts a relative
    improvement above ``tolerance``. Exceeding ``max_passes`` raises ``ConvergenceError``.
    """

    c: float = 1.0
    tolerance: float = 1e-5
    max_passes: int = 500

    def minimise(
        self, design: DataFrame, input_counts: Sequence[int]
    ) -> list[np.ndarray]:
        """Return each model's fitted coefficients, followed by its unpenalised intercept.

        ``input_counts`` is the number of inputs per model. ``design`` has ``model`` (a zero-based
        index), the ``positions`` and ``values`` of the row's non-zero inputs in that model, the
        0/1 label ``actual``, and ``weight``.
        """
        design = materialize(
            design.select("model", "positions", "values", "actual", "weight")
        )
        fits = [_FitState(count, self) for count in input_counts]
        passes = 0
        while trials := {
            index: fit.trial for index, fit in enumerate(fits) if not fit.done
        }:
            if passes == self.max_passes:
                raise ConvergenceError(
                    f"{len(trials)} models had not converged in {passes} passes"
                )
            for index, approx in _approximate_losses(design, trials).items():
                fits[index].advance(approx)
            passes += 1
        return [fit.best for fit in fits]


DEFAULT_SOLVER = Solver()


@dataclass(frozen=True)
class _QuadraticApproximation:
    """The loss, gradient and sparse Hessian (in COO format) at a point."""

    loss: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    cells: np.ndarray

    def curve(self, step: np.ndarray) -> np.ndarray:
        """Return the Hessian-vector product."""
        return np.bincount(self.rows, self.cells * step[self.columns], len(step))

    def diagonal(self) -> np.ndarray:
        """Return the diagonal of the Hessian."""
        return np.bincount(
            self.rows, self.cells * (self.rows == self.columns), len(self.gradient)
        )

    def among(self, block: np.ndarray) -> np.ndarray:
        """Return the dense Hessian submatrix for a block of inputs."""
        index_map = np.full(len(self.gradient), len(block))
        index_map[block] = np.arange(len(block))
        matrix = np.zeros((len(block) + 1, len(block) + 1))
        np.add.at(matrix, (index_map[self.rows], index_map[self.columns]), self.cells)
        return matrix[:-1, :-1]


class _FitState:
    """Tracks one model's best coefficients and the trial coefficients for the next pass."""

    def __init__(self, num_inputs: int, solver: Solver) -> None:
        self.best = self.trial = np.zeros(num_inputs + 1)
        self.done = False
        self._objective = np.inf
        self._unit = 1 / solver.c
        self._penalty = np.append(np.full(num_inputs, self._unit), 0.0)
        self._tolerance = solver.tolerance

    def advance(self, approx: _QuadraticApproximation) -> None:
        """Take a Newton step from the trial point, or halve the last step if the objective rose."""
        objective = approx.loss + self._penalty @ np.abs(self.trial)
        if not objective <= self._objective:
            self.trial = (self.best + self.trial) / 2
            return
        self.best, self._objective = self.trial, objective
        self.trial = self._newton_point(approx)
        step = self.trial - self.best
        expected_loss = approx.loss + (approx.gradient + approx.curve(step) / 2) @ step
        expected_gain = objective - expected_loss - self._penalty @ np.abs(self.trial)
        self.done = (
            max(expected_gain, self._residual_gain(approx))
            <= self._tolerance * objective
        )

    def _residual_gain(self, approx: _QuadraticApproximation) -> float:
        """Estimate the gain from coordinate-wise updates, which is 0 only at the optimum."""
        subgrad = np.clip(-approx.gradient, -self._penalty, self._penalty)
        residual = approx.gradient + np.where(
            self.best, self._penalty * np.sign(self.best), subgrad
        )
        return residual**2 @ (0.5 / (approx.diagonal() + self._unit))

    def _newton_point(self, approx: _QuadraticApproximation) -> np.ndarray:
        point, gradient = self.best, approx.gradient
        for block in _blocks(approx.diagonal()):
            updated = point.copy()
            updated[block] = _penalised_step(
                point[block],
                gradient[block],
                approx.among(block),
                self._penalty[block],
                self._unit,
            )
            point, gradient = updated, gradient + approx.curve(updated - point)
        return point


def _blocks(hessian_diagonal: np.ndarray) -> Iterator[np.ndarray]:
    """Yield index blocks. Each has the highest-curvature inputs, which interact with all others."""
    order = np.argsort(-hessian_diagonal, kind="stable")
    half = _BLOCK_INPUTS // 2
    for start in range(half, max(len(order), half + 1), half):
        yield np.concatenate([order[:half], order[start : start + half]])


def _penalised_step(
    start: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalty: np.ndarray,
    l1_strength: float,
) -> np.ndarray:
    """Minimise the quadratic loss approximation plus the penalty using ADMM (Boyd et al., 2011).

    Falls back to a proximal gradient step if that gives a lower objective.
    """
    rho = 10 * l1_strength
    system = hessian + rho * np.eye(len(start))
    newton_point = start - np.linalg.solve(system, gradient)
    scaled_inverse = rho * np.linalg.inv(system)
    sparse = start
    dual = np.zeros_like(start)
    threshold = penalty / rho
    for _ in range(_ADMM_STEPS):
        smooth = newton_point + scaled_inverse @ (sparse - dual - start)
        target, previous = smooth + dual, sparse
        dual = np.clip(target, -threshold, threshold)
        sparse = target - dual
        if np.abs(smooth - previous).max() < _ADMM_TOLERANCE:
            break

    def approximate_objective(point: np.ndarray) -> float:
        return (gradient + hessian @ (point - start) / 2) @ (
            point - start
        ) + penalty @ abs(point)

    lipschitz_bounds = np.abs(system).sum(axis=1)
    proximal = start - gradient / lipschitz_bounds
    proximal -= np.clip(
        proximal, -penalty / lipschitz_bounds, penalty / lipschitz_bounds
    )
    return min(sparse, proximal, key=approximate_objective)


def _approximate_losses(
    design: DataFrame, points: Mapping[int, np.ndarray]
) -> dict[int, _QuadraticApproximation]:
    """Compute each given model's quadratic loss approximation at its point, in one pass.

    All models' coefficients are concatenated into one vector. Sums are keyed by ``row``, an index
    into it, and ``column``, a second index for a Hessian entry or a sentinel for gradient or loss.
    """
    coefficients = np.concatenate(list(points.values()))
    ends = np.zeros(max(points) + 1, np.int64)
    ends[list(points)] = [len(point) for point in points.values()]
    starts = np.cumsum(ends) - ends
    ends += starts
    gradient_col, loss_col = -1, -2

    # Nested so that it is pickled by value and executors do not need this package installed.
    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            model, actual, weight = (
                batch[key].to_numpy() for key in ("model", "actual", "weight")
            )
            counts = batch["positions"].value_lengths().to_numpy()
            mask = np.arange(counts.max() + 1) < counts[:, None]
            # Pad rows with zeros at the intercept's index. The intercept itself is the last entry.
            idx = np.tile(ends[model, None] - 1, mask.shape[1])
            x = np.zeros(mask.shape)
            idx[mask] = batch["positions"].flatten().to_numpy() + np.repeat(
                starts[model], counts
            )
            x[mask], x[:, -1] = batch["values"].flatten().to_numpy(), 1

            log_odds = (x * coefficients[idx]).sum(axis=1)
            normaliser = np.logaddexp(0, log_odds)
            probability = np.exp(log_odds - normaliser)
            i, j = np.triu_indices(x.shape[1])
            for rows, columns, scale, terms in (
                (idx[:, -1:], loss_col, normaliser - actual * log_odds, x[:, -1:]),
                (idx, gradient_col, probability - actual, x),
                (
                    idx[:, i],
                    idx[:, j],
                    probability * (1 - probability),
                    x[:, i] * x[:, j],
                ),
            ):
                keys = rows * (len(coefficients) - loss_col) + columns - loss_col
                cells = pa.array(keys.ravel()).dictionary_encode()
                sums = np.bincount(
                    cells.indices, ((weight * scale)[:, None] * terms).ravel()
                )
                yield pa.record_batch([cells.dictionary, sums], ["cell", "sum"]).filter(
                    sums != 0
                )

    unconverged = design.filter(F.col("model").isin(list(points)))
    partial_sums = unconverged.mapInArrow(aggregate_batches, "cell long, sum double")
    totals = partial_sums.groupBy("cell").agg(F.sum("sum")).toArrow().sort_by("cell")
    rows, columns = np.divmod(totals[0].to_numpy(), len(coefficients) - loss_col)
    columns, sums = columns + loss_col, totals[1].to_numpy()
    approximations = {}
    for model, point in points.items():
        model_slice = slice(*np.searchsorted(rows, [starts[model], ends[model]]))
        row, column, total = (
            rows[model_slice] - starts[model],
            columns[model_slice],
            sums[model_slice],
        )
        gradient = np.bincount(row, total * (column == gradient_col), len(point))
        i, j, cells = (
            part[column >= 0] for part in (row, column - starts[model], total)
        )
        off_diagonal = i != j
        approximations[model] = _QuadraticApproximation(
            total[column == loss_col].sum(),
            gradient,
            np.concatenate([i, j[off_diagonal]]),
            np.concatenate([j, i[off_diagonal]]),
            np.concatenate([cells, cells[off_diagonal]]),
        )
    return approximations
