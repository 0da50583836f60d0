"""Brute-force reference implementations for testing algorithms that SQL cannot express."""

import math
from fractions import Fraction

import numpy as np

_RADIUS = 6_378_137.0
_FLATTENING = 1 / 298.257223563


def geodesic_destination(latitude, azimuth, metres, steps=400):
    """Integrate a geodesic from (0, latitude) with RK4 and return the final (longitude, latitude)."""
    e2 = _FLATTENING * (2 - _FLATTENING)

    def derivative(state):
        _, lat, heading = state
        curvature_term = 1 - e2 * math.sin(lat) ** 2
        dlon_ds = (
            math.sin(heading) * math.sqrt(curvature_term) / (_RADIUS * math.cos(lat))
        )
        dlat_ds = math.cos(heading) * curvature_term**1.5 / (_RADIUS * (1 - e2))
        return np.array([dlon_ds, dlat_ds, dlon_ds * math.sin(lat)])

    state, step_size = np.radians([0.0, latitude, azimuth]), metres / steps
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + step_size * k1 / 2)
        k3 = derivative(state + step_size * k2 / 2)
        state = (
            state
            + step_size
            * (k1 + 2 * k2 + 2 * k3 + derivative(state + step_size * k3))
            / 6
        )
    return tuple(np.degrees(state[:2]).tolist())


def fit_local_quadratic(points, **group):
    """Return the records of a LOESS curve, fitting a weighted quadratic at each grid point."""
    x, y = np.array(points, dtype=float).T
    curve = []
    for index in range(80):
        offset = (79 * (x - x.min()) - (x.max() - x.min()) * index) / 79
        bandwidth = np.sort(abs(offset))[max(math.floor(0.75 * len(x)), 1) - 1]
        in_window, fitted = abs(offset) < bandwidth, None
        if len(set(x[in_window])) >= 3:
            weights = (1 - (abs(offset[in_window]) / bandwidth) ** 3) ** 3
            fitted = float(
                np.polyfit(offset[in_window], y[in_window], 2, w=np.sqrt(weights))[-1]
            )
        grid_x = float(x.min() + (x.max() - x.min()) * index / 79)
        curve.append({**group, "grid_index": index, "grid_x": grid_x, "fitted": fitted})
    return curve


def find_best_bins(pairs, min_rows):
    """Recursively bin (x, y) pairs by exact split score; return (low, high, rows, events) per bin."""
    n, events = len(pairs), sum(y for _, y in pairs)
    distinct_values = sorted({x for x, _ in pairs})
    split_scores = {}
    for threshold in distinct_values:
        left = [y for x, y in pairs if x <= threshold]
        if min(len(left), n - len(left)) >= min_rows:
            deviation = n * sum(left) - len(left) * events
            split_scores[threshold] = Fraction(
                deviation * deviation, len(left) * (n - len(left))
            )
    if (
        split_scores
        and 0 < events < n
        and (n - 1) * np.corrcoef(np.array(pairs).T)[0, 1] ** 2 > 3.841
    ):
        threshold = max(split_scores, key=split_scores.get)
        subsets = (
            [p for p in pairs if p[0] <= threshold],
            [p for p in pairs if p[0] > threshold],
        )
        return [
            bin_stats
            for subset in subsets
            for bin_stats in find_best_bins(subset, min_rows)
        ]
    return [(distinct_values[0], distinct_values[-1], n, events)]


def pairwise_roc_auc(scores, labels):
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    scores = np.array(scores)
    labels = np.array(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def indicator_matrix(rows, terms):
    """Build a design matrix with a 0/1 column per (feature, level), followed by an intercept."""
    return np.array(
        [[str(row[name]) == level for name, level in terms] + [1.0] for row in rows]
    )


def balanced_weights(labels):
    return len(labels) / (2 * np.bincount(labels)[labels])


def l1_objective(x, labels, weights, coefficients):
    log_odds = x @ coefficients
    return (
        weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        + abs(coefficients[:-1]).sum()
    )


def fit_l1_logistic(x, labels, weights, steps=4000):
    """Minimise ``l1_objective`` by accelerated proximal gradient descent; return the coefficients."""
    step_size = 4 / np.linalg.eigvalsh((x.T * weights) @ x)[-1]
    soft_threshold = np.append(np.full(x.shape[1] - 1, step_size), 0)
    current = lookahead = np.zeros(x.shape[1])
    for step in range(steps):
        updated = (
            lookahead
            - step_size * (weights * (1 / (1 + np.exp(-x @ lookahead)) - labels)) @ x
        )
        previous = current
        current = updated - np.clip(updated, -soft_threshold, soft_threshold)
        lookahead = current + step / (step + 3) * (current - previous)
    return current
