"""Fit a sparse cumulative-link (proportional odds) model to a bounded sample.

The model is ``P(level > k) = sigmoid(score - thresholds[k])``, where a row's score is the sum of its
feature weights. All levels share the weights and differ only in their threshold.
"""

import numpy as np

MAX_SWEEPS = 60
TOLERANCE = 5e-3


def fit_cumulative_link(
    rows: np.ndarray,
    features: np.ndarray,
    levels: np.ndarray,
    feature_count: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximum likelihood, with an L1 ``penalty`` on the weights.

    Row ``rows[i]`` has feature ``features[i]``. Every level from 0 to the maximum must occur in ``levels``.
    Weights are non-negative so that harmless features cannot offset harmful ones. Uses coordinate descent
    with Newton steps over the active set: features with a positive weight or a gradient above the penalty.
    """
    feature_frequencies = np.bincount(features, minlength=feature_count)
    rows_by_feature = np.split(
        rows[np.argsort(features, kind="stable")], np.cumsum(feature_frequencies)[:-1]
    )
    empirical_cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.log(empirical_cdf / (1 - empirical_cdf))
    weights = np.zeros(feature_count)
    scores = np.zeros(len(levels))

    for _ in range(MAX_SWEEPS):
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower, upper = edges[levels], edges[levels + 1]
        score_gradient = sigmoid(upper - scores) + sigmoid(lower - scores) - 1
        weight_gradient = np.bincount(features, score_gradient[rows], feature_count)
        active = np.flatnonzero((weights > 0) | (weight_gradient > penalty))
        prev_params = np.concatenate([weights, thresholds])
        for feature in active[np.argsort(-weight_gradient[active], kind="stable")]:
            row_ids = rows_by_feature[feature]
            cdf_lower = sigmoid(lower[row_ids] - scores[row_ids])
            cdf_upper = sigmoid(upper[row_ids] - scores[row_ids])
            curvature = cdf_lower @ (1 - cdf_lower) + cdf_upper @ (1 - cdf_upper) + 1e-9
            step = max(
                min(((cdf_lower + cdf_upper - 1).sum() - penalty) / curvature, 1),
                -1,
                -weights[feature],
            )
            weights[feature] += step
            scores[row_ids] += step
        thresholds = thresholds + _threshold_step(
            thresholds, levels, sigmoid(lower - scores), sigmoid(upper - scores)
        )
        if (
            np.abs(np.concatenate([weights, thresholds]) - prev_params).max()
            < TOLERANCE
        ):
            break
    return weights, thresholds


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _threshold_step(
    thresholds: np.ndarray,
    levels: np.ndarray,
    cdf_lower: np.ndarray,
    cdf_upper: np.ndarray,
) -> np.ndarray:
    """Return a Newton step, damped to keep the thresholds ordered.

    For a row with observed level ``y``, ``cdf_lower`` is ``P(level < y)`` and ``cdf_upper`` is ``P(level <= y)``.
    """
    gaps = np.diff(thresholds)
    odds = 1 / np.expm1(gaps)
    gap_gradient = np.bincount(levels)[1:-1] * odds
    diff_matrix = np.diff(np.eye(len(thresholds)), axis=0)
    gradient = (
        np.bincount(levels, 1 - cdf_upper)[:-1]
        - np.bincount(levels, cdf_lower)[1:]
        + diff_matrix.T @ gap_gradient
    )
    diagonal = (
        np.bincount(levels, cdf_upper * (1 - cdf_upper))[:-1]
        + np.bincount(levels, cdf_lower * (1 - cdf_lower))[1:]
    )
    curvature = (
        np.diag(diagonal + 1e-9)
        + diff_matrix.T @ np.diag(gap_gradient * (1 + odds)) @ diff_matrix
    )
    step = np.linalg.solve(curvature, gradient)
    return step / max(
        1, np.abs(step).max(), np.max(-2 * np.diff(step) / gaps, initial=0)
    )
