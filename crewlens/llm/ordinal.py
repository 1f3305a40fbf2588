"""Ordinal regression with a cumulative link model: P(grade >= k) = sigmoid(score - threshold k)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from itertools import pairwise

import numpy as np

from crewlens.llm.arrays import compute_batch_offsets, sum_segments

# Weak L2 regularization keeps the thresholds finite when a grade has no examples.
_THRESHOLD_PENALTY = 1e-3
_TOLERANCE = 1e-5
_FEATURE_BATCH_SIZE = 1 << 17


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= k), with one row per score and one column per grade k, starting at 1."""
    return sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    feature_indices: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    prior_scales: np.ndarray,
    n_grades: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return MAP estimates of the weights and ascending thresholds, given each example's active feature indices.

    Weights are shared across grades. ``prior_scales`` are the standard deviations of their normal priors.
    """
    feature_counts = np.diff(offsets)
    n_thresholds = n_grades - 1
    batches = [
        (
            slice(start, stop),
            feature_indices[offsets[start] : offsets[stop]],
            offsets[start : stop + 1] - offsets[start],
        )
        for start, stop in pairwise(
            compute_batch_offsets(feature_counts, _FEATURE_BATCH_SIZE)
        )
    ]

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Parameterize thresholds as the first value plus positive (softplus) gaps so they always stay ordered.
        return parameters[n_thresholds:] * prior_scales, np.cumsum(
            np.r_[parameters[0], np.logaddexp(0, parameters[1:n_thresholds])]
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(parameters)
        cutpoints = np.r_[-np.inf, thresholds, np.inf]
        scores = np.concatenate(
            [
                sum_segments(weights.take(batch_features), batch_offsets)
                for _, batch_features, batch_offsets in batches
            ]
        )
        lower_margin = scores - cutpoints[grades]
        upper_margin = cutpoints[grades + 1] - scores
        # A grade's probability factors into one term per margin and one for the gap between its thresholds.
        gap_factor = np.maximum(-np.expm1(-np.diff(cutpoints)), 1e-300)[grades]
        loss = np.sum(
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        lower_term = sigmoid(-lower_margin)
        upper_term = sigmoid(-upper_margin)
        gap_term = 1 / gap_factor - 1
        cutpoint_grad = np.bincount(
            np.r_[grades, grades + 1],
            np.r_[lower_term + gap_term, -upper_term - gap_term],
            n_thresholds + 2,
        )
        gap_grad = (
            np.cumsum(cutpoint_grad[n_thresholds:0:-1])[::-1]
            * np.r_[1, sigmoid(parameters[1:n_thresholds])]
        )
        score_grad = upper_term - lower_term
        weight_grad = prior_scales * sum(
            np.bincount(
                batch_features,
                np.repeat(score_grad[rows], feature_counts[rows]),
                len(prior_scales),
            )
            for rows, batch_features, _ in batches
        )
        return (
            loss + penalties @ parameters**2 / 2,
            np.r_[gap_grad, weight_grad] + penalties * parameters,
        )

    penalties = np.r_[
        np.full(n_thresholds, _THRESHOLD_PENALTY), np.ones(len(prior_scales))
    ]
    return unpack(_minimize(objective, np.zeros(len(penalties))))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], parameters: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the decrease in the objective is within tolerance."""
    loss, gradient = objective(parameters)
    history = deque(maxlen=20)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(parameters + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        parameters, (new_loss, new_gradient) = parameters + step, trial
        if loss - new_loss <= _TOLERANCE * max(loss, 1):
            return parameters
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        loss, gradient = trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
