"""Utilities for fitting small models: bounded training samples and convex optimisation."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.frames import make_temp_column_name

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HASH_RANGE = 2**62


def sample_by_hash(
    df: DataFrame, key: Column, max_rows: int, total_rows: int
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows by hashing the key.

    A hash filter based on ``total_rows`` oversamples slightly, so each task passes only a little
    more than its share of the sample to the exact limit.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    threshold = int(_HASH_RANGE * min(1, 1.25 * max_rows / max(total_rows, 1)))
    return df.filter(key_hash < threshold).distinct().orderBy(key_hash).limit(max_rows)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count (``rows``) and total text bytes (``size``) of a training sample."""

    rows: int
    size: int

    def draw(self, examples: DataFrame, total_rows: int) -> DataFrame:
        """Sample distinct rows within both limits, without truncating the ``text`` column."""
        text_bytes = F.octet_length("text")
        cumsum_col = make_temp_column_name()
        # Exclude oversized texts so that a single one cannot use up the byte budget.
        eligible = examples.filter(text_bytes <= self.size // 8)
        sampled = sample_by_hash(eligible, F.col("text"), self.rows, total_rows)
        window = Window.orderBy(F.xxhash64("text")).rowsBetween(
            Window.unboundedPreceding, 0
        )
        with_cumsum = sampled.withColumn(cumsum_col, F.sum(text_bytes).over(window))
        return with_cumsum.filter(F.col(cumsum_col) <= self.size).drop(cumsum_col)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def log_loss(log_odds: np.ndarray, targets: np.ndarray) -> float:
    """Return the summed binary cross-entropy for targets in [0, 1]."""
    return float(np.sum(np.logaddexp(0, log_odds) - targets * log_odds))


def minimize(
    loss: Objective, n_weights: int, l2_penalty: float, tolerance: float = 1e-4
) -> np.ndarray:
    """Return the weights that minimise a convex loss plus ``l2_penalty / 2 * ||weights||^2``.

    ``loss`` must return its value and gradient. L-BFGS stops once the gradient norm or the
    relative improvement in the objective is at most ``tolerance``.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(weights)
        return (
            value + l2_penalty / 2 * weights @ weights,
            gradient + l2_penalty * weights,
        )

    weights = np.zeros(n_weights)
    value, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while np.linalg.norm(gradient) > tolerance:
        step = -_newton_direction(gradient, history)
        while (
            not (trial := objective(weights + step))[0]
            <= value + 1e-4 * gradient @ step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, improvement, (value, gradient) = (
            weights + step,
            value - trial[0],
            trial,
        )
        if improvement <= tolerance * abs(value):
            break
    return weights


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian to the gradient (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
