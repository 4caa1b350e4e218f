"""Helpers for fitting models of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LBFGS_HISTORY_SIZE = 10


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest ``count``. Ties are kept or dropped together.

    The cutoff comes from a histogram of the counts. N total occurrences produce fewer than
    sqrt(2N) distinct counts, so this avoids a large sort or collect.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("rows")).collect()
    remaining, cutoff = limit, 0
    for count, num_rows in sorted(histogram, reverse=True):
        remaining -= num_rows
        if remaining < 0:
            cutoff = count
            break
    return counts.filter(F.col("count") > cutoff).toArrow()


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    point = initial_point
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    for _ in range(max_iterations):
        step = -_newton_direction(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        point, (value, gradient) = point + step, trial
        if improvement <= tolerance * max(abs(value), 1):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return point


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
