"""L-BFGS optimizer for fitting small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_MAX_BACKTRACKING_STEPS = 30


def minimize(
    objective: Objective, x0: np.ndarray, max_steps: int = 60, tolerance: float = 1e-4
) -> np.ndarray:
    """Return the minimizer of a smooth convex ``objective`` using L-BFGS.

    The objective must return its value and gradient. Optimization stops early once the relative
    improvement of a step is at most ``tolerance``.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_BACKTRACKING_STEPS):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + _SUFFICIENT_DECREASE * _dot(gradient, step):
                break
            step /= 2
        else:
            break
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, result) / _dot(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for step, grad_delta in history:
        result += (
            alphas.pop() - _dot(grad_delta, result) / _dot(step, grad_delta)
        ) * step
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product so results are reproducible across machines."""
    return float((left * right).sum())
