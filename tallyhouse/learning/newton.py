"""Newton's method for linear models: minimises a summed loss plus an L2 penalty that excludes intercepts.

Each step needs only one sum over the rows, so it takes a single pass over the data. These models have
few weights, so a handful of passes is enough regardless of feature scaling.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 100
# Default sample size for warm starts. The objectives are convex, so a warm start only saves passes.
WARM_START_ROWS = 8192
# Candidate step sizes, from the full Newton step down to zero.
LINE_SEARCH_STEPS = np.append(0.5 ** np.arange(12), 0)

# Added to the Hessian diagonal to keep intercept updates finite where the loss is flat.
_INTERCEPT_DAMPING = 1e-3


@dataclass
class NewtonSolver:
    """Solver state: the best ``weights`` so far, with the intercept last in each row, and the next ``step`` to try.

    The solver has converged once the expected relative decrease in the objective is within ``tolerance``.
    """

    weights: np.ndarray
    tolerance: float
    step: np.ndarray | float = 0.0
    objective: float = math.nan
    expected_gain: float = math.inf

    @property
    def converged(self) -> bool:
        return self.expected_gain <= self.tolerance * self.objective + 1e-12

    @property
    def statistics_size(self) -> int:
        return len(LINE_SEARCH_STEPS) + self.weights.size + self.weights.size**2

    def advance(self, stats: np.ndarray) -> None:
        """Apply the step and compute the next one, or backtrack if a shorter step reduces the objective much more.

        ``stats`` holds the loss at each of the :data:`LINE_SEARCH_STEPS`, followed by the flattened
        gradient and Hessian of the loss at the full step.
        """
        n_weights = self.weights.size
        losses, gradient, hessian = np.split(
            stats, np.cumsum([len(LINE_SEARCH_STEPS), n_weights])
        )
        l2_mask = np.ones(self.weights.shape)
        l2_mask[..., -1] = 0
        penalties = [
            np.sum(l2_mask * (self.weights + step_size * self.step) ** 2) / 2
            for step_size in LINE_SEARCH_STEPS
        ]
        objectives = losses + penalties
        gains = objectives[-1] - objectives
        if gains[0] < gains.max() / 4:
            self.step = self.step * LINE_SEARCH_STEPS[gains[:-1].argmax()]
            return

        self.weights = self.weights + self.step
        gradient = gradient + (l2_mask * self.weights).ravel()
        hessian = hessian.reshape(n_weights, n_weights) + np.diag(
            np.maximum(l2_mask.ravel(), _INTERCEPT_DAMPING)
        )
        step = -np.linalg.solve(hessian, gradient)
        self.step = step.reshape(self.weights.shape)
        self.objective, self.expected_gain = objectives[0], -gradient @ step / 2


def minimise(
    start: np.ndarray,
    tolerance: float,
    compute_stats: Callable[[NewtonSolver], np.ndarray],
) -> np.ndarray:
    """Run the solver from ``start`` and return the optimal weights. Raise an error if it does not converge."""
    solver = _run_solver(NewtonSolver(start, tolerance), compute_stats)
    if not solver.converged:
        raise RuntimeError(f"the model has not converged in {MAX_STEPS} steps")
    return solver.weights


def warm_start(
    start: np.ndarray,
    tolerance: float,
    compute_stats: Callable[[NewtonSolver], np.ndarray],
) -> np.ndarray:
    """Like :func:`minimise`, but without requiring convergence, since a sample missing a class has no minimum."""
    return _run_solver(NewtonSolver(start, tolerance), compute_stats).weights


def _run_solver(
    solver: NewtonSolver, compute_stats: Callable[[NewtonSolver], np.ndarray]
) -> NewtonSolver:
    for _ in range(MAX_STEPS):
        solver.advance(compute_stats(solver))
        if solver.converged:
            break
    return solver
