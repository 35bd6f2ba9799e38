"""Newton's method over a distributed table, for many convex problems at once.

On a large table, fitting cost is dominated by the number of scans. Each scan aggregates the loss,
gradient, Hessian and a full line search for every unfinished problem, so a grid of models usually
converges in five to fifteen scans. Newton steps are invariant to feature scaling, which lets the
penalties apply to unscaled weights.

The Hessian's size is quadratic in the number of parameters. Above ``DENSE_PARAMETERS`` it is never
materialised: ``learning.curvature`` computes the steps instead, reaching the same minimum with more
scans but only linear memory.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from foldsmith.learning.curvature import ImplicitHessian, NewtonStep
from foldsmith.learning.losses import (
    INITIAL_SMOOTHING,
    HINGE,
    STEP_SIZES,
    Loss,
    LossEvaluation,
    LossQuery,
    upper_triangle,
)
from foldsmith.learning.passes import Work, complete, request_sum, then, gather
from foldsmith.learning.sides import RowBatch, Side
from foldsmith.learning.table import TrainingTable

SMOOTH_TOLERANCE = 1e-10
SMOOTHING_DECAY = 1 / 3
SUFFICIENT_DECREASE_RATIO = 0.1
MAX_PASSES = 300
DENSE_PARAMETERS = 2048
# Without an L2 penalty a large Hessian is often singular, so add this fraction of the L1 strength
# to its diagonal.
LASSO_DAMPING = 0.01


@dataclass(frozen=True)
class Problem:
    """Minimise ``loss + ridge @ w**2 / 2 + lasso * sum(|w|) + linear @ w`` over parameters ``w``.

    A smooth loss is solved to full precision. A non-smooth loss stops within a relative
    ``tolerance`` of the minimum; objectives below ``floor`` are treated as ``floor`` in that check.
    ``damping`` is a relative increase of the Hessian's diagonal that outweighs its rounding errors.
    ``max_passes`` limits loss evaluations, not the scans for Hessian-vector products.
    """

    side: Side
    loss: Loss
    ridge: np.ndarray
    lasso: float = 0.0
    linear: np.ndarray | float = 0.0
    start: np.ndarray | None = None
    smoothing: float = INITIAL_SMOOTHING
    tolerance: float = 1e-3
    floor: float = 1e-12
    damping: float = 1e-13
    thinning: float = 0.0
    max_passes: int = MAX_PASSES

    def penalty(self, parameters: np.ndarray) -> float:
        """Return the data-independent part of the objective."""
        smooth_penalty = (self.ridge * parameters / 2 + self.linear) @ parameters
        return smooth_penalty + self.lasso * np.abs(parameters).sum()


class Solution(NamedTuple):
    """The best parameters found, their unsmoothed objective, and whether the solver converged."""

    parameters: np.ndarray
    objective: float
    converged: bool = False


def solve_scaled(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a linear system using diagonal scaling, as the unknowns may differ widely in scale."""
    scale = np.sqrt(np.diag(hessian))
    return np.linalg.solve(hessian / np.outer(scale, scale), rhs / scale) / scale


def solve_lasso_subproblem(
    hessian: np.ndarray, gradient: np.ndarray, origin: np.ndarray, l1_strength: float
) -> np.ndarray:
    """Minimise a quadratic model around ``origin`` plus an L1 penalty, by an active-set method."""
    point, signs = origin.copy(), np.sign(origin)
    for _ in range(10 * len(origin) + 10):
        model_gradient = gradient + hessian @ (point - origin)
        active = signs != 0
        delta = np.zeros_like(point)
        neg_gradient = -(model_gradient + l1_strength * signs)[active]
        delta[active] = solve_scaled(hessian[np.ix_(active, active)], neg_gradient)
        zero_crossings = np.flatnonzero((point + delta) * signs < 0)
        if len(zero_crossings):
            blocking_idx = zero_crossings[
                np.argmax(point[zero_crossings] / delta[zero_crossings])
            ]
            point -= delta * point[blocking_idx] / delta[blocking_idx]
            point[blocking_idx] = signs[blocking_idx] = 0
            continue
        point += delta
        inactive_gradient = np.where(active, 0, model_gradient + hessian @ delta)
        entering_idx = np.abs(inactive_gradient).argmax()
        if abs(inactive_gradient[entering_idx]) <= l1_strength * (1 + 1e-9):
            break
        signs[entering_idx] = -np.sign(inactive_gradient[entering_idx])
    return point


class _DenseHessian(NamedTuple):
    matrix: np.ndarray

    def step(self, point: np.ndarray, gradient: np.ndarray, lasso: float) -> NewtonStep:
        if lasso:
            delta = solve_lasso_subproblem(self.matrix, gradient, point, lasso) - point
        else:
            delta = solve_scaled(self.matrix, -gradient)
        l1_decrease = lasso * (np.abs(point).sum() - np.abs(point + delta).sum())
        return NewtonStep(
            delta, l1_decrease - delta @ (gradient + self.matrix @ delta / 2)
        )


class _NewtonState:
    """The solver state of one problem between passes."""

    def __init__(self, problem: Problem):
        self.problem = problem
        origin = (
            np.zeros(len(problem.ridge)) if problem.start is None else problem.start
        )
        implicit = len(origin) > DENSE_PARAMETERS
        self.probe = LossQuery(
            origin, 0 * origin, problem.smoothing, problem.thinning, implicit
        )
        self.best = Solution(origin, np.inf)
        self.passes = 0
        self.converged = self.narrowing = False

    def work(self) -> Work[Solution]:
        """Request the next pass, or return the best solution once converged or out of passes."""
        problem = self.problem
        if self.converged or self.passes >= problem.max_passes:
            if not self.converged:
                warnings.warn(
                    "a fit reached its pass limit before converging", stacklevel=2
                )
            return self.best._replace(converged=bool(self.converged))
        padded_dim = len(problem.ridge) + 2
        size_bytes = 24 * padded_dim if self.probe.implicit else 4 * padded_dim**2
        return then(
            request_sum(
                _evaluate_loss, problem.side, (problem.loss, self.probe), size_bytes
            ),
            self.advance,
        )

    def advance(self, evaluation: LossEvaluation) -> Work[Solution]:
        """Accept the step on sufficient decrease; otherwise backtrack to the best shorter one."""
        self.passes += 1
        origin, step = self.probe.origin, self.probe.step
        objectives = evaluation.line + [
            self.problem.penalty(origin + size * step) for size in STEP_SIZES
        ]
        decreases = np.nan_to_num(objectives[0] - objectives, nan=-np.inf)
        rounding_error = 1e-14 * abs(objectives[0])
        if (
            decreases[-1]
            >= SUFFICIENT_DECREASE_RATIO * decreases.max() - rounding_error
        ):
            return self._move_to(origin + step, evaluation)
        if step.any():
            size = STEP_SIZES[decreases.argmax()] or (
                0 if self.narrowing else STEP_SIZES[1] / 2
            )
            self.probe = self.probe._replace(step=size * step)
        else:
            self.converged = True
        return self.work()

    def _move_to(self, point: np.ndarray, evaluation: LossEvaluation) -> Work[Solution]:
        problem = self.problem
        objective = evaluation.loss + problem.penalty(point)
        if objective <= self.best.objective:
            self.best = Solution(point, float(objective))
        gradient = evaluation.gradient + problem.ridge * point + problem.linear
        compute_step = partial(
            self._hessian(evaluation.hessian).step, point, lasso=problem.lasso
        )
        predictor_step = partial(
            compute_step, gradient - (1 - SMOOTHING_DECAY) * evaluation.drift
        )
        rel_tol = problem.tolerance if problem.loss.shape == HINGE else SMOOTH_TOLERANCE
        abs_tol = rel_tol * max(abs(objective), problem.floor)
        self.probe = self.probe._replace(origin=point)
        return then(
            compute_step(gradient),
            partial(self._judge, abs_tol, evaluation.gap, predictor_step),
        )

    def _judge(
        self,
        abs_tol: float,
        gap: float,
        predictor_step: Callable[[], Work[NewtonStep]],
        step: NewtonStep,
    ) -> Work[Solution]:
        self.converged = step.settled and not step.promised + gap > abs_tol

        # Once the smoothing error exceeds the predicted decrease, reduce the smoothing and step
        # towards the predicted minimum under the new smoothing.
        self.narrowing = 0 <= step.promised < gap
        if self.narrowing and not self.converged:
            self.probe = self.probe._replace(
                smoothing=self.probe.smoothing * SMOOTHING_DECAY
            )
            return then(predictor_step(), self._aim)
        return self._aim(step)

    def _aim(self, step: NewtonStep) -> Work[Solution]:
        self.probe = self.probe._replace(step=step.move)
        return self.work()

    def _hessian(self, sums: np.ndarray) -> _DenseHessian | ImplicitHessian:
        problem = self.problem
        num_params = len(self.problem.ridge)
        if self.probe.implicit:
            diagonal_shift = (
                problem.ridge
                + problem.damping * (sums + 1)
                + LASSO_DAMPING * problem.lasso
            )
            return ImplicitHessian(
                problem.side,
                problem.loss,
                self.probe,
                sums + diagonal_shift,
                diagonal_shift,
            )
        hessian = np.zeros((num_params, num_params))
        hessian[upper_triangle(num_params)] = sums
        diagonal = problem.ridge + problem.damping * (np.diag(hessian) + 1)
        return _DenseHessian(hessian + np.triu(hessian, 1).T + np.diag(diagonal))


def _evaluate_loss(rows: RowBatch, argument: tuple[Loss, LossQuery]) -> LossEvaluation:
    loss, query = argument
    return loss.measure(rows, query)


def solutions(problems: Iterable[Problem]) -> Work[list[Solution]]:
    """Return work that resolves to one solution per problem."""
    return gather(_NewtonState(problem).work() for problem in problems)


def minimise(
    table: TrainingTable, groups: Sequence[Sequence[Problem]]
) -> list[list[Solution]]:
    """Solve all problems in shared passes, preserving their grouping in the result."""
    return complete(table, map(solutions, groups))
