"""Hessian-free Newton steps for problems whose Hessian is too large to materialise.

One scan computes a few Hessian-vector products at the cost of a few gradients, and the size of its
result is linear in the number of parameters. Conjugate gradient (CG) computes a step from these
products. Each iteration costs a scan, so two preconditioners are used: the diagonal (Jacobi), which
removes feature scale, and a Nystrom sketch (Frangella, Tropp and Udell, 2023), which removes the
strongest correlations in a single scan. An L1 penalty is smooth as long as no parameter changes
sign, so L1-penalised steps are solved one orthant at a time (Andrew and Gao, 2007).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from foldsmith.learning.losses import Loss, LossQuery
from foldsmith.learning.passes import Work, request_sum, then
from foldsmith.learning.sides import RowBatch, Side

SKETCH_COLUMNS = 48
# CG stops at this relative squared residual, or after this many Hessian-vector products.
RESIDUAL_SHARE, MAX_PRODUCTS = 1e-4, 200
# The orthant search stops at this relative predicted improvement, or after this many orthants.
ORTHANT_SHARE, MAX_ORTHANTS = 0.1, 10
# Use a looser CG tolerance within an orthant, because the signs may still change.
ORTHANT_RESIDUAL_RATIO = 1e-2
PROJECTED_STEP_SIZES = 0.5 ** np.arange(24)


class NewtonStep(NamedTuple):
    """A parameter update (``move``) and the decrease the quadratic model predicts (``promised``).

    ``settled`` is false if the solver did not converge. The step is then still a descent direction,
    but may be suboptimal.
    """

    move: np.ndarray
    promised: float
    settled: bool = True


@dataclass(frozen=True)
class ImplicitHessian:
    """The Hessian of ``loss`` at the endpoint of ``probe``, as a matrix-free operator.

    Only its ``diagonal`` is stored. ``added`` is the part of the diagonal that doesn't come from
    the data, such as regularisation and damping.
    """

    side: Side
    loss: Loss
    probe: LossQuery
    diagonal: np.ndarray
    added: np.ndarray

    def times(self, directions: np.ndarray) -> Work[np.ndarray]:
        """Multiply the Hessian by each column of ``directions`` in a single scan."""
        product = request_sum(
            _hessian_vector_products,
            self.side,
            (self.loss, self.probe, directions),
            directions.nbytes,
        )
        return then(product, partial(np.add, self.added[:, None] * directions))

    def stiffened(self, damping: float) -> ImplicitHessian:
        """Return a damped copy whose diagonal is scaled by ``1 + damping``."""
        increment = damping * self.diagonal
        return replace(
            self, diagonal=self.diagonal + increment, added=self.added + increment
        )

    def step(
        self, point: np.ndarray, gradient: np.ndarray, lasso: float
    ) -> Work[NewtonStep]:
        """Minimise the quadratic model around ``point`` with an L1 penalty of weight ``lasso``."""
        if lasso:
            return _OrthantSearch(self, point, gradient, lasso).work()
        all_free = np.ones(len(point), bool)
        return _ConjugateGradientSolver(
            self, -gradient, all_free, RESIDUAL_SHARE
        ).work()


def _hessian_vector_products(
    rows: RowBatch, argument: tuple[Loss, LossQuery, np.ndarray]
) -> np.ndarray:
    loss, query, directions = argument
    return loss.bend(rows, query, directions)


class _ConjugateGradientSolver:
    """Preconditioned CG over the free parameters, scaled so the Hessian has a unit diagonal."""

    def __init__(
        self,
        hessian: ImplicitHessian,
        rhs: np.ndarray,
        free_mask: np.ndarray,
        tolerance: float,
    ):
        self.hessian = hessian
        self.free = free_mask
        self.units = hessian.diagonal[free_mask] ** -0.5
        self.residual = self.units * rhs[free_mask]
        self.solution, self.direction = np.zeros((2, len(self.residual)))
        self.tolerance = tolerance
        self.gained = 0.0
        self.products = 0

    def work(self) -> Work[NewtonStep]:
        if not self.residual.any():
            return self._result(settled=True)
        n_free = len(self.residual)
        gaussian = np.random.default_rng(n_free).normal(
            size=(n_free, min(SKETCH_COLUMNS, n_free))
        )
        sketch = np.linalg.qr(gaussian).Q
        return then(self._times(sketch), partial(self._begin, sketch))

    def _times(self, scaled: np.ndarray) -> Work[np.ndarray]:
        return then(self.hessian.times(self._expanded(scaled)), self._reduced)

    def _expanded(self, scaled: np.ndarray) -> np.ndarray:
        directions = np.zeros((len(self.free), scaled.shape[1]))
        directions[self.free] = self.units[:, None] * scaled
        return directions

    def _reduced(self, products: np.ndarray) -> np.ndarray:
        return self.units[:, None] * products[self.free]

    def _begin(
        self, sketch: np.ndarray, sketch_product: np.ndarray
    ) -> Work[NewtonStep]:
        """Build the low-rank preconditioner from the sketch and start iterating.

        ``axes`` approximates the leading eigenvectors, and ``shrinkage`` scales each of their
        eigenvalues down to the smallest among them.
        """
        eigvals, eigvecs = np.linalg.eigh(sketch.T @ sketch_product)
        significant = eigvals > 1e-12 * eigvals[-1]
        factor = (
            sketch_product @ eigvecs[:, significant] / np.sqrt(eigvals[significant])
        )
        self.axes, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
        self.shrinkage = 1 - (singular_values[-1] / singular_values) ** 2
        self.error = self.first_error = self.residual @ self._softened()
        return self._turn()

    def _softened(self) -> np.ndarray:
        return self.residual - self.axes @ (
            self.shrinkage * (self.residual @ self.axes)
        )

    def _turn(self) -> Work[NewtonStep]:
        preconditioned = self._softened()
        error = self.residual @ preconditioned
        converged = error <= self.tolerance * self.first_error
        if converged or self.products >= MAX_PRODUCTS:
            return self._result(converged)
        self.direction, self.error = (
            preconditioned + error / self.error * self.direction,
            error,
        )
        return then(self._times(self.direction[:, None]), self._advance)

    def _advance(self, product: np.ndarray) -> Work[NewtonStep]:
        curvature = self.direction @ product[:, 0]
        if not curvature > 0:
            return self._result(settled=False)
        step_size = self.error / curvature
        self.solution = self.solution + step_size * self.direction
        self.residual = self.residual - step_size * product[:, 0]
        self.gained += step_size * self.error / 2
        self.products += 1
        return self._turn()

    def _result(self, settled: bool) -> NewtonStep:
        return NewtonStep(
            self._expanded(self.solution[:, None])[:, 0], self.gained, settled
        )


class _OrthantSearch:
    """Repeatedly solves with fixed signs, projects onto that orthant and updates the signs."""

    def __init__(
        self,
        hessian: ImplicitHessian,
        origin: np.ndarray,
        gradient: np.ndarray,
        lasso: float,
    ):
        self.hessian = hessian
        self.origin = origin
        self.gradient = gradient
        self.lasso = lasso
        self.point, self.slope = origin, gradient
        self.gained, self.orthants = 0.0, 0

    def work(self) -> Work[NewtonStep]:
        entering_signs = -np.sign(self.slope) * (np.abs(self.slope) > self.lasso)
        signs = np.where(self.point != 0, np.sign(self.point), entering_signs)
        neg_gradient = -(self.slope + self.lasso * signs) * (signs != 0)
        # Damping prevents long steps, which would flip many signs. It vanishes near the minimum.
        grad_norm = np.sqrt(neg_gradient**2 @ (1 / self.hessian.diagonal))
        point_norm = np.sqrt(self.point**2 @ self.hessian.diagonal)
        damped = self.hessian.stiffened(
            grad_norm / point_norm if grad_norm < point_norm else 1
        )
        solver = _ConjugateGradientSolver(
            damped, neg_gradient, signs != 0, ORTHANT_RESIDUAL_RATIO
        )
        return then(solver.work(), partial(self._project, signs))

    def _project(self, signs: np.ndarray, cg_step: NewtonStep) -> Work[NewtonStep]:
        candidates = self.point[:, None] + np.outer(cg_step.move, PROJECTED_STEP_SIZES)
        steps = (
            np.where(candidates * signs[:, None] > 0, candidates, 0)
            - self.origin[:, None]
        )
        return then(self.hessian.times(steps), partial(self._choose, cg_step, steps))

    def _choose(
        self, cg_step: NewtonStep, steps: np.ndarray, products: np.ndarray
    ) -> Work[NewtonStep]:
        points = self.origin[:, None] + steps
        predicted_gain = self.gained + cg_step.promised
        l1_decrease = self.lasso * (np.abs(self.origin[:, None]) - np.abs(points))
        gains = (l1_decrease - steps * (self.gradient[:, None] + products / 2)).sum(
            axis=0
        )
        best, prev_gain = gains.argmax(), self.gained
        if gains[best] > prev_gain:
            self.point, self.slope = points[:, best], self.gradient + products[:, best]
            self.gained = gains[best]
        self.orthants += 1
        stalled = (
            self.gained == prev_gain or cg_step.promised <= ORTHANT_SHARE * prev_gain
        )
        if stalled or self.orthants >= MAX_ORTHANTS:
            return NewtonStep(self.point - self.origin, predicted_gain, cg_step.settled)
        return self.work()
