"""Convex losses of linear models, summed with their derivatives over a batch of rows.

A non-smooth loss, such as the hinge, is a maximum of linear pieces. Its derivatives come from a
smooth maximum whose width, ``smoothing``, the solver reduces until the error is negligible.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from foldsmith.functions.matrices import safe_divide, sigmoid, softmax
from foldsmith.learning.sides import RowBatch, Side

LOGISTIC = "logistic"
HINGE = "hinge"
SQUARED_HINGE = "squared_hinge"
STEP_SIZES = np.array([0, 1 / 64, 1 / 8, 1 / 2, 1])
INITIAL_SMOOTHING = 0.5
# Clip exponents at this value, since smaller ones would only produce slow subnormal numbers.
SOFTPLUS_ZERO_THRESHOLD = -50
# Beyond this many smoothing widths from 0, softplus equals max(x, 0) in double precision.
SOFTPLUS_LINEAR_THRESHOLD = 37


class LossQuery(NamedTuple):
    """A request for the loss along a search direction and its derivatives at the full step.

    Rows whose curvature is below ``thinning`` times the mean are excluded from the Hessian. This
    only affects the optimisation path, since they still contribute to the loss and gradient.
    If ``implicit`` is set, only the Hessian's diagonal is computed.
    """

    origin: np.ndarray
    step: np.ndarray
    smoothing: float
    thinning: float
    implicit: bool = False


class LossEvaluation(NamedTuple):
    """The aggregated result of one :class:`LossQuery`.

    ``line`` holds the smoothed loss at each of the ``STEP_SIZES``; the other fields are evaluated
    at the full step. ``gap`` bounds the smoothing error, and ``drift`` is the derivative of the
    gradient with respect to ``log(smoothing)``. ``hessian`` is the upper triangle or the diagonal.
    """

    line: np.ndarray
    loss: float
    gap: float
    gradient: np.ndarray
    drift: np.ndarray
    hessian: np.ndarray

    def __add__(self, other: LossEvaluation) -> LossEvaluation:
        return LossEvaluation(*(left + right for left, right in zip(self, other)))


@cache
def upper_triangle(size: int) -> np.ndarray:
    """Return a boolean mask of the upper triangle of a square matrix, including the diagonal."""
    return np.triu(np.ones((size, size), bool))


def _softplus(u: np.ndarray, smoothing: float) -> np.ndarray:
    values = np.maximum(u, 0).ravel()
    distance = np.abs(u).ravel()
    near_zero = np.flatnonzero(distance < SOFTPLUS_LINEAR_THRESHOLD * smoothing)
    values[near_zero] += smoothing * np.log(
        1 + np.exp(distance.take(near_zero) / -smoothing)
    )
    return values.reshape(u.shape)


def _weighted_gram(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    scaled = x * np.sqrt(weight).astype(x.dtype)[:, None]
    return scaled.T @ scaled


def _select_hessian_rows(
    terms: MarginViolations, curvature: np.ndarray, thinning: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix and weights of the rows that contribute to the Hessian."""
    active = np.flatnonzero(
        curvature > thinning * safe_divide(curvature.sum(), len(curvature))
    )
    columns = [terms.x.take(active, axis=0), terms.extra.take(active, axis=0)]
    return np.hstack(columns, dtype=terms.x.dtype), (terms.cost * curvature)[active]


class MarginViolations(NamedTuple):
    """Terms of the form ``offset - sign * ([x, extra] @ parameters)``, weighted by ``cost``."""

    x: np.ndarray
    extra: np.ndarray
    sign: np.ndarray
    offset: np.ndarray | float
    cost: np.ndarray


class Loss:
    """Base class for losses that are summed over rows and convex in the model parameters."""

    shape: str = HINGE

    def violations(self, rows: RowBatch) -> MarginViolations:
        """Return the margin violation terms for a batch of rows."""
        raise NotImplementedError

    def measure(self, rows: RowBatch, query: LossQuery) -> LossEvaluation:
        """Sum the loss selected by ``shape``, and its derivatives, over the margin violations."""
        x, extra, sign, offset, cost = terms = self.violations(rows)
        coefs, extra_coefs = np.split(
            np.column_stack([query.origin, query.step]), [x.shape[1]]
        )
        margin, margin_delta = (
            sign * (x @ coefs.astype(x.dtype) + extra @ extra_coefs).T
        )
        step_violations = (offset - margin) - np.outer(STEP_SIZES, margin_delta)
        u = step_violations[-1]
        if self.shape == SQUARED_HINGE:
            step_losses = np.maximum(step_violations, 0) ** 2 @ cost
        else:
            step_losses = _softplus(step_violations, self._width(query)) @ cost
        slope, curvature = self._derivatives(u, query)
        loss, gap = step_losses[-1], 0.0
        if self.shape == HINGE:
            loss = np.maximum(u, 0) @ cost
            gap = loss - (slope * u) @ cost
        row_factors = sign * cost * [-slope, curvature * u]
        gradient, drift = np.hstack(
            [row_factors.astype(x.dtype) @ x, row_factors @ extra]
        )
        design, weight = _select_hessian_rows(terms, curvature, query.thinning)
        if query.implicit:
            hessian = weight @ design**2
        else:
            design *= np.sqrt(weight).astype(x.dtype)[:, None]
            hessian = (design.T @ design)[upper_triangle(len(drift))]
        return LossEvaluation(step_losses, loss, gap, gradient, drift, hessian)

    def bend(
        self, rows: RowBatch, query: LossQuery, directions: np.ndarray
    ) -> np.ndarray:
        """Return the Hessian-vector product for each column of ``directions`` at the full step."""
        x, extra, sign, offset, _ = terms = self.violations(rows)
        coefs, extra_coefs = np.split(query.origin + query.step, [x.shape[1]])
        u = offset - sign * (x @ coefs.astype(x.dtype) + extra @ extra_coefs)
        design, weight = _select_hessian_rows(
            terms, self._derivatives(u, query)[1], query.thinning
        )
        return design.T @ (weight[:, None] * (design @ directions))

    def _width(self, query: LossQuery) -> float:
        return query.smoothing if self.shape == HINGE else 1

    def _derivatives(
        self, u: np.ndarray, query: LossQuery
    ) -> tuple[np.ndarray, np.ndarray]:
        if self.shape == SQUARED_HINGE:
            return 2 * np.maximum(u, 0), 2.0 * (u > 0)
        slope = sigmoid(np.maximum(u / self._width(query), SOFTPLUS_ZERO_THRESHOLD))
        return slope, slope * (1 - slope) / self._width(query)


@dataclass(frozen=True)
class MarginLoss(Loss):
    """A binary classification loss.

    ``costs`` has one entry per class: its sign marks the class as positive or negative, and 0
    excludes it. The last parameter is the weight of a constant feature, ``intercept_scale``.
    """

    costs: np.ndarray
    shape: str = HINGE
    intercept_scale: float = 1.0

    def violations(self, rows: RowBatch) -> MarginViolations:
        x = rows.x
        signed_costs = self.costs.take(rows.y) * rows.weight
        if len(included := np.flatnonzero(signed_costs != 0)) < len(x):
            x = x.take(included, axis=0)
            signed_costs = signed_costs.take(included)
        constant = np.full((len(x), 1), self.intercept_scale)
        offset = float(self.shape != LOGISTIC)
        return MarginViolations(
            x, constant, np.sign(signed_costs), offset, np.abs(signed_costs)
        )

    def featureless_fit(self, view: Side) -> np.ndarray:
        """Return an approximate intercept-only fit, as a warm start for imbalanced classes."""
        totals = self.costs * view.class_rows
        log_odds = np.log(
            (1 + totals[totals > 0].sum()) / (1 - totals[totals < 0].sum())
        )
        intercept = {
            LOGISTIC: log_odds,
            SQUARED_HINGE: np.tanh(log_odds / 2),
            HINGE: np.tanh(log_odds / 2) + INITIAL_SMOOTHING * log_odds,
        }[self.shape]
        return np.append(
            np.zeros(view.width), safe_divide(intercept, self.intercept_scale)
        )


class NuHingeLoss(MarginLoss):
    """The nu-SVC hinge loss, in which the margin width is an additional parameter."""

    def violations(self, rows: RowBatch) -> MarginViolations:
        terms = super().violations(rows)
        return terms._replace(
            extra=np.column_stack([terms.extra, -terms.sign]), offset=0.0
        )


@dataclass(frozen=True)
class EpsilonInsensitiveLoss(Loss):
    """A regression loss on errors beyond ``half_width``. ``targets`` maps classes to values."""

    targets: np.ndarray | None
    half_width: float

    def violations(self, rows: RowBatch) -> MarginViolations:
        target = np.tile(rows.y if self.targets is None else self.targets[rows.y], 2)
        sign = np.repeat([1.0, -1.0], len(rows.y))
        x = np.vstack([rows.x, rows.x])
        constant = np.ones((len(sign), 1))
        offset = sign * target - self.half_width
        return MarginViolations(x, constant, sign, offset, np.tile(rows.weight, 2))


@dataclass(frozen=True)
class CrammerSingerLoss(Loss):
    """The multiclass hinge loss of Crammer and Singer (2001): each row's largest margin violation.

    The parameters are one row of weights and an intercept per class, in ascending ``labels`` order.
    """

    labels: np.ndarray
    costs: np.ndarray
    intercept_scale: float

    def measure(self, rows: RowBatch, query: LossQuery) -> LossEvaluation:
        x = np.column_stack([rows.x, np.full(len(rows.x), self.intercept_scale)])
        one_hot = rows.y[:, None] == self.labels
        cost = self.costs[rows.y] * rows.weight

        def compute_relative_scores(parameters: np.ndarray) -> np.ndarray:
            scores = x @ parameters.reshape(len(self.labels), -1).T
            return np.asfortranarray(scores - scores[one_hot][:, None])

        def compute_smoothed_loss(u: np.ndarray) -> float:
            row_max = u.max(axis=1)
            sum_exp = np.exp((u - row_max[:, None]) / query.smoothing).sum(axis=1)
            return (row_max + query.smoothing * np.log(sum_exp)) @ cost

        start, delta = compute_relative_scores(query.origin), compute_relative_scores(
            query.step
        )
        start += ~one_hot
        step_losses = np.array(
            [compute_smoothed_loss(start + size * delta) for size in STEP_SIZES]
        )
        u = start + delta
        probs = softmax(u / query.smoothing)
        loss = u.max(axis=1) @ cost
        gradient = (((probs - one_hot) * cost[:, None]).T @ x).ravel()
        expected = (probs * u).sum(axis=1, keepdims=True)
        drift = (
            (probs * (expected - u) * cost[:, None]).T @ x
        ).ravel() / query.smoothing
        active = np.flatnonzero(probs.max(axis=1) < 1)
        hessian_fn = self._diagonal if query.implicit else self._hessian
        hessian = hessian_fn(x[active], probs[active], cost[active] / query.smoothing)
        return LossEvaluation(
            step_losses, loss, loss - expected[:, 0] @ cost, gradient, drift, hessian
        )

    def bend(
        self, rows: RowBatch, query: LossQuery, directions: np.ndarray
    ) -> np.ndarray:
        x = np.column_stack([rows.x, np.full(len(rows.x), self.intercept_scale)])
        scores = x @ (query.origin + query.step).reshape(len(self.labels), -1).T
        probs = softmax((scores + (rows.y[:, None] != self.labels)) / query.smoothing)
        active = np.flatnonzero(probs.max(axis=1) < 1)
        x, probs = x[active], probs[active]
        weighted_probs = (
            probs * (self.costs[rows.y] * rows.weight)[active, None] / query.smoothing
        )

        def apply_hessian(direction: np.ndarray) -> np.ndarray:
            delta = x @ direction.reshape(len(self.labels), -1).T
            delta -= (probs * delta).sum(axis=1, keepdims=True)
            return ((weighted_probs * delta).T @ x).ravel()

        return np.column_stack([apply_hessian(direction) for direction in directions.T])

    @staticmethod
    def _diagonal(x: np.ndarray, probs: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return ((probs * (1 - probs) * weight[:, None]).T @ x**2).ravel()

    @staticmethod
    def _hessian(x: np.ndarray, probs: np.ndarray, weight: np.ndarray) -> np.ndarray:
        num_features = x.shape[1]
        num_classes = probs.shape[1]
        expanded = (probs[:, :, None] * x[:, None, :]).reshape(
            len(x), num_classes * num_features
        )
        hessian = -_weighted_gram(expanded, weight)
        for label, prob in enumerate(probs.T):
            block = slice(label * num_features, (label + 1) * num_features)
            hessian[block, block] = _weighted_gram(x, weight * prob * (1 - prob))
        return hessian[upper_triangle(len(hessian))]
