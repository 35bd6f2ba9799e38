"""Per-class moments, the sufficient statistics shared by all closed-form models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import ClassVar

import numpy as np

from foldsmith.functions.matrices import safe_divide
from foldsmith.learning.fitted import Model
from foldsmith.learning.passes import Work, complete, request_sum, then
from foldsmith.learning.sides import AggregateRequest, RowBatch, Side
from foldsmith.learning.stage import Classifier
from foldsmith.learning.table import TrainingTable


@dataclass(frozen=True)
class Moments:
    """Weighted sums per class (the first axis of every array), centred on the class mean.

    ``scatter`` is the optional full scatter matrix and ``squares`` is its diagonal. ``positives``
    is the weighted count of rows in which each feature is above 0. ``fourth`` sums the fourth power
    of the standardised row norms, per class and then over all rows; it is computed on demand.
    """

    rows: np.ndarray
    weight: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    positives: np.ndarray
    scatter: np.ndarray | None = None
    fourth: np.ndarray | None = None

    @classmethod
    def of(cls, rows: RowBatch, num_classes: int, with_scatter: bool) -> Moments:
        """Compute the moments of one batch."""
        num_features = rows.x.shape[1]
        mean, squares, positives = np.zeros((3, num_classes, num_features))
        scatter = (
            np.zeros((num_classes, num_features, num_features))
            if with_scatter
            else None
        )
        weight = np.bincount(rows.y, rows.weight, num_classes)
        for label in np.flatnonzero(weight):
            class_mask = rows.y == label
            x, w = rows.x[class_mask], rows.weight[class_mask]
            # Shift by the first row so that a constant feature has a variance of exactly 0.
            mean[label] = x[0] + w @ (x - x[0]) / weight[label]
            centred = (x - mean[label]) * np.sqrt(w)[:, None]
            squares[label] = np.einsum("ij,ij->j", centred, centred)
            positives[label] = w @ (x > 0)
            if with_scatter:
                scatter[label] = centred.T @ centred
        counts = np.bincount(rows.y, minlength=num_classes)
        return cls(counts, weight, mean, squares, positives, scatter)

    def __add__(self, other: Moments) -> Moments:
        """Merge moments with the numerically stable update of Chan, Golub and LeVeque (1979)."""
        weight = self.weight + other.weight
        other_fraction = safe_divide(other.weight, weight)[:, None]
        delta = other.mean - self.mean
        scaled_delta = delta * np.sqrt(self.weight[:, None] * other_fraction)
        scatter = None
        if self.scatter is not None:
            scatter = (
                self.scatter
                + other.scatter
                + scaled_delta[:, :, None] * scaled_delta[:, None, :]
            )
        return Moments(
            self.rows + other.rows,
            weight,
            self.mean + delta * other_fraction,
            self.squares + other.squares + scaled_delta**2,
            self.positives + other.positives,
            scatter,
        )

    def pooled(self) -> Moments:
        """Return the moments of all rows, merged into a single class."""
        arrays = (
            self.rows,
            self.weight,
            self.mean,
            self.squares,
            self.positives,
            self.scatter,
        )
        per_class = (
            Moments(*(a if a is None else a[label : label + 1] for a in arrays))
            for label in range(len(self.weight))
        )
        return reduce(Moments.__add__, per_class)

    @property
    def priors(self) -> np.ndarray:
        """Each class's fraction of the total weight."""
        return self.weight / self.weight.sum()

    @property
    def log_priors(self) -> np.ndarray:
        """The logarithm of the priors; ``-inf`` for an empty class."""
        with np.errstate(divide="ignore"):
            return np.log(self.priors)

    @property
    def variances(self) -> np.ndarray:
        """Population variances per class and feature."""
        return safe_divide(self.squares, self.weight[:, None])

    @property
    def covariances(self) -> np.ndarray:
        """Population covariance matrices per class."""
        return safe_divide(self.scatter, self.weight[:, None, None])


def _compute_moments(rows: RowBatch, layout: tuple[int, bool]) -> Moments:
    num_classes, with_scatter = layout
    y = rows.y if num_classes > 1 else np.zeros(len(rows.y), np.int64)
    return Moments.of(rows._replace(y=y), num_classes, with_scatter)


def overall_moments(side: Side) -> Work[Moments]:
    """Request the pooled moments of a fold view's training rows, including the scatter matrix."""
    return request_sum(_compute_moments, side, (1, True))


def class_moments(
    table: TrainingTable,
    views: Iterable[Side],
    with_scatter: bool,
    by_class: bool = True,
) -> dict[Side, Moments]:
    """Compute the training moments of each fold view, pooled over classes unless ``by_class``.

    Views without feature stages or weighting read the same values, so each fold is aggregated once
    and each view merges the moments of its training folds.
    """

    def aggregate(target_views: Iterable[Side], held_out: bool) -> dict[Side, Moments]:
        requests = []
        for view in dict.fromkeys(target_views):
            num_classes = len(view.class_rows) if by_class else 1
            size_bytes = 8 * num_classes * view.width * (3 + with_scatter * view.width)
            requests.append(
                AggregateRequest(view, (num_classes, with_scatter), size_bytes)
            )
        totals = table.totals(_compute_moments, requests, held_out)
        return {request.side: total for request, total in zip(requests, totals)}

    views = list(dict.fromkeys(views))
    raw_views = [view for view in views if not (view.maps or view.weighting)]
    train_folds = {view: table.training_folds(view) for view in raw_views}
    fold_moments = aggregate(
        (fold for folds in train_folds.values() for fold in folds), held_out=True
    )
    merged = {
        view: reduce(Moments.__add__, map(fold_moments.get, folds))
        for view, folds in train_folds.items()
    }
    return merged | aggregate(
        (view for view in views if view not in train_folds), held_out=False
    )


def _sum_fourth_powers(
    rows: RowBatch, standard: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    mean, precision = standard
    totals = np.zeros(len(mean))
    for group in (rows.y, np.full_like(rows.y, len(mean) - 1)):
        squared_norms = ((rows.x - mean[group]) ** 2 * precision[group]).sum(axis=1)
        totals += np.bincount(group, rows.weight * squared_norms**2, len(mean))
    return totals


def _standardisation_params(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    pooled = moments.pooled()
    variances = np.vstack([moments.variances, pooled.variances])
    return np.vstack([moments.mean, pooled.mean]), safe_divide(1, variances)


def _with_fourth_powers(side: Side, moments: Moments) -> Work[Moments]:
    fourth = request_sum(_sum_fourth_powers, side, _standardisation_params(moments))
    return then(fourth, partial(_attach_fourth_powers, moments))


def _attach_fourth_powers(moments: Moments, fourth: np.ndarray) -> Moments:
    return replace(moments, fourth=fourth)


class MomentLearner(Classifier):
    """A learner whose model is computed in closed form from the class moments.

    Any number of these learners, parameter settings and folds can share one pass.
    """

    needs_scatter: ClassVar[bool] = False

    @property
    def needs_fourth_powers(self) -> bool:
        """Whether :meth:`from_moments` reads ``fourth``, which requires a second pass."""
        return False

    def from_moments(self, moments: Moments) -> Model:
        """Build the model from the moments of its training set."""
        raise NotImplementedError

    def training(self, side: Side) -> Work[Model]:
        moments = request_sum(
            _compute_moments, side, (len(side.class_rows), self.needs_scatter)
        )
        if self.needs_fourth_powers:
            moments = then(moments, partial(_with_fourth_powers, side))
        return then(moments, self.from_moments)

    @staticmethod
    def fit_all(
        table: TrainingTable, jobs: Sequence[tuple[MomentLearner, Side]]
    ) -> list[Model]:
        with_scatter = any(learner.needs_scatter for learner, _ in jobs)
        moments = class_moments(table, (view for _, view in jobs), with_scatter)
        second_pass_views = list(
            dict.fromkeys(view for learner, view in jobs if learner.needs_fourth_powers)
        )
        completed = complete(
            table,
            (_with_fourth_powers(view, moments[view]) for view in second_pass_views),
        )
        moments.update(zip(second_pass_views, completed))
        return [learner.from_moments(moments[view]) for learner, view in jobs]
