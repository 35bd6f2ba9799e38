"""Logistic regression and linear support-vector classifiers.

The intercept is penalised like any other weight, and features are never scaled. MLlib's versions
support neither this nor the squared hinge loss, and would scan the table separately for every fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np

from foldsmith.functions.matrices import sigmoid
from foldsmith.learning import options
from foldsmith.learning.fitted import Model, normalize_coefficients
from foldsmith.learning.losses import (
    HINGE,
    LOGISTIC,
    SQUARED_HINGE,
    CrammerSingerLoss,
    Loss,
    MarginLoss,
)
from foldsmith.learning.newton import MAX_PASSES, Problem, Solution, solutions
from foldsmith.learning.options import Option
from foldsmith.learning.passes import Work, complete, then
from foldsmith.learning.sides import Side
from foldsmith.learning.stage import Classifier
from foldsmith.learning.table import TrainingTable


@dataclass(frozen=True)
class LinearModel(Model):
    """A linear classifier with one row of ``weights`` per class in ``labels``.

    It predicts the class with the highest score. A binary (``two_class``) model has a single row,
    and a positive score predicts the higher class label.
    """

    labels: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    objectives: np.ndarray
    two_class: bool
    logistic: bool
    converged: bool = True

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.outputs(x)["prediction"]

    def outputs(self, x: np.ndarray) -> dict[str, np.ndarray]:
        scores = x @ self.weights.T + self.intercepts
        if not self.two_class:
            return {"prediction": self.labels[scores.argmax(axis=1)]}
        margin = scores[:, 0]
        if not self.logistic:
            return {"prediction": (margin > 0).astype(int), "margin": margin}
        probability = sigmoid(margin)
        prediction = (probability > 0.5).astype(int)
        return {"prediction": prediction, "margin": margin, "probability": probability}

    def importances(self) -> np.ndarray | None:
        """Return feature importances based only on the first row of weights."""
        return normalize_coefficients(self.weights[0])


class LinearLearner(Classifier):
    """A one-vs-rest learner that minimises ``penalty`` plus ``cost`` times the total loss."""

    loss: ClassVar[str]
    cost = Option("c", 1.0, options.positive)
    penalty = Option("p", "l2", options.one_of("l1", "l2"))
    class_weight = Option("w", None, options.class_weighting)
    fit_intercept = Option("f", True, options.boolean)
    intercept_scaling = Option("s", 1.0, options.positive)
    tolerance = Option("t", 1e-3, options.positive)
    max_passes = Option("x", MAX_PASSES, options.count)

    @property
    def intercept_scale(self) -> float:
        """The value of the constant feature used to fit the intercept."""
        return self.intercept_scaling if self.fit_intercept else 0.0

    def problems(self, view: Side) -> list[Problem]:
        """Build the optimisation problems needed to fit a model on ``view``."""
        costs = self.cost * view.class_weights(self.class_weight)
        signs = (
            np.where(np.arange(len(costs)) == label, 1, -1)
            for label in self._labels(view)
        )
        losses = (
            MarginLoss(costs * sign, self.loss, self.intercept_scale) for sign in signs
        )
        return [
            self._problem(view, loss, loss.featureless_fit(view)) for loss in losses
        ]

    def _labels(self, view: Side) -> np.ndarray:
        return np.array([1]) if self._is_two_class(view) else view.labels

    def _problem(self, view: Side, loss: Loss, initial_params: np.ndarray) -> Problem:
        return Problem(
            view,
            loss,
            ridge=np.full(len(initial_params), float(self.penalty == "l2")),
            lasso=float(self.penalty == "l1"),
            start=initial_params,
            tolerance=self.tolerance,
            max_passes=self.max_passes,
        )

    def model_from(self, view: Side, results: Sequence[Solution]) -> LinearModel:
        """Build the model from the solutions to :meth:`problems`."""
        labels = self._labels(view)
        parameters = np.concatenate([s.parameters for s in results]).reshape(
            len(labels), -1
        )
        return LinearModel(
            labels,
            weights=parameters[:, :-1],
            intercepts=parameters[:, -1] * self.intercept_scale,
            objectives=np.resize([s.objective for s in results], len(labels)),
            two_class=self._is_two_class(view),
            logistic=self.loss == LOGISTIC,
            converged=all(solution.converged for solution in results),
        )

    def _is_two_class(self, view: Side) -> bool:
        return len(view.classes) == 2

    def training(self, view: Side) -> Work[LinearModel]:
        return then(solutions(self.problems(view)), partial(self.model_from, view))

    @staticmethod
    def fit_all(
        table: TrainingTable, jobs: Sequence[tuple[LinearLearner, Side]]
    ) -> list[Model]:
        return complete(table, (learner.training(view) for learner, view in jobs))


class LogisticRegression(LinearLearner):
    """Logistic regression with an L2 or a sparsity-inducing L1 penalty."""

    name = "logistic_regression"
    loss = LOGISTIC
    takes_indicators = True


class LinearSVC(LinearLearner):
    """A linear support-vector classifier.

    With ``multi_class="crammer_singer"``, all classes are fitted jointly under one hinge loss.
    """

    name = "linear_svc"
    ignored_flags = ("d", "v", "r")
    loss = Option("l", SQUARED_HINGE, options.one_of(SQUARED_HINGE, HINGE))
    multi_class = Option("m", "ovr", options.one_of("ovr", "crammer_singer"))

    @property
    def takes_indicators(self) -> bool:
        return self.loss == SQUARED_HINGE and self.multi_class == "ovr"

    def problems(self, view: Side) -> list[Problem]:
        if self.multi_class == "ovr":
            return super().problems(view)
        costs = self.cost * view.class_weights(self.class_weight)
        loss = CrammerSingerLoss(view.labels, costs, self.intercept_scale)
        return [
            self._problem(view, loss, np.zeros(len(view.labels) * (view.width + 1)))
        ]

    def _is_two_class(self, view: Side) -> bool:
        return self.multi_class == "ovr" and super()._is_two_class(view)
