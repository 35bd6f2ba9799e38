"""Recursive feature elimination with a linear support-vector regressor (Guyon et al., 2002)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from foldsmith.learning import options
from foldsmith.learning.fitted import FeatureMap, Fitted
from foldsmith.learning.losses import INITIAL_SMOOTHING, EpsilonInsensitiveLoss
from foldsmith.learning.newton import Problem, Solution, minimise, solutions
from foldsmith.learning.options import Option
from foldsmith.learning.passes import Work, then
from foldsmith.learning.sides import Side
from foldsmith.learning.stage import Transform
from foldsmith.learning.table import TrainingTable

SVR_EPSILON = 0.1
TOLERANCE = 5e-4
WARM_START_SMOOTHING = 0.03


@dataclass(frozen=True)
class EliminationStep(Fitted):
    """One elimination round: its input feature indices, its solution and the indices dropped."""

    entering: np.ndarray
    weights: np.ndarray
    intercept: float
    objective: float
    dropped: np.ndarray


@dataclass(frozen=True)
class Selection(FeatureMap):
    """The selected feature indices (``kept``), in original order, and the elimination history."""

    kept: np.ndarray
    history: tuple[EliminationStep, ...] = ()

    def apply(self, x: np.ndarray) -> np.ndarray:
        return x.take(self.kept, axis=1)

    def names(self, input_names: tuple[str, ...]) -> tuple[str, ...]:
        return tuple(input_names[index] for index in self.kept)


class RecursiveElimination(Transform):
    """Repeatedly fit a regressor and drop the ``step`` features with the smallest absolute weights.

    Elimination stops at ``keep`` features, or at half of the features if ``keep`` is unset, 0 or
    too large. Non-numeric labels are encoded as their class index.
    """

    name = "svm_rfe"
    keep = Option("n", None, options.any_of(options.one_of(None, 0), options.count))
    step = Option("s", 1, options.count)

    def _surplus(self, view: Side, selection: Selection) -> int:
        n_to_select = (
            self.keep
            if self.keep and self.keep <= view.width
            else max(view.width // 2, 1)
        )
        return len(selection.kept) - n_to_select

    def _without_weakest(
        self, view: Side, selection: Selection, solution: Solution
    ) -> Selection:
        weights = solution.parameters[:-1]
        intercept = float(solution.parameters[-1])
        n_to_drop = min(self.step, self._surplus(view, selection))
        drop_indices = np.argsort(weights**2, kind="stable")[:n_to_drop]
        features = selection.kept
        record = EliminationStep(
            features, weights, intercept, solution.objective, features[drop_indices]
        )
        return Selection(
            np.delete(features, drop_indices), (*selection.history, record)
        )

    def training(self, view: Side) -> Work[Selection]:
        return self._narrowed(view, Selection(np.arange(view.width)))

    def _narrowed(
        self, view: Side, selection: Selection, results: Sequence[Solution] = ()
    ) -> Work[Selection]:
        """Apply the previous refit's ``results``, if any, and schedule the remaining refits."""
        if results:
            selection = self._without_weakest(view, selection, *results)
        if self._surplus(view, selection) <= 0:
            return selection
        refit = solutions([_build_refit_problem(view, selection)])
        return then(refit, partial(self._narrowed, view, selection))

    @staticmethod
    def fit_all(
        table: TrainingTable, jobs: Sequence[tuple[RecursiveElimination, Side]]
    ) -> list[Selection]:
        selections = {
            (stage, view): Selection(np.arange(view.width)) for stage, view in jobs
        }
        while active_jobs := [
            job for job in selections if job[0]._surplus(job[1], selections[job]) > 0
        ]:
            results = minimise(
                table,
                [
                    [_build_refit_problem(job[1], selections[job])]
                    for job in active_jobs
                ],
            )
            for (stage, view), (solution,) in zip(active_jobs, results):
                selections[stage, view] = stage._without_weakest(
                    view, selections[stage, view], solution
                )
        return [selections[job] for job in jobs]


def _build_refit_problem(view: Side, selection: Selection) -> Problem:
    """Build the next refit problem, warm-started from the previous solution to save most passes."""
    targets = None
    if view.classes is not None:
        is_numeric = not isinstance(view.classes[0], str)
        targets = np.array(
            view.classes if is_numeric else range(len(view.classes)), float
        )
    warm_start = None
    if selection.history:
        previous = selection.history[-1]
        warm_start = np.append(
            previous.weights[np.isin(previous.entering, selection.kept)],
            previous.intercept,
        )
    return Problem(
        view.then(Selection(selection.kept)),
        EpsilonInsensitiveLoss(targets, SVR_EPSILON),
        ridge=np.append(np.ones(len(selection.kept)), 0),
        start=warm_start,
        smoothing=INITIAL_SMOOTHING if warm_start is None else WARM_START_SMOOTHING,
        tolerance=TOLERANCE,
    )
