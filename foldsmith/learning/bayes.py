"""Naive Bayes classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from foldsmith.learning import options
from foldsmith.learning.fitted import ProbabilityModel, normalize_coefficients
from foldsmith.learning.moments import MomentLearner, Moments
from foldsmith.learning.options import Option

VARIANCE_FLOOR_RATIO = 1e-9
MIN_SMOOTHING = 1e-10


@dataclass(frozen=True)
class GaussianModel(ProbabilityModel):
    """Independent normal distributions per class and feature."""

    log_priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def log_scores(self, x: np.ndarray) -> np.ndarray:
        scores = np.tile(self.log_priors, (len(x), 1))
        if self.variances.all():
            for label, (mean, variance) in enumerate(zip(self.means, self.variances)):
                scores[:, label] -= (
                    np.log(variance).sum() + (x - mean) ** 2 @ (1 / variance)
                ) / 2
        return scores


class GaussianNaiveBayes(MomentLearner):
    """Gaussian naive Bayes.

    Variances are smoothed by adding 1e-9 times the largest overall feature variance, which avoids
    division by zero when a feature is constant within a class. If all features are constant,
    predictions use only the class priors.
    """

    name = "gaussian_nb"
    ignored_flags = ("a",)

    def from_moments(self, moments: Moments) -> GaussianModel:
        epsilon = VARIANCE_FLOOR_RATIO * moments.pooled().variances.max()
        return GaussianModel(
            moments.log_priors, moments.mean, moments.variances + epsilon
        )


@dataclass(frozen=True)
class BernoulliModel(ProbabilityModel):
    """Per-class log-probabilities that each feature is present (greater than 0) or absent."""

    log_priors: np.ndarray
    log_present: np.ndarray
    log_absent: np.ndarray

    def log_scores(self, x: np.ndarray) -> np.ndarray:
        all_absent_scores = self.log_priors + self.log_absent.sum(axis=1)
        return all_absent_scores + (x > 0) @ (self.log_present - self.log_absent).T

    def importances(self) -> np.ndarray | None:
        """Return feature importances for the higher label if binary, otherwise the lowest label."""
        labels = np.flatnonzero(np.isfinite(self.log_priors))
        return normalize_coefficients(
            self.log_present[labels[1] if len(labels) == 2 else labels[0]]
        )


class BernoulliNaiveBayes(MomentLearner):
    """Bernoulli naive Bayes with features binarised at 0. Class priors are not smoothed."""

    name = "bernoulli_nb"
    smoothing = Option("a", 1.0, options.non_negative)

    def from_moments(self, moments: Moments) -> BernoulliModel:
        smoothing = max(self.smoothing, MIN_SMOOTHING)
        weight = moments.weight[:, None]
        log_total = np.log(weight + 2 * smoothing)
        return BernoulliModel(
            moments.log_priors,
            np.log(moments.positives + smoothing) - log_total,
            np.log(np.maximum(weight - moments.positives, 0) + smoothing) - log_total,
        )
