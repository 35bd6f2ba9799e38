"""Linear and quadratic discriminant analysis."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from foldsmith.functions.matrices import safe_divide
from foldsmith.learning import options
from foldsmith.learning.fitted import (
    Model,
    ProbabilityModel,
    Unfit,
    normalize_coefficients,
)
from foldsmith.learning.moments import MomentLearner, Moments
from foldsmith.learning.options import Option

SINGULAR_EIGENVALUE_CUTOFF = 1e-13


def whitening_matrix(
    covariance: np.ndarray, cutoff: float = SINGULAR_EIGENVALUE_CUTOFF
) -> np.ndarray:
    """Return a matrix W such that ``W.T @ covariance @ W`` is the identity.

    W is square unless the input is singular. Features are first scaled to unit variance, so the
    eigenvalue ``cutoff`` doesn't depend on their units. Zero-variance features are excluded.
    """
    scale = safe_divide(1, np.sqrt(np.diag(covariance)))
    eigvals, eigvecs = np.linalg.eigh(covariance * np.outer(scale, scale))
    significant = eigvals > cutoff
    return scale[:, None] * eigvecs[:, significant] / np.sqrt(eigvals[significant])


def _pseudo_inverse(covariance: np.ndarray) -> np.ndarray:
    whitener = whitening_matrix(covariance)
    if whitener.shape == covariance.shape:
        return whitener @ whitener.T
    return np.linalg.pinv(covariance, hermitian=True)


def _shrink_covariance(covariance: np.ndarray, shrinkage: float) -> np.ndarray:
    target = np.eye(len(covariance)) * np.trace(covariance) / len(covariance)
    return (1 - shrinkage) * covariance + shrinkage * target


def _ledoit_wolf_shrink(
    covariance: np.ndarray, rows: float, mean_fourth: float
) -> np.ndarray:
    """Shrink the standardised covariance by the amount that minimises expected squared error."""
    std = np.sqrt(np.diag(covariance))
    std[std == 0] = 1
    scale = np.outer(std, std)
    correlation = covariance / scale
    distance = np.sum((correlation - _shrink_covariance(correlation, 1)) ** 2)
    shrinkage = np.clip(
        safe_divide(mean_fourth - np.sum(correlation**2), rows * distance), 0, 1
    )
    return _shrink_covariance(correlation, shrinkage) * scale


@dataclass(frozen=True)
class LinearDiscriminantModel(ProbabilityModel):
    """A model with one linear score per class. Rows are centred only for numerical stability."""

    centre: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    coefficients: np.ndarray

    def log_scores(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) @ self.weights.T + self.intercepts

    def importances(self) -> np.ndarray | None:
        return normalize_coefficients(self.coefficients)


class LinearDiscriminantAnalysis(MomentLearner):
    """A classifier that models the classes as Gaussians with a shared covariance matrix.

    The ``svd`` solver ignores directions whose scaled standard deviation is at most ``tolerance``
    and applies no shrinkage. ``lsqr`` inverts the covariance after applying ``shrinkage``, which is
    a fraction or ``auto`` (Ledoit-Wolf). ``eigen`` projects onto the unit-length discriminant
    directions instead, so its predictions differ.
    """

    name = "lda"
    needs_scatter = True
    ignored_flags = ("n",)
    solver = Option("s", "svd", options.one_of("svd", "lsqr", "eigen"))
    shrinkage = Option(
        "v", None, options.any_of(options.one_of(None, "auto"), options.fraction)
    )
    tolerance = Option("t", 1e-4, options.positive)

    @property
    def needs_fourth_powers(self) -> bool:
        return self.shrinkage == "auto" and self.solver != "svd"

    def from_moments(self, moments: Moments) -> LinearDiscriminantModel:
        precision = self._precision(moments)
        centre = moments.priors @ moments.mean
        offsets = moments.mean - centre
        weights = offsets @ precision
        intercepts = moments.log_priors - np.sum(weights * offsets, axis=1) / 2
        first_class, *other_classes = np.flatnonzero(moments.weight)
        if len(other_classes) == 1:
            coefficients = (
                moments.mean[other_classes[0]] - moments.mean[first_class]
            ) @ precision
        else:
            coefficients = (offsets if self.solver == "svd" else moments.mean)[
                first_class
            ] @ precision
        return LinearDiscriminantModel(centre, weights, intercepts, coefficients)

    def _precision(self, moments: Moments) -> np.ndarray:
        if self.solver == "svd":
            dof = moments.rows.sum() - np.count_nonzero(moments.rows)
            whitener = whitening_matrix(
                safe_divide(moments.scatter.sum(axis=0), dof), self.tolerance**2
            )
            return whitener @ whitener.T
        *class_covs, total_cov = self._shrunk_covariances(moments)
        within_cov = np.tensordot(moments.priors, class_covs, axes=1)
        if self.solver == "lsqr":
            return _pseudo_inverse(within_cov)
        whitener = whitening_matrix(within_cov)
        directions = (
            whitener
            @ np.linalg.eigh(
                whitener.T @ (total_cov - within_cov) @ whitener
            ).eigenvectors
        )
        directions /= np.linalg.norm(directions, axis=0)
        return directions @ directions.T

    def _shrunk_covariances(self, moments: Moments) -> list[np.ndarray]:
        """Return the shrunk covariance of each class, followed by the shrunk total covariance."""
        covariances = [*moments.covariances, *moments.pooled().covariances]
        if self.shrinkage != "auto":
            return [
                _shrink_covariance(covariance, self.shrinkage or 0)
                for covariance in covariances
            ]
        weights = np.append(moments.weight, moments.weight.sum())
        return list(
            map(
                _ledoit_wolf_shrink,
                covariances,
                weights,
                safe_divide(moments.fourth, weights),
            )
        )


@dataclass(frozen=True)
class QuadraticModel(ProbabilityModel):
    """A model with one Gaussian per class, stored as its mean and whitening matrix."""

    means: np.ndarray
    whiteners: np.ndarray
    intercepts: np.ndarray

    def log_scores(self, x: np.ndarray) -> np.ndarray:
        whitened = (
            (x - mean) @ whitener for mean, whitener in zip(self.means, self.whiteners)
        )
        distances = np.column_stack([np.einsum("ij,ij->i", z, z) for z in whitened])
        return self.intercepts - distances / 2


class QuadraticDiscriminantAnalysis(MomentLearner):
    """A Gaussian classifier with per-class covariances, each regularised towards the identity.

    A class with a singular covariance has no density and is never predicted.
    """

    name = "qda"
    needs_scatter = True
    regularisation = Option("p", 0.0, options.fraction)

    def from_moments(self, moments: Moments) -> Model:
        identity = np.eye(moments.mean.shape[1])
        sample_covs = (
            moments.covariances
            * safe_divide(moments.rows, moments.rows - 1)[:, None, None]
        )
        whiteners = np.zeros_like(sample_covs)
        intercepts = np.full(len(sample_covs), -np.inf)
        for label in np.flatnonzero(moments.weight):
            covariance = (1 - self.regularisation) * sample_covs[
                label
            ] + self.regularisation * identity
            whitener = whitening_matrix(
                covariance, 0 if self.regularisation else SINGULAR_EIGENVALUE_CUTOFF
            )
            if whitener.shape == identity.shape:
                whiteners[label] = whitener
                intercepts[label] = (
                    moments.log_priors[label] + np.linalg.slogdet(whitener).logabsdet
                )
        if np.isinf(intercepts).all():
            return Unfit("every class has a singular covariance")
        return QuadraticModel(moments.mean, whiteners, intercepts)
