"""Base classes for fitted feature maps and models, which Spark tasks apply to batches of rows.

Subclasses are dataclasses whose fields are arrays, plain values, tuples or other fitted objects.
They need no custom serialisation code to be saved and loaded.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldsmith.functions.matrices import softmax, iter_permuted_features

NO_PREDICTION = -1
TIE_TOLERANCE = 1e-9
# Floating-point error in matrix products can depend on a row's position in its batch. Scores that
# must be identical for identical rows are rounded to this many decimals.
STABLE_DECIMALS = 10


class Fitted:
    """Base class for the serialisable components of a saved model."""

    types: ClassVar[dict[str, type[Fitted]]] = {}

    def __init_subclass__(cls) -> None:
        Fitted.types[cls.type_name()] = cls

    @classmethod
    def type_name(cls) -> str:
        """Return the qualified name that identifies this class in model files."""
        return f"{cls.__module__}.{cls.__name__}"


class FeatureMap(Fitted):
    """A fitted transformation of feature vectors."""

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Transform a matrix with one row per example."""
        raise NotImplementedError

    def names(self, input_names: tuple[str, ...]) -> tuple[str, ...]:
        """Return the output feature names, which default to the input names."""
        return input_names


def apply_feature_maps(feature_maps: Iterable[FeatureMap], x: np.ndarray) -> np.ndarray:
    """Apply the feature maps to ``x`` in order."""
    for feature_map in feature_maps:
        x = feature_map.apply(x)
    return x


class Model(Fitted):
    """A fitted classifier or regressor. ``converged`` is false if training hit the pass limit."""

    converged = True

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return each row's index into the table's sorted classes, or its regression value."""
        raise NotImplementedError

    def outputs(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """Return ``prediction`` and any of confidence, probability, margin, leaf and votes."""
        return {"prediction": self.predict(x)}

    def hits_with(
        self, x: np.ndarray, y: np.ndarray, replacements: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Count correct predictions per feature, taking its values from each replacement in turn."""
        correct_counts = np.zeros(x.shape[1], np.int64)
        for feature, x_permuted in iter_permuted_features(x, replacements):
            correct_counts[feature] += np.count_nonzero(self.predict(x_permuted) == y)
        return correct_counts

    def importances(self) -> np.ndarray | None:
        """Return the feature importances, or ``None`` if this model type has none."""
        return None


class ProbabilityModel(Model):
    """A classifier that predicts the most probable class, breaking ties by lowest index."""

    def log_scores(self, x: np.ndarray) -> np.ndarray:
        """Return unnormalised log-probabilities per class; ``-inf`` excludes a class."""
        raise NotImplementedError

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row."""
        return softmax(self.log_scores(x))

    def predict(self, x: np.ndarray) -> np.ndarray:
        return stable_argmax(self.probabilities(x))

    def outputs(self, x: np.ndarray) -> dict[str, np.ndarray]:
        probabilities = self.probabilities(x)
        return {
            "prediction": stable_argmax(probabilities),
            "confidence": probabilities.max(axis=1),
            "probability": probabilities[:, -1],
        }


class TableModel(Model):
    """A model that is too large for a single task, so scoring runs as its own Spark job."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and any other outputs to a DataFrame with a ``features`` array."""
        raise NotImplementedError

    def copy_to(self, spark: SparkSession, directory: str) -> TableModel:
        """Copy the model's files to ``directory`` and return a model backed by the copies."""
        raise NotImplementedError


@dataclass(frozen=True)
class Unfit(Model):
    """A placeholder for a model that failed to fit, so that other candidates can continue."""

    reason: str

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), np.nan)


def stable_argmax(scores: np.ndarray) -> np.ndarray:
    """Return the first index in each row within floating-point tolerance of the row maximum."""
    scores = np.asfortranarray(scores)
    near_max = scores >= scores.max(axis=1, keepdims=True) * (1 - TIE_TOLERANCE)
    return np.where(near_max.any(axis=1), near_max.argmax(axis=1), NO_PREDICTION)


def normalize_coefficients(coefficients: np.ndarray) -> np.ndarray | None:
    """Return the absolute coefficients scaled to sum to 1, or ``None`` if they are all 0."""
    total = np.abs(coefficients).sum()
    return np.abs(coefficients) / total if total > 0 else None
