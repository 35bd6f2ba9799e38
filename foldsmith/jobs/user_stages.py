"""Stages written the way a user of the library would write them.

Each is fitted by ordinary DataFrame or MLlib code and returns a small dataclass that tasks apply to
batches of rows. The search registers, saves and scores them exactly like the built-in ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr

from foldsmith.functions.matrices import safe_divide
from foldsmith.learning import options
from foldsmith.learning.fitted import FeatureMap, Model
from foldsmith.learning.options import Option
from foldsmith.learning.stage import Classifier, Learner, Transform


@dataclass(frozen=True)
class Bounds(FeatureMap):
    """Maps each feature's range to 0..1, without clipping; a constant feature becomes 0."""

    low: np.ndarray
    high: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return safe_divide(x - self.low, self.high - self.low)


class MinMaxScaling(Transform):
    """Scale every feature by its range on the training side."""

    name = "min_max"

    def fit(self, training: DataFrame) -> Bounds:
        summary = Summarizer.metrics("min", "max").summary(array_to_vector("features"))
        return Bounds(
            *(bound.toArray() for bound in training.select(summary).first()[0])
        )


@dataclass(frozen=True)
class ClassMeans(Model):
    """Predicts the label whose mean is nearest."""

    labels: np.ndarray
    means: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        distances = [((x - mean) ** 2).sum(axis=1) for mean in self.means]
        return self.labels[np.argmin(distances, axis=0)]


class NearestMean(Classifier):
    """The nearest-centroid classifier."""

    name = "nearest_mean"

    def fit(self, training: DataFrame) -> ClassMeans:
        mean = Summarizer.mean(array_to_vector("features"))
        means = dict(training.groupBy("label").agg(mean).collect())
        labels = sorted(means)
        return ClassMeans(
            np.array(labels, int), np.array([means[k].toArray() for k in labels])
        )


@dataclass(frozen=True)
class Plane(Model):
    """A linear regression function."""

    weights: np.ndarray
    intercept: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.intercept


def _width(training: DataFrame) -> int:
    return len(training.schema["features"].metadata["names"])


class MeanRegressor(Learner):
    """Always predicts the training mean: the baseline that a regressor has to beat."""

    name = "mean"

    def fit(self, training: DataFrame) -> Plane:
        return Plane(np.zeros(_width(training)), training.agg(avg("label")).first()[0])


class RidgeRegressor(Learner):
    """Least squares plus ``penalty`` times the squared weights, from one covariance aggregate."""

    name = "ridge"
    penalty = Option("a", 1.0, options.positive)

    def fit(self, training: DataFrame) -> Plane:
        width = _width(training)
        with_each = ", ".join(f"covar_pop(col, features[{i}])" for i in range(width))
        summaries = (
            training.selectExpr("features", "posexplode(array_append(features, label))")
            .groupBy("pos")
            .agg(count("*"), avg("col"), expr(f"array({with_each})"))
        )
        _, rows, means, covariance = map(np.array, zip(*sorted(summaries.collect())))
        penalised = covariance[:-1] + np.eye(width) * self.penalty / rows[0]
        weights = np.linalg.solve(penalised, covariance[-1])
        return Plane(weights, float(means[-1] - means[:-1] @ weights))


def misclassification_cost(per_miss: float, per_false_alarm: float) -> Column:
    """A metric: the mean cost of a fold's mistakes, with label 1 as the positive class."""
    misses = expr("count_if(label = 1 AND prediction != 1)")
    false_alarms = expr("count_if(label != 1 AND prediction = 1)")
    return (per_miss * misses + per_false_alarm * false_alarms) / count("*")
