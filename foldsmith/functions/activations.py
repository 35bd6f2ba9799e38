"""The activations of dense networks, and the forward pass through their layers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from foldsmith.functions.matrices import sigmoid, softmax

# The two constants of the scaled exponential linear unit (Klambauer et al., 2017).
SELU_SLOPE, SELU_DEPTH = 1.05070098, 1.75809934
SINGLE_EPSILON = float(np.finfo(np.float32).eps)


class Activation(NamedTuple):
    """A function, and how it passes an error back given its own output.

    ``steepest`` bounds its slope, given the largest magnitude among its outputs.
    """

    forward: Callable[[np.ndarray], np.ndarray]
    backward: Callable[[np.ndarray, np.ndarray], np.ndarray]
    steepest: Callable[[float], float] = lambda largest: 1.0


def _rectified(z: np.ndarray) -> np.ndarray:
    # NumPy compares two arrays faster than an array and a number.
    zeros = np.zeros_like(z)
    return np.maximum(z, zeros, out=zeros)


def _exponential_linear(slope: float, depth: float) -> Activation:
    return Activation(
        lambda z: slope * np.maximum(z, 0) + depth * (np.exp(np.minimum(z, 0)) - 1),
        lambda error, out: error * np.where(out > 0, slope, out + depth),
        lambda largest: max(slope, depth),
    )


ACTIVATIONS = {
    "relu": Activation(_rectified, lambda error, out: error * (out > 0)),
    "tanh": Activation(np.tanh, lambda error, out: error * (1 - out * out)),
    "sigmoid": Activation(sigmoid, lambda error, out: error * out * (1 - out)),
    "linear": Activation(lambda z: z, lambda error, out: error),
    "exponential": Activation(
        np.exp, lambda error, out: error * out, lambda largest: 2 * largest
    ),
    "softmax": Activation(
        softmax,
        lambda error, out: out * (error - (error * out).sum(axis=1, keepdims=True)),
    ),
    "softplus": Activation(
        lambda z: np.maximum(z, 0) + np.log(1 + np.exp(-np.abs(z))),
        lambda error, out: error * (1 - np.exp(-out)),
    ),
    "softsign": Activation(
        lambda z: z / (1 + np.abs(z)), lambda error, out: error * (1 - np.abs(out)) ** 2
    ),
    "hard_sigmoid": Activation(
        lambda z: np.clip(0.2 * z + 0.5, 0, 1),
        lambda error, out: 0.2 * error * ((out > 0) & (out < 1)),
    ),
    "elu": _exponential_linear(1.0, 1.0),
    "selu": _exponential_linear(SELU_SLOPE, SELU_DEPTH),
}


def dense_scores(
    x: np.ndarray,
    layers: Sequence[tuple[np.ndarray, np.ndarray]],
    activation: str | None,
) -> np.ndarray:
    """Pass rows through (weights, bias) layers, with ``activation`` after all but the last."""
    for weights, bias in layers[:-1]:
        x = x @ weights
        x = ACTIVATIONS[activation].forward(np.add(x, bias, out=x))
    weights, bias = layers[-1]
    return x @ weights + bias


def rough_scores(
    x: np.ndarray, layers: Sequence[tuple[np.ndarray, np.ndarray]], activation: str
) -> tuple[np.ndarray, float]:
    """:func:`dense_scores` for single-precision ``layers``, and a bound on their rounding error."""
    first, *later = layers
    return rough_onwards(
        *_rough_layer(x.astype(np.float32), 0.0, *first), later, activation
    )


def rough_onwards(
    x: np.ndarray,
    error: float,
    layers: Sequence[tuple[np.ndarray, np.ndarray]],
    activation: str,
) -> tuple[np.ndarray, float]:
    """:func:`rough_scores` from an earlier layer's sums, which are off by at most ``error``."""
    function = ACTIVATIONS[activation]
    for weights, bias in layers:
        x, error = _rough_layer(
            function.forward(x), error, weights, bias, function.steepest
        )
    return x, error


def _rough_layer(
    x: np.ndarray,
    error: float,
    weights: np.ndarray,
    bias: np.ndarray,
    steepest: Callable[[float], float] = ACTIVATIONS["linear"].steepest,
) -> tuple[np.ndarray, float]:
    largest = float(np.maximum(x.max(initial=1), -x.min(initial=0)))
    # The bound on the slope holds only near the values that were computed.
    error *= steepest(largest) if error < 0.5 else np.inf
    error = layer_gain(weights, bias) * (
        error + (len(weights) + 8) * SINGLE_EPSILON * largest
    )
    # Stored unit by unit, narrow layers too give NumPy long runs to work on.
    sums = (weights.T @ x.T).T
    return np.add(sums, bias, out=sums), error


def layer_gain(weights: np.ndarray, bias: np.ndarray) -> float:
    """The largest sum that a layer can make of inputs between -1 and 1."""
    return float((np.abs(weights).sum(axis=0) + np.abs(bias)).max())
