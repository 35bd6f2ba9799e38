"""Helpers for the Arrow batches and NumPy matrices that tasks work on."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

CHUNK_ROWS = 384


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """View a column of equally long arrays as a matrix with one row per array."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Turn the rows of a matrix into a column of arrays."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def apply_in_chunks(
    function: Callable[[np.ndarray], np.ndarray], x: np.ndarray
) -> np.ndarray:
    """A row-wise ``function`` of ``x``, on so few rows at a time that they stay in the cache."""
    starts = range(0, max(len(x), 1), CHUNK_ROWS)
    return np.concatenate([function(x[start : start + CHUNK_ROWS]) for start in starts])


def iter_permuted_features(
    x: np.ndarray, donors: Sequence[np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Each column's number, and ``x`` with that column from each of the ``donors`` in turn.

    The matrix is one copy, which is changed in place from one variant to the next.
    """
    varied = x.copy()
    for column in range(x.shape[1]):
        for donor in donors:
            varied[:, column] = donor[:, column]
            yield column, varied
        varied[:, column] = x[:, column]


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Random-looking 64-bit values that depend on the keys and the seed alone.

    Draws made from these are the same on every retry and under any partitioning. The constants
    are those of the SplitMix64 generator.
    """
    z = keys.astype(np.uint64)
    z += np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    z ^= (shifted := z >> np.uint64(30))
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= np.right_shift(z, np.uint64(27), out=shifted)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= np.right_shift(z, np.uint64(31), out=shifted)
    return z


def safe_divide(
    numerator: np.ndarray | float, denominator: np.ndarray | float
) -> np.ndarray:
    """An element-wise quotient that is 0 where the denominator is 0."""
    result = np.zeros(np.broadcast_shapes(np.shape(numerator), np.shape(denominator)))
    return np.divide(
        numerator, denominator, out=result, where=np.not_equal(denominator, 0)
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, accurate in both tails."""
    tail = np.exp(-np.abs(x))
    return np.maximum(tail, x >= 0) / (1 + tail)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Each row's scores as shares that sum to 1."""
    # NumPy reduces short rows much faster when they are stored column by column.
    scores = np.asfortranarray(scores)
    shares = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)
