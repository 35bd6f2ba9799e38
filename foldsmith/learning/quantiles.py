"""Approximate per-feature quantiles with bounded rank error, computed from mergeable summaries.

The first pass samples candidate values: the minimum, the maximum and the rows with the lowest
hashes. The second counts exactly how many rows are below, and at or below, each candidate, and the
candidate nearest each target rank is selected. These counts also give the rank error, so more
candidates are sampled in the rare case that it exceeds the bound. The summaries merge in any order,
and neither they nor the result depend on how the rows are partitioned into blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from foldsmith.functions.matrices import hash_keys
from foldsmith.learning.passes import PendingWork, Work, request_sum, then, gather
from foldsmith.learning.sides import RowBatch, Side, RowStack

# At this oversampling rate, a quantile needs resampling about once in ten million times.
CANDIDATES_PER_QUANTILE = 16


@dataclass(frozen=True)
class BottomKSample:
    """A uniform sample of the ``size`` rows with the lowest hashes, mergeable in any order."""

    size: int
    tickets: np.ndarray
    x: np.ndarray

    @classmethod
    def lowest(cls, size: int, hashes: np.ndarray, x: np.ndarray) -> BottomKSample:
        """Build a sample from the ``size`` rows of ``x`` with the lowest hashes."""
        indices = np.argpartition(hashes, min(size, len(hashes)) - 1)[:size]
        indices = indices[np.argsort(hashes[indices])]
        return cls(size, hashes[indices], np.ascontiguousarray(x[indices]))

    def __add__(self, other: BottomKSample) -> BottomKSample:
        hashes = np.concatenate([self.tickets, other.tickets])
        return self.lowest(self.size, hashes, np.vstack([self.x, other.x]))


class _MinMax(NamedTuple):
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: _MinMax) -> _MinMax:
        return _MinMax(
            np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        )


def request_sample(
    side: Side, size: int, seed: int, stacked: bool = False
) -> PendingWork:
    """Request a :class:`BottomKSample` of up to ``size`` training rows.

    By default a task holds one block at a time. Set ``stacked`` if the pass already concatenates
    its blocks.
    """
    return request_sum(
        _sample_rows, side, (size, seed), 8 * size * (side.width + 1), stacked
    )


def approx_quantiles(side: Side, count: int) -> Work[np.ndarray]:
    """Compute ``count`` evenly spaced quantiles per feature, from the minimum to the maximum.

    The rank error is at most ``1 / (2 * count)`` of the training row count. The minimum and
    maximum are exact.
    """
    return _sample_more_candidates(side, count, np.empty((side.width, 0)))


def _sample_rows(rows: RowBatch | RowStack, argument: tuple[int, int]) -> BottomKSample:
    size, seed = argument
    rows = rows.joined if isinstance(rows, RowStack) else rows
    return BottomKSample.lowest(size, hash_keys(rows.ids, seed), rows.x)


def _compute_min_max(stack: RowStack, _: None) -> _MinMax:
    return _MinMax(stack.joined.x.min(axis=0), stack.joined.x.max(axis=0))


def _compute_ranks(stack: RowStack, candidates: np.ndarray) -> np.ndarray:
    """For each feature, count the rows below, and at or below, each candidate."""
    pairs = zip(map(np.sort, stack.joined.x.T), candidates)
    return np.array(
        [
            [col.searchsorted(values), col.searchsorted(values, "right")]
            for col, values in pairs
        ]
    )


def _sample_more_candidates(
    side: Side, count: int, known: np.ndarray
) -> Work[np.ndarray]:
    sample = request_sample(
        side, CANDIDATES_PER_QUANTILE * count, seed=known.shape[1] + 1, stacked=True
    )
    min_max = request_sum(_compute_min_max, side, stacked=True)
    return then(
        gather([sample, min_max]), partial(_rank_candidates, side, count, known)
    )


def _rank_candidates(
    side: Side, count: int, known: np.ndarray, found: tuple[BottomKSample, _MinMax]
) -> Work[np.ndarray]:
    sample, min_max = found
    target_ranks = np.linspace(0, side.train_rows - 1, count).round().astype(np.int64)
    if len(sample.x) == side.train_rows:
        return np.sort(sample.x.T)[:, target_ranks]
    candidates = np.sort(np.column_stack([known, sample.x.T, *min_max]))
    ranks = request_sum(
        _compute_ranks, side, candidates, 2 * candidates.nbytes, stacked=True
    )
    return then(
        ranks, partial(_select_nearest_candidates, side, target_ranks, candidates)
    )


def _select_nearest_candidates(
    side: Side, places: np.ndarray, candidates: np.ndarray, ranks: np.ndarray
) -> Work[np.ndarray]:
    quantiles = []
    for values, (count_lt, count_le) in zip(candidates, ranks):
        upper = np.searchsorted(count_le, places, "right")
        neighbors = np.stack([upper, np.maximum(upper - 1, 0)])
        rank_errors = np.maximum(
            count_lt[neighbors] - places, places + 1 - count_le[neighbors]
        )
        if 2 * len(places) * rank_errors.min(axis=0).max() > side.train_rows:
            return _sample_more_candidates(side, len(places), candidates)
        quantiles.append(values[np.choose(rank_errors.argmin(axis=0), neighbors)])
    return np.array(quantiles)
