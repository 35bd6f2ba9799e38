"""Best-fit decreasing bin packing within one partition, and lower bounds on the bin count."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

NUM_DUAL_FEASIBLE_FUNCTIONS = 32


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and its offset within that bin.

    Items are placed longest first, with ties in input order, into the fullest bin they fit in.
    """
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    num_bins = 0
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(free_spaces, length)
        if best_fit_idx == len(free_spaces):
            free_space = capacity
            bin_idx = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[best_fit_idx]
            bin_idx = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bins[item_idx], offsets[item_idx] = bin_idx, capacity - free_space
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_idx)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``."""
    return histogram_lower_bound(np.bincount(lengths, minlength=capacity + 1))


def histogram_lower_bound(counts: np.ndarray) -> int:
    """Compute :func:`lower_bound` from the ``counts`` of each length from 0 to the capacity.

    A dual feasible function transforms item sizes so that any set that fits in a bin still fits.
    The sum of the transformed sizes therefore bounds the bin count, often more tightly than the
    raw sum. Each function from :func:`_dual_feasible_functions` is composed with every threshold
    function (Martello and Toth, 1990), which drops items smaller than the threshold and counts
    items that leave less free space than the threshold as a full bin.
    """
    capacity = len(counts) - 1
    thresholds = np.arange(capacity // 2 + 1)
    large_cutoffs = capacity + 1 - thresholds
    large_counts = counts.sum() - np.append(0, np.cumsum(counts))[large_cutoffs]
    best_bound = 0
    for sizes in _dual_feasible_functions(capacity):
        prefix_sums = np.append(0, np.cumsum(counts * sizes))
        shared_bins = -(
            (prefix_sums[thresholds] - prefix_sums[large_cutoffs]) // sizes[capacity]
        )
        best_bound = max(best_bound, int((large_counts + shared_bins).max()))
    return best_bound


def _dual_feasible_functions(capacity: int) -> Iterator[np.ndarray]:
    """Yield the identity and the Fekete and Schepers (2001) functions as integer lookup tables."""
    sizes = np.arange(capacity + 1)
    yield sizes
    for k in range(1, NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        yield np.where(remainder == 0, sizes * k, quotient * capacity)
