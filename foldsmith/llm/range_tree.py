"""A geometric near-neighbour access tree (Brin, 1995) over unit vectors, using angular distance.

A branch has several split points, and each vector is assigned to the child of the nearest one. Each
split point stores its minimum and maximum distance to the vectors under every child of the branch.
A search looks for the vectors within an *annulus* around a query. Relative to a split point, the
annulus spans a range of distances, and any child whose stored range doesn't overlap it is pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np

CANDIDATES_PER_SPLIT_POINT = 3
# Tolerance for angle comparisons: near 0, an angle has only half the precision of its cosine.
ANGLE_MARGIN = 1e-5

AnnulusBounds = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the angle between each unit vector in ``left`` and each one in ``right``."""
    return np.arccos(np.clip(left @ right.T, -1, 1))


@dataclass
class Branch:
    """An internal tree node.

    ``nearest[i, j]`` and ``farthest[i, j]`` bound the distance from split point ``i`` to the
    vectors under child ``j``.
    """

    split_points: np.ndarray
    children: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def reach(self, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper query-to-child distance bounds, given split point distances."""
        query_distances = distances[:, :, None]
        lower = np.maximum(
            self.nearest - query_distances, query_distances - self.farthest
        ).max(axis=1)
        return (
            lower - ANGLE_MARGIN,
            (query_distances + self.farthest).min(axis=1) + ANGLE_MARGIN,
        )


@dataclass
class RangeTree:
    """A tree whose nodes are numbered from 0, the root. Nodes not in ``branches`` are leaves."""

    branches: dict[int, Branch] = field(default_factory=dict)
    nodes: int = 1

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> tuple[RangeTree, dict[int, np.ndarray]]:
        """Partition ``points`` until each leaf has at most ``leaf_size`` points or only duplicates.

        Returns the tree, with distance ranges for these points, and the point indices of each leaf.
        """
        tree = cls()
        members = {}
        rng = np.random.default_rng(seed)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            count = min(branching, math.ceil(len(rows) / leaf_size))
            split_points = (
                _select_split_points(points[rows], count, rng) if count > 1 else ()
            )
            if len(split_points) < 2:
                members[node] = rows
                continue
            assignments, *ranges = _assign_to_split_points(points[rows], split_points)
            children = tree.nodes + np.arange(len(split_points))
            tree.branches[node] = Branch(split_points, children, *ranges)
            tree.nodes += len(children)
            stack += [
                (int(child), rows[assignments == i]) for i, child in enumerate(children)
            ]
        return tree, members

    def file(
        self, points: np.ndarray
    ) -> tuple[np.ndarray, dict[int, list[np.ndarray]]]:
        """Return each point's leaf and the points' distance ranges at every visited branch."""
        leaves = np.zeros(len(points), np.int64)
        ranges = {}
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if node not in self.branches:
                leaves[rows] = node
                continue
            branch = self.branches[node]
            assignments, *ranges[node] = _assign_to_split_points(
                points[rows], branch.split_points
            )
            stack += [
                (int(branch.children[i]), rows[assignments == i])
                for i in np.unique(assignments)
            ]
        return leaves, ranges

    def search(
        self, queries: np.ndarray, annuli: AnnulusBounds
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf that can't be pruned, with the indices of the queries that must scan it.

        ``annuli`` maps query indices to inner and outer radii, with one column per annulus. It is
        called at every branch, so results from one leaf can narrow the rest of the search.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if node not in self.branches:
                yield node, query_indices
                continue
            branch = self.branches[node]
            lower, upper = branch.reach(
                pairwise_angles(queries[query_indices], branch.split_points)
            )
            inner, outer = (radii[:, :, None] for radii in annuli(query_indices))
            overlaps = (
                np.maximum(lower[:, None], inner) <= np.minimum(upper[:, None], outer)
            ).any(1)
            to_visit = np.flatnonzero(overlaps.any(axis=0))
            stack += [
                (int(branch.children[i]), query_indices[overlaps[:, i]])
                for i in to_visit
            ]


def _select_split_points(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``count`` distinct points by farthest-first traversal of a random sample."""
    candidates = points[
        rng.permutation(len(points))[: CANDIDATES_PER_SPLIT_POINT * count]
    ]
    if pairwise_angles(candidates, candidates[:1]).max() <= ANGLE_MARGIN:
        candidates = points
    selected = [0]
    min_distances = pairwise_angles(candidates, candidates[:1])[:, 0]
    while len(selected) < count and min_distances.max() > ANGLE_MARGIN:
        selected.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, pairwise_angles(candidates, candidates[selected[-1:]])[:, 0]
        )
    return candidates[selected]


def _assign_to_split_points(
    points: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest split point and the distance ranges (empty for an empty child)."""
    distances = pairwise_angles(points, split_points)
    assignments = distances.argmin(axis=1)
    nearest = np.full((len(split_points),) * 2, np.inf)
    farthest = -nearest
    for i in np.unique(assignments):
        child_distances = distances[assignments == i]
        nearest[:, i], farthest[:, i] = child_distances.min(
            axis=0
        ), child_distances.max(axis=0)
    return assignments, nearest, farthest
