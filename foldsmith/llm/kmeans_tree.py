"""Hierarchical k-means tree over unit vectors with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import copy
import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import count

import numpy as np

LLOYD_STEPS = 10


@dataclass
class TreeNode:
    """A leaf node with an id, or an internal node with one unit-length centroid per child."""

    leaf: int | None = None
    centres: np.ndarray | None = None
    children: list[TreeNode] = field(default_factory=list)


@dataclass(frozen=True)
class KMeansTree:
    """A tree's ``root`` and number of ``leaves``. Leaves with nearby ids are close in the tree."""

    root: TreeNode
    leaves: int

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> KMeansTree:
        """Split ``points`` with spherical k-means until each cluster has at most ``leaf_size``."""
        rng = np.random.default_rng(seed)
        leaf_ids = count()
        root = TreeNode()
        stack = [(root, np.unique(points, axis=0))]
        while stack:
            node, node_points = stack.pop()
            n_clusters = min(branching, math.ceil(len(node_points) / leaf_size))
            centres, labels = (
                fit_kmeans(node_points, n_clusters, rng) if n_clusters > 1 else ((), ())
            )
            if len(centres) < 2:
                node.leaf = next(leaf_ids)
                continue
            node.centres, node.children = centres, [TreeNode() for _ in centres]
            stack += [
                (child, node_points[labels == i])
                for i, child in enumerate(node.children)
            ]
        return cls(root, next(leaf_ids))

    def deepened(self, centres: Mapping[int, np.ndarray]) -> KMeansTree:
        """Return a copy with each leaf in ``centres`` split and all leaf ids reassigned."""
        root, leaf_ids = copy.deepcopy(self.root), count()
        stack = [root]
        while stack:
            node = stack.pop()
            if node.leaf in centres:
                node.centres = centres[node.leaf]
                node.children = [TreeNode() for _ in node.centres]
            node.leaf = None if node.children else next(leaf_ids)
            stack += node.children
        return KMeansTree(root, next(leaf_ids))

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, found by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node.leaf is not None:
                leaf_ids[indices] = node.leaf
                continue
            labels = (points[indices] @ node.centres.T).argmax(axis=1)
            stack += [
                (node.children[i], indices[labels == i]) for i in np.unique(labels)
            ]
        return leaf_ids

    def visit(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent follows the nearest centroids to a leaf and pushes the unexplored branches onto
        a priority queue keyed by distance from ``point``. The next descent starts from the nearest
        queued branch.
        """
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self.root)]
        while queue:
            node = heapq.heappop(queue)[2]
            while node.leaf is None:
                distances = (-(node.centres @ point)).tolist()
                nearest, *others = sorted(
                    zip(distances, tiebreaker, node.children, strict=False)
                )
                for entry in others:
                    heapq.heappush(queue, entry)
                node = nearest[2]
            yield node.leaf


def fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of up to ``n_clusters`` non-empty clusters and each point's label."""
    centres = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(LLOYD_STEPS):
        membership = (points @ centres.T).argmax(axis=1) == np.arange(n_clusters)[
            :, None
        ]
        sums = membership @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres, where=norms > 0)
    non_empty, labels = np.unique(
        (points @ centres.T).argmax(axis=1), return_inverse=True
    )
    return centres[non_empty], labels
