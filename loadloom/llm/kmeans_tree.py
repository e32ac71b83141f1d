"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10
_MAX_DEPTH = 16


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree, stored as a map from each internal node to its children and their centres.

    Nodes are numbered depth first from the root (0), so leaves with close ids are neighbours.
    """

    branches: dict[int, tuple[list[int], np.ndarray]]
    node_count: int

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Recursively cluster the sample's distinct vectors, down to ``leaf_size`` per leaf."""
        rng, branches = np.random.default_rng(0), {}

        def build_subtree(node: int, points: np.ndarray, depth: int) -> int:
            next_node = node + 1
            if len(points) > leaf_size and depth < _MAX_DEPTH:
                num_clusters = min(branching, math.ceil(len(points) / leaf_size))
                centres = _k_means(points, num_clusters, rng)
                assignments = _find_nearest_centres(points, centres)
                children = []
                for cluster in range(len(centres)):
                    children.append(next_node)
                    next_node = build_subtree(
                        next_node, points[assignments == cluster], depth + 1
                    )
                branches[node] = (children, centres)
            return next_node

        return cls(branches, build_subtree(0, np.unique(sample, axis=0), 0))

    def grafted(self, subtrees: dict[int, KMeansTree]) -> KMeansTree:
        """Return a renumbered copy of this tree with the given leaves replaced by subtrees."""
        branches = {}

        def copy_subtree(tree: KMeansTree, source_node: int, node: int) -> int:
            if tree is self and source_node in subtrees:
                return copy_subtree(subtrees[source_node], 0, node)
            next_node = node + 1
            if source_node in tree.branches:
                source_children, centres = tree.branches[source_node]
                branches[node] = ([], centres)
                for child in source_children:
                    branches[node][0].append(next_node)
                    next_node = copy_subtree(tree, child, next_node)
            return next_node

        return KMeansTree(branches, copy_subtree(self, 0, 0))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centre at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if node in self.branches and len(rows):
                children, centres = self.branches[node]
                nearest = _find_nearest_centres(vectors[rows], centres)
                stack += [
                    (child, rows[nearest == index])
                    for index, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        The search descends to the nearest leaf, pushes the unexplored branches onto a priority
        queue keyed by the distance to their centres, and resumes from the nearest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node in self.branches:
                children, centres = self.branches[node]
                distances = ((centres - query) ** 2).sum(axis=1).tolist()
                (_, node), *unexplored = sorted(zip(distances, children))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        membership = np.eye(len(centres))[_find_nearest_centres(points, centres)].T
        membership = membership[membership.any(axis=1)]
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return centres


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
