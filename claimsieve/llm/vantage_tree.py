"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a Hamming distance.

A node splits its points by their distance to a vantage point. By the triangle inequality, two
points within `max_distance` of each other differ by at most `max_distance` in that distance. The
inner branch therefore overlaps the boundary by `max_distance`, so every close pair is contained in
one branch and no cross-branch comparisons are needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

_BITS = 64
_VANTAGE_CANDIDATES = 4
_LEAF_SIZE = 384


class Split(NamedTuple):
    """An overlapping split of points by their distance to `vantage`.

    `outside` selects the points beyond `radius`. `inside` selects those within `radius` plus the
    maximum pair distance.
    """

    vantage: np.uint64
    radius: int
    inside: np.ndarray
    outside: np.ndarray


class ShardTree(NamedTuple):
    """The top levels of a vantage-point tree, with one shard per leaf.

    A node's outer child is stored right after its inner child. `reach` is the maximum Hamming
    distance of a close pair.
    """

    vantages: np.ndarray
    radii: np.ndarray
    inner_children: np.ndarray
    reach: int

    @classmethod
    def fit(cls, sample: np.ndarray, max_distance: int, leaf_size: float) -> ShardTree:
        """Build a tree from a sample, splitting nodes larger than `leaf_size` where possible."""
        nodes, queue = [], deque([sample])
        while queue:
            points = queue.popleft()
            if len(points) > leaf_size and (
                split := _find_best_split(points, max_distance)
            ):
                nodes.append((split.vantage, split.radius, len(nodes) + len(queue) + 1))
                queue += [points[split.inside], points[split.outside]]
            else:
                nodes.append((np.uint64(0), 0, -1))
        return cls(*map(np.array, zip(*nodes)), max_distance)

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of points and shard ids. Points near a boundary go to both branches."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            at_leaf = self.inner_children[nodes] < 0
            yield points[at_leaf], nodes[at_leaf]
            points, nodes = points[~at_leaf], nodes[~at_leaf]
            margin = np.bitwise_count(points ^ self.vantages[nodes]) - self.radii[nodes]
            inside = margin <= self.reach
            outside = margin > 0
            inner = self.inner_children[nodes]
            points = np.concatenate([points[inside], points[outside]])
            nodes = np.concatenate([inner[inside], inner[outside] + 1])


def find_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays for the pairs of points within `max_distance`. Pairs may be duplicated."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        if len(indices) > _LEAF_SIZE and (
            split := _find_best_split(points[indices], max_distance)
        ):
            stack += [indices[split.inside], indices[split.outside]]
            continue
        blocks = np.split(indices, range(_LEAF_SIZE, len(indices), _LEAF_SIZE))
        for rows, columns in combinations_with_replacement(blocks, 2):
            is_close = (
                np.bitwise_count(points[rows, None] ^ points[columns]) <= max_distance
            )
            row, column = np.divmod(np.flatnonzero(is_close), len(columns))
            left, right = rows[row], columns[column]
            yield left[left < right], right[left < right]


def _find_best_split(points: np.ndarray, max_distance: int) -> Split | None:
    """Return the split that minimises pairwise comparisons, or None if no split reduces them."""
    vantages = points[np.linspace(0, len(points) - 1, _VANTAGE_CANDIDATES).astype(int)]
    distances = np.bitwise_count(vantages[:, None] ^ points)
    cum_counts = np.cumsum(
        [np.bincount(row, minlength=_BITS + 1 + max_distance) for row in distances],
        axis=1,
    )
    costs = (
        cum_counts[:, max_distance:] ** 2
        + (len(points) - cum_counts[:, : _BITS + 1]) ** 2
    )
    best, radius = divmod(int(costs.argmin()), _BITS + 1)
    if costs[best, radius] >= len(points) ** 2:
        return None
    best_dists = distances[best]
    return Split(
        vantages[best], radius, best_dists <= radius + max_distance, best_dists > radius
    )
