"""Task-local steps for growing a Gini tree level: build histograms, choose splits and route rows.

All randomness comes from hashing the tree ID with a row ID or node path. A tree is therefore
independent of partitioning, and tighter limits produce a pruned version of the same tree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from claimsieve.models.sampling import SEED
from claimsieve.models.trees import BINS
from claimsieve.operators.vectors import pickle_module_by_value

# The root's path is 1. Bins up to `last_bin` go left (2 * path); the rest go right (2 * path + 1).
# Leaf nodes have feature -1. `drawn` holds the node's bootstrap sample count per class.
NODE_DTYPE = np.dtype(
    [("path", "i8"), ("feature", "i4"), ("last_bin", "u1"), ("drawn", "i8", (2,))]
)

# Maps the top 16 bits of a row's hash to its bootstrap count, which is Poisson with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype("u1")


class ForestSettings(NamedTuple):
    """Forest hyperparameters: number of trees, maximum depth and minimum samples to split."""

    trees: int
    max_depth: int
    min_split: int

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of nodes that contain both classes and meet the size and depth limits."""
        has_min_samples = nodes["drawn"].sum(axis=1) >= self.min_split
        return (
            nodes["drawn"].all(axis=1)
            & has_min_samples
            & (nodes["path"] < 2**self.max_depth)
        )


class BootstrapSample(NamedTuple):
    """Binned rows with their labels and their bootstrap counts for one tree."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    @classmethod
    def of(
        cls, tree_id: int, bins: np.ndarray, labels: np.ndarray, positions: np.ndarray
    ) -> BootstrapSample:
        """Draw the deterministic bootstrap sample for a tree."""
        return cls(
            bins,
            labels,
            _POISSON_LOOKUP[
                _hash(2 * tree_id, 2 * positions + labels) >> np.uint64(48)
            ],
        )


class Level(NamedTuple):
    """The nodes at one depth in path order, their row indices, and each row's node index."""

    nodes: np.ndarray
    rows: np.ndarray
    slots: np.ndarray

    @classmethod
    def first(cls, root: np.ndarray, sample: BootstrapSample) -> Level:
        """Create the root level, with all sampled rows in one node."""
        row_idx = np.flatnonzero(sample.draws)
        return cls(root, row_idx, np.zeros_like(row_idx))

    def descend(self, children: np.ndarray, sample: BootstrapSample) -> Level:
        """Route rows to the next level, dropping those whose child node is not in `children`."""
        flat_idx = self.rows * sample.bins.shape[1] + self.nodes["feature"].take(
            self.slots
        )
        goes_right = sample.bins.take(flat_idx) > self.nodes["last_bin"].take(
            self.slots
        )
        child_lookup = np.full((len(self.nodes), 2), -1)
        parent_paths, sides = np.divmod(children["path"], 2)
        child_lookup[np.searchsorted(self.nodes["path"], parent_paths), sides] = (
            np.arange(len(children))
        )
        child_idx = child_lookup.take(2 * self.slots + goes_right)
        active_idx = np.flatnonzero(child_idx >= 0)
        return Level(children, self.rows[active_idx], child_idx[active_idx])


@dataclass(frozen=True)
class Splitter:
    """Finds the best split among sqrt(`width`) candidate features, sampled per node."""

    settings: ForestSettings
    width: int
    class_weights: tuple[float, float]

    def features(self, tree_id: int, nodes: np.ndarray) -> np.ndarray:
        """Return the candidate feature indices for each node."""
        keys = _hash(2 * tree_id + 1, nodes["path"])[:, None] + np.arange(
            self.width, dtype="u8"
        )
        return np.argsort(_mix(keys))[:, : math.ceil(math.sqrt(self.width))].copy()

    def count(
        self, level: Level, features: np.ndarray, sample: BootstrapSample
    ) -> np.ndarray:
        """Build a flat histogram of sample counts by class, node, candidate feature and bin."""
        (num_nodes, num_candidates), row_idx = features.shape, level.rows
        bins = sample.bins.take(
            features.take(level.slots, axis=0) + row_idx[:, None] * self.width
        )
        offsets = np.arange(0, 2 * num_nodes * num_candidates * BINS, BINS).reshape(
            -1, num_candidates
        )
        flat_idx = offsets.take(
            sample.labels[row_idx] * np.intp(num_nodes) + level.slots, axis=0
        )
        flat_idx += bins
        weights = sample.draws[row_idx].astype(float).repeat(num_candidates)
        return np.bincount(flat_idx.ravel(), weights, offsets.size * BINS).astype("i8")

    def split(
        self, nodes: np.ndarray, features: np.ndarray, histogram: np.ndarray
    ) -> np.ndarray:
        """Set each node's best split in place, if any reduces impurity, and return the children."""
        left_counts = (
            histogram.reshape(2, len(nodes), -1, BINS)
            .cumsum(axis=3)
            .reshape(2, len(nodes), -1)
        )
        parent_counts = nodes["drawn"].T
        split_impurity = self._impurity(left_counts) + self._impurity(
            parent_counts[:, :, None] - left_counts
        )
        parent_idx = np.flatnonzero(
            split_impurity.min(axis=1) < self._impurity(parent_counts) * (1 - 1e-12)
        )
        best_splits = split_impurity[parent_idx].argmin(axis=1)
        nodes["feature"][parent_idx] = features[parent_idx, best_splits // BINS]
        nodes["last_bin"][parent_idx] = best_splits % BINS
        best_left = left_counts[:, parent_idx, best_splits].T
        child_counts = np.hstack(
            [best_left, nodes["drawn"][parent_idx] - best_left]
        ).reshape(-1, 2)
        return make_leaf_nodes(
            (2 * nodes["path"][parent_idx, None] + [0, 1]).ravel(), child_counts
        )

    def finish(self, tree_id: int, path: int, sample: BootstrapSample) -> np.ndarray:
        """Grow the subtree rooted at `path` from all rows that reach it, and return its nodes."""
        root = make_leaf_nodes(
            np.array([path]), np.bincount(sample.labels, sample.draws, 2)
        )
        level, subtree = Level.first(root, sample), []
        while len(level.nodes):
            features = self.features(tree_id, level.nodes)
            children = self.split(
                level.nodes, features, self.count(level, features, sample)
            )
            is_splittable = self.settings.may_split(children)
            subtree += [level.nodes, children[~is_splittable]]
            level = level.descend(children[is_splittable], sample)
        return np.concatenate(subtree)

    def _impurity(self, class_counts: np.ndarray) -> np.ndarray:
        negatives, positives = map(np.multiply, class_counts, self.class_weights)
        return (
            negatives
            * positives
            / np.maximum(negatives + positives, min(self.class_weights))
        )


def make_leaf_nodes(paths: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Create leaf nodes with the given paths and per-class sample counts."""
    nodes = np.zeros(len(paths), NODE_DTYPE)
    nodes["path"], nodes["feature"], nodes["drawn"] = paths, -1, class_counts
    return nodes


def _hash(salt: int, values: np.ndarray) -> np.ndarray:
    return _mix(_mix(values.astype("u8")) + _mix(np.array([SEED << 32 | salt], "u8")))


def _mix(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


pickle_module_by_value(__name__)
