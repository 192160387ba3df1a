"""Histogram-based regression trees, grown leaf-wise to minimize log loss."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from claimsieve.operators.vectors import pickle_module_by_value

BINS = 32

# A tree is an array of nodes, parents first. Values <= threshold go to node `left`, and others to
# `left + 1`. A leaf has `left == 0` and stores its value and the weight of its training rows.
NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("value", "f8"),
        ("weight", "f8"),
    ]
)

# Quantize gradients so that their sums are exact regardless of summation order.
_QUANTIZATION_STEP = 2.0**-20
_ROWS_PER_CHUNK = 128
_CUMSUM_MATRIX = np.tril(np.ones((BINS, BINS)))

# Keep a bundle's bin combinations well below the row count, and their sums within the CPU cache.
_ROWS_PER_COMBINATION = 64
_MAX_COMBINATIONS = 4_096

# Approximate NumPy call overhead per bundle, as an equivalent number of additions.
_CELLS_PER_CALL = 1_000

# Path from the root to a node: one (feature, last left bin, goes left) tuple per split.
SplitPath = tuple[tuple[int, int, bool], ...]


@dataclass(frozen=True)
class BoostSettings:
    """Boosting hyperparameters. `max_depth=0` means no limit; `held_out` is the fold to exclude."""

    rounds: int = 100
    learning_rate: float = 0.1
    max_leaves: int = 31
    max_depth: int = 0
    min_leaf_rows: int = 20
    leaf_penalty: float = 1.0
    positive_weight: float = 1.0
    held_out: int = -1

    def newton_steps(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Compute leaf values from per-leaf gradient and Hessian sums."""
        return -self.learning_rate * gradients / (hessians + self.leaf_penalty)


class _Leaf(NamedTuple):
    """A leaf and its highest-gain candidate split."""

    gain: float
    feature: int
    last_bin: int
    depth: int
    rows: np.ndarray | SplitPath
    sums: np.ndarray


class FeatureBundles:
    """Binned rows with adjacent features bundled into one code to speed up histogram building.

    Sparse or correlated features have few distinct bin combinations. Rows are aggregated by
    combination, then combinations by bin. The result exactly matches row-by-row accumulation.
    """

    def __init__(self, bins: np.ndarray) -> None:
        self.bins = bins
        self.columns = bins.T.copy()
        self.codes = []
        (num_rows, num_features), bundle_cells = bins.shape, []
        codes = np.zeros(num_rows, np.intp)
        max_combinations = min(_MAX_COMBINATIONS, num_rows // _ROWS_PER_COMBINATION)
        for feature, column in enumerate(self.columns):
            uniques, codes = _factorize(codes * BINS + column)
            if bundle_cells and len(uniques) <= max_combinations:
                prefix_cells = bundle_cells.pop()[uniques // BINS]
                self.codes.pop()
            else:
                uniques, codes = _factorize(column)
                prefix_cells = np.zeros((len(uniques), 0), np.intp)
            bundle_cells.append(
                np.column_stack([prefix_cells, uniques % BINS * num_features + feature])
            )
            self.codes.append(codes.astype(np.int16))
        self.sizes = [len(cells) for cells in bundle_cells]
        self.spans = np.repeat([cells.shape[1] for cells in bundle_cells], self.sizes)
        self.cells = np.concatenate([cells.ravel() for cells in bundle_cells])
        self.counts = np.array(
            [np.bincount(col, minlength=BINS) for col in self.columns]
        ).T.ravel()

    def histogram(self, grad_hess: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum gradients, Hessians and counts by bin and feature for ascending row indices."""
        num_features = len(self.columns)
        num_bundles = len(self.codes)
        if (
            len(rows) * (num_features - num_bundles)
            <= len(self.cells) + _CELLS_PER_CALL * num_bundles
        ):
            return _build_histogram(self.bins, grad_hess, rows)
        if len(rows) == len(grad_hess):
            sums = self._add_up(self.codes, grad_hess)
            counts = self.counts
        else:
            codes = [
                bundle_codes.take(rows).astype(np.intp) for bundle_codes in self.codes
            ]
            sums, counts = (
                self._add_up(codes, values)
                for values in (grad_hess[rows], np.ones(len(rows)))
            )
        return np.array([sums.real, sums.imag, counts]).reshape(3, BINS, num_features)

    def _add_up(self, codes: list[np.ndarray], values: np.ndarray) -> np.ndarray:
        combination_sums = [np.zeros(size, values.dtype) for size in self.sizes]
        for sums, bundle_codes in zip(combination_sums, codes):
            np.add.at(sums, bundle_codes.astype(np.intp, copy=False), values)
        totals = np.zeros(len(self.counts), values.dtype)
        np.add.at(
            totals, self.cells, np.concatenate(combination_sums).repeat(self.spans)
        )
        return totals


def compute_grad_hess(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return log loss gradients (real) and Hessians (imaginary), so both sum in a single pass."""
    probs = (1 + np.tanh(margins / 2)) / 2
    return (
        np.rint(
            weights * (probs - labels + 1j * probs * (1 - probs)) / _QUANTIZATION_STEP
        )
        * _QUANTIZATION_STEP
    )


def find_leaves(tree: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the leaf node index for each row of a feature matrix."""
    leaves = np.zeros(len(values), np.intp)
    nodes = tree.tolist()
    stack = [(0, np.arange(len(values)))]
    while stack:
        node, rows = stack.pop()
        feature, threshold, left, _, _ = nodes[node]
        if left:
            goes_left = values[:, feature][rows] <= threshold
            stack += [(left, rows[goes_left]), (left + 1, rows[~goes_left])]
        else:
            leaves[rows] = node
    return leaves


def grow_tree(
    bundles: FeatureBundles, grad_hess: np.ndarray, settings: BoostSettings
) -> np.ndarray:
    """Grow a tree by repeatedly splitting the highest-gain leaf. Leaf values are left unset."""
    tree = np.zeros(2 * settings.max_leaves - 1, NODE)
    all_rows = np.arange(len(grad_hess))
    leaves = {
        0: _build_leaf(all_rows, bundles.histogram(grad_hess, all_rows), 0, settings)
    }
    for left in range(1, len(tree), 2):
        node = max(leaves, key=lambda node: leaves[node].gain)
        gain, feature, last_bin, depth, rows, parent_hist = leaves.pop(node)
        if gain <= 0:
            break
        tree[node] = (feature, last_bin, left, 0, 0)
        if depth + 1 == settings.max_depth or left + 2 == len(tree):
            leaves[left] = _Leaf(0.0, 0, 0, depth + 1, rows, parent_hist)
            continue
        goes_left = bundles.columns[feature].take(rows) <= last_bin
        child_rows = {
            left: rows.compress(goes_left),
            left + 1: rows.compress(~goes_left),
        }
        smaller, larger = sorted(child_rows, key=lambda child: len(child_rows[child]))
        smaller_hist = bundles.histogram(grad_hess, child_rows[smaller])
        leaves[smaller] = _build_leaf(
            child_rows[smaller], smaller_hist, depth + 1, settings
        )
        leaves[larger] = _build_leaf(
            child_rows[larger], parent_hist - smaller_hist, depth + 1, settings
        )
    return tree


def grow_tree_from_histograms(
    histogram_fn: Callable[[list[SplitPath]], np.ndarray], settings: BoostSettings
) -> np.ndarray:
    """Grow the same tree as `grow_tree`, with leaf values, using only `build_histograms` output.

    Calls to `histogram_fn` are expensive, so each batches all leaves that may still be split. Only
    the smaller child's histogram is requested; its sibling's is derived by subtraction.
    """
    tree = np.zeros(2 * settings.max_leaves - 1, NODE)
    hist_cache = {}
    leaves = {0: _build_leaf((), histogram_fn([()])[0], 0, settings)}
    for left in range(1, len(tree), 2):
        node = max(leaves, key=lambda node: leaves[node].gain)
        if leaves[node].gain <= 0:
            break
        if node not in hist_cache:
            candidates = sorted(leaves, key=lambda leaf_id: -leaves[leaf_id].gain)[
                : (len(tree) - left) // 2
            ]
            uncached = [
                leaf_id
                for leaf_id in candidates
                if leaves[leaf_id].gain > 0 and leaf_id not in hist_cache
            ]
            paths = [
                _child_path(leaves[leaf_id], _is_left_smaller(leaves[leaf_id]))
                for leaf_id in uncached
            ]
            hist_cache.update(zip(uncached, histogram_fn(paths)))
        leaf = leaves.pop(node)
        hist = hist_cache.pop(node)
        if not _is_left_smaller(leaf):
            hist = leaf.sums - hist
        tree[node] = (leaf.feature, leaf.last_bin, left, 0, 0)
        child_hists = {left: hist, left + 1: leaf.sums - hist}
        for child in sorted(
            child_hists, key=lambda child: child_hists[child][2, :, 0].sum()
        ):
            leaves[child] = _build_leaf(
                _child_path(leaf, child == left),
                child_hists[child],
                leaf.depth + 1,
                settings,
            )
    for node, leaf in leaves.items():
        tree["value"][node] = settings.newton_steps(*leaf.sums[:2, :, 0].sum(axis=1))
    return tree


def build_histograms(
    bins: np.ndarray, grad_hess: np.ndarray, paths: list[SplitPath]
) -> list[np.ndarray]:
    """Build a histogram of the rows matching each split path."""
    histograms = []
    for path in paths:
        rows = np.arange(len(bins))
        for feature, last_bin, goes_left in path:
            rows = rows[(bins[:, feature][rows] <= last_bin) == goes_left]
        histograms.append(_build_histogram(bins, grad_hess, rows))
    return histograms


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices of an array of small non-negative integers."""
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), (is_present.cumsum() - 1).take(values)


def _is_left_smaller(leaf: _Leaf) -> bool:
    counts = leaf.sums[2, :, leaf.feature]
    return bool(2 * counts[: leaf.last_bin + 1].sum() <= counts.sum())


def _child_path(leaf: _Leaf, goes_left: bool) -> SplitPath:
    return (*leaf.rows, (leaf.feature, leaf.last_bin, goes_left))


def _build_histogram(
    bins: np.ndarray, grad_hess: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Sum gradients, Hessians and counts by bin and feature."""
    num_features = bins.shape[1]
    sums = np.zeros(BINS * num_features, complex)
    counts = np.zeros(BINS * num_features)
    feature_indices = np.arange(num_features, dtype=np.int32)
    for start in range(0, len(rows), _ROWS_PER_CHUNK):
        chunk = rows[start : start + _ROWS_PER_CHUNK]
        cells = (
            (bins[chunk] * np.int32(num_features) + feature_indices)
            .astype(np.intp)
            .ravel()
        )
        np.add.at(sums, cells, grad_hess[chunk].repeat(num_features))
        np.add.at(counts, cells, 1.0)
    return np.array([sums.real, sums.imag, counts]).reshape(3, BINS, num_features)


def _build_leaf(
    rows: np.ndarray | SplitPath, hist: np.ndarray, depth: int, settings: BoostSettings
) -> _Leaf:
    penalty = settings.leaf_penalty
    min_rows = settings.min_leaf_rows
    gradient, hessian, count = hist[:, :, 0].sum(axis=1)
    if count < 2 * min_rows or 0 < settings.max_depth <= depth:
        return _Leaf(0.0, 0, 0, depth, rows, hist)
    left_gradient, left_hessian, left_count = _CUMSUM_MATRIX @ hist
    score = left_gradient**2 / (left_hessian + penalty)
    score += (gradient - left_gradient) ** 2 / (hessian + penalty - left_hessian)
    score *= (left_count >= min_rows) & (left_count <= count - min_rows)
    last_bin, feature = divmod(int(score.argmax()), score.shape[1])
    gain = score[last_bin, feature] - gradient**2 / (hessian + penalty)
    return _Leaf(gain, feature, last_bin, depth, rows, hist)


pickle_module_by_value(__name__)
