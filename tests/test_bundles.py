"""Test that feature bundling builds histograms with fewer additions and yields identical trees."""

import numpy as np
import pytest

from claimsieve.models import trees


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(2)
    base_feature = rng.integers(trees.BINS, size=(12_000, 1))
    sparse = rng.random((12_000, 20)) < 0.01
    independent = rng.integers(trees.BINS, size=12_000)
    bins = np.column_stack(
        [base_feature // np.arange(1, 21), sparse, independent]
    ).astype("u1")
    labels = base_feature[:, 0] + independent + 20 * rng.normal(size=12_000) > 50
    return bins, trees.compute_grad_hess(
        rng.normal(size=12_000), labels, 1.0 + 8 * labels
    )


@pytest.mark.parametrize("step", [1, 2, 500])
def test_few_bundles_reproduce_per_feature_histograms(examples, step):
    bins, grad_hess = examples
    bundles = trees.FeatureBundles(bins)
    indices = np.arange(0, len(bins), step)
    assert len(bundles.codes) <= 5
    weights = (grad_hess.real[indices], grad_hess.imag[indices], None)
    expected = [
        [np.bincount(column, weight, trees.BINS) for column in bins[indices].T]
        for weight in weights
    ]
    assert np.array_equal(
        bundles.histogram(grad_hess, indices), np.swapaxes(expected, 1, 2)
    )


@pytest.mark.parametrize("max_depth", [0, 1, 3])
@pytest.mark.parametrize("rows", [0, 12_000])
def test_bundled_and_unbundled_trees_match(examples, max_depth, rows):
    bins, grad_hess = (array[:rows] for array in examples)
    settings = trees.BoostSettings(max_depth=max_depth)
    actual = trees.grow_tree(trees.FeatureBundles(bins), grad_hess, settings)
    expected = trees.grow_tree_from_histograms(
        lambda paths: trees.build_histograms(bins, grad_hess, paths), settings
    )
    split_fields = ["feature", "threshold", "left"]
    assert actual[split_fields].tolist() == expected[split_fields].tolist()
