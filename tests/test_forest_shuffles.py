"""Test that a task growing subtrees for many trees receives each row once, not once per tree."""

import numpy as np

from claimsieve.models import forests
from claimsieve.models.binning import row_dtype
from claimsieve.models.gini import ForestSettings
from claimsieve.models.training_data import TrainingSet
from claimsieve.operators.vectors import decompress
from tests.samples import make_feature_table


def test_shuffle_size_is_bounded_by_task_count_not_tree_count(spark, monkeypatch):
    values = np.random.default_rng(1).normal(size=(200, 30))
    train = TrainingSet.of(make_feature_table(spark, values, values[:, 0] > 1))
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    shuffled_bytes = spark.sparkContext.accumulator(0)
    original_method = forests._TopLevels._deal

    def count_shuffled_bytes(*args):
        for batch in original_method(*args):
            shuffled_bytes.add(
                sum(len(decompress(part.as_py(), "u1")) for part in batch["part"])
            )
            yield batch

    monkeypatch.setattr(forests._TopLevels, "_deal", count_shuffled_bytes)
    forest = forests.grow_forest(train, ForestSettings(5 * num_tasks, 3, 2))
    assert all(tree["left"].any() for tree in forest.trees())
    assert 0 < shuffled_bytes.value <= num_tasks * len(values) * row_dtype(30).itemsize
