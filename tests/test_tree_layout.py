"""Test that tree inputs are reduced to few partitions for histogram building, keeping all rows."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier

from claimsieve.models import classifiers, training_data
from tests.samples import make_feature_table
from tests.support import settings


@pytest.fixture(scope="module")
def train(spark):
    values = np.arange(120.0)[:, None]
    with settings(spark, {training_data.PARTITIONS_SETTING: "12"}):
        return training_data.TrainingSet.of(
            make_feature_table(spark, values, values[:, 0] >= 100)
        )


def test_boosted_trees_train_on_fewer_partitions(train, monkeypatch):
    monkeypatch.setattr(GBTClassifier, "fit", lambda _, df: df)
    (fit_input_df,) = classifiers.fit_depthwise_boosting(train).stages
    assert (fit_input_df.rdd.getNumPartitions(), fit_input_df.count()) == (8, 120)


def test_decision_tree_trains_on_fewer_partitions(train, monkeypatch):
    monkeypatch.setattr(DecisionTreeClassifier, "fit", lambda _, df: df)
    (fit_input_df,) = classifiers.fit_tree(train).stages
    assert (fit_input_df.rdd.getNumPartitions(), fit_input_df.count()) == (8, 120)
