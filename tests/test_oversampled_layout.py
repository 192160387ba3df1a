"""Test that large oversampled datasets are fitted without repartitioning and yield the same model."""

from unittest.mock import Mock

import numpy as np
import pytest

from claimsieve.models import classifiers, training_data
from tests.samples import make_feature_table


def test_large_oversampled_dataset_is_not_repartitioned(spark, monkeypatch):
    values = np.random.default_rng(4).normal(size=(120, 4))
    train = training_data.TrainingSet.of(
        make_feature_table(spark, values[:, 1:], values.sum(1) > 2)
    )
    _, expected = classifiers.fit_oversampled_logistic(train).stages
    monkeypatch.setattr(classifiers, "MAX_MLLIB_LOGISTIC_ROWS", 100)
    monkeypatch.setattr(
        training_data, "_deal", repartition_spy := Mock(wraps=training_data._deal)
    )
    _, actual = classifiers.fit_oversampled_logistic(train).stages
    repartition_spy.assert_not_called()
    assert actual.intercept == pytest.approx(expected.intercept, abs=1e-3)
    assert actual.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray(), abs=1e-3
    )
