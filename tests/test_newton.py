"""Test that logistic regression on large datasets converges in a few passes at any feature scale."""

from functools import partial

import numpy as np
import pytest

from claimsieve.models import classifiers
from claimsieve.models.training_data import TrainingSet
from tests.samples import make_feature_table


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(5)
    base_features = rng.lognormal(size=(300, 3))
    labels = base_features[:, 0] - base_features[:, 1] + rng.normal(size=300) > 1
    values = np.column_stack(
        [base_features * [1, 1e3, 1e6], base_features[:, 0], np.zeros(300)]
    )
    values[0] *= 1e6
    return values, labels, TrainingSet.of(make_feature_table(spark, values, labels))


def test_newton_matches_mllib_on_scaled_and_weighted_rows(examples, monkeypatch):
    fit = partial(classifiers.fit_scaled_logistic, examples[-1])
    _, expected = fit().stages
    monkeypatch.setattr(classifiers, "MAX_MLLIB_LOGISTIC_ROWS", 100)
    _, actual = fit().stages
    assert actual.getFeaturesCol() == expected.getFeaturesCol()
    assert actual.intercept == pytest.approx(expected.intercept, abs=1e-3)
    assert actual.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray(), abs=1e-3
    )
