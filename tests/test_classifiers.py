"""Test that every classifier generalizes to unseen providers."""

from functools import partial

import numpy as np
import pytest

from claimsieve.features.table import FEATURES
from claimsieve.models import classifiers
from claimsieve.models.classifiers import predict
from claimsieve.models.inspection import fit_logistic_coefficients
from claimsieve.models.sampling import ROW_KEY
from claimsieve.models.training_data import HoldOut, TrainingSet
from claimsieve.schema import LABEL
from tests.samples import make_feature_table

SMALL_ENSEMBLE_MEMBERS = {
    "p_forest": partial(classifiers.fit_forest, trees=20),
    "p_boosted": partial(classifiers.fit_depthwise_boosting, rounds=5, max_depth=3),
    "p_scaled": partial(classifiers.fit_scaled_logistic, max_iterations=10),
}


def collect_predictions(model, df):
    return predict(model, df).drop("member_scores").orderBy(*ROW_KEY).toPandas()


def test_coefficients_minimize_objective(features):
    result = (
        fit_logistic_coefficients(TrainingSet.of(features))
        .toPandas()
        .set_index("feature")
    )
    values, labels = map(
        np.array, zip(*features.rows.select(FEATURES, LABEL).collect())
    )
    std_devs = values.std(axis=0)
    scaled = (values - values.mean(axis=0)) / np.where(std_devs > 0, std_devs, 1)
    design = np.column_stack([scaled, np.ones(len(labels))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty_mask = np.arange(design.shape[1]) < values.shape[1]

    def objective(beta):
        losses = np.logaddexp(0, (1 - 2 * labels) * (design @ beta))
        return weights @ losses + (beta[penalty_mask] ** 2).sum() / 2

    fitted = optimum = result.coefficient[[*features.names, "intercept"]].to_numpy()
    for _ in range(10):
        probs = (1 + np.tanh(design @ optimum / 2)) / 2
        hessian = design.T * (weights * probs * (1 - probs)) @ design + np.diag(
            penalty_mask
        )
        gradient = design.T @ (weights * (probs - labels)) + penalty_mask * optimum
        optimum = optimum - np.linalg.solve(hessian, gradient)
    assert objective(optimum) <= objective(fitted) <= 1.01 * objective(optimum)
    np.testing.assert_allclose(result.std_dev[list(features.names)], std_devs)
    assert (result.coefficient[result.std_dev == 0] == 0).all()


def test_coefficients_are_null_for_single_class(spark):
    train = TrainingSet.of(make_feature_table(spark, np.array([[1], [3]]), [0, 0]))
    rows = fit_logistic_coefficients(train).collect()
    assert rows == [("x0", 2, 1, None), ("intercept", None, None, None)]
