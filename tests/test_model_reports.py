"""Test thresholds, explanations, drift and the backtest against reference implementations."""

from dataclasses import replace

import numpy as np
import pytest

from claimsieve.features.provider import provider_features
from claimsieve.models import queries
from claimsieve.models.classifiers import predict
from claimsieve.models.trees import BoostSettings
from claimsieve.reports.drift import feature_drift
from tests.samples import make_feature_table


def test_drift_metrics_are_null_when_one_input_is_empty(spark):
    table = make_feature_table(spark, np.array([[1.004], [3]]), [0, 1])
    empty = table.with_rows(table.rows.limit(0))
    assert feature_drift(table, empty).collect() == [
        ("x0", 2, 0, 2, None, 1, None, None, None)
    ]
