"""Test that the drift report shuffles the values of two feature tables without the feature names."""

import re

import numpy as np

from claimsieve.reports.drift import feature_drift
from tests.samples import make_feature_table
from tests.support import get_executed_plan


def test_feature_name_is_not_a_shuffle_key(spark):
    values = np.arange(8.0).reshape(4, 2)
    train, upload = (
        make_feature_table(spark, matrix, [0] * 4)
        for matrix in (values, values + [0, 4])
    )
    drift_df = feature_drift(train, upload)
    assert not re.search(r"partitioning\(feature#", get_executed_plan(drift_df))
    actual = {
        row.feature: (row.above_range, row.ks_distance) for row in drift_df.collect()
    }
    assert actual == {"x0": (0, 0.0), "x1": (2, 0.5)}
