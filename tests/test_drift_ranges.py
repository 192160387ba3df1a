"""Test that the drift report stays exact while ranking only a few values per feature and range."""

from unittest.mock import Mock

import numpy as np
import pytest

from claimsieve.reports import drift
from tests.samples import make_feature_table


@pytest.mark.parametrize("rows_per_range", [100, 10_000])
def test_drift_metrics_are_exact_with_few_ranked_values(
    spark, monkeypatch, rows_per_range
):
    rng = np.random.default_rng(6)
    baseline = (rng.normal(size=(400, 6)) * [9, 9, 9, 9, 0.01, 0]).round(2)
    current = (
        rng.normal(size=(250, 6)) * [30, 2, 9, 9, 0.02, 0] + [0, 0, 99, -99, 0, 0]
    ).round(2)
    monkeypatch.setattr(drift, "_ROWS_PER_RANGE", rows_per_range)
    monkeypatch.setattr(
        drift, "running_sums", running_sums_spy := Mock(wraps=drift.running_sums)
    )
    report = drift.feature_drift(
        *(
            make_feature_table(spark, matrix, [0] * len(matrix))
            for matrix in (baseline, current)
        )
    )
    for row, baseline_col, current_col in zip(
        sorted(report.collect()), baseline.T, current.T, strict=True
    ):
        cdf_diffs = [
            np.mean(baseline_col <= value) - np.mean(current_col <= value)
            for value in (*baseline_col, *current_col)
        ]
        assert row.ks_distance == pytest.approx(np.abs(cdf_diffs).max(), abs=1e-12)
        assert row.below_range == sum(current_col < baseline_col.min())
        assert row.above_range == sum(current_col > baseline_col.max())
    assert running_sums_spy.call_args.args[0].count() < 250
