"""Test that random forest histograms are built from few partitions without dropping rows."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from claimsieve.models.classifiers import fit_forest
from claimsieve.models.training_data import PARTITIONS_SETTING, TrainingSet
from tests.samples import make_feature_table
from tests.support import settings


@pytest.mark.parametrize(
    "chosen, partitions", [({}, 8), ({PARTITIONS_SETTING: "12"}, 12)]
)
def test_forest_limits_partition_count_unless_overridden(
    spark, monkeypatch, chosen, partitions
):
    values = np.arange(120.0)[:, None]
    with settings(spark, {PARTITIONS_SETTING: "12"}):
        train = TrainingSet.of(make_feature_table(spark, values, values[:, 0] >= 100))
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda _, df: df)
    with settings(spark, chosen):
        (fit_input_df,) = fit_forest(train).stages
    assert (fit_input_df.rdd.getNumPartitions(), fit_input_df.count()) == (
        partitions,
        120,
    )
