"""Test that packing feature rows reduces shuffle size and is lossless."""

from unittest.mock import Mock

import numpy as np
from pyspark.sql import functions as F

from claimsieve.features.table import FEATURES, FeatureTable
from claimsieve.models import training_data
from tests.samples import make_feature_table


def test_packed_numbers_round_trip(spark):
    integral_values = [0.0, 1.0, 255.0, 256.0, 2.0**53 + 2, 2.0**56 - 8, 2.0**56, 1e300]
    numbers = [
        *integral_values,
        -0.0,
        -3.0,
        0.1,
        5e-324,
        float("inf"),
        -float("inf"),
        float("nan"),
        None,
    ]
    arrays = [None, *([x, y, x] for x in numbers for y in numbers)]
    df = spark.createDataFrame(
        list(enumerate(arrays)), f"id int, {FEATURES} array<double>"
    )
    for count in (1, len(arrays)):
        table = FeatureTable(df.limit(count), ("a", "b", "c"))
        restored = table.unpack(table.packed_rows().repartition(2, "id")).collect()
        assert repr([array for _, array in sorted(restored)]) == repr(arrays[:count])


def test_holdout_split_shuffles_packed_rows(spark, monkeypatch):
    values = np.arange(2_000).reshape(20, 100)
    monkeypatch.setattr(
        training_data, "_deal", repartition_spy := Mock(wraps=training_data._deal)
    )
    split = training_data.HoldOut.of(make_feature_table(spark, values, [0, 1] * 10))
    assert (
        repartition_spy.call_args.args[0].agg(F.max(F.length(FEATURES))).first()[0]
        == 250
    )
    assert [
        row.features for row in split.rows.orderBy("Provider").collect()
    ] == values.tolist()
