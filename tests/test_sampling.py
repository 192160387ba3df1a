"""Tests for train/test splits, cross-validation folds, scaling and oversampling."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimsieve.features.table import FEATURES
from claimsieve.models import sampling
from claimsieve.models.inspection import profile_features_by_class
from claimsieve.models.sampling import ROW_KEY, ClassSizes
from claimsieve.models.scaling import Standardizer
from claimsieve.models.training_data import HoldOut, TrainingSet
from claimsieve.schema import LABEL
from tests.samples import make_feature_table

VALUES = np.random.default_rng(1).normal(size=(403, 4))
LABELS = np.arange(403) < 41


@pytest.fixture(scope="module")
def table(spark):
    return make_feature_table(spark, VALUES, LABELS)


@given(st.integers(0, 10**12), st.integers(0, 10**12))
@hypothesis_settings(database=None)
def test_holdout_is_20_percent_and_preserves_class_proportions(negatives, positives):
    sizes = ClassSizes(negatives, positives)
    test_sizes = sizes.share(0.2)
    assert sum(test_sizes) == -(-sum(sizes) // 5)
    assert 2 * abs(
        test_sizes.positives * sum(sizes) - sum(test_sizes) * positives
    ) <= sum(sizes)


def test_remainder_tie_is_broken_in_favor_of_class_0():
    assert ClassSizes(2, 2).share(0.2) == (1, 0)


def test_split_is_exact_random_and_reproducible(table):
    rows = sorted(sampling.split(table.rows).collect())
    assert Counter(row[1:4] for row in rows if row.is_test) == {
        (0, 362, 73): 73,
        (1, 41, 8): 8,
    }
    assert (
        abs(np.corrcoef([row.is_test for row in rows], range(len(rows)))[0, 1]) < 0.15
    )
    assert (
        sorted(sampling.split(table.rows.orderBy(F.rand(2)).repartition(5)).collect())
        == rows
    )
    assert sorted(sampling.split(table.rows, seed=1).collect()) != rows

    holdout = HoldOut.of(table)
    assert sorted(holdout.test.select(*ROW_KEY).collect()) == [
        r[:2] for r in rows if r.is_test
    ]
    assert holdout.train.sizes == ClassSizes.of(holdout.train.rows) == (289, 33)


def test_folds_are_balanced_per_class_and_overall(table):
    rows = sampling.assign_folds(table.rows).collect()
    for classes in ({0}, {1}, {0, 1}):
        sizes = Counter(row.fold for row in rows if row[LABEL] in classes)
        assert (
            set(sizes) == {0, 1, 2} and max(sizes.values()) - min(sizes.values()) <= 1
        )


def test_validation_folds_cover_each_training_row_once(table):
    train = HoldOut.of(table).train
    validation_rows = []
    for fold in range(3):
        fold_train, validation_df = train.leave_out(fold, 3)
        assert (
            fold_train.sizes.positives == 22
            and fold_train.rows.join(validation_df, "Provider").isEmpty()
        )
        validation_rows += validation_df.collect()
    assert sorted(validation_rows) == sorted(train.rows.collect())


def test_saved_scaler_applies_fitted_statistics_to_new_rows(spark, tmp_path):
    train_table = make_feature_table(
        spark, np.array([[1, 0.1], [3, 0.1]] * 7), [0] * 14
    )
    Standardizer.fit(train_table).save(f"{tmp_path}/scaler")
    new_table = make_feature_table(spark, np.array([[5, 9]]), [0])
    assert Standardizer.load(f"{tmp_path}/scaler").scale(new_table).rows.first()[
        FEATURES
    ] == [3, 0]


def test_constant_features_scale_to_zero_regardless_of_value(spark):
    constants = make_feature_table(
        spark, np.tile(np.arange(1, 200) / 7, (147, 1)), [1] * 147
    )
    constants = constants.with_rows(constants.rows.repartition(3))
    assert set(Standardizer.fit(constants).scale(constants).rows.first()[FEATURES]) == {
        0
    }
    profile_df = profile_features_by_class(constants).select(
        "std_dev", "mean_other", "correlation"
    )
    assert profile_df.distinct().collect() == [(0, None, None)]
