"""Inspect which features separate fraudulent from non-fraudulent providers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.table import FeatureTable
from claimsieve.functions.columns import population_stddev
from claimsieve.models.classifiers import fit_scaled_logistic
from claimsieve.models.scaling import Standardizer
from claimsieve.models.training_data import TrainingSet
from claimsieve.schema import LABEL


def profile_features_by_class(table: FeatureTable) -> DataFrame:
    """Compute summary statistics, per-class means and label correlation for each feature."""
    value = F.col("feature_value")
    label = F.col(LABEL)
    stddev_product = population_stddev(value) * population_stddev(label)
    return (
        table.long()
        .groupBy("feature")
        .agg(
            F.count_if(value != 0).alias("nonzero_rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            population_stddev(value).alias("std_dev"),
            F.avg(F.when(label == 1, value)).alias("mean_fraud"),
            F.avg(F.when(label == 0, value)).alias("mean_other"),
            F.try_divide(F.covar_pop(value, label), stddev_product).alias(
                "correlation"
            ),
        )
    )


def fit_logistic_coefficients(train: TrainingSet) -> DataFrame:
    """Fit a scaled, class-balanced logistic regression and return its coefficients and intercept.

    If only one class is present, the regression is skipped and all coefficients are null.
    """
    names = [*train.table.names, "intercept"]
    if min(train.sizes) > 0:
        scaler, logistic = fit_scaled_logistic(train).stages
        coefficients = [*logistic.coefficients.toArray(), logistic.intercept]
    else:
        scaler = Standardizer.fit(train.table)
        coefficients = [None] * len(names)
    means, stddevs = scaler.moments
    columns = {
        "feature": names,
        "mean": [*means, None],
        "std_dev": [*stddevs, None],
        "coefficient": pa.array(coefficients, pa.float64()),
    }
    return train.rows.sparkSession.createDataFrame(pa.table(columns))
