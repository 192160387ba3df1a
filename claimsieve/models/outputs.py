"""Output columns shared by all fitted models."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import flag


def as_model_output(df: DataFrame, probability: Column) -> DataFrame:
    """Add `probability` and `prediction` from a class-1 probability. Exactly 0.5 predicts 0."""
    return df.withColumns(
        {
            "probability": array_to_vector(F.array(1 - probability, probability)),
            "prediction": flag(probability > 0.5).cast("double"),
        }
    )
