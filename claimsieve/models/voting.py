"""Combine the predictions of any number of models by majority vote."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.features.table import FEATURES, FeatureTable
from claimsieve.functions.columns import flag, literal_array, quoted
from claimsieve.models.classifiers import fraud_probability
from claimsieve.models.store import SavedModel


def majority_vote_columns(votes: Column, model_count: int) -> dict[str, Column]:
    """Return `Fraud_Flag` (1 if at least half of the models predict fraud) and `Model_Count`."""
    return {
        "Fraud_Flag": flag(2 * votes >= model_count),
        "Model_Count": F.lit(model_count),
    }


def with_run_timestamp(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add a constant `Run_Timestamp` column from `run_time`, defaulting to the current time."""
    timestamp = run_time or datetime.now()
    return df.withColumn("Run_Timestamp", F.lit(f"{timestamp:%Y-%m-%d %H:%M:%S}"))


def vote(
    table: FeatureTable,
    models: Mapping[str, SavedModel],
    probability_models: Collection[str] = (),
) -> DataFrame:
    """Return the table's keys with one `<name>_flag` per model and the majority vote columns.

    Features are selected by name for each model. Models in `probability_models` also output
    `<name>_probability`. Requires no shuffle and supports streaming DataFrames.
    """
    df = table.rows.withColumnRenamed(FEATURES, "_values")
    for name, model in models.items():
        values = F.col("_values")
        if model.feature_names != table.names:
            feature_indices = literal_array(table.positions(model.feature_names))
            values = F.transform(feature_indices, lambda index: F.col("_values")[index])
        scored_df = model.pipeline.transform(
            df.withColumn(FEATURES, array_to_vector(values))
        )
        flag_column = F.col("prediction").cast("int").alias(f"{name}_flag")
        probability_columns = (
            [fraud_probability().alias(f"{name}_probability")]
            if name in probability_models
            else []
        )
        df = scored_df.select(
            *map(quoted, df.columns), *probability_columns, flag_column
        )
    votes = sum(F.col(quoted(f"{name}_flag")) for name in models)
    return df.drop("_values").withColumns(majority_vote_columns(votes, len(models)))
