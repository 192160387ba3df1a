"""Standardise features to zero mean and unit population standard deviation."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.features.table import FEATURES, FeatureTable
from claimsieve.functions.columns import population_stddev, literal_array

SCALED = "scaled_features"


class Standardizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted standard scaler, as a pipeline stage that adds the `scaled_features` vector.

    Uses the population standard deviation, whereas MLlib's scaler uses the sample standard
    deviation. Features that were constant during fitting are scaled to 0.
    """

    means = Param(
        Params._dummy(), "means", "mean per feature", TypeConverters.toListFloat
    )
    deviations = Param(
        Params._dummy(),
        "deviations",
        "deviation per feature",
        TypeConverters.toListFloat,
    )

    @classmethod
    def fit(cls, table: FeatureTable) -> Standardizer:
        """Fit the scaler on all rows of a table in a single pass."""
        means = [0.0] * len(table.names)
        stddevs = [0.0] * len(table.names)
        moments_df = (
            table.rows.select(F.posexplode(FEATURES).alias("position", "value"))
            .groupBy("position")
            .agg(F.avg("value"), population_stddev("value"))
        )
        for position, mean, stddev in moments_df.collect():
            means[position], stddevs[position] = mean, stddev
        return cls()._set(means=means, deviations=stddevs)

    @property
    def moments(self) -> tuple[list[float], list[float]]:
        """The per-feature means and standard deviations."""
        return self.getOrDefault(self.means), self.getOrDefault(self.deviations)

    def scale(self, table: FeatureTable) -> FeatureTable:
        """Standardise a table with the same features that the scaler was fitted on."""
        return table.with_rows(
            table.rows.withColumn(FEATURES, self._scaled(F.col(FEATURES)))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = self._scaled(vector_to_array(F.col(FEATURES)))
        return dataset.withColumn(SCALED, array_to_vector(scaled))

    def _scaled(self, values: Column) -> Column:
        means, stddevs = map(literal_array, self.moments)
        centred = F.zip_with(values, means, lambda value, mean: value - mean)
        return F.zip_with(
            centred, stddevs, lambda x, std: F.when(std > 0, x / std).otherwise(0.0)
        )
