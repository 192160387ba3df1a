"""Labelled feature rows, partitioned and sorted for reproducible training."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.features.table import FEATURES, FeatureTable
from claimsieve.functions.columns import flag
from claimsieve.models.sampling import (
    SHUFFLE_POSITION,
    ROW_KEY,
    SEED,
    ClassSizes,
    stratified_fold_id,
    shuffle_classes,
)
from claimsieve.schema import LABEL
from claimsieve.storage import checkpoint

WEIGHT = "weight"

PARTITIONS_SETTING = "spark.claimsieve.trainingPartitions"

# Estimators make hundreds of short passes, so partitions must be large enough to amortize task
# overhead. Small datasets use smaller partitions to keep a few cores busy.
_ROWS_PER_PARTITION = 25_000
_ROWS_PER_SMALL_PARTITION = 4_000
_MAX_SMALL_PARTITIONS = 8

# Deep trees exceed _MAX_SMALL_PARTITIONS only when needed to limit memory per task.
_ROWS_PER_LARGE_PARTITION = 500_000

Unpack = Callable[[DataFrame], DataFrame]


def repartition_deterministically(
    rows: DataFrame,
    row_count: int,
    for_trees: bool = False,
    unpack: Unpack | None = None,
) -> DataFrame:
    """Repartition and sort rows by shuffle position, then checkpoint them.

    Seeded estimators sample per partition and in row order, so a deterministic layout makes them
    independent of input partitioning, cluster size and task retries. The partition count is
    derived from the row count, unless `spark.claimsieve.trainingPartitions` overrides it.
    Changing the count changes the samples, as changing the seed would. With `for_trees`, the
    layout matches `TrainingSet.in_large_partitions`, which saves each tree estimator a shuffle.
    If given, `unpack` is applied to the packed rows after repartitioning and sorting.
    """
    num_small_partitions = min(
        _MAX_SMALL_PARTITIONS, math.ceil(row_count / _ROWS_PER_SMALL_PARTITION)
    )
    default_partitions = max(
        2, num_small_partitions, math.ceil(row_count / _ROWS_PER_PARTITION)
    )
    if for_trees:
        default_partitions = min(default_partitions, _large_partition_count(row_count))
    num_partitions = int(
        rows.sparkSession.conf.get(PARTITIONS_SETTING, str(default_partitions))
    )
    return _deal(rows, num_partitions, unpack)


def _large_partition_count(row_count: int) -> int:
    return max(_MAX_SMALL_PARTITIONS, math.ceil(row_count / _ROWS_PER_LARGE_PARTITION))


def _deal(
    rows: DataFrame, num_partitions: int, unpack: Unpack | None = None
) -> DataFrame:
    partitioned_df = rows.repartition(
        num_partitions, SHUFFLE_POSITION
    ).sortWithinPartitions(SHUFFLE_POSITION, LABEL)
    return checkpoint(unpack(partitioned_df) if unpack else partitioned_df)


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with their labels and shuffle positions (`place`), plus the class sizes."""

    table: FeatureTable
    sizes: ClassSizes

    @classmethod
    def of(
        cls, table: FeatureTable, seed: int = SEED, for_trees: bool = False
    ) -> TrainingSet:
        """Build a training set from all rows of a feature table."""
        return HoldOut.of(table, 0, seed, for_trees).train

    @property
    def rows(self) -> DataFrame:
        """The training rows, with features in an array column."""
        return self.table.rows

    def require_rows(self) -> int:
        """Return the row count, raising `ValueError` if the training set is empty."""
        if sum(self.sizes) == 0:
            raise ValueError("There are no labelled provider rows to fit on")
        return sum(self.sizes)

    def vectors(self, weight: Column | None = None) -> DataFrame:
        """Return the label, feature vector and weight columns that MLlib estimators expect."""
        self.require_rows()
        features_metadata = {"ml_attr": {"num_attrs": len(self.table.names)}}
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        return self.rows.select(
            F.col(LABEL).cast("double").alias(LABEL, metadata=label_metadata),
            array_to_vector(FEATURES).alias(FEATURES, metadata=features_metadata),
            (F.lit(1.0) if weight is None else weight).alias(WEIGHT),
        )

    def in_large_partitions(self) -> TrainingSet:
        """Cap the partition count, unless `spark.claimsieve.trainingPartitions` is set.

        MLlib shuffles a histogram for every tree node and partition. Deep trees gain nodes as rows
        are added, so with fixed-size partitions the shuffle size is quadratic in the row count.
        """
        target_partitions = _large_partition_count(sum(self.sizes))
        has_override = (
            self.rows.sparkSession.conf.get(PARTITIONS_SETTING, None) is not None
        )
        if has_override or self.rows.rdd.getNumPartitions() <= target_partitions:
            return self
        partitioned_df = _deal(
            self.table.packed_rows(), target_partitions, self.table.unpack
        )
        return replace(self, table=self.table.with_rows(partitioned_df))

    def leave_out(self, fold_id: int, num_folds: int) -> tuple[TrainingSet, DataFrame]:
        """Return the training set and validation rows for one of `num_folds` stratified folds."""
        in_fold = stratified_fold_id(self.sizes, num_folds) == fold_id
        train_df = self.rows.filter(~in_fold)
        return TrainingSet(
            self.table.with_rows(train_df), ClassSizes.of(train_df)
        ), self.rows.filter(in_fold)


@dataclass(frozen=True)
class HoldOut:
    """A stratified train/test split: all rows with an `is_test` flag, and the training subset."""

    rows: DataFrame
    train: TrainingSet

    @classmethod
    def of(
        cls,
        table: FeatureTable,
        test_fraction: float = 0.2,
        seed: int = SEED,
        for_trees: bool = False,
    ) -> HoldOut:
        """Split a feature table, holding out the same rows as `sampling.split`."""
        packed_df = checkpoint(table.packed_rows())
        sizes = ClassSizes.of(packed_df)
        train_sizes = ClassSizes(
            *(
                size - test_size
                for size, test_size in zip(sizes, sizes.share(test_fraction))
            )
        )
        indexed_df = packed_df.join(shuffle_classes(packed_df, seed), list(ROW_KEY))
        is_test = F.col(SHUFFLE_POSITION) >= train_sizes.own_class()
        rows = repartition_deterministically(
            indexed_df, sum(sizes), for_trees, table.unpack
        )
        train = TrainingSet(table.with_rows(rows.filter(~is_test)), train_sizes)
        return cls(rows.withColumn("is_test", flag(is_test)), train)

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.filter(F.col("is_test") == 1)
