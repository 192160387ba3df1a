"""Class sizes, class weights, and exact stratified splits and folds of provider rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.claims import fraud_flag
from claimsieve.functions.columns import flag
from claimsieve.operators.ranking import running_sums
from claimsieve.operators.skew import lookup_join
from claimsieve.schema import LABEL
from claimsieve.sources.tables import ClaimTables
from claimsieve.storage import checkpoint

SEED = 42
ROW_KEY = ("Provider", LABEL)

# A row's zero-based position in the seeded random order of its class.
SHUFFLE_POSITION = "place"


class ClassSizes(NamedTuple):
    """Row counts for class 0 and class 1."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassSizes:
        """Count the rows in each class of a labelled DataFrame."""
        return cls(
            *df.selectExpr(f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)").first()
        )

    @property
    def minority(self) -> int:
        """The minority class label; class 1 on a tie."""
        return int(self.positives <= self.negatives)

    @property
    def negatives_per_positive(self) -> float:
        """The negative-to-positive ratio, which is the class-1 weight that balances the classes."""
        return self.negatives / max(self.positives, 1)

    def own_class(self) -> Column:
        """Return the size of each row's class."""
        return by_class(*self).cast("bigint")

    def balanced_weight(self) -> Column:
        """Return row weights that average 1 and give both classes the same total weight."""
        return by_class(*(sum(self) / (2 * max(size, 1)) for size in self))

    def share(self, fraction: float) -> ClassSizes:
        """Return the class sizes for a stratified sample of `fraction` of the rows.

        The sample size is rounded up and allocated by the largest remainder method.
        """
        row_count = sum(self)
        sample_size = math.ceil(row_count * Fraction(str(fraction)))
        positives, remainder = divmod(sample_size * self.positives, max(row_count, 1))
        positives += 2 * remainder > row_count
        return ClassSizes(sample_size - positives, positives)


def by_class(for_negatives: float, for_positives: float) -> Column:
    """Select one of two values based on each row's label."""
    return F.when(F.col(LABEL) == 1, for_positives).otherwise(for_negatives)


def provider_rows(tables: ClaimTables) -> DataFrame:
    """Return the keys of the provider feature table without computing any features."""
    beneficiaries_df = tables.beneficiary.select("BeneID").distinct()
    patients_df = tables.claims.select("Provider", "BeneID").distinct()
    providers_df = (
        lookup_join(patients_df, beneficiaries_df, ["BeneID"], "left_semi")
        .select("Provider")
        .distinct()
    )
    labels_df = tables.labels.select("Provider", fraud_flag().alias(LABEL)).distinct()
    return checkpoint(labels_df.join(providers_df, "Provider"))


def class_distribution(df: DataFrame) -> DataFrame:
    """Return the row count, proportion, imbalance ratio and size rank of each non-empty class."""
    sizes_df = df.selectExpr(
        f"array(count_if({LABEL} = 0), count_if({LABEL} = 1)) AS sizes"
    )
    class_size = F.col("providers")
    other_size = F.get("sizes", 1 - F.col(LABEL))
    is_majority = (class_size > other_size) | (
        (class_size == other_size) & (F.col(LABEL) == 0)
    )
    return (
        sizes_df.select("sizes", F.posexplode("sizes").alias(LABEL, "providers"))
        .filter(class_size > 0)
        .select(
            LABEL,
            "providers",
            (class_size / (class_size + other_size)).alias("share"),
            (other_size / class_size).alias("imbalance"),
            (2 - flag(is_majority)).alias("size_rank"),
        )
    )


def with_weights(
    df: DataFrame,
    class_weights: Sequence[int] = (1, 10, 20),
    multipliers: Sequence[int] = (1, 2),
) -> DataFrame:
    """Add `balanced_weight`, plus a column upweighting class 1 per class weight and multiplier."""
    sizes = ClassSizes.of(df)
    weight_cols = {
        f"weight_{weight}_{multiplier}": by_class(
            1.0, weight * multiplier * sizes.negatives_per_positive
        )
        for weight, multiplier in product(class_weights, multipliers)
    }
    return df.withColumns({"balanced_weight": sizes.balanced_weight(), **weight_cols})


def shuffle_classes(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the row keys with `place`, their random position within each class.

    The order depends only on the set of keys and the seed.
    """
    keys_df = df.select(*ROW_KEY, F.xxhash64(F.lit(seed), *ROW_KEY).alias("draw"))
    ranked_df = running_sums(
        keys_df, [LABEL], ["draw", "Provider"], {SHUFFLE_POSITION: F.lit(1)}
    )
    return ranked_df.select(
        *ROW_KEY, (F.col(SHUFFLE_POSITION) - 1).alias(SHUFFLE_POSITION)
    )


def split(df: DataFrame, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Return the row keys with `is_test` from a random split with exact counts per class."""
    sizes = ClassSizes.of(df)
    test_size = sizes.share(test_fraction).own_class()
    return shuffle_classes(df, seed).select(
        *ROW_KEY,
        sizes.own_class().alias("class_rows"),
        test_size.alias("class_test_rows"),
        flag(F.col(SHUFFLE_POSITION) >= sizes.own_class() - test_size).alias("is_test"),
    )


def stratified_fold_id(sizes: ClassSizes, num_folds: int) -> Column:
    """Assign folds round-robin by shuffle position, with class 1 continuing after class 0."""
    return ((F.col(SHUFFLE_POSITION) + by_class(0, sizes.negatives)) % num_folds).cast(
        "int"
    )


def assign_folds(df: DataFrame, num_folds: int = 3, seed: int = SEED) -> DataFrame:
    """Return the row keys with a random stratified `fold`.

    Fold sizes differ by at most 1, both per class and overall.
    """
    sizes = ClassSizes.of(df)
    return shuffle_classes(df, seed).select(
        *ROW_KEY,
        sizes.own_class().alias("class_rows"),
        stratified_fold_id(sizes, num_folds).alias("fold"),
    )
