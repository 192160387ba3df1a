"""Encode joined claims as non-null numeric features: binary flags and dummy variables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from claimsieve.features.weighting import get_patients_with_ages, weighted_claims
from claimsieve.functions.claims import fraud_flag, gender_flag, renal_flag
from claimsieve.functions.columns import flag
from claimsieve.schema import AREA_AND_COVERAGE, LABEL
from claimsieve.sources.tables import ClaimTables
from claimsieve.storage import materialize, write_table

# Levels of each categorical column. The lowest is the reference level and has no dummy column.
Levels = Mapping[str, Sequence[int]]

STANDARD_LEVELS: Levels = {
    "Gender": [0, 1],
    "Race": [1, 2, 3, 5],
    "Admitted": [0, 1],
    "Is_Alive": [0, 1],
}
CATEGORIES = tuple(STANDARD_LEVELS)
PATIENT_CATEGORIES = ("Gender", "Race", "Is_Alive")
DERIVED_NUMERIC_COLUMNS = ("Bene_Age", "Claim_Duration", "Admitted_Duration")
MAX_LEVELS = 1_000


def get_numeric_input_columns(*dfs: DataFrame | None) -> list[str]:
    """Return the input columns used directly as features, in schema order.

    These are the amounts, the renal flag and any extra numeric columns in the inputs.
    """
    return [
        field.name
        for df in dfs
        if df is not None
        for field in df.schema
        if field.name == "RenalDiseaseIndicator"
        or isinstance(field.dataType, NumericType)
        if field.name not in CATEGORIES + AREA_AND_COVERAGE
    ]


def count_levels(patients: DataFrame) -> DataFrame:
    """Count claims per category level from the output of `get_patients_with_ages`.

    Each row includes the level's dummy column name, which is null for the lowest level.
    """
    claim_count = F.col("joined_claims")
    inpatient_count = F.col("joined_stays")
    level_specs = [
        *((name, _encode_category(name), claim_count) for name in PATIENT_CATEGORIES),
        ("Admitted", F.lit(0), claim_count - inpatient_count),
        ("Admitted", F.lit(1), inpatient_count),
    ]
    level_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            level.alias("level"),
            count.alias("claims"),
        )
        for name, level, count in level_specs
    )
    counts = materialize(
        patients.select(F.inline(F.array(*level_structs)))
        .filter(F.col("level").isNotNull() & (F.col("claims") > 0))
        .groupBy("column_name", "level")
        .agg(F.sum("claims").alias("claims"))
    )
    reference_levels = counts.groupBy("column_name").agg(F.min("level").alias("lowest"))
    dummy_name = F.when(
        F.col("level") > F.col("lowest"), F.concat_ws("_", "column_name", "level")
    )
    return counts.join(reference_levels, "column_name").select(
        "column_name", "level", dummy_name.alias("dummy_name"), "claims"
    )


def count_batch_levels(tables: ClaimTables) -> DataFrame:
    """Count a batch's claims per category level using `count_levels`."""
    return count_levels(
        get_patients_with_ages(weighted_claims(tables), tables.beneficiary)
    )


def collect_levels(counts: DataFrame) -> Levels:
    """Collect the levels from `count_levels` output, raising if there are over `MAX_LEVELS`."""
    rows = counts.select("column_name", "level").take(MAX_LEVELS + 1)
    if len(rows) > MAX_LEVELS:
        raise ValueError(
            f"The categories have over {MAX_LEVELS} levels; supply those to encode"
        )
    return {
        name: sorted(row.level for row in rows if row.column_name == name)
        for name in CATEGORIES
    }


def save_levels(tables: ClaimTables, folder: str) -> DataFrame:
    """Write a batch's level counts for `load_levels` and return the written table."""
    return write_table(count_batch_levels(tables), f"{folder}/levels")


def load_levels(spark: SparkSession, folder: str) -> Levels:
    """Load the levels written by `save_levels` to encode a later batch consistently."""
    return collect_levels(spark.read.parquet(f"{folder}/levels"))


def build_dummy_columns(
    levels: Levels, categories: Sequence[str] = CATEGORIES
) -> dict[str, Column]:
    """Build 0/1 dummies, dropping each category's lowest level. Unseen levels encode as zeros."""
    return {
        f"{name}_{level}": flag(_encode_category(name) == level)
        for name in categories
        for level in sorted(levels[name])[1:]
    }


def infer_levels_from_dummies(feature_names: Sequence[str]) -> Levels:
    """Infer category levels from dummy column names, for features without level metadata.

    The dropped reference level cannot be recovered from the names. Any value below the remaining
    levels produces the same encoding, so a placeholder is used.
    """
    levels = {}
    for category in CATEGORIES:
        matches = (
            re.fullmatch(rf"{category}_(-?[0-9]+)", name) for name in feature_names
        )
        dummy_levels = sorted(int(match[1]) for match in matches if match)
        levels[category] = [dummy_levels[0] - 1, *dummy_levels] if dummy_levels else []
    return levels


def encode(
    claims_with_ages: DataFrame, numeric_cols: Sequence[str], levels: Levels
) -> DataFrame:
    """Encode string flags, add dummies, and zero-fill null `numeric_cols`, ages and durations."""
    encoded_cols = {
        "RenalDiseaseIndicator": renal_flag(),
        **build_dummy_columns(levels),
    }
    if LABEL in claims_with_ages.columns:
        encoded_cols[LABEL] = fraud_flag()
    return claims_with_ages.withColumns(encoded_cols).fillna(
        0, [*numeric_cols, *DERIVED_NUMERIC_COLUMNS]
    )


def _encode_category(category: str) -> Column:
    return gender_flag() if category == "Gender" else F.col(category).cast("int")
