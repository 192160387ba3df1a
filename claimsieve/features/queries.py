"""Claim-level features, computed from a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimsieve.features import catalog, encoding
from claimsieve.features.encoding import DERIVED_NUMERIC_COLUMNS, STANDARD_LEVELS
from claimsieve.features.enrichment import measured_claims, with_age_columns
from claimsieve.functions.columns import quoted
from claimsieve.operators.group_totals import GroupTotal
from claimsieve.schema import CLAIM_AMOUNTS, CLAIM_IDS, LABEL
from claimsieve.sources.tables import read_tables
from claimsieve.storage import scratch_path


def enriched_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with beneficiary data, provider label, age, durations and death flag."""
    return with_age_columns(_load_measured_claims(spark, data_dir)).select(
        *CLAIM_IDS,
        LABEL,
        "Admitted",
        *CLAIM_AMOUNTS,
        "ClaimStartDt",
        "DOB",
        "DOD",
        "Bene_Age",
        "DOB_Year",
        "Claim_Duration",
        "Admitted_Duration",
        "Is_Alive",
    )


def encoded_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode joined claims as non-null numeric flags, dummies, amounts, age and durations."""
    tables = read_tables(spark, data_dir)
    numeric_cols = encoding.get_numeric_input_columns(
        tables.claims, tables.beneficiary, tables.labels
    )
    encoded_df = encoding.encode(
        with_age_columns(measured_claims(tables)), numeric_cols, STANDARD_LEVELS
    )
    feature_cols = (
        *numeric_cols,
        *DERIVED_NUMERIC_COLUMNS,
        *encoding.build_dummy_columns(STANDARD_LEVELS),
    )
    return encoded_df.selectExpr(*CLAIM_IDS, LABEL, *map(quoted, feature_cols))


def dummy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this batch's category levels and dummy column names, saving them for later batches."""
    return encoding.save_levels(
        read_tables(spark, data_dir), scratch_path(spark, "levels")
    )


def _load_measured_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return measured_claims(read_tables(spark, data_dir))


def _shorten_count_names(counts: Sequence[GroupTotal]) -> list[GroupTotal]:
    """Name each count after its grouping keys, omitting the shared patient key prefix."""
    prefix_len = len(catalog.PATIENT_KEYS)
    return [
        count._replace(name="_".join(("Count", *count.keys[prefix_len:])))
        for count in counts
    ]
