"""Batch job entry points that read a directory of Parquet tables and write to scratch space."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimsieve.features import provider
from claimsieve.features.encoding import STANDARD_LEVELS
from claimsieve.features.table import FeatureTable
from claimsieve.features.weighting import weighted_claim_sum, weighted_claims
from claimsieve.models.sampling import ROW_KEY
from claimsieve.sources.tables import read_tables
from claimsieve.storage import scratch_path

BACKTEST_CUTOFFS = (
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
    date(2025, 1, 1),
)


def first_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows of the feature table, ordered by key, in long format."""
    return (
        provider.provider_features(read_tables(spark, data_dir), STANDARD_LEVELS)
        .head()
        .long()
    )
