"""DuckDB reference queries that the tests use to validate the Spark batch jobs."""

from __future__ import annotations

from claimsieve.features.sql import PROVIDER_FEATURES, build_batched_features_sql

QUARTERLY_FEATURES = build_batched_features_sql(
    "date_trunc('quarter', ClaimStartDt)::DATE", "quarter_start"
)

FIRST_PROVIDERS = f"""
    SELECT * FROM ({PROVIDER_FEATURES})
    QUALIFY dense_rank() OVER (ORDER BY Provider, PotentialFraud) <= 5"""
