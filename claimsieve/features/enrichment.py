"""Join claims to beneficiaries and provider labels, and derive durations and ages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.features.catalog import HAS_CLAIM_ID
from claimsieve.functions.claims import age_in_tenths, claim_days, stay_days
from claimsieve.functions.columns import flag
from claimsieve.operators.skew import lookup_join, salted_join
from claimsieve.sources.tables import ClaimTables
from claimsieve.storage import materialize


def join_claims(tables: ClaimTables, how: str = "inner") -> DataFrame:
    """Join claims to beneficiaries and, if available, to provider labels.

    Joins are null-safe and compare string keys exactly. A claim produces one row per match, and
    unmatched claims are dropped by default.
    """
    joined = salted_join(tables.claims, tables.beneficiary, ["BeneID"], how)
    if tables.labels is None:
        return joined
    return salted_join(
        joined, tables.labels, ["Provider"], how, sample_from=tables.claims
    )


def claim_measures() -> dict[str, Column]:
    """Return expressions for claim duration, length of stay and the non-null claim ID flag."""
    return {
        "Claim_Duration": claim_days(),
        "Admitted_Duration": stay_days(),
        HAS_CLAIM_ID: flag(F.col("ClaimID").isNotNull()),
    }


def measured_claims(tables: ClaimTables) -> DataFrame:
    """Return joined claims with the row-level derived columns."""
    return join_claims(tables).withColumns(
        {"DOB_Year": F.year("DOB"), **claim_measures()}
    )


def with_age_columns(df: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Impute `DOD` and add `Bene_Age`, `age_tenths` and `Is_Alive` to joined claims or patients.

    Ages of living patients are computed as of the latest date of death among rows with the same
    `batch_keys` values. Despite its name, `Is_Alive` is 0 for living patients and for those who
    died on that date. It is 1 for earlier deaths, and for every row if the batch has no deaths.
    """
    deaths = df.filter(F.col("DOD").isNotNull())
    latest_deaths = deaths.groupBy(*batch_keys).agg(F.max("DOD").alias("latest_death"))
    if batch_keys:
        with_latest_death = lookup_join(
            df, materialize(latest_deaths), batch_keys, "left"
        )
    else:
        with_latest_death = df.withColumn("latest_death", latest_deaths.scalar())
    return (
        with_latest_death.withColumn("DOD", F.coalesce("DOD", "latest_death"))
        .withColumn("age_tenths", age_in_tenths(F.col("DOB"), F.col("DOD")))
        .withColumn("Bene_Age", F.col("age_tenths") / 10)
        .withColumn("Is_Alive", 1 - flag(F.col("DOD") == F.col("latest_death")))
        .drop("latest_death")
    )
