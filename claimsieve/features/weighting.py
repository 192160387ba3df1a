"""Aggregations over joined claims that avoid materializing the join fan-out.

A claim that matches p beneficiary rows and m labels produces p x m joined rows. The joins are
null-safe, so null keys in dirty data make the output grow quadratically. When only totals are
needed, each claim stays a single row and carries its match counts as weights.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.features.enrichment import claim_measures, join_claims, with_age_columns
from claimsieve.functions.claims import fraud_flag
from claimsieve.functions.columns import quoted
from claimsieve.operators.skew import lookup_join, salted_join
from claimsieve.schema import ANNUAL_AMOUNTS
from claimsieve.sources.tables import ClaimTables
from claimsieve.storage import materialize


def weighted_claims(tables: ClaimTables) -> DataFrame:
    """Return claims matched by both joins, with `persons`, `listings` and `fraud_listings` counts.

    Annual amounts are summed over all matching beneficiary rows. If there is no labels table,
    `listings` is 1 for every provider.
    """
    claims_df = tables.claims.drop("persons", "listings", "fraud_listings")
    beneficiary_weights_df = compute_beneficiary_weights(tables.beneficiary)
    if tables.labels is None:
        joined_df = join_claims(ClaimTables(claims_df, beneficiary_weights_df))
        joined_df = joined_df.selectExpr("*", "1L AS listings", "0L AS fraud_listings")
    else:
        label_counts_df = tables.labels.groupBy("Provider").agg(
            F.count("*").alias("listings"), F.sum(fraud_flag()).alias("fraud_listings")
        )
        joined_df = join_claims(
            ClaimTables(claims_df, beneficiary_weights_df, label_counts_df)
        )
    return joined_df.withColumns(claim_measures())


def compute_beneficiary_weights(beneficiary_df: DataFrame) -> DataFrame:
    """Count the rows (`persons`) and sum the annual amounts for each `BeneID`."""
    return beneficiary_df.groupBy("BeneID").agg(
        F.count("*").alias("persons"),
        *(F.sum(name).alias(name) for name in ANNUAL_AMOUNTS),
    )


def join_label_counts(
    claims_df: DataFrame, labels_df: DataFrame | None, count_col: str = "listings"
) -> DataFrame:
    """Return the claims of labeled providers, with the provider's label count in `count_col`.

    The lookup table only holds providers whose label count is not 1. If it is small enough to
    broadcast, the claims are not shuffled, regardless of the total number of providers.
    """
    if labels_df is None:
        return claims_df.selectExpr("*", f"1L AS {count_col}")
    providers_df = labels_df.selectExpr("Provider", "1 AS listed").union(
        claims_df.selectExpr("Provider", "0")
    )
    counts_df = providers_df.groupBy("Provider").agg(F.sum("listed").alias(count_col))
    joined_df = salted_join(
        claims_df,
        materialize(counts_df.filter(f"{count_col} != 1")),
        ["Provider"],
        "left",
    )
    return joined_df.fillna(1, [count_col]).filter(f"{count_col} > 0")


def weighted_claim_sum(measure: str) -> Column:
    """Build a weighted sum of a SQL expression, equivalent to its sum over the joined claims."""
    weight = "listings" if measure in ANNUAL_AMOUNTS else "listings * persons"
    return F.expr(f"coalesce(sum({weight} * {measure}), 0)")


def get_patients_with_ages(
    claims_df: DataFrame, beneficiary_df: DataFrame, batch_keys: Sequence[str] = ()
) -> DataFrame:
    """Return beneficiary rows matching the weighted claims, with ages and joined claim counts."""
    claim_counts_df = claims_df.groupBy(*batch_keys, "BeneID").agg(
        F.expr("bigint(sum(listings)) AS joined_claims"),
        F.expr("bigint(sum(listings * Admitted)) AS joined_stays"),
    )
    patients_df = beneficiary_df.drop("joined_claims", "joined_stays")
    return with_age_columns(
        salted_join(patients_df, claim_counts_df, ["BeneID"]), batch_keys
    )


def aggregate_provider_sums(
    claims_df: DataFrame,
    patients_df: DataFrame,
    claim_exprs: Mapping[str, Column],
    patient_exprs: Mapping[str, Column],
    batch_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute each provider's joined-claim sums (not weighted by `listings`) and `birth_years`.

    A sum over all claim-patient pairs equals one side's sum times the other side's row count, so
    both sides are pre-aggregated before the join. Patients are also grouped by birth year.
    """
    group_keys = [*batch_keys, "Provider"]
    claim_sums_df = (
        claims_df.filter("Provider IS NOT NULL")
        .groupBy(*group_keys, "BeneID", "listings")
        .agg(F.count("*").alias("_visits"), *_build_sum_exprs(claim_exprs))
    )
    patient_sums_df = patients_df.groupBy(
        *batch_keys, "BeneID", F.year("DOB").alias("_born")
    ).agg(F.count("*").alias("_persons"), *_build_sum_exprs(patient_exprs))
    weight_cols = dict.fromkeys(claim_exprs, "_persons") | dict.fromkeys(
        patient_exprs, "_visits"
    )
    weighted_sums = (
        F.expr(f"coalesce(sum({weight_col} * {quoted(name)}), 0) AS {quoted(name)}")
        for name, weight_col in weight_cols.items()
    )
    return (
        lookup_join(claim_sums_df, patient_sums_df, [*batch_keys, "BeneID"])
        .groupBy(*group_keys)
        .agg(
            F.expr("max(listings) AS listings"),
            F.expr("bigint(size(collect_set(_born))) AS birth_years"),
            *weighted_sums,
        )
    )


def _build_sum_exprs(exprs: Mapping[str, Column]) -> list[Column]:
    return [F.sum(expr).alias(name) for name, expr in exprs.items()]
