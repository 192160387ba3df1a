"""Billing reports for investigators: repeat billing, diagnosis concentration and peer costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import all_present, sum_or_zero
from claimsieve.operators.skew import lookup_join

MAIN_DIAGNOSIS = "ClmDiagnosisCode_1"
AMOUNT = "InscClaimAmtReimbursed"


def find_repeat_billing(claims: DataFrame) -> DataFrame:
    """Find groups of claims with the same provider, patient, physician and primary diagnosis.

    A group needs two distinct claim IDs, so duplicates and corrections of one claim do not qualify.
    """
    group_keys = ["Provider", "BeneID", "AttendingPhysician", MAIN_DIAGNOSIS]
    return (
        claims.filter(all_present(group_keys))
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("ClaimID").alias("distinct_claims"),
            F.count("*").alias("claim_rows"),
            sum_or_zero(AMOUNT).alias("reimbursed"),
            F.min("ClaimStartDt").alias("first_start"),
            F.max("ClaimStartDt").alias("last_start"),
        )
        .filter(F.col("distinct_claims") > 1)
    )


def top_diagnoses(claims: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each provider's most billed primary diagnoses, with provider and overall shares."""
    counts = (
        claims.filter(all_present(["Provider", MAIN_DIAGNOSIS]))
        .groupBy("Provider", MAIN_DIAGNOSIS)
        .agg(F.count("*").alias("claims"))
    )
    provider_totals = counts.groupBy("Provider").agg(
        F.sum("claims").alias("provider_claims")
    )
    code_totals = counts.groupBy(MAIN_DIAGNOSIS).agg(
        F.sum("claims").alias("code_claims")
    )
    # Spark also applies the row_number limit before the shuffle, so large providers cause no skew.
    rank_window = Window.partitionBy("Provider").orderBy(
        F.desc("claims"), MAIN_DIAGNOSIS
    )
    top_codes = counts.withColumn("code_rank", F.row_number().over(rank_window)).filter(
        F.col("code_rank") <= top_n
    )
    return lookup_join(
        top_codes.join(provider_totals, "Provider"), code_totals, [MAIN_DIAGNOSIS]
    ).select(
        "Provider",
        "code_rank",
        MAIN_DIAGNOSIS,
        "claims",
        (F.col("claims") / F.col("provider_claims")).alias("provider_share"),
        (F.col("code_claims") / counts.agg(F.sum("claims")).scalar()).alias(
            "overall_share"
        ),
    )


def peer_cost(claims: DataFrame) -> DataFrame:
    """Compare each provider's reimbursements with the amount expected from peer claims.

    A claim's peers are other providers' claims with the same primary diagnosis and care setting.
    The peer mean is derived from the group totals minus the provider's own, avoiding a self-join.
    """
    peer_keys = ["Admitted", MAIN_DIAGNOSIS]
    provider_totals = (
        claims.filter(all_present(["Provider", MAIN_DIAGNOSIS, AMOUNT]))
        .groupBy("Provider", *peer_keys)
        .agg(F.count("*").alias("own_claims"), F.sum(AMOUNT).alias("own_paid"))
    )
    group_totals = provider_totals.groupBy(*peer_keys).agg(
        F.sum("own_claims").alias("all_claims"), F.sum("own_paid").alias("all_paid")
    )
    peer_count = F.col("all_claims") - F.col("own_claims")
    peer_mean = (F.col("all_paid") - F.col("own_paid")) / peer_count
    expected = F.col("expected")
    return (
        lookup_join(provider_totals, group_totals, peer_keys)
        .filter(peer_count > 0)
        .groupBy("Provider")
        .agg(
            F.sum("own_claims").alias("compared_claims"),
            F.sum("own_paid").alias("reimbursed"),
            F.sum(F.col("own_claims") * peer_mean).alias("expected"),
        )
        .withColumn("cost_ratio", F.when(expected > 0, F.col("reimbursed") / expected))
    )


def amount_quantiles(claims: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the p50, p90 and p99 reimbursement per care setting and primary diagnosis.

    Each estimate is an observed amount with a relative rank error of at most 1/`accuracy`.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(AMOUNT, list(quantiles.values()), accuracy)
    return (
        claims.filter(all_present([MAIN_DIAGNOSIS, AMOUNT]))
        .groupBy("Admitted", MAIN_DIAGNOSIS)
        .agg(
            F.count("*").alias("claims"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
