"""Summary profiles with one row per physician, patient, code or provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.features.catalog import CODE_KEYS, HAS_CLAIM_ID, MEASURES
from claimsieve.features.weighting import weighted_claim_sum, weighted_claims
from claimsieve.functions.claims import stay_days
from claimsieve.functions.columns import literal_array, sum_or_zero
from claimsieve.schema import PHYSICIAN_ROLES
from claimsieve.sources.tables import ClaimTables

_ROLE_COUNTS = dict(
    zip(("attending_claims", "operating_claims", "other_claims"), PHYSICIAN_ROLES)
)


def profile_physicians(tables: ClaimTables) -> DataFrame:
    """Summarize each physician's claims by role, providers, patients and fraud-labelled providers.

    A claim listing a physician in several roles counts in each role, but its amount is summed once.
    """
    physician = F.explode(F.array_distinct(F.array(*PHYSICIAN_ROLES)))
    fraud_provider = F.when(F.col("fraud_listings") > 0, F.col("Provider"))
    return (
        weighted_claims(tables)
        .withColumn("physician", physician)
        .filter(F.col("physician").isNotNull())
        .groupBy("physician")
        .agg(
            *(
                weighted_claim_sum(f"if({role} = physician, {HAS_CLAIM_ID}, 0)").alias(
                    name
                )
                for name, role in _ROLE_COUNTS.items()
            ),
            weighted_claim_sum("InscClaimAmtReimbursed").alias("reimbursed"),
            F.count_distinct("Provider").alias("providers"),
            F.count_distinct("BeneID").alias("patients"),
            F.count_distinct(fraud_provider).alias("fraud_providers"),
        )
    )


def patients(claims: DataFrame) -> DataFrame:
    """Return each patient's claim totals, provider count and top provider by reimbursement."""
    patient_claims = claims.filter(F.col("BeneID").isNotNull())
    provider_totals = patient_claims.groupBy("BeneID", "Provider").agg(
        F.count("*").alias("claims"),
        F.sum("Admitted").alias("admissions"),
        sum_or_zero("InscClaimAmtReimbursed").alias("reimbursed"),
        sum_or_zero(stay_days()).alias("stay_days"),
    )
    sort_key = F.struct((-F.col("reimbursed")).alias("negated"), "Provider")
    patient_totals = provider_totals.groupBy("BeneID").agg(
        *(
            F.sum(name).alias(name)
            for name in ("claims", "admissions", "reimbursed", "stay_days")
        ),
        F.count("Provider").alias("providers"),
        F.min(F.when(F.col("Provider").isNotNull(), sort_key)).alias("top"),
    )
    physician_counts = patient_claims.groupBy("BeneID").agg(
        F.count_distinct("AttendingPhysician").alias("attending_physicians")
    )
    return patient_totals.join(physician_counts, "BeneID").select(
        "BeneID",
        "claims",
        "admissions",
        "providers",
        "attending_physicians",
        "reimbursed",
        "stay_days",
        F.col("top.Provider").alias("top_provider"),
        (-F.col("top.negated")).alias("top_provider_reimbursed"),
    )


def codes(tables: ClaimTables) -> DataFrame:
    """Aggregate claim counts, amounts and days per code, separately for each code column (slot)."""
    return (
        weighted_claims(tables)
        .select("*", F.posexplode(F.array(*CODE_KEYS)).alias("slot", "code"))
        .filter(F.col("code").isNotNull())
        .groupBy("slot", "code")
        .agg(
            weighted_claim_sum("1").alias("claims"),
            F.expr("sum(persons * fraud_listings) AS fraud_claims"),
            F.count_distinct("Provider").alias("providers"),
            *(weighted_claim_sum(measure).alias(measure) for measure in MEASURES),
        )
        .withColumn("slot", F.get(literal_array(CODE_KEYS), F.col("slot")))
    )


def estimate_provider_cardinalities(
    claims: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate each provider's distinct patient, physician and code counts.

    HyperLogLog sketches of at most 2^`precision` registers avoid shuffling all distinct values.
    Estimates are nearly exact up to several hundred values, and within about 1% beyond that.
    """

    def estimate_distinct(column: str) -> Column:
        # Hash the values because sketches ignore empty strings. Unioning a sketch with itself makes
        # its estimate depend only on the set of values, not on insertion order.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        sketch = F.hll_sketch_agg(hashed, precision)
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return (
        claims.filter(F.col("Provider").isNotNull())
        .groupBy("Provider")
        .agg(
            F.count("*").alias("claims"),
            estimate_distinct("BeneID").alias("patients"),
            estimate_distinct("AttendingPhysician").alias("attending_physicians"),
            estimate_distinct("ClmAdmitDiagnosisCode").alias("admit_codes"),
            estimate_distinct("DiagnosisGroupCode").alias("group_codes"),
        )
    )
