"""Detect claims for services that conflict with the patient's inpatient stay at another provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions.columns import all_present, or_zero
from claimsieve.operators.skew import salted_join
from claimsieve.schema import CLAIM_IDS
from claimsieve.storage import materialize

_STAY_KEY = ["BeneID", "Provider", "AdmissionDt", "DischargeDt"]
_PATIENT_DAY_KEY = ["BeneID", "ClaimStartDt"]


def find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Find claims that start strictly within the patient's inpatient stay at another provider.

    Each row has the count of such `stays` and details of the earliest, with ties broken by longest
    stay, then lowest provider ID. To avoid a many-to-many join with claims, stays are joined only
    to the patient's distinct claim start dates, and each claim then looks up that date's summary.
    """
    valid_claims = claims.filter(all_present([*_PATIENT_DAY_KEY, "Provider"])).select(
        "Admitted", *CLAIM_IDS, "ClaimStartDt", "InscClaimAmtReimbursed"
    )
    stays = claims.filter((F.col("Admitted") == 1) & all_present(_STAY_KEY)).select(
        *_STAY_KEY
    )
    start_date = F.col("ClaimStartDt")
    sort_key = F.struct(
        "AdmissionDt", -F.unix_date("DischargeDt"), "Provider", "DischargeDt"
    )
    provider_stays = materialize(
        salted_join(
            stays.distinct(),
            valid_claims.select(*_PATIENT_DAY_KEY).distinct(),
            ["BeneID"],
            "inner",
            stays,
        )
        .filter(
            (start_date > F.col("AdmissionDt")) & (start_date < F.col("DischargeDt"))
        )
        .groupBy(*_PATIENT_DAY_KEY, "Provider")
        .agg(F.count("*").alias("own"), F.min(sort_key).alias("stay"))
    )

    # The top two providers per patient and date suffice: at most one is the billing provider.
    rank = F.row_number().over(Window.partitionBy(*_PATIENT_DAY_KEY).orderBy("stay"))
    top_stays = provider_stays.withColumn("rank", rank).filter(F.col("rank") <= 2)
    daily_summary = materialize(
        top_stays.groupBy(*_PATIENT_DAY_KEY)
        .agg(F.min("stay").alias("first"), F.max("stay").alias("second"))
        .join(
            provider_stays.groupBy(*_PATIENT_DAY_KEY).agg(F.sum("own").alias("all")),
            _PATIENT_DAY_KEY,
        )
    )
    joined_df = salted_join(valid_claims, daily_summary, _PATIENT_DAY_KEY)
    joined_df = salted_join(
        joined_df,
        provider_stays.drop("stay"),
        [*_PATIENT_DAY_KEY, "Provider"],
        "left",
        valid_claims,
    )
    conflicting_stay = F.expr("if(first.Provider = Provider, second, first)")
    return joined_df.select(
        *valid_claims.columns,
        (F.col("all") - or_zero("own")).alias("stays"),
        conflicting_stay["Provider"].alias("stay_provider"),
        conflicting_stay["AdmissionDt"].alias("stay_admission"),
        conflicting_stay["DischargeDt"].alias("stay_discharge"),
    ).filter(F.col("stays") > 0)
