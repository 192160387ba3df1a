"""Reference DuckDB SQL for the features, used in tests to validate the Spark results.

Each group feature is a plain window aggregate over fully joined claims, one window per grouping.
This is too slow for real data, but it defines the features independently of the Spark optimizations.
"""

from __future__ import annotations

from collections.abc import Iterable

from claimsieve.features import catalog
from claimsieve.operators.group_totals import GroupTotal
from claimsieve.schema import ANNUAL_AMOUNTS, CHRONIC_CONDITIONS, CLAIM_AMOUNTS

ALL_CLAIMS = """
    SELECT *, 1 AS Admitted FROM inpatient
    UNION ALL BY NAME
    SELECT *, 0 AS Admitted FROM outpatient"""

JOINED_CLAIMS = f"""
    SELECT c.*, b.* EXCLUDE (BeneID), l.* EXCLUDE (Provider)
    FROM ({ALL_CLAIMS}) c
    JOIN beneficiary b ON c.BeneID IS NOT DISTINCT FROM b.BeneID
    JOIN provider_labels l ON c.Provider IS NOT DISTINCT FROM l.Provider"""

# All claims form one batch unless `build_batched_features_sql` substitutes a batch expression.
_SINGLE_BATCH = "'all claims' AS batch"

MEASURED_CLAIMS = f"""
    SELECT *, {_SINGLE_BATCH},
        year(DOB)::INT AS DOB_Year,
        (ClaimEndDt - ClaimStartDt)::INT AS Claim_Duration,
        coalesce(DischargeDt - AdmissionDt, 0)::INT AS Admitted_Duration,
        (ClaimID IS NOT NULL)::INT AS {catalog.HAS_CLAIM_ID},
        (PotentialFraud IS NOT DISTINCT FROM 'Yes')::INT AS fraud,
        (RenalDiseaseIndicator IS NOT DISTINCT FROM 'Y')::INT AS renal
    FROM ({JOINED_CLAIMS})"""

AGED_CLAIMS = f"""
    SELECT * REPLACE (coalesce(DOD, latest) AS DOD),
        round((coalesce(DOD, latest) - DOB) / 365, 1) AS Bene_Age,
        (NOT coalesce(coalesce(DOD, latest) = latest, false))::INT AS Is_Alive
    FROM (SELECT *, max(DOD) OVER (PARTITION BY batch) AS latest FROM ({MEASURED_CLAIMS}))"""

_ID_COLUMNS = "ClaimID, BeneID, Provider"


def _window_sql(agg_expr: str, keys: Iterable[str]) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    window_spec = f"PARTITION BY batch, {', '.join(keys)}"
    return f"coalesce(if({keys_not_null}, {agg_expr} OVER ({window_spec}), 0), 0)"


def _window_sums_sql(totals: Iterable[GroupTotal]) -> str:
    return ", ".join(
        f"{_window_sql(f'sum({m})', keys)}::BIGINT AS {name}"
        for name, keys, m in totals
    )


def _fill_nulls_sql(columns: Iterable[str]) -> str:
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in columns)


def _per_claim_totals_sql(totals: Iterable[GroupTotal]) -> str:
    return f"SELECT {_ID_COLUMNS}, {_window_sums_sql(totals)} FROM ({MEASURED_CLAIMS})"


_BASE_COLUMNS = f"""{_ID_COLUMNS}, fraud AS PotentialFraud, {_fill_nulls_sql(CLAIM_AMOUNTS)},
    renal AS RenalDiseaseIndicator, {_fill_nulls_sql(CHRONIC_CONDITIONS + ANNUAL_AMOUNTS)},
    {_fill_nulls_sql(["Bene_Age", "Claim_Duration", "Admitted_Duration"])}"""

_DUMMIES = """
    (Gender IS DISTINCT FROM 2)::INT AS Gender_1,
    (Race IS NOT DISTINCT FROM 2)::INT AS Race_2,
    (Race IS NOT DISTINCT FROM 3)::INT AS Race_3,
    (Race IS NOT DISTINCT FROM 5)::INT AS Race_5,
    Admitted AS Admitted_1,
    Is_Alive AS Is_Alive_1"""

ENRICHED_CLAIMS = f"""
    SELECT {_ID_COLUMNS}, PotentialFraud, Admitted, InscClaimAmtReimbursed, DeductibleAmtPaid,
        ClaimStartDt, DOB, DOD, Bene_Age, DOB_Year, Claim_Duration, Admitted_Duration, Is_Alive
    FROM ({AGED_CLAIMS})"""

ENCODED_CLAIMS = f"SELECT {_BASE_COLUMNS}, {_DUMMIES} FROM ({AGED_CLAIMS})"

DUMMY_LEVELS = f"""
    SELECT column_name, level,
        if(level > min(level) OVER (PARTITION BY column_name), column_name || '_' || level, NULL)
            AS dummy_name,
        count(*) AS claims
    FROM (
        UNPIVOT (
            SELECT (Gender IS DISTINCT FROM 2)::INT AS Gender, Race, Admitted, Is_Alive
            FROM ({AGED_CLAIMS})
        ) ON COLUMNS(*) INTO NAME column_name VALUE level)
    GROUP BY column_name, level"""

_PROFILES = f"""
    SELECT batch, Provider,
        count(*) AS claims,
        coalesce(sum(InscClaimAmtReimbursed), 0)::BIGINT AS reimbursed,
        count(AttendingPhysician) + count(OperatingPhysician) + count(OtherPhysician)
            AS Prv_Tot_Att_Opr_Oth_Phys,
        count(DISTINCT ClmAdmitDiagnosisCode) AS PRV_Tot_Admit_DCodes,
        count(DISTINCT DiagnosisGroupCode) AS PRV_Tot_DGrpCodes,
        count(DISTINCT DOB_Year) AS PRV_Tot_Unq_DOB_Years,
        round(coalesce(sum(Bene_Age), 0), 1) AS PRV_Bene_Age_Sum,
        sum(renal)::BIGINT AS PRV_Tot_RKD_Patients,
        coalesce(sum(DeductibleAmtPaid), 0)::BIGINT AS PRV_CoPayment,
        coalesce(sum(IPAnnualReimbursementAmt), 0)::BIGINT AS PRV_IP_Annual_ReImb_Amt,
        coalesce(sum(IPAnnualDeductibleAmt), 0)::BIGINT AS PRV_IP_Annual_Ded_Amt,
        coalesce(sum(OPAnnualReimbursementAmt), 0)::BIGINT AS PRV_OP_Annual_ReImb_Amt,
        coalesce(sum(OPAnnualDeductibleAmt), 0)::BIGINT AS PRV_OP_Annual_Ded_Amt,
        sum(Admitted_Duration)::BIGINT AS PRV_Admit_Duration,
        coalesce(sum(Claim_Duration), 0)::BIGINT AS PRV_Claim_Duration
    FROM ({AGED_CLAIMS})
    WHERE Provider IS NOT NULL
    GROUP BY batch, Provider"""

PROVIDER_PROFILE = f"SELECT * EXCLUDE (batch) FROM ({_PROFILES})"

_TOTAL_WORKLOAD = "Att_Phy_tot_claims + Opr_Phy_tot_claims + Oth_Phy_tot_claims AS Att_Opr_Oth_Phy_Tot_Claims"
PHYSICIAN_CLAIM_COUNTS = (
    f"SELECT *, {_TOTAL_WORKLOAD} FROM ({_per_claim_totals_sql(catalog.WORKLOADS)})"
)
ENTITY_SUMS = _per_claim_totals_sql(catalog.ENTITY_SUMS)
PROCEDURE_SUMS = _per_claim_totals_sql(catalog.PROCEDURE_SUMS)
PROVIDER_KEY_COUNTS = _per_claim_totals_sql(catalog.PROVIDER_KEY_COUNTS)

_COUNT_PREFIX_REPLACEMENT = ("ClmCount_Provider_BeneID_", "Count_")
PATIENT_PHYSICIAN_COUNTS = _per_claim_totals_sql(
    catalog.PATIENT_PHYSICIAN_COUNTS
).replace(*_COUNT_PREFIX_REPLACEMENT)
PATIENT_CODE_COUNTS = _per_claim_totals_sql(catalog.PATIENT_CODE_COUNTS).replace(
    *_COUNT_PREFIX_REPLACEMENT
)

_SLOT_SUMS = [
    GroupTotal(f"Claim_DiagCode_{m}", ("slot", "code"), m) for m in catalog.MEASURES
]
DIAGNOSIS_SUMS = f"""
    SELECT {_ID_COLUMNS}, slot::INT AS slot, {_window_sums_sql(_SLOT_SUMS)}
    FROM (
        SELECT *, unnest(range(1, 11)) AS slot,
            unnest([{", ".join(catalog.DIAGNOSIS_PREFIXES)}]) AS code
        FROM ({MEASURED_CLAIMS}))"""

_CLAIM_FEATURES = f"""
    SELECT batch, {_BASE_COLUMNS}, {_window_sums_sql(catalog.WORKLOADS)}, {_TOTAL_WORKLOAD},
        {_fill_nulls_sql(catalog.PROVIDER_VALUES)}, {_DUMMIES},
        {", ".join(map(_window_sums_sql, catalog.BLOCKS.values()))}
    FROM ({AGED_CLAIMS}) LEFT JOIN ({_PROFILES}) USING (batch, Provider)"""

_BLOCK_NAMES = {
    block: catalog.names(totals) for block, totals in catalog.BLOCKS.items()
}
CLAIM_FEATURES_BY_BLOCK = f"""
    SELECT * EXCLUDE (batch, {", ".join(", ".join(names) for names in _BLOCK_NAMES.values())}),
        {", ".join(f"{' + '.join(names)} AS {b}_total" for b, names in _BLOCK_NAMES.items())}
    FROM ({_CLAIM_FEATURES})"""

# Amounts may include cents here, so the sums are not cast to BIGINT.
_SUMMED_FEATURES = f"""
    UNPIVOT (
        SELECT batch, Provider, PotentialFraud,
            round(sum(COLUMNS(* EXCLUDE (batch, {_ID_COLUMNS}, PotentialFraud))), 2)::DOUBLE
        FROM ({_CLAIM_FEATURES.replace("::BIGINT", "")})
        WHERE Provider IS NOT NULL AND batch IS NOT NULL
        GROUP BY batch, Provider, PotentialFraud
    ) ON COLUMNS(* EXCLUDE (batch, Provider, PotentialFraud))
    INTO NAME feature VALUE feature_value"""

PROVIDER_FEATURES = f"SELECT * EXCLUDE (batch) FROM ({_SUMMED_FEATURES})"


def build_batched_features_sql(batch_expr: str, batch_alias: str) -> str:
    """Build SQL that computes provider features for each non-null value of `batch_expr`."""
    features_sql = _SUMMED_FEATURES.replace(_SINGLE_BATCH, f"{batch_expr} AS batch")
    return f"SELECT * RENAME (batch AS {batch_alias}) FROM ({features_sql})"
