"""Definitions and names of the group aggregate features.

The claim-level and the provider-level plans are both built from these definitions. Saved models
and exported files reference features by name, so the names must not change.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import product

from claimsieve.operators.group_totals import Grouping, GroupTotal
from claimsieve.schema import (
    ANNUAL_AMOUNTS,
    CLAIM_AMOUNTS,
    DIAGNOSIS_SLOTS,
    PROCEDURE_SLOTS,
)

MEASURES = (*CLAIM_AMOUNTS, *ANNUAL_AMOUNTS, "Admitted_Duration", "Claim_Duration")
MAIN_PROCEDURE_SLOTS = PROCEDURE_SLOTS[:3]

# Indicator summed for every claim count: 1 if the claim ID is non-null, otherwise 0.
HAS_CLAIM_ID = "has_claim_id"

# Grouping keys shared across providers, mapped to their feature name prefixes.
ENTITY_PREFIXES = {
    "BeneID": "BENE",
    "AttendingPhysician": "ATT_PHY",
    "OperatingPhysician": "OPT_PHY",
    "OtherPhysician": "OTH_PHY",
    "ClmAdmitDiagnosisCode": "Claim_Admit_Diag_Code",
    "DiagnosisGroupCode": "Diag_GCode",
}
DIAGNOSIS_PREFIXES = {
    key: f"Claim_DiagCode{i}" for i, key in enumerate(DIAGNOSIS_SLOTS, 1)
}
PROCEDURE_PREFIXES = {
    key: f"Claim_ProcCode{i}" for i, key in enumerate(MAIN_PROCEDURE_SLOTS, 1)
}
SHARED_KEYS = (*ENTITY_PREFIXES, *DIAGNOSIS_PREFIXES, *PROCEDURE_PREFIXES)
CODE_KEYS = (
    "ClmAdmitDiagnosisCode",
    "DiagnosisGroupCode",
    *DIAGNOSIS_SLOTS,
    *MAIN_PROCEDURE_SLOTS,
)

# Claim counts per physician in each role, and the sum of the three counts.
WORKLOADS = (
    GroupTotal("Att_Phy_tot_claims", ("AttendingPhysician",), HAS_CLAIM_ID),
    GroupTotal("Opr_Phy_tot_claims", ("OperatingPhysician",), HAS_CLAIM_ID),
    GroupTotal("Oth_Phy_tot_claims", ("OtherPhysician",), HAS_CLAIM_ID),
)
TOTAL_WORKLOAD = "Att_Opr_Oth_Phy_Tot_Claims"

# Names of the provider-level aggregates, with their source columns.
FILLED_PHYSICIAN_SLOTS = "Prv_Tot_Att_Opr_Oth_Phys"
DISTINCT_CODES = {
    "PRV_Tot_Admit_DCodes": "ClmAdmitDiagnosisCode",
    "PRV_Tot_DGrpCodes": "DiagnosisGroupCode",
}
DISTINCT_BIRTH_YEARS = "PRV_Tot_Unq_DOB_Years"
AGE_SUM = "PRV_Bene_Age_Sum"
PROVIDER_SUMS = {
    "PRV_Tot_RKD_Patients": "RenalDiseaseIndicator",
    "PRV_CoPayment": "DeductibleAmtPaid",
    "PRV_IP_Annual_ReImb_Amt": "IPAnnualReimbursementAmt",
    "PRV_IP_Annual_Ded_Amt": "IPAnnualDeductibleAmt",
    "PRV_OP_Annual_ReImb_Amt": "OPAnnualReimbursementAmt",
    "PRV_OP_Annual_Ded_Amt": "OPAnnualDeductibleAmt",
    "PRV_Admit_Duration": "Admitted_Duration",
    "PRV_Claim_Duration": "Claim_Duration",
}
PROVIDER_VALUES = (
    FILLED_PHYSICIAN_SLOTS,
    *DISTINCT_CODES,
    DISTINCT_BIRTH_YEARS,
    AGE_SUM,
    *PROVIDER_SUMS,
)


def names(specs: Iterable[GroupTotal]) -> list[str]:
    """Return the feature names of the given aggregation specs."""
    return [spec.name for spec in specs]


def _make_sum_specs(prefixes: Mapping[str, str]) -> tuple[GroupTotal, ...]:
    return tuple(
        GroupTotal(f"{prefixes[key]}_{measure}", (key,), measure)
        for key, measure in product(prefixes, MEASURES)
    )


def _make_count_specs(
    base_keys: Grouping, key_combinations: Iterable[Iterable[str | None]]
) -> tuple[GroupTotal, ...]:
    groupings = (
        (*base_keys, *filter(None, extra_keys)) for extra_keys in key_combinations
    )
    return tuple(
        GroupTotal("_".join(("ClmCount", *keys)), keys, HAS_CLAIM_ID)
        for keys in groupings
    )


# Composite key of a provider-patient pair.
PATIENT_KEYS = ("Provider", "BeneID")

# Physician roles and code slots, ordered to match the count columns.
_PHYSICIAN_ROLES = ("AttendingPhysician", "OtherPhysician", "OperatingPhysician")
_CODE_SLOTS = (*MAIN_PROCEDURE_SLOTS, *DIAGNOSIS_SLOTS)

ENTITY_SUMS = _make_sum_specs(ENTITY_PREFIXES)
DIAGNOSIS_SUMS = _make_sum_specs(DIAGNOSIS_PREFIXES)
PROCEDURE_SUMS = _make_sum_specs(PROCEDURE_PREFIXES)
SHARED_SUMS = ENTITY_SUMS + DIAGNOSIS_SUMS + PROCEDURE_SUMS

PROVIDER_KEY_COUNTS = _make_count_specs(
    ("Provider",),
    product((None, "BeneID", *_PHYSICIAN_ROLES, "ClmAdmitDiagnosisCode", *_CODE_SLOTS)),
)
PATIENT_PHYSICIAN_COUNTS = _make_count_specs(
    PATIENT_KEYS, product(_PHYSICIAN_ROLES, (None, *_CODE_SLOTS))
)
PATIENT_CODE_COUNTS = _make_count_specs(
    PATIENT_KEYS,
    (*product(_CODE_SLOTS), *product(DIAGNOSIS_SLOTS, MAIN_PROCEDURE_SLOTS)),
)
PATIENT_COUNTS = PATIENT_PHYSICIAN_COUNTS + PATIENT_CODE_COUNTS

BLOCKS = {
    "entity_sums": ENTITY_SUMS,
    "diagnosis_sums": DIAGNOSIS_SUMS,
    "procedure_sums": PROCEDURE_SUMS,
    "provider_key_counts": PROVIDER_KEY_COUNTS,
    "patient_physician_counts": PATIENT_PHYSICIAN_COUNTS,
    "patient_code_counts": PATIENT_CODE_COUNTS,
}

GROUP_FEATURES = (
    *names(WORKLOADS),
    TOTAL_WORKLOAD,
    *PROVIDER_VALUES,
    *(name for block in BLOCKS.values() for name in names(block)),
)


def get_features_for_measure(measure: str) -> list[str]:
    """Return the features that sum a measure: itself, its provider sum and its group totals."""
    provider_sums = (
        name for name, source_col in PROVIDER_SUMS.items() if source_col == measure
    )
    return [
        measure,
        *provider_sums,
        *names(spec for spec in SHARED_SUMS if spec.measure == measure),
    ]
