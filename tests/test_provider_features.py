"""Tests for provider features, using small hand-computed cases, and their output files."""

import csv
from dataclasses import replace
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimsieve.features import catalog, encoding
from claimsieve.features.encoding import STANDARD_LEVELS
from claimsieve.features.provider import provider_features
from claimsieve.schema import BENEFICIARY, LABEL, MissingColumnError
from claimsieve.sources.tables import conform_to_schema
from tests.samples import make_claim_tables
from tests.support import settings


def make_beneficiary(bene_id, birth_date, death_date, gender, race, renal_indicator):
    columns = ("BeneID", "DOB", "DOD", "Gender", "Race", "RenalDiseaseIndicator")
    return dict(
        zip(columns, (bene_id, birth_date, death_date, gender, race, renal_indicator))
    )


def make_claim(
    claim_id,
    bene_id,
    provider,
    duration_days,
    reimbursed,
    deductible,
    attending="PHY1",
    diagnosis="D1",
):
    return {
        "ClaimID": claim_id,
        "BeneID": bene_id,
        "Provider": provider,
        "ClaimStartDt": date(2009, 1, 1),
        "ClaimEndDt": date(2009, 1, 1 + duration_days),
        "InscClaimAmtReimbursed": reimbursed,
        "DeductibleAmtPaid": deductible,
        "AttendingPhysician": attending,
        "ClmDiagnosisCode_1": diagnosis,
    }


# Synthetic beneficiaries and claims. The joins drop C5, C6, B4 and PRV3.
BENEFICIARY_ROWS = [
    make_beneficiary("B1", date(1940, 1, 1), None, 1, 1, "0"),
    make_beneficiary("B2", date(1950, 6, 15), date(2009, 6, 1), 2, 2, "Y"),
    make_beneficiary("B3", date(1930, 3, 1), date(2009, 12, 1), None, 3, "0"),
    make_beneficiary("B4", date(1945, 1, 1), date(2010, 5, 1), 2, 5, "0"),
]
INPATIENT_ROWS = [
    {
        **make_claim("C1", "B1", "PRV1", 4, 5000, 1000),
        "OperatingPhysician": "PHY2",
        "DiagnosisGroupCode": "G1",
        "AdmissionDt": date(2009, 1, 1),
        "DischargeDt": date(2009, 1, 5),
    }
]
OUTPATIENT_ROWS = [
    make_claim("C2", "B1", "PRV1", 0, 100, 0),
    make_claim("C3", "B2", "PRV1", 2, 200, None, None, None),
    make_claim("C4", "B3", "PRV2", 1, 40, 10),
    make_claim("C5", "B9", "PRV1", 0, 999, 0),
    make_claim("C6", "B1", "PRV9", 0, 999, 0),
]
LABEL_ROWS = [
    {"Provider": f"PRV{n}", LABEL: v} for n, v in enumerate(("Yes", "No", "No"), 1)
]

EXPECTED_FEATURES = {
    LABEL: [1, 0],
    "InscClaimAmtReimbursed": [5300, 40],
    "DeductibleAmtPaid": [1000, 10],
    "Bene_Age": [199.0, 79.8],
    "Claim_Duration": [6, 1],
    "Admitted_Duration": [4, 0],
    "Att_Phy_tot_claims": [6, 3],
    "Opr_Phy_tot_claims": [1, 0],
    "Att_Opr_Oth_Phy_Tot_Claims": [7, 3],
    "Prv_Tot_Att_Opr_Oth_Phys": [9, 1],
    "PRV_Tot_DGrpCodes": [3, 0],
    "PRV_Tot_Unq_DOB_Years": [6, 1],
    "PRV_Bene_Age_Sum": [597.0, 79.8],
    "PRV_Tot_RKD_Patients": [3, 0],
    "PRV_CoPayment": [3000, 10],
    "BENE_InscClaimAmtReimbursed": [10400, 40],
    "ATT_PHY_InscClaimAmtReimbursed": [10280, 5140],
    "Claim_DiagCode1_InscClaimAmtReimbursed": [10280, 5140],
    "ClmCount_Provider": [9, 1],
    "ClmCount_Provider_BeneID": [5, 1],
    "ClmCount_Provider_AttendingPhysician": [4, 1],
    "ClmCount_Provider_BeneID_AttendingPhysician_ClmDiagnosisCode_1": [4, 1],
    "Gender_1": [2, 1],
    "Race_2": [1, 0],
    "Race_3": [0, 1],
    "Admitted_1": [1, 0],
    "Is_Alive_1": [1, 0],
}


@pytest.fixture(scope="module")
def tables(spark):
    return make_claim_tables(
        spark, BENEFICIARY_ROWS, INPATIENT_ROWS, OUTPATIENT_ROWS, LABEL_ROWS
    )


def collect_columns(table):
    return table.wide().orderBy(*table.keys).toArrow().to_pydict()


def read_csv_rows(directory):
    files = sorted(Path(directory).glob("part-*.csv"))
    return [
        row
        for path in files
        for row in csv.DictReader(path.read_text("utf-8").splitlines())
    ]


def test_features_match_hand_computed_values(tables):
    actual = collect_columns(provider_features(tables))
    assert {name: actual[name] for name in EXPECTED_FEATURES} == EXPECTED_FEATURES
    assert "Race_5" not in actual


def test_standard_levels_produce_292_distinct_features(odd_features):
    assert len(set(odd_features.names)) == 292


def test_all_null_death_dates_produce_zero_age_and_no_is_alive_dummy(tables):
    null_dod_df = tables.beneficiary.withColumn("DOD", F.lit(None).cast("date"))
    actual = collect_columns(
        provider_features(replace(tables, beneficiary=null_dod_df))
    )
    assert actual["Bene_Age"] == [0, 0]
    assert "Is_Alive_1" not in actual


def test_unlabeled_input_includes_all_billing_providers(tables):
    actual = collect_columns(
        provider_features(replace(tables, labels=None), STANDARD_LEVELS)
    )
    assert actual["Provider"] == ["PRV1", "PRV2", "PRV9"]
    assert actual["Att_Phy_tot_claims"] == [8, 4, 4]
    assert LABEL not in actual


def test_extra_numeric_columns_from_any_input_are_summed(tables):
    extended_tables = replace(
        tables,
        claims=tables.claims.withColumn("line items.2", F.lit(1.5)).withColumn(
            "Note", F.lit("x")
        ),
        beneficiary=tables.beneficiary.withColumn("Visits", F.lit(2)),
        labels=tables.labels.withColumn("Beds", F.lit(10)),
    )
    actual = collect_columns(provider_features(extended_tables, STANDARD_LEVELS))
    assert (actual["line items.2"], actual["Visits"], actual["Beds"]) == (
        [4.5, 1.5],
        [6, 2],
        [30, 10],
    )
    assert "Note" not in actual


def test_grouping_keys_match_feature_names():
    roles = ["AttendingPhysician", "OtherPhysician", "OperatingPhysician"]
    diagnoses = [f"ClmDiagnosisCode_{slot}" for slot in range(1, 11)]
    procedures = [f"ClmProcedureCode_{slot}" for slot in (1, 2, 3)]
    codes = diagnoses + procedures
    groupings = [
        [],
        *([key] for key in ["BeneID", *roles, "ClmAdmitDiagnosisCode", *codes]),
    ]
    groupings += [["BeneID", key] for key in roles + codes]
    groupings += [
        *product(["BeneID"], roles, codes),
        *product(["BeneID"], diagnoses, procedures),
    ]
    expected_counts = {
        ("_".join(["ClmCount", "Provider", *g]), ("Provider", *g)) for g in groupings
    }
    assert {
        spec[:2] for spec in catalog.PROVIDER_KEY_COUNTS + catalog.PATIENT_COUNTS
    } == expected_counts

    key_by_prefix = dict(zip(["ATT_PHY", "OTH_PHY", "OPT_PHY"], roles), BENE="BeneID")
    key_by_prefix |= {
        "Claim_Admit_Diag_Code": "ClmAdmitDiagnosisCode",
        "Diag_GCode": "DiagnosisGroupCode",
    }
    key_by_prefix |= {
        f"Claim_DiagCode{slot}": key for slot, key in enumerate(diagnoses, 1)
    }
    key_by_prefix |= {
        f"Claim_ProcCode{slot}": key for slot, key in enumerate(procedures, 1)
    }
    measures = (
        """InscClaimAmtReimbursed DeductibleAmtPaid Admitted_Duration Claim_Duration
        IPAnnualReimbursementAmt IPAnnualDeductibleAmt OPAnnualReimbursementAmt
        OPAnnualDeductibleAmt""".split()
    )
    expected_sums = {
        (f"{prefix}_{m}", (key,), m)
        for prefix, key in key_by_prefix.items()
        for m in measures
    }
    assert set(catalog.SHARED_SUMS) == expected_sums


def test_products_exceeding_double_precision_are_rounded_once(spark):
    amounts = [10**11 + 7919 * i**2 for i in range(60)]
    claims = [
        make_claim("C", "B1", "PRV1", 0, amount, 0, f"PHY{amount}")
        for amount in amounts
    ]
    actual = collect_columns(
        provider_features(
            make_claim_tables(spark, BENEFICIARY_ROWS, [], 501 * claims, LABEL_ROWS)
        )
    )
    assert actual["ATT_PHY_InscClaimAmtReimbursed"] == [
        float(100 * 501**2 * sum(amounts)) / 100
    ]


def test_empty_claims_produce_no_rows(tables):
    assert provider_features(
        replace(tables, claims=tables.claims.limit(0))
    ).rows.isEmpty()


def test_features_are_independent_of_row_order_and_partitioning(
    odd_tables, odd_features
):
    shuffled_df = odd_tables.claims.repartition(7).sortWithinPartitions(F.rand(1))
    recomputed = provider_features(
        replace(odd_tables, claims=shuffled_df), STANDARD_LEVELS
    )
    assert sorted(recomputed.rows.collect()) == sorted(odd_features.rows.collect())


def test_missing_key_column_is_named_in_error(tables):
    with pytest.raises(MissingColumnError, match="beneficiary has no column BeneID"):
        conform_to_schema(tables.beneficiary.drop("BeneID"), BENEFICIARY)


def test_inputs_are_cast_to_schema_types(spark):
    raw_df = spark.sql(
        "SELECT 7 AS BeneID, '1940-1-2' AS DOB, 'NA' AS DOD, double('NaN') AS Score"
    )
    row = conform_to_schema(raw_df, BENEFICIARY).first()
    assert (row.BeneID, row.DOB) == ("7", date(1940, 1, 2))
    assert (row.DOD, row.Score, row.Race) == (None, None, None)
    with pytest.raises(PySparkException, match="DOB is not a valid date: 2/1/1940"):
        conform_to_schema(
            raw_df.withColumn("DOB", F.lit("2/1/1940")), BENEFICIARY
        ).collect()


def test_saved_and_inferred_levels_produce_same_dummy_columns(spark, tables, tmp_path):
    encoding.save_levels(tables, str(tmp_path))
    levels = encoding.load_levels(spark, str(tmp_path))
    assert levels == {**STANDARD_LEVELS, "Race": [1, 2, 3]}
    dummy_names = list(encoding.build_dummy_columns(levels))
    inferred_levels = encoding.infer_levels_from_dummies(
        ["Admitted_Duration", *dummy_names]
    )
    assert list(encoding.build_dummy_columns(inferred_levels)) == dummy_names
