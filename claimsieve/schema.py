"""Schemas of the four input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

LABEL = "PotentialFraud"
CLAIM_IDS = ("ClaimID", "BeneID", "Provider")
PHYSICIAN_ROLES = ("AttendingPhysician", "OperatingPhysician", "OtherPhysician")
DIAGNOSIS_SLOTS = tuple(f"ClmDiagnosisCode_{slot}" for slot in range(1, 11))
PROCEDURE_SLOTS = tuple(f"ClmProcedureCode_{slot}" for slot in range(1, 7))
CLAIM_AMOUNTS = ("InscClaimAmtReimbursed", "DeductibleAmtPaid")
ANNUAL_AMOUNTS = (
    "IPAnnualReimbursementAmt",
    "IPAnnualDeductibleAmt",
    "OPAnnualReimbursementAmt",
    "OPAnnualDeductibleAmt",
)
AREA_AND_COVERAGE = ("State", "County", "NoOfMonths_PartACov", "NoOfMonths_PartBCov")
CHRONIC_CONDITIONS = ("ChronicHeart", "ChronicLung", "ChronicJoint")

TEXT = "string"
DATE = "date"
WHOLE = "int"
MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class TableSchema:
    """An input table's name, file kind in a CSV delivery, key columns and column types."""

    name: str
    kind: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]


BENEFICIARY = TableSchema(
    name="beneficiary",
    kind="bene",
    keys=("BeneID",),
    columns={
        "BeneID": TEXT,
        "DOB": DATE,
        "DOD": DATE,
        "Gender": WHOLE,
        "Race": WHOLE,
        "RenalDiseaseIndicator": TEXT,
        **dict.fromkeys(AREA_AND_COVERAGE + CHRONIC_CONDITIONS, WHOLE),
        **dict.fromkeys(ANNUAL_AMOUNTS, MONEY),
    },
)
OUTPATIENT = TableSchema(
    name="outpatient",
    kind="op",
    keys=CLAIM_IDS,
    columns={
        **dict.fromkeys(CLAIM_IDS, TEXT),
        "ClaimStartDt": DATE,
        "ClaimEndDt": DATE,
        **dict.fromkeys(CLAIM_AMOUNTS, MONEY),
        **dict.fromkeys(PHYSICIAN_ROLES + DIAGNOSIS_SLOTS + PROCEDURE_SLOTS, TEXT),
        "ClmAdmitDiagnosisCode": TEXT,
    },
)
INPATIENT = TableSchema(
    name="inpatient",
    kind="ip",
    keys=CLAIM_IDS,
    columns={
        **OUTPATIENT.columns,
        "DiagnosisGroupCode": TEXT,
        "AdmissionDt": DATE,
        "DischargeDt": DATE,
    },
)
LABELS = TableSchema(
    name="provider_labels",
    kind="tgt",
    keys=("Provider",),
    columns={"Provider": TEXT, LABEL: TEXT},
)
TABLE_SCHEMAS = (BENEFICIARY, INPATIENT, OUTPATIENT, LABELS)


def extend_schemas(
    numeric_columns: Mapping[str, Iterable[str]],
    schemas: Sequence[TableSchema] = TABLE_SCHEMAS,
) -> tuple[TableSchema, ...]:
    """Return `schemas` extended with `numeric_columns`, a mapping of file kind to column names."""
    unknown_kinds = set(numeric_columns) - {schema.kind for schema in schemas}
    if unknown_kinds:
        raise ValueError(f"There is no file kind {', '.join(sorted(unknown_kinds))}")
    extra_columns = {
        kind: dict.fromkeys(names, "double") for kind, names in numeric_columns.items()
    }
    return tuple(
        replace(
            schema, columns={**extra_columns.get(schema.kind, {}), **schema.columns}
        )
        for schema in schemas
    )


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise `MissingColumnError` if `df` is missing any of `columns`."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise MissingColumnError(f"{source} has no column {', '.join(missing_columns)}")
