"""Column expressions derived from a single claim or beneficiary row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsieve.functions.columns import flag, or_zero
from claimsieve.schema import LABEL

DAYS_PER_YEAR = 365


def fraud_flag() -> Column:
    """Return 1 if the fraud label is exactly `Yes`, otherwise 0."""
    return flag(F.col(LABEL) == "Yes")


def renal_flag() -> Column:
    """Return 1 if the renal disease indicator is exactly `Y`, otherwise 0."""
    return flag(F.col("RenalDiseaseIndicator") == "Y")


def gender_flag() -> Column:
    """Return 0 for gender code 2 and 1 for any other value, including null."""
    return flag(~F.col("Gender").eqNullSafe(2))


def claim_days() -> Column:
    """Return claim duration in days: 0 if same-day, null if a date is missing. May be negative."""
    return F.datediff("ClaimEndDt", "ClaimStartDt")


def stay_days() -> Column:
    """Return the length of stay in days, or 0 for an outpatient visit or a missing date."""
    return or_zero(F.datediff("DischargeDt", "AdmissionDt"))


def age_in_tenths(birth_date: Column, as_of_date: Column) -> Column:
    """Return age in integer tenths of a 365-day year, so sums have no floating-point error."""
    return F.rint(F.datediff(as_of_date, birth_date) * 10.0 / DAYS_PER_YEAR).cast(
        "bigint"
    )


def timestamp_text(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, with no time zone conversion for NTZ values."""
    return F.substring_index(timestamp.cast("string"), ".", 1)
