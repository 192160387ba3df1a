"""Test that the approximate reports stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from claimsieve.reports.billing import amount_quantiles
from claimsieve.reports.profiles import estimate_provider_cardinalities


@pytest.fixture(scope="module")
def claims(spark):
    return spark.range(0, 200_000, numPartitions=6).selectExpr(
        "if(id = 0, NULL, string(floor(log2(id + 1)))) AS Provider",
        "string(id) AS BeneID",
        "string(id % 900) AS AttendingPhysician",
        "if(id % 2 = 0, '', 'NA') AS ClmAdmitDiagnosisCode",
        "string(NULL) AS DiagnosisGroupCode",
    )


def test_cardinality_estimates_are_within_tolerance_and_count_empty_strings(claims):
    rows = estimate_provider_cardinalities(claims).collect()
    assert sum(row.claims for row in rows) == 199_999
    for row in rows:
        assert row.patients == pytest.approx(row.claims, rel=0.05, abs=1)
        assert row.attending_physicians == pytest.approx(
            min(row.claims, 900), rel=0.05, abs=1
        )
        assert (row.admit_codes, row.group_codes) == (2, 0)


def test_cardinality_estimates_ignore_duplicates_and_row_order(claims):
    def collect_estimates(df):
        return sorted(estimate_provider_cardinalities(df).drop("claims").collect())

    assert collect_estimates(
        claims.union(claims).orderBy(F.rand(5))
    ) == collect_estimates(claims)
    assert collect_estimates(claims.coalesce(1)) == collect_estimates(claims)


def test_amount_quantiles_are_within_rank_error(spark):
    def make_claims(code, count):
        amount_expr = f"id * 7919 % {count} + 1 AS InscClaimAmtReimbursed"
        group_exprs = ["1 AS Admitted", f"{code} AS ClmDiagnosisCode_1"]
        return spark.range(count).selectExpr(*group_exprs, amount_expr)

    null_amounts_df = make_claims("'few'", 9).withColumn(
        "InscClaimAmtReimbursed", F.lit(None)
    )
    claims = (
        make_claims("''", 100_000)
        .union(make_claims("'few'", 3))
        .union(make_claims("NULL", 5))
        .union(null_amounts_df)
    )
    rows = sorted(amount_quantiles(claims).collect())
    assert [row.claims for row in rows] == [100_000, 3]
    for row in rows:
        expected = [quantile * row.claims for quantile in (0.5, 0.9, 0.99)]
        assert [row.p50, row.p90, row.p99] == pytest.approx(
            expected, abs=0.002 * row.claims + 1
        )
