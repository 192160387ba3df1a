"""Check randomized and approximate queries on edge-case data against exactly known properties."""

import numpy as np
import pytest

from claimsieve.features.sql import ALL_CLAIMS
from claimsieve.models import queries as models
from claimsieve.models import sql
from claimsieve.reports import queries as reports
from claimsieve.schema import LABEL
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def scaled(odd_dir):
    long_pdf = run_sql(odd_dir, sql.SCALED_FEATURES).to_pandas()
    return long_pdf.pivot(
        index=[LABEL, "Provider"], columns="feature", values="feature_value"
    )


@pytest.mark.parametrize(
    "query",
    [
        models.stratified_split,
        models.train_decision_tree,
        models.train_oversampled_logistic,
    ],
    ids=lambda query: query.__name__,
)
def test_each_provider_row_appears_once_and_20_percent_are_held_out(
    spark, odd_dir, query
):
    result = query(spark, odd_dir).toArrow()
    assert_same_rows(
        result.select(["Provider", LABEL]), run_sql(odd_dir, sql.PROVIDER_ROWS)
    )
    assert sum(result["is_test"].to_pylist()) == -(-result.num_rows // 5)


def test_each_provider_row_is_assigned_to_one_fold(spark, odd_dir):
    result = models.stratified_folds(spark, odd_dir).toArrow()
    assert_same_rows(
        result.select(["Provider", LABEL]), run_sql(odd_dir, sql.PROVIDER_ROWS)
    )
    assert np.ptp(np.bincount(result["fold"], minlength=3)) <= 1


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, odd_dir):
    exact_sql = f"""
        SELECT Provider, count(*) AS claims, count(DISTINCT BeneID) AS patients,
            count(DISTINCT AttendingPhysician) AS attending_physicians,
            count(DISTINCT ClmAdmitDiagnosisCode) AS admit_codes,
            count(DISTINCT DiagnosisGroupCode) AS group_codes
        FROM ({ALL_CLAIMS}) WHERE Provider IS NOT NULL GROUP BY Provider"""
    assert_same_rows(
        reports.approx_provider_distincts(spark, odd_dir), run_sql(odd_dir, exact_sql)
    )


def test_approx_quantiles_are_exact_for_small_groups(spark, odd_dir):
    exact_sql = f"""
        SELECT Admitted, ClmDiagnosisCode_1, count(*) AS claims, quantile_disc(paid, 0.5) AS p50,
            quantile_disc(paid, 0.9) AS p90, quantile_disc(paid, 0.99) AS p99
        FROM (SELECT *, InscClaimAmtReimbursed AS paid FROM ({ALL_CLAIMS}))
        WHERE ClmDiagnosisCode_1 IS NOT NULL AND paid IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        reports.approx_amount_quantiles(spark, odd_dir), run_sql(odd_dir, exact_sql)
    )
