"""Report entry points that read a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsieve.features.encoding import STANDARD_LEVELS
from claimsieve.features.provider import provider_features
from claimsieve.reports import billing, profiles
from claimsieve.reports.drift import feature_drift
from claimsieve.reports.networks import find_provider_networks
from claimsieve.reports.stays import find_conflicting_claims
from claimsieve.sources.csv_delivery import Delivery
from claimsieve.sources.tables import read_claims, read_table, read_tables


def physician_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each physician's claims, providers, patients and fraud-labelled providers."""
    return profiles.profile_physicians(read_tables(spark, data_dir))


def beneficiary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's claim totals and top provider by reimbursement."""
    return profiles.patients(read_claims(spark, data_dir))


def code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of claim counts, amounts and days per code column (slot) and code."""
    return profiles.codes(read_tables(spark, data_dir))


def approx_provider_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's distinct patient, physician and code counts."""
    return profiles.estimate_provider_cardinalities(read_claims(spark, data_dir))


def repeat_billing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of claims with the same provider, patient, physician and primary diagnosis."""
    return billing.find_repeat_billing(read_claims(spark, data_dir))


def top_provider_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's five most billed primary diagnoses, with their claim shares."""
    return billing.top_diagnoses(read_claims(spark, data_dir))


def provider_peer_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's reimbursements with those of its peers for the same diagnoses."""
    return billing.peer_cost(read_claims(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reimbursement quantiles per primary diagnosis as a baseline for overbilling."""
    return billing.amount_quantiles(read_claims(spark, data_dir))


def provider_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider networks linked by shared physicians, with reimbursement and fraud totals."""
    tables = read_tables(spark, data_dir)
    return find_provider_networks(tables.claims, tables.labels)


def claims_during_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that start during the patient's inpatient stay at another provider."""
    return find_conflicting_claims(read_claims(spark, data_dir))


def upload_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the uploaded delivery and the stored tables."""
    upload_tables = Delivery.parse(read_table(spark, data_dir, "upload_lines")).tables()
    batches = (read_tables(spark, data_dir), upload_tables)
    return feature_drift(
        *(provider_features(batch, STANDARD_LEVELS) for batch in batches)
    )
