"""Data quality queries for a CSV delivery stored in the `upload_lines` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.features.catalog import CODE_KEYS
from claimsieve.schema import CLAIM_AMOUNTS, INPATIENT, OUTPATIENT
from claimsieve.sources import csv_audit
from claimsieve.sources.csv_delivery import Delivery
from claimsieve.sources.tables import read_table
from claimsieve.storage import scratch_path


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid uploaded lines and return them with their rejection reasons."""
    return Delivery.parse(_read_upload_lines(spark, data_dir)).quarantine(
        scratch_path(spark, "quarantine")
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header against its table schema, and check field counts."""
    return csv_audit.check_headers(_read_upload_lines(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from all of its uploaded values."""
    return csv_audit.infer_types(_read_upload_lines(spark, data_dir))


def coerce_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the amounts and codes of uploaded claims to numeric features, defaulting to 0."""
    claims = _read_upload_lines(spark, data_dir).filter(
        F.col("file_kind").isin(INPATIENT.kind, OUTPATIENT.kind)
    )
    rejected_path = scratch_path(spark, "refused-files")
    return csv_audit.coerce_numbers(claims, CLAIM_AMOUNTS + CODE_KEYS, rejected_path)


def _read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")
