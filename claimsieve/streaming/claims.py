"""Streaming jobs over claims. Results do not depend on batch boundaries or arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.features.enrichment import measured_claims
from claimsieve.functions.claims import fraud_flag, renal_flag, timestamp_text
from claimsieve.functions.columns import all_present, quoted, sum_or_zero
from claimsieve.models.rules import rule_measures
from claimsieve.schema import ANNUAL_AMOUNTS, CLAIM_AMOUNTS, CLAIM_IDS, LABEL
from claimsieve.sources.keyed_table import VERSION, KeyedTable
from claimsieve.sources.tables import ClaimTables
from claimsieve.storage import write_table
from claimsieve.streaming.runner import StreamingJob, for_each_batch, keep_current

LATE_AFTER_DAYS = 60

# The version of a claim that sorts highest on these columns is current. Nulls sort lowest.
VERSION_ORDER = ("ReceivedAt", "InscClaimAmtReimbursed", "Provider", "BeneID")

_SALT_BUCKETS = 64


def append_enriched(
    tables: ClaimTables, out_dir: str, trigger_interval: str | None = None
) -> StreamingJob:
    """Join streaming claims to static beneficiaries and labels, and append to `<out_dir>/rows`.

    Each micro-batch is joined as a static DataFrame so that skewed provider keys can be detected
    and redistributed. Each batch overwrites its own partition, so retries are idempotent.
    """
    spark = tables.claims.sparkSession
    path = f"{out_dir}/rows"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            _enrich_claims(replace(tables, claims=batch_df)), f"{path}/batch={batch_id}"
        )

    query = for_each_batch(tables.claims, out_dir, trigger_interval, write_batch)
    return StreamingJob(query, lambda: spark.read.parquet(path).drop("batch"))


def stream_provider_totals(
    claims: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingJob:
    """Maintain running totals of claims, amounts, days and distinct admitting codes per provider."""
    provider_claims = claims.filter(F.col("Provider").isNotNull())
    measures = rule_measures()
    amounts = provider_claims.select(
        "Provider", *(expr.alias(name) for name, expr in measures.items())
    )

    # Count each code on first occurrence, so state holds a row per code, not a set per provider.
    # Streams do not deduplicate before the shuffle, so a salted first pass reduces hot-key skew.
    dedup_keys = ["Provider", "ClmAdmitDiagnosisCode"]
    salt = F.spark_partition_id() % _SALT_BUCKETS
    new_codes = (
        provider_claims.filter(all_present(dedup_keys))
        .select(*dedup_keys, salt.alias("salt"))
        .dropDuplicates()
        .dropDuplicates(dedup_keys)
        .select("Provider", F.lit(1).alias("admit_codes"))
    )
    totals = (
        amounts.unionByName(new_codes, allowMissingColumns=True)
        .groupBy("Provider")
        .agg(*(sum_or_zero(name).alias(name) for name in (*measures, "admit_codes")))
    )
    return keep_current(
        totals, KeyedTable(claims.sparkSession, out_dir, ["Provider"]), trigger_interval
    )


def stream_monthly_billing(
    claims: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingJob:
    """Aggregate billing by provider and service month, with subtotals for late-arriving claims."""
    keys = ["Provider", "month_start"]
    is_late = (
        F.datediff(F.col("ReceivedAt").cast("date"), "ClaimStartDt") > LATE_AFTER_DAYS
    )
    amount = F.col("InscClaimAmtReimbursed")
    monthly_totals = (
        claims.withColumn("month_start", F.trunc("ClaimStartDt", "month"))
        .filter(all_present(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("claims"),
            sum_or_zero(amount).alias("reimbursed"),
            F.count_if(is_late).alias("late_claims"),
            sum_or_zero(F.when(is_late, amount)).alias("late_reimbursed"),
        )
    )
    return keep_current(
        monthly_totals, KeyedTable(claims.sparkSession, out_dir, keys), trigger_interval
    )


def upsert_current_claims(
    claims: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingJob:
    """Upsert the latest version of each claim, with all its columns and a `deliveries` count.

    Rows with a null `ClaimID` go to `<out_dir>/without_id`. The stream is stateless: merging
    versions is order-independent, so the same logic applies within and across batches.
    """
    table = KeyedTable(
        claims.sparkSession, out_dir, ["Admitted", "ClaimID"], _get_latest_versions
    )
    has_id = F.col("ClaimID").isNotNull()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df.filter(~has_id), f"{out_dir}/without_id/batch={batch_id}")
        updates = batch_df.filter(has_id).withColumn("deliveries", F.lit(1))
        table.upsert(_get_latest_versions(updates, table.keys), batch_id)

    return StreamingJob(
        for_each_batch(claims, out_dir, trigger_interval, upsert_batch), table.read
    )


def version_summary(current_claims: DataFrame) -> DataFrame:
    """Select each current claim's key, version ordering columns and delivery count."""
    return current_claims.select(
        "Admitted",
        "ClaimID",
        "Provider",
        "BeneID",
        "InscClaimAmtReimbursed",
        timestamp_text(F.col("ReceivedAt")).alias("received"),
        "deliveries",
    )


def _enrich_claims(tables: ClaimTables) -> DataFrame:
    return measured_claims(tables).select(
        *CLAIM_IDS,
        "Admitted",
        fraud_flag().alias(LABEL),
        renal_flag().alias("RenalDiseaseIndicator"),
        "DOB_Year",
        *CLAIM_AMOUNTS,
        *ANNUAL_AMOUNTS,
        "Claim_Duration",
        "Admitted_Duration",
    )


def _get_latest_versions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    excluded_columns = (*keys, *VERSION_ORDER, "deliveries", VERSION)
    payload_columns = (
        quoted(name) for name in rows.columns if name not in excluded_columns
    )
    return (
        rows.groupBy(*keys)
        .agg(
            F.max(F.struct(*VERSION_ORDER, *payload_columns)).alias("current"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select(*keys, "current.*", "deliveries")
    )
