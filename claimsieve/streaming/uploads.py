"""Ingest CSV files into typed tables as they arrive, processing each file exactly once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.columns import sum_or_zero
from claimsieve.schema import TABLE_SCHEMAS
from claimsieve.session import map_concurrently
from claimsieve.sources.csv_delivery import CsvPaths, Delivery
from claimsieve.sources.csv_lines import number_lines, scan_lines
from claimsieve.streaming.runner import StreamingJob, file_reader, for_each_batch

QUARANTINE_TABLE = "rejected_lines"


def load_uploads(
    spark: SparkSession,
    input_paths: CsvPaths,
    out_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingJob:
    """Append new files' lines to one table per file kind, or to `rejected_lines`, under `out_dir`.

    Files must be placed in the input paths atomically. Each batch overwrites its own partition in
    every table, so retries are idempotent. Reading the job's result returns `upload_summary`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery.parse(number_lines(batch_df))
        outputs = {schema.name: delivery.table(schema.kind) for schema in TABLE_SCHEMAS}
        outputs[QUARANTINE_TABLE] = delivery.rejected()

        def write_output(name: str) -> None:
            outputs[name].write.mode("overwrite").parquet(
                f"{out_dir}/{name}/batch={batch_id}"
            )

        map_concurrently(batch_df.sparkSession, write_output, outputs)

    lines = scan_lines(file_reader(spark, files_per_batch), input_paths.by_kind())
    query = for_each_batch(lines, out_dir, trigger_interval, write_batch)
    return StreamingJob(query, lambda: upload_summary(spark, out_dir))


def upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ingested file: loaded rows, rejected lines, null keys and total reimbursed."""
    amount_col = "InscClaimAmtReimbursed"
    dfs = [
        spark.read.parquet(f"{data_dir}/{QUARANTINE_TABLE}").select(
            "file_id", "file_kind", "reason"
        )
    ]
    for schema in TABLE_SCHEMAS:
        loaded_df = spark.read.parquet(f"{data_dir}/{schema.name}").select(
            "file_id",
            F.lit(schema.kind).alias("file_kind"),
            F.col(schema.keys[0]).isNull().alias("null_key"),
            *([amount_col] if amount_col in schema.columns else []),
        )
        dfs.append(loaded_df)
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return lines.groupBy("file_id", "file_kind").agg(
        F.count("null_key").alias("loaded_rows"),
        F.count("reason").alias("rejected_lines"),
        F.count_if("null_key").alias("null_keys"),
        sum_or_zero(amount_col).alias("reimbursed"),
    )
