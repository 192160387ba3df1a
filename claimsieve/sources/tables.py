"""Read and validate a batch's input tables, and conform them to their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.columns import quoted
from claimsieve.functions.text import parse_or_fail
from claimsieve.schema import (
    BENEFICIARY,
    DATE,
    INPATIENT,
    LABELS,
    TABLE_SCHEMAS,
    OUTPATIENT,
    TEXT,
    TableSchema,
    require_columns,
)
from claimsieve.session import map_concurrently


@dataclass(frozen=True)
class ClaimTables:
    """The tables of one batch: claims, beneficiaries and optional fraud labels from audits."""

    claims: DataFrame
    beneficiary: DataFrame
    labels: DataFrame | None = None

    @classmethod
    def of(
        cls,
        beneficiary: DataFrame,
        inpatient: DataFrame,
        outpatient: DataFrame,
        labels: DataFrame | None = None,
    ) -> ClaimTables:
        """Validate and combine the four input tables, regardless of their source."""
        return cls(
            claims=union_claims(inpatient, outpatient),
            beneficiary=conform_to_schema(beneficiary, BENEFICIARY),
            labels=None if labels is None else conform_to_schema(labels, LABELS),
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, with_labels: bool = True
) -> ClaimTables:
    """Read a batch from a directory of Parquet tables."""
    names = [
        schema.name for schema in TABLE_SCHEMAS if with_labels or schema is not LABELS
    ]
    return ClaimTables.of(
        *map_concurrently(spark, lambda n: read_table(spark, data_dir, n), names)
    )


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the inpatient and outpatient claims from a directory of Parquet tables."""
    return union_claims(
        read_table(spark, data_dir, INPATIENT.name),
        read_table(spark, data_dir, OUTPATIENT.name),
    )


def union_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Union inpatient (`Admitted` = 1) and outpatient (0) claims by name, keeping duplicates."""
    inpatient_claims = conform_to_schema(inpatient, INPATIENT).withColumn(
        "Admitted", F.lit(1)
    )
    outpatient_claims = conform_to_schema(outpatient, OUTPATIENT).withColumn(
        "Admitted", F.lit(0)
    )
    return inpatient_claims.unionByName(outpatient_claims, allowMissingColumns=True)


def conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Ensure `df` has every column in `schema`, with types that downstream jobs support.

    A missing key column raises an error; other missing columns are filled with null. Dates and
    numbers stored as strings are parsed strictly, NaN becomes null, and extra columns pass through.
    """
    require_columns(df, schema.keys, schema.name)
    actual_types = dict(df.dtypes)
    column_exprs: dict[str, Column] = {
        name: F.nanvl(F.col(quoted(name)), F.lit(None))
        for name, data_type in actual_types.items()
        if data_type in ("float", "double")
    }
    for name, expected_type in schema.columns.items():
        if name not in actual_types:
            column_exprs[name] = F.lit(None).cast(expected_type)
        elif actual_types[name] == TEXT and expected_type != TEXT:
            column_exprs[name] = parse_or_fail(F.col(name), expected_type, name)
        elif actual_types[name] != expected_type and expected_type in (TEXT, DATE):
            column_exprs[name] = column_exprs.get(name, F.col(name)).cast(expected_type)
    return df.withColumns(column_exprs) if column_exprs else df
