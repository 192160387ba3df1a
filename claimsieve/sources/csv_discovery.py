"""Detect schema drift in a CSV delivery: extra numeric columns and missing measures."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimsieve.schema import (
    ANNUAL_AMOUNTS,
    CHRONIC_CONDITIONS,
    CLAIM_AMOUNTS,
    TableSchema,
    extend_schemas,
)
from claimsieve.sources.csv_audit import infer_types

TAKEN_UP = "taken up"
IGNORED = "ignored"
SKIPPED = "measure skipped"


@dataclass(frozen=True)
class SchemaDiscovery:
    """Schemas extended with new numeric columns, plus findings for extra or missing columns."""

    layouts: tuple[TableSchema, ...]
    findings: dict[str, str]

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        schemas: Sequence[TableSchema],
        reserved_names: Collection[str],
    ) -> SchemaDiscovery:
        """Classify each extra column of a lines table by its values across all file kinds.

        A column is added if all its values are numeric or missing, unless its name is empty or
        collides case-insensitively with a known column or one of the `reserved_names`.
        """
        kinds = [schema.kind for schema in schemas]
        profiles = sorted(
            infer_types(lines.filter(lines.file_kind.isin(kinds))).collect()
        )
        header_columns = {profile.column_name for profile in profiles}
        known_columns = {name for schema in schemas for name in schema.columns}
        text_columns = {
            profile.column_name for profile in profiles if profile.text_count
        }
        used_names = {name.lower() for name in ("", *known_columns, *reserved_names)}

        measures = (*CLAIM_AMOUNTS, *ANNUAL_AMOUNTS, *CHRONIC_CONDITIONS)
        findings = {name: SKIPPED for name in measures if name not in header_columns}
        for name in sorted(header_columns - known_columns):
            findings[name] = (
                IGNORED
                if name in text_columns or name.lower() in used_names
                else TAKEN_UP
            )
            used_names.add(name.lower())
        numeric_columns: dict[str, list[str]] = {kind: [] for kind in kinds}
        for kind, name, *_ in profiles:
            if findings.get(name) == TAKEN_UP:
                numeric_columns[kind].append(name)
        return cls(extend_schemas(numeric_columns, schemas), findings)

    @property
    def absent(self) -> list[str]:
        """The measure columns that are missing from every header."""
        return [name for name, finding in self.findings.items() if finding == SKIPPED]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the findings as a DataFrame."""
        rows = list(self.findings.items())
        return spark.createDataFrame(
            rows, "column_name string, finding string"
        ).coalesce(1)
