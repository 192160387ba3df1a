"""Load a CSV delivery into typed tables and quarantine invalid lines."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.columns import literal_array
from claimsieve.functions.text import missing_to_null, parse
from claimsieve.schema import (
    BENEFICIARY,
    DATE,
    INPATIENT,
    LABELS,
    TABLE_SCHEMAS,
    OUTPATIENT,
    TEXT,
    TableSchema,
)
from claimsieve.sources.csv_lines import (
    data_lines,
    field_positions,
    fits_header,
    headers,
    read_lines,
)
from claimsieve.sources.tables import ClaimTables, union_claims
from claimsieve.storage import materialize, write_table

log = logging.getLogger(__name__)

SOURCE_LINE_KEY = ("file_id", "line_no")


class RejectedLinesError(ValueError):
    """Raised when a line is rejected in strict mode."""


@dataclass(frozen=True)
class CsvPaths:
    """Input paths, each a file, directory or glob. Labels are not required for scoring."""

    beneficiary: str
    inpatient: str
    outpatient: str
    labels: str | None = None

    def by_kind(self) -> dict[str, str]:
        """Return the configured paths keyed by file kind."""
        paths = (self.beneficiary, self.inpatient, self.outpatient, self.labels)
        return {
            schema.kind: path
            for schema, path in zip(TABLE_SCHEMAS, paths)
            if path is not None
        }


@dataclass(frozen=True)
class Delivery:
    """The parsed data lines of a delivery, each with its typed values or a rejection `reason`.

    Values are stored in one array per data type so that all file kinds are parsed in a single pass.
    """

    lines: DataFrame
    layouts: tuple[TableSchema, ...]

    @classmethod
    def parse(
        cls, lines: DataFrame, schemas: Sequence[TableSchema] = TABLE_SCHEMAS
    ) -> Delivery:
        """Validate and parse a lines table. Pass extended `schemas` to load extra columns."""
        type_indices = _index_types(schemas)
        known_lines = lines.filter(
            F.col("file_kind").isin([schema.kind for schema in schemas])
        )
        df = data_lines(known_lines, _resolve_column_positions(known_lines, schemas))
        df = df.withColumns(
            {
                f"text_{i}": _select_fields(f"positions_{i}")
                for i in type_indices.values()
            }
        )
        df = df.withColumns(
            {
                f"values_{i}": _parse_all(f"text_{i}", data_type)
                for data_type, i in type_indices.items()
            }
        )
        reason = (
            F.when(~F.col("has_keys").eqNullSafe(True), "missing_column")
            .when(F.col("fields").isNull(), "bad_quoting")
            .when(~fits_header(), "too_many_fields")
        )
        for data_type, i in type_indices.items():
            if data_type != TEXT:
                parse_failed = _count_non_null(f"values_{i}") < _count_non_null(
                    f"text_{i}"
                )
                reason = reason.when(
                    parse_failed, "bad_date" if data_type == DATE else "bad_number"
                )
        parsed = df.withColumn("reason", reason).select(
            *SOURCE_LINE_KEY,
            "file_kind",
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("line_text")).alias("line_text"),
            *(f"values_{i}" for i in type_indices.values()),
        )
        return cls(materialize(parsed), tuple(schemas))

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their raw text and the first validation failure."""
        return self.lines.filter(F.col("reason").isNotNull()).select(
            *SOURCE_LINE_KEY, "file_kind", "reason", "line_text"
        )

    def quarantine(self, path: str, strict: bool = False) -> DataFrame:
        """Write and return the rejected lines. If `strict`, raise after writing if any exist."""
        rejected = write_table(self.rejected(), path)
        first = rejected.orderBy(*SOURCE_LINE_KEY).first() if strict else None
        if first is not None:
            raise RejectedLinesError(
                f"Line {first.line_no} of file {first.file_id} cannot be loaded ({first.reason});"
                f" all such lines are in {path}"
            )
        return rejected

    def table(self, kind: str) -> DataFrame:
        """Return one file kind's valid rows with their source line key and all schema columns."""
        schema = next(schema for schema in self.layouts if schema.kind == kind)
        type_indices = _index_types(self.layouts)
        exprs = (
            f"values_{type_indices[data_type]}[{_columns_of_type(schema, data_type).index(name)}] AS `{name}`"
            for name, data_type in schema.columns.items()
        )
        valid_lines = self.lines.filter(
            (F.col("file_kind") == kind) & F.col("reason").isNull()
        )
        return valid_lines.selectExpr(*SOURCE_LINE_KEY, *exprs)

    def claims(self) -> DataFrame:
        """Union the valid inpatient and outpatient claims, keeping their source line key."""
        claims = union_claims(self.table(INPATIENT.kind), self.table(OUTPATIENT.kind))
        leading_columns = (*SOURCE_LINE_KEY, "Admitted")
        return claims.select(
            *leading_columns,
            *(name for name in claims.columns if name not in leading_columns),
        )

    def tables(self) -> ClaimTables:
        """Return the valid rows as a `ClaimTables` batch."""
        schemas = (BENEFICIARY, INPATIENT, OUTPATIENT, LABELS)
        return ClaimTables.of(
            *(self.table(schema.kind).drop(*SOURCE_LINE_KEY) for schema in schemas)
        )


def load_csv_tables(
    spark: SparkSession,
    paths: CsvPaths,
    quarantine_path: str,
    strict: bool = False,
    schemas: Sequence[TableSchema] = TABLE_SCHEMAS,
) -> ClaimTables:
    """Read a delivery's files as one batch and quarantine the rejected lines.

    Columns that are not in the schemas are dropped with a warning.
    """
    lines = read_lines(spark, paths.by_kind())
    expected_columns = column_names_by_kind(
        schemas, lambda schema: list(schema.columns)
    )
    unknown_columns = headers(lines).select(
        "file_kind", F.explode(F.array_except("header", expected_columns))
    )
    for kind, name in sorted(unknown_columns.distinct().collect()):
        log.warning("Ignoring column %s of the %s files", name, kind)
    delivery = Delivery.parse(lines, schemas)
    delivery.quarantine(quarantine_path, strict)
    tables = delivery.tables()
    return replace(tables, labels=None) if paths.labels is None else tables


def ingest_claims(
    spark: SparkSession,
    inpatient_path: str,
    outpatient_path: str,
    out_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Load claim files into `<out_dir>/claims` and invalid lines into `<out_dir>/rejected_lines`."""
    paths = {INPATIENT.kind: inpatient_path, OUTPATIENT.kind: outpatient_path}
    delivery = Delivery.parse(read_lines(spark, paths))
    delivery.quarantine(f"{out_dir}/rejected_lines", strict)
    return write_table(delivery.claims(), f"{out_dir}/claims")


def column_names_by_kind(
    schemas: Sequence[TableSchema], selector: Callable[[TableSchema], Sequence[str]]
) -> Column:
    """Return the column names that `selector` picks from the schema of each row's `file_kind`."""
    file_kind = F.col("file_kind")
    names_by_kind = {
        schema.kind: literal_array(selector(schema)).cast("array<string>")
        for schema in schemas
    }
    return F.coalesce(
        *(F.when(file_kind == kind, names) for kind, names in names_by_kind.items())
    )


def has_key_columns(schemas: Sequence[TableSchema]) -> Column:
    """Check whether `header` contains all key columns for its file kind."""
    keys = column_names_by_kind(schemas, lambda schema: schema.keys)
    return F.array_size(F.array_except(keys, "header")) == 0


def _resolve_column_positions(
    lines: DataFrame, schemas: Sequence[TableSchema]
) -> DataFrame:
    """Resolve each type's column positions once per file to avoid name lookups on every line."""
    positions = {
        f"positions_{i}": field_positions(
            column_names_by_kind(
                schemas, lambda schema: _columns_of_type(schema, data_type)
            )
        )
        for data_type, i in _index_types(schemas).items()
    }
    return headers(lines).withColumns(
        {"has_keys": has_key_columns(schemas), **positions}
    )


def _index_types(schemas: Sequence[TableSchema]) -> dict[str, int]:
    """Map each column type to an index, ordering dates before numeric types."""
    data_types = (
        data_type for schema in schemas for data_type in schema.columns.values()
    )
    return {
        data_type: i
        for i, data_type in enumerate(dict.fromkeys((TEXT, DATE, *data_types)))
    }


def _columns_of_type(schema: TableSchema, data_type: str) -> list[str]:
    return [
        name for name, column_type in schema.columns.items() if column_type == data_type
    ]


def _select_fields(positions_col: str) -> Column:
    return F.transform(
        positions_col, lambda position: missing_to_null(F.get("fields", position))
    )


def _parse_all(array_col: str, data_type: str) -> Column:
    return F.transform(array_col, lambda text: parse(text, data_type))


def _count_non_null(array_col: str) -> Column:
    return F.array_size(F.array_compact(array_col))
