"""Profile a CSV delivery without ingesting it: headers, field counts, types and numeric values."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import flag, literal_array, or_zero, quoted
from claimsieve.functions.text import missing_to_null, number_or_zero
from claimsieve.schema import TABLE_SCHEMAS, MissingColumnError, TableSchema
from claimsieve.sources.csv_delivery import (
    SOURCE_LINE_KEY,
    has_key_columns,
    column_names_by_kind,
)
from claimsieve.sources.csv_files import value_census
from claimsieve.sources.csv_lines import (
    data_lines,
    field_positions,
    fits_header,
    headers,
)
from claimsieve.storage import write_table

log = logging.getLogger(__name__)

_FILE_KEY = ["file_id", "file_kind"]


def check_headers(
    lines: DataFrame, schemas: Sequence[TableSchema] = TABLE_SCHEMAS
) -> DataFrame:
    """Report each file's missing and unknown columns, and count lines with too few or many fields."""
    known_lines = lines.filter(
        F.col("file_kind").isin([schema.kind for schema in schemas])
    )
    header_widths = headers(known_lines).select(
        *_FILE_KEY, F.array_size("header").alias("width")
    )
    field_count_diff = F.array_size("fields") - or_zero("width")
    line_counts = (
        data_lines(known_lines, header_widths)
        .groupBy(*_FILE_KEY)
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(field_count_diff < 0).alias("short_lines"),
            F.count_if(field_count_diff > 0).alias("long_lines"),
        )
    )
    expected_columns = column_names_by_kind(
        schemas, lambda schema: list(schema.columns)
    )
    return (
        _file_headers(known_lines)
        .join(line_counts, _FILE_KEY, "left")
        .select(
            *_FILE_KEY,
            F.array_size("header").alias("header_fields"),
            _format_names(F.array_except(expected_columns, "header")).alias(
                "missing_columns"
            ),
            _format_names(F.array_except("header", expected_columns)).alias(
                "unknown_columns"
            ),
            flag(has_key_columns(schemas)).alias("has_keys"),
            *(
                or_zero(name).alias(name)
                for name in ("data_lines", "short_lines", "long_lines")
            ),
        )
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Profile the values per file kind and column, and infer a type that fits all of them.

    This reveals numeric columns that contain text, and codes that would be inferred as numbers.
    """
    group_keys = ["file_kind", "column_name"]
    file_headers = headers(lines).withColumn("column_name", F.array_distinct("header"))
    resolved_headers = file_headers.withColumn(
        "position", field_positions(F.col("column_name"))
    )
    fields = (
        data_lines(lines, resolved_headers)
        .withColumn(
            "field", F.transform("position", lambda position: F.get("fields", position))
        )
        .select(
            "file_kind",
            F.inline(F.when(fits_header(), F.arrays_zip("column_name", "field"))),
        )
    )
    columns = file_headers.select(
        "file_kind", F.explode("column_name").alias("column_name")
    ).distinct()
    profile = columns.join(value_census(fields, *group_keys), group_keys, "left")
    return profile.fillna({"inferred_type": "double"}).fillna(0)


def coerce_numbers(
    lines: DataFrame, columns: Sequence[str], rejected_path: str
) -> DataFrame:
    """Return each line's `Provider` and `columns` cast to numbers, using 0 where the cast fails.

    Files without a `Provider` column are rejected and listed in a Parquet table at `rejected_path`.
    Raises `MissingColumnError` if every file is rejected.
    """
    has_provider = F.array_contains("header", "Provider")
    valid_headers = headers(lines).filter(has_provider)
    if num_rejected := write_table(
        _file_headers(lines).filter(~has_provider), rejected_path
    ).count():
        if valid_headers.isEmpty():
            raise MissingColumnError(
                f"No file has a column Provider; see {rejected_path}"
            )
        log.warning(
            "Refused %d files without a column Provider; see %s",
            num_rejected,
            rejected_path,
        )

    resolved_headers = valid_headers.withColumns(
        {
            "provider_position": field_positions(literal_array(["Provider"]))[0],
            "positions": field_positions(literal_array(columns)),
        }
    )
    numbers = F.transform(
        "positions", lambda position: number_or_zero(F.get("fields", position))
    )
    provider = missing_to_null(F.get("fields", F.col("provider_position")))
    exprs = (
        f"numbers[{position}] AS {quoted(name)}"
        for position, name in enumerate(columns)
    )
    return (
        data_lines(lines, resolved_headers)
        .filter(fits_header())
        .select(*SOURCE_LINE_KEY, provider.alias("Provider"), numbers.alias("numbers"))
        .selectExpr(*SOURCE_LINE_KEY, "Provider", *exprs)
    )


def _file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header, or an empty array if it is missing, empty or badly quoted."""
    files = lines.select(*_FILE_KEY).distinct().join(headers(lines), _FILE_KEY, "left")
    return files.withColumn("header", F.coalesce("header", F.array()))


def _format_names(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
