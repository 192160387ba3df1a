"""DuckDB reference SQL for CSV loading and validation, used in tests to verify Spark results."""

from __future__ import annotations

from collections.abc import Iterable

from claimsieve.features.catalog import CODE_KEYS
from claimsieve.functions.text import MISSING_TOKENS
from claimsieve.schema import (
    CLAIM_AMOUNTS,
    DATE,
    TABLE_SCHEMAS,
    MONEY,
    TEXT,
    WHOLE,
    TableSchema,
)


def _list_literal(values: Iterable[str]) -> str:
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


_MISSING = _list_literal(MISSING_TOKENS)
_FIELD_PATTERN = '("([^"]|"")*"|[^,"]*)'
_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_TYPE_PATTERNS = {
    DATE: "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
    WHOLE: r"[+-]?[0-9]+(\.0+)?",
    MONEY: _NUMBER_PATTERN,
}

SPLIT_LINES = rf"""
    SELECT *, if(content <> '' AND regexp_full_match(content, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*'),
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(content || ',', '{_FIELD_PATTERN},', 1)], NULL) AS fields
    FROM (
        SELECT *, regexp_replace(line_text, if(line_no = 1, '^\x{{FEFF}}|\r$', '\r$'), '', 'g')
            AS content
        FROM upload_lines)"""

_HEADERS = f"SELECT file_id, file_kind, fields AS header FROM ({SPLIT_LINES}) WHERE line_no = 1"

DATA_LINES = f"""
    SELECT *, [if(f IN {_MISSING}, NULL, f) FOR f IN fields] AS present
    FROM ({SPLIT_LINES}) LEFT JOIN ({_HEADERS}) USING (file_id, file_kind)
    WHERE line_no > 1 AND content <> ''"""


def _raw_field(name: str) -> str:
    return f"present[list_position(header, '{name}')]"


def _cast_field(name: str, data_type: str) -> str:
    if data_type == TEXT:
        return _raw_field(name)
    is_valid = f"regexp_full_match({_raw_field(name)}, '{_TYPE_PATTERNS[data_type]}')"
    return f"if({is_valid}, try_cast({_raw_field(name)} AS {data_type}), NULL)"


def _any_invalid(schema: TableSchema, *data_types: str) -> str:
    checks = [
        f"{_raw_field(name)} IS NOT NULL AND {_cast_field(name, data_type)} IS NULL"
        for name, data_type in schema.columns.items()
        if data_type in data_types
    ]
    return " OR ".join(["false", *checks])


def checked_lines(schema: TableSchema) -> str:
    """Build a query for one file kind's data lines, with typed columns and any rejection reason."""
    columns = ", ".join(
        f"{_cast_field(name, data_type)} AS {name}"
        for name, data_type in schema.columns.items()
    )
    return f"""
        SELECT file_id, line_no, file_kind,
            CASE
                WHEN header IS NULL OR NOT list_has_all(header, {_list_literal(schema.keys)})
                    THEN 'missing_column'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) > len(header) THEN 'too_many_fields'
                WHEN {_any_invalid(schema, DATE)} THEN 'bad_date'
                WHEN {_any_invalid(schema, WHOLE, MONEY)} THEN 'bad_number'
            END AS reason,
            line_text, {columns}
        FROM ({DATA_LINES})
        WHERE file_kind = '{schema.kind}'"""


CHECKED_LINES = " UNION ALL BY NAME ".join(map(checked_lines, TABLE_SCHEMAS))

REJECTED_LINES = f"""
    SELECT file_id, line_no, file_kind, reason, line_text
    FROM ({CHECKED_LINES})
    WHERE reason IS NOT NULL"""

_SCHEMA_ROWS = ", ".join(
    f"('{t.kind}', {_list_literal(t.keys)}, {_list_literal(t.columns)})"
    for t in TABLE_SCHEMAS
)

HEADER_CHECKS = f"""
    SELECT file_id, file_kind,
        len(names)::INT AS header_fields,
        array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ',') AS missing_columns,
        array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN expected])), ',')
            AS unknown_columns,
        list_has_all(names, keys)::INT AS has_keys,
        count(*) FILTER (line_no > 1 AND content <> '') AS data_lines,
        count(*) FILTER (line_no > 1 AND len(fields) < len(names)) AS short_lines,
        count(*) FILTER (line_no > 1 AND len(fields) > len(names)) AS long_lines
    FROM (
        SELECT *, coalesce(header, []) AS names
        FROM ({SPLIT_LINES}) LEFT JOIN ({_HEADERS}) USING (file_id, file_kind))
    JOIN (VALUES {_SCHEMA_ROWS}) layouts(file_kind, keys, expected) USING (file_kind)
    GROUP BY file_id, file_kind, names, keys, expected"""

INFERRED_TYPES = f"""
    WITH fields AS (
        SELECT file_kind, column_name, present[list_position(header, column_name)] AS field, line_no
        FROM (
            SELECT *, unnest(list_distinct(header)) AS column_name
            FROM ({DATA_LINES})
            WHERE len(fields) <= len(header))
    ), counts AS (
        SELECT file_kind, column_name,
            count(line_no) - count(field) AS missing_count,
            count(*) FILTER (regexp_full_match(field, '[+-]?[0-9]{{1,18}}')) AS integer_count,
            count(*) FILTER (regexp_full_match(field, '{_NUMBER_PATTERN}')) - integer_count
                AS decimal_count,
            count(field) - integer_count - decimal_count AS text_count
        FROM (SELECT DISTINCT file_kind, unnest(header) AS column_name FROM ({_HEADERS}))
        LEFT JOIN fields USING (file_kind, column_name)
        GROUP BY file_kind, column_name)
    SELECT file_kind, column_name,
        CASE WHEN text_count > 0 THEN 'string'
            WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint' ELSE 'double'
        END AS inferred_type,
        missing_count, integer_count, decimal_count, text_count
    FROM counts"""


def _coerce_number(name: str) -> str:
    number = f"try_cast({_raw_field(name)} AS DOUBLE)"
    is_decimal = f"regexp_full_match({_raw_field(name)}, '[ 0-9.eE+-]*')"
    return f"if({is_decimal} AND isfinite({number}), {number}, 0) AS {name}"


COERCED_NUMBERS = f"""
    SELECT file_id, line_no, {_raw_field("Provider")} AS Provider,
        {", ".join(map(_coerce_number, CLAIM_AMOUNTS + CODE_KEYS))}
    FROM ({DATA_LINES})
    WHERE file_kind IN ('ip', 'op') AND 'Provider' IN header AND len(fields) <= len(header)"""

# Common table expressions that shadow the four stored tables with the valid uploaded rows.
UPLOADED_TABLES = ", ".join(
    f"""{schema.name} AS MATERIALIZED (
        SELECT {", ".join(schema.columns)} FROM ({checked_lines(schema)}) WHERE reason IS NULL)"""
    for schema in TABLE_SCHEMAS
)
