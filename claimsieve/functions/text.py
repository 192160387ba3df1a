"""Expressions that split CSV lines and parse their fields as dates and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsieve.schema import DATE, TEXT, WHOLE

# CSV field values that are treated as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_VALID_CSV_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_WHOLE_NUMBER = r"\A[+-]?[0-9]++(?:\.0++)?\z"
_LOOSE_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER = r"\A[+-]?[0-9]{1,18}\z"
NUMBER = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed.

    A field must either contain no commas or quotes, or be fully quoted with inner quotes doubled.
    """
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_CSV_LINE), F.transform(raw_fields, _unquote)
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def missing_to_null(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def parse(field: Column, data_type: str) -> Column:
    """Parse a field strictly as `data_type`, returning null for invalid values.

    Whitespace is not trimmed. Integers may be written as `2.0`; decimals round half away from 0.
    """
    if data_type == TEXT:
        return field
    if data_type == DATE:
        return F.when(field.rlike(_DATE), field.try_cast(DATE))
    if data_type == WHOLE:
        return F.when(
            field.rlike(_WHOLE_NUMBER), F.substring_index(field, ".", 1).try_cast(WHOLE)
        )
    return F.when(field.rlike(NUMBER), field.try_cast(data_type))


def parse_or_fail(field: Column, data_type: str, column_name: str) -> Column:
    """Like `parse`, but fail the job on an invalid value that is not a missing-value token."""
    error_message = F.concat(
        F.lit(f"{column_name} is not a valid {data_type}: "), field
    )
    return F.coalesce(
        parse(field, data_type),
        F.when(missing_to_null(field).isNotNull(), F.raise_error(error_message)),
    )


def number_or_zero(field: Column) -> Column:
    """Parse a finite double with optional sign, exponent and surrounding spaces, or return 0."""
    return finite_or_zero(F.when(field.rlike(_LOOSE_NUMBER), field.try_cast("double")))


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinity with 0."""
    return F.when(F.abs(number) < float("inf"), number).otherwise(0.0)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
