"""Document keys and helpers for filtering documents with arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents are keyed by id and text, so different texts with null or duplicate ids stay distinct.
# These columns also define the sort order: by id, nulls last, then by a hash of the text.
DOC_KEY = ("rank", "digest")

_MAX_RANK = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the `DOC_KEY` columns, derived from `doc_id` and `text`. They are never null."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text")
    return [
        F.coalesce(doc_id, F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64(text, text.isNull(), doc_id.isNull()).alias("digest"),
    ]


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and pack all input columns into a `row` struct to avoid name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def as_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing invalid sequences. Null becomes an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def as_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")
