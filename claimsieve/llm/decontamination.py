"""Detect test items in training documents, even if edited or reworded, using seeded alignment.

One pass over the corpus joins each passage to the items it shares an n-gram with, and scores each
candidate by Smith-Waterman alignment. This is a map-side join, so documents are never shuffled.
The items are split into blocks based on their total size, and each block is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import or_zero, sum_or_zero
from claimsieve.llm.documents import DOC_KEY, as_text, key_columns
from claimsieve.llm.seed_index import MatchConfig, SeedIndex, hash_ngrams
from claimsieve.llm.tasks import (
    CachedBroadcast,
    limit_partitions,
    map_texts,
    text_chunk_slices,
)
from claimsieve.llm.words import alphabet
from claimsieve.storage import materialize

BLOCK_BYTES = 8 << 20

_MATCHES_SCHEMA = (
    "array<struct<similarity: double, item_id: long, start: long, end: long>>"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the highest `similarity` and `leaks` for each document.

    `items` has `item_id` and `text` columns. `leaks` lists each item's best match that satisfies
    `config`, by descending similarity, with its span in code points. Case and punctuation are
    ignored.

    Null and empty texts are clean, with a similarity of 0. Items that are null or shorter than a
    seed never match, and items are deduplicated by text, keeping the smallest id. Duplicate
    document rows produce one output row; different texts with the same id, or a null id, are
    evaluated separately. Other columns are ignored, and either input may be empty. Each block of
    about `block_bytes` of items needs roughly ten times that much memory per worker and its own
    pass over the corpus.
    """
    leak_columns = _build_leak_columns(docs, items, config, block_bytes)
    block_results = (
        docs.select("doc_id", *key_columns(), leaks.alias("leaks"))
        for leaks in leak_columns
    )
    grouped = reduce(DataFrame.union, block_results).groupBy("doc_id", *DOC_KEY)
    leaks = F.sort_array(F.flatten(F.collect_set("leaks")), asc=False)
    return grouped.agg(leaks.alias("leaks")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        or_zero(F.array_max("leaks.similarity")).alias("similarity"),
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that `find_leaks` considers clean, preserving all columns and duplicates."""
    first_column, *remaining_columns = _build_leak_columns(
        docs, items, config, block_bytes
    )
    clean_docs = docs.filter(F.size(first_column) == 0)
    for leaks in remaining_columns:
        # Materialize between passes so Spark does not load all blocks into the same tasks.
        clean_docs = materialize(clean_docs).filter(F.size(leaks) == 0)
    return clean_docs


def _build_leak_columns(
    docs: DataFrame, items: DataFrame, config: MatchConfig, block_bytes: int
) -> list[Column]:
    """Build one column per block of items, listing that block's matches in `text`."""
    min_id = F.min(F.col("item_id").cast("long")).alias("item_id")
    distinct_items = items.groupBy(as_text("text").alias("text")).agg(min_id)
    items = materialize(limit_partitions(distinct_items, items.count()))
    num_blocks = max(
        1,
        math.ceil(
            items.agg(sum_or_zero(F.octet_length("text"))).first()[0] / block_bytes
        ),
    )
    blocks = (
        items.filter(F.pmod(F.xxhash64("text"), num_blocks) == block_id)
        for block_id in range(num_blocks)
    )
    template_hashes = _find_template_hashes(items, config)
    return [
        _build_leak_column(docs, block, config, template_hashes) for block in blocks
    ]


def _find_template_hashes(items: DataFrame, config: MatchConfig) -> np.ndarray:
    """Return the hashes of n-grams shared by many items, counted across all blocks."""
    broadcast_alphabet = CachedBroadcast(items.sparkSession, alphabet())

    def count_items_per_ngram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches):
            for chunk in text_chunk_slices(texts):
                item_indices, _, hashes = hash_ngrams(
                    broadcast_alphabet.value.words(texts[chunk]), config.min_words
                )
                grouped = pa.table({"phrase": hashes, "item": item_indices}).group_by(
                    "phrase"
                )
                counts = grouped.aggregate([("item", "count_distinct")])
                yield from counts.rename_columns(["phrase", "items"]).to_batches()

    partial_counts = items.select("text").mapInArrow(
        count_items_per_ngram, "phrase long, items long"
    )
    total_counts = partial_counts.groupBy("phrase").agg(F.sum("items").alias("items"))
    frequent_ngrams = total_counts.filter(F.col("items") >= config.template_items)
    return (
        limit_partitions(frequent_ngrams, items.count()).toArrow()["phrase"].to_numpy()
    )


def _build_leak_column(
    docs: DataFrame, items: DataFrame, config: MatchConfig, template_hashes: np.ndarray
) -> Column:
    index = SeedIndex(items.toArrow(), alphabet(), config, template_hashes)
    broadcast_index = CachedBroadcast(docs.sparkSession, index)
    return map_texts(
        as_text("text"),
        lambda texts: broadcast_index.value.search(texts),
        _MATCHES_SCHEMA,
    )
