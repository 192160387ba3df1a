"""Exact substring deduplication by merging sharded Burrows-Wheeler transforms (BWTs).

A *window* is a substring of `min_bytes` bytes. A global suffix index would need a shuffle per
refinement pass, so the suffixes are first partitioned such that each merge fits in one task:

1. Key windows by anchor (see `anchors`). A window with a unique anchor cannot be a duplicate.
2. Extract the passages covering the remaining windows and deduplicate them, keeping the earliest.
   Re-key hot anchors, which have too many distinct passages, with longer ones until none remain.
3. In each task, build one BWT shard per anchor bucket. Only the transforms are shuffled further.
4. Merge each bucket's shards. Intervals of suffixes with a common prefix of `min_bytes` bytes are
   duplicate windows. Keep the first occurrence in each interval and remove the rest.

Hashes are only used for partitioning. Windows are compared by their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import sum_or_zero
from claimsieve.llm.anchors import find_passages
from claimsieve.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    chunk_slices,
    find_runs,
)
from claimsieve.llm.burrows_wheeler import BwtShards, build_bwt, merge_bwt
from claimsieve.llm.documents import DOC_KEY, as_bytes, as_text, key_columns
from claimsieve.llm.tasks import text_chunk_slices
from claimsieve.operators.skew import lookup_join, salted_join
from claimsieve.session import short_lived_shuffles
from claimsieve.storage import materialize

BUCKET_BYTES = 1 << 18

_BYTES_PER_BUILD = 1 << 16
_BYTES_PER_TALLY = 1 << 24
_PASSAGES_PER_BATCH = 1 << 13

_RUN_SCHEMA = "rank long, digest long, start int, windows int"
_PASSAGE_SCHEMA = "anchor long, bytes binary, rank long, digest long, start int"
_SHARD_SCHEMA = (
    "bucket long, symbols binary, "
    "strings array<struct<head: int, length: int, rank: long, digest: long, start: int>>"
)
_DEDUP_RESULT_SCHEMA = (
    "struct<spans: array<struct<start: int, end: int>>, kept: binary>"
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove duplicate substrings from documents, keeping the first occurrence.

    Returns each row's `doc_id`, `n_bytes`, removed `spans` and `kept` bytes, also decoded as `text`.

    A byte is removed if it is in a substring of `min_bytes` bytes that also starts earlier, either
    in a document with a smaller id or in the same document. Substrings may overlap and are matched
    against the original input. Spans are maximal UTF-8 byte ranges, with `end` exclusive. If a span
    splits a character, `text` contains the replacement character.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Duplicate rows count as one document, and each receives its result. Other
    columns are ignored, and empty input returns no rows. `bucket_bytes` controls the merge size and
    does not affect the result.
    """
    texts = docs.select("doc_id", *key_columns(), as_bytes("text").alias("bytes"))
    with short_lived_shuffles(docs.sparkSession):
        doc_runs = _find_candidate_and_original_runs(
            texts.drop("doc_id"), min_bytes, bucket_bytes
        )

    def remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _remove_duplicate_spans(texts, runs, min_bytes)

    size = F.octet_length("bytes").cast("long").alias("n_bytes")
    result = F.arrow_udf(remove_spans, _DEDUP_RESULT_SCHEMA)("bytes", "runs").alias(
        "cut"
    )
    deduplicated = lookup_join(texts, doc_runs, DOC_KEY, "left").select(
        "doc_id", size, result
    )
    text = as_text(F.col("cut.kept").cast("string")).alias("text")
    return deduplicated.select("doc_id", "n_bytes", "cut.spans", "cut.kept", text)


def _find_candidate_and_original_runs(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return each document's `runs` of candidate duplicate windows and of first occurrences.

    First-occurrence runs are contained in candidate runs, so the boundaries that occur an odd
    number of times across all runs delimit the windows to remove.
    """
    initial_length, *longer_lengths = _anchor_lengths(window)
    candidates = materialize(_find_candidate_runs(texts, window, initial_length))
    with_text = lookup_join(texts, candidates, DOC_KEY)
    passages = _deduplicate_passages(
        with_text.mapInArrow(partial(_extract_passages, window=window), _PASSAGE_SCHEMA)
    )
    passages = _split_hot_anchors(passages, window, longer_lengths, bucket_bytes)
    originals = _original_runs(passages, window, bucket_bytes)

    run = F.struct("start", "windows")
    doc_originals = originals.groupBy(*DOC_KEY).agg(
        F.collect_list(run).alias("originals")
    )
    candidate_runs = F.arrays_zip("runs.start", "runs.windows")
    all_runs = F.concat(candidate_runs, F.coalesce("originals", F.array())).alias(
        "runs"
    )
    return materialize(
        candidates.join(doc_originals, list(DOC_KEY), "left").select(*DOC_KEY, all_runs)
    )


def _anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths, from about a third of the window up to its full size."""
    lengths = [max(1, (window - 2) // 3)]
    while lengths[-1] < window:
        lengths.append(window - (window - lengths[-1]) // 3)
    return lengths


def _find_candidate_runs(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return each document's `runs` of windows whose anchor occurs more than once.

    Each task flags locally duplicated anchors and shuffles only one occurrence by anchor for the
    global count, so even an anchor present in most documents does not cause skew. Texts are sorted
    within partitions so that a retried task picks the same occurrence.
    """

    def find_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["bytes"], _BYTES_PER_TALLY):
                passages = find_passages(batch["bytes"][chunk], window, anchor_bytes)
                anchors = pd.Index(passages.anchors)
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name][chunk].take(passages.texts)
                            for name in DOC_KEY
                        },
                        "start": passages.starts,
                        "windows": passages.windows,
                        "anchor": passages.anchors,
                        "repeated": anchors.duplicated(keep=False) | passages.periodic,
                        "counted": ~anchors.duplicated(),
                    }
                )

    schema = f"{_RUN_SCHEMA}, anchor long, repeated boolean, counted boolean"
    shuffle_key = F.when(F.col("counted"), F.col("anchor")).otherwise(
        F.xxhash64(*DOC_KEY, "start")
    )
    return (
        texts.sortWithinPartitions(*DOC_KEY)
        .mapInArrow(find_anchor_runs, schema)
        .withColumn("meeting", shuffle_key)
        .withColumn("met", F.expr("count(*) OVER (PARTITION BY meeting)"))
        .where(F.col("repeated") | (F.col("met") > 1))
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("runs"))
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors, starts, windows = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        text_indices = segment_ids(batch["runs"].value_lengths().to_numpy())
        yield from _build_passage_batches(
            batch, text_indices, anchors, starts, windows + window - 1, starts
        )


def _resplit_passages(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = find_passages(batch["bytes"], window, anchor_bytes)
        lengths = passages.windows + window - 1
        doc_offsets = batch["start"].to_numpy()[passages.texts] + passages.starts
        yield from _build_passage_batches(
            batch,
            passages.texts,
            passages.anchors,
            passages.starts,
            lengths,
            doc_offsets,
        )


def _build_passage_batches(
    batch: pa.RecordBatch,
    text_indices: np.ndarray,
    anchors: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    doc_offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield passages at `starts` in the batch's texts and `doc_offsets` in their documents."""
    data, offsets = flatten_bytes(batch["bytes"])
    content = data.tobytes()
    starts = offsets[text_indices] + starts
    for chunk_start in range(0, len(text_indices), _PASSAGES_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _PASSAGES_PER_BATCH)
        bounds = zip(starts[chunk].tolist(), (starts[chunk] + lengths[chunk]).tolist())
        yield pa.record_batch(
            {
                "anchor": anchors[chunk],
                "bytes": [content[start:stop] for start, stop in bounds],
                **{name: batch[name].take(text_indices[chunk]) for name in DOC_KEY},
                "start": doc_offsets[chunk],
            }
        )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep the earliest copy of each passage, since no other can contain a first occurrence."""
    earliest = passages.groupBy("anchor", "bytes").agg(
        F.min(F.struct(*DOC_KEY, "start")).alias("at")
    )
    size = F.octet_length("bytes").alias("length")
    return materialize(earliest.select("anchor", "bytes", size, "at.*"))


def _split_hot_anchors(
    passages: DataFrame, window: int, anchor_lengths: list[int], bucket_bytes: int
) -> DataFrame:
    """Re-key the windows of hot anchors with longer anchors. Equal windows still share a key."""
    cold_parts = []
    for anchor_bytes in anchor_lengths:
        anchor_sizes = passages.groupBy("anchor").agg(F.sum("length").alias("load"))
        hot_anchors = materialize(
            anchor_sizes.where(F.col("load") > bucket_bytes).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        cold_parts.append(salted_join(passages, hot_anchors, ["anchor"], "left_anti"))
        hot_passages = salted_join(passages, hot_anchors, ["anchor"], "left_semi")
        resplit = partial(_resplit_passages, window=window, anchor_bytes=anchor_bytes)
        passages = _deduplicate_passages(
            hot_passages.mapInArrow(resplit, _PASSAGE_SCHEMA)
        )
    return reduce(DataFrame.unionByName, cold_parts, passages)


def _original_runs(passages: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the runs of windows in `passages` that are first occurrences."""
    num_buckets = max(
        1, math.ceil(passages.agg(sum_or_zero("length")).first()[0] / bucket_bytes)
    )

    def merge_bucket(shards: pa.Table) -> pa.Table:
        return _find_first_occurrences(shards, window)

    return (
        passages.withColumn("bucket", F.pmod(F.xxhash64("anchor"), num_buckets))
        .sortWithinPartitions("bucket")
        .mapInArrow(_build_shards, _SHARD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_bucket, _RUN_SCHEMA)
    )


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["length"].to_numpy(), _BYTES_PER_BUILD):
            rows = batch[chunk]
            bucket_starts, counts = find_runs(rows["bucket"].to_numpy())
            bwt = build_bwt(
                flatten_bytes(rows["bytes"])[0], rows["length"].to_numpy(), counts
            )
            strings = rows.select(["length", *DOC_KEY, "start"])
            strings = strings.add_column(0, "head", pa.array(bwt.heads, pa.int32()))
            symbols = np.split(bwt.symbols, np.cumsum(bwt.rows_per_shard[:-1]))
            offsets = lengths_to_offsets(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "bucket": rows["bucket"].take(bucket_starts),
                    "symbols": [shard.tobytes() for shard in symbols],
                    "strings": pa.ListArray.from_arrays(
                        offsets, strings.to_struct_array()
                    ),
                }
            )


def _find_first_occurrences(shards: pa.Table, window: int) -> pa.Table:
    symbols, offsets = flatten_bytes(shards["symbols"].combine_chunks())
    strings = shards["strings"].combine_chunks()
    heads, lengths, *key, starts = (
        field.to_numpy() for field in strings.flatten().flatten()
    )
    counts = strings.value_lengths().to_numpy()
    merged = merge_bwt(BwtShards(symbols, heads, np.diff(offsets), counts), window)

    # A window's position packs its bucket-local document index above its 32-bit start offset.
    doc_keys, doc_indices = np.unique(np.column_stack(key), axis=0, return_inverse=True)
    ends = (doc_indices.ravel() << 32) + starts + lengths
    windows = np.flatnonzero(merged.lengths >= window)
    positions = ends[merged.strings[windows]] - merged.lengths[windows]
    interval_starts = np.flatnonzero(merged.common_prefixes[windows] < window)
    first_positions = np.sort(np.minimum.reduceat(positions, interval_starts))

    run_starts, counts = find_runs(first_positions - np.arange(len(first_positions)))
    doc_indices, starts = np.divmod(first_positions[run_starts], 1 << 32)
    run_columns = {"start": starts.astype(np.int32), "windows": counts.astype(np.int32)}
    return pa.table({**dict(zip(DOC_KEY, doc_keys[doc_indices].T)), **run_columns})


def _remove_duplicate_spans(texts: pa.Array, runs: pa.Array, window: int) -> pa.Array:
    starts, windows = (field.to_numpy() for field in runs.flatten().flatten())
    run_bounds = np.column_stack([starts, starts + windows])
    offsets = lengths_to_offsets(runs.value_lengths().fill_null(0).to_numpy()).tolist()
    spans, deduped = [], []
    for text, first, stop in zip(texts.to_pylist(), offsets, offsets[1:]):
        span_bounds = (
            _compute_removed_spans(run_bounds[first:stop], window)
            if first < stop
            else []
        )
        bounds = [0, *span_bounds, len(text)]
        spans.append(list(zip(span_bounds[::2], span_bounds[1::2])))
        deduped.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    columns = [pa.array(spans, pa.list_(_SPAN_TYPE)), pa.array(deduped, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])


def _compute_removed_spans(run_bounds: np.ndarray, window: int) -> list[int]:
    """Return alternating start and end offsets of the maximal spans covered by removed windows."""
    run_bounds, counts = np.unique(run_bounds, return_counts=True)
    bounds = run_bounds[counts % 2 == 1]
    bounds[1::2] += window - 1
    keep_mask = np.ones(len(bounds), bool)
    keep_mask[1:-1] = np.repeat(bounds[1:-1:2] < bounds[2::2], 2)
    return bounds[keep_mask].tolist()
