"""Store a corpus as binary token id files with random access to any token.

A dataset is a folder of `.dac` files and a Parquet `manifest`, which lists the files in order with
the position of their first token. Each task attempt writes its own files, and the manifest only
lists files from attempts that Spark commits, so lost executors cannot corrupt a dataset.

File layout, in little-endian 64-bit words: `MAGIC`, document count, non-null id count, document ids
(nulls last), token offsets, and the tokens encoded with `addressable_codes`.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsieve.llm.addressable_codes import AddressableCodes, encode
from claimsieve.llm.arrays import lengths_to_offsets, chunk_slices
from claimsieve.llm.documents import as_text
from claimsieve.llm.tasks import text_chunk_slices
from claimsieve.llm.tokenizer import LookupTierConfig, TwoTierEncoder, broadcast_encoder
from claimsieve.operators.skew import salted_join
from claimsieve.storage import materialize, qualify_path, write_table

MAGIC = b"TOKDAC01"
FILE_TOKENS = 1 << 22

_TOKENS_PER_READ = 1 << 16


class TokenFile:
    """Reader for a single token file, exposing its `doc_ids`, token `offsets` and `tokens`.

    Local files are memory-mapped, so a training job can read tokens without loading the whole file.
    """

    def __init__(self, location: str) -> None:
        file_system, path = _resolve_filesystem(location)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            content = memoryview(source.read_buffer())
        if bytes(content[: len(MAGIC)]) != MAGIC:
            raise ValueError(f"{location} is not a token file")
        words = np.frombuffer(content, "<i8")
        num_docs, num_non_null_ids = words[1:3].tolist()
        _, ids, self.offsets, codes = np.split(
            words, np.cumsum([3, num_docs, num_docs + 1])
        )
        self.doc_ids = pa.array(ids, mask=np.arange(num_docs) >= num_non_null_ids)
        self.tokens = AddressableCodes(codes.data)


class _EncodedDocs(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_file: int = FILE_TOKENS,
    tier_config: LookupTierConfig = LookupTierConfig(),
) -> DataFrame:
    """Write the tokens of each text, followed by `eos_id`, and return the manifest.

    Documents are ordered by ascending `doc_id` (nulls last), with ties broken by text hash. All
    rows are written, including duplicates. Null and empty texts produce only `eos_id`. A file is
    closed once it reaches `tokens_per_file` tokens, but documents are never split. Other columns
    are ignored, and empty input produces an empty manifest. `folder` must be accessible to PyArrow
    on all executors: a shared mount, HDFS, S3, GCS or Azure. Writing to it again overwrites the
    manifest but does not delete existing token files.
    """
    folder = qualify_path(docs.sparkSession, folder)
    encoder = broadcast_encoder(docs, tokenizer_path, tier_config, keep_ids=True)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        start = 0
        for file_idx, chunks in enumerate(
            _encode_file_batches(batches, encoder.value, eos_id, tokens_per_file)
        ):
            name = f"tokens-{partition_id:08d}-{file_idx:06d}-{attempt_id}.dac"
            entry = {
                "task": partition_id,
                "file": name,
                **_write_token_file(f"{folder}/{name}", chunks),
                "start": start,
            }
            start += entry["n_tokens"]
            yield pa.RecordBatch.from_pylist([entry])

    # The input partition id is the last sort key so identical rows can be spread across tasks.
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "split"]
    texts = docs.select(
        F.col("doc_id").cast("long"),
        as_text("text").alias("text"),
        F.xxhash64("text").alias("digest"),
        F.spark_partition_id().alias("split"),
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "task long, file string, n_documents long, n_tokens long, n_bytes long, start long"
    files = materialize(
        sorted_texts.select("doc_id", "text").mapInArrow(write_partition, schema)
    )

    # Convert task-local offsets to global offsets. The unpartitioned window has one row per task.
    task_offset = F.sum("tokens").over(Window.orderBy("task")) - F.col("tokens")
    task_totals = files.groupBy("task").agg(F.sum("n_tokens").alias("tokens"))
    files_with_offsets = files.join(
        materialize(task_totals.select("task", task_offset.alias("earlier"))), "task"
    )
    manifest = files_with_offsets.withColumn("start", F.col("start") + F.col("earlier"))
    return write_table(manifest.drop("task", "earlier"), f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers, including the EOS token.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile(f"{folder}/{entry['file']}")
            for chunk in chunk_slices(np.diff(file.offsets), _TOKENS_PER_READ):
                offsets = file.offsets[chunk.start : chunk.stop + 1]
                ids = file.tokens.between(offsets[0], offsets[-1]).astype("<u4")
                tokens_by_doc = np.split(ids, offsets[1:-1] - offsets[0])
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[chunk],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": [doc_tokens.tobytes() for doc_tokens in tokens_by_doc],
                    }
                )

    # Each manifest row is tiny but represents a whole file, so Spark must not coalesce partitions.
    manifest = spark.read.parquet(f"{folder}/manifest")
    num_partitions = min(
        max(manifest.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return manifest.repartitionByRange(num_partitions, "start").mapInArrow(
        read_partition, schema
    )


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Return each in-range `position` with its `token`, decoding only the requested tokens."""
    spark = positions.sparkSession
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].unique():
                file_requests = batch.filter(pc.equal(batch["file"], name))
                local_positions = pc.subtract(
                    file_requests["position"], file_requests["start"]
                ).to_numpy()
                tokens = (
                    TokenFile(f"{folder}/{name}")
                    .tokens.take(local_positions)
                    .astype(np.int64)
                )
                yield pa.record_batch(
                    {"position": file_requests["position"], "token": tokens}
                )

    buckets_expr = (
        f"sequence(start DIV {FILE_TOKENS}, (start + n_tokens - 1) DIV {FILE_TOKENS})"
    )
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = manifest.selectExpr("*", f"explode({buckets_expr}) AS stretch")
    requests = positions.selectExpr(
        "bigint(position)", f"position DIV {FILE_TOKENS} AS stretch"
    )
    return (
        salted_join(requests, files, ["stretch"])
        .filter("position >= start AND position < start + n_tokens")
        .select("file", "start", "position")
        .repartitionByRange("position")
        .sortWithinPartitions("position")
        .mapInArrow(read_partition, "position long, token long")
    )


def _encode_file_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: TwoTierEncoder,
    eos_id: int,
    tokens_per_file: int,
) -> Iterator[list[_EncodedDocs]]:
    """Encode documents and yield one list of chunks per output file."""
    chunks, num_tokens = [], 0
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_chunk_slices(batch["text"])
    ):
        lengths, ids = encoder.encode(rows["text"])
        ids = np.insert(ids, np.cumsum(lengths), eos_id)
        offsets = lengths_to_offsets(lengths + 1)
        start = 0
        while start < len(rows):
            stop = min(
                offsets.searchsorted(offsets[start] + tokens_per_file - num_tokens),
                len(rows),
            )
            chunk_tokens = ids[offsets[start] : offsets[stop]]
            chunks.append(
                _EncodedDocs(
                    rows["doc_id"][start:stop], lengths[start:stop] + 1, chunk_tokens
                )
            )
            start = stop
            num_tokens = num_tokens + len(chunk_tokens)
            if num_tokens >= tokens_per_file:
                yield chunks
                chunks, num_tokens = [], 0
    if chunks:
        yield chunks


def _write_token_file(location: str, chunks: list[_EncodedDocs]) -> dict[str, int]:
    doc_ids = pa.concat_arrays([chunk.doc_ids for chunk in chunks])
    offsets = lengths_to_offsets(np.concatenate([chunk.lengths for chunk in chunks]))
    counts = [len(doc_ids), len(doc_ids) - doc_ids.null_count]
    index = np.concatenate([counts, doc_ids.fill_null(0).to_numpy(), offsets]).astype(
        "<i8"
    )
    content = (
        MAGIC
        + index.tobytes()
        + encode(np.concatenate([chunk.ids for chunk in chunks]))
    )
    file_system, path = _resolve_filesystem(location)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path, compression=None) as sink:
        sink.write(content)
    return {
        "n_documents": len(doc_ids),
        "n_tokens": int(offsets[-1]),
        "n_bytes": len(content),
    }


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a PyArrow filesystem and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
