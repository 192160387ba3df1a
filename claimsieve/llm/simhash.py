"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

Texts are read once and only fingerprints are searched. Identical fingerprints are deduplicated, so
a large group of duplicates costs no more than one document. The top levels of the tree partition
the points into overlapping shards, and each shard's task builds its subtree to find close pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimsieve.llm.components import UnionFind, with_components, with_component_id
from claimsieve.llm.documents import DOC_KEY, as_bytes, key_columns, pack_keyed_rows
from claimsieve.llm.tasks import TEXT_CHUNK_BYTES, CachedBroadcast, map_texts
from claimsieve.llm.vantage_tree import ShardTree, find_close_pairs
from claimsieve.storage import materialize

SHARD_POINTS = 32_768

_HASH_SEED = 42
_ROUTING_BATCH_SIZE = 1 << 16
_SPACE = re.compile(rb"\s|\Z")

# Shard boundaries are fitted on a sample, with fewer points per shard once it reaches its size cap.
# Every point is still routed, so the sample does not affect which pairs are found.
_SAMPLED_PER_SHARD = 128
_FEWEST_SAMPLED_PER_SHARD = 16
_MAX_SAMPLE_SIZE = 500_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles as a long column.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, counting duplicates. A text shorter than one shingle
    is treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> np.ndarray:
        return np.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()]
        )

    return map_texts(as_bytes(text), hash_batch, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id` (its group's smallest id).

    Groups are connected components of fingerprints within Hamming distance `max_distance`.
    Null and empty texts share fingerprint 0 and are linked like any others. Duplicate rows are
    preserved. Null ids participate in links but are never chosen as a component id. Other columns
    are ignored, and empty input returns no rows. `shard_points` controls task size and does not
    affect the result.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("node")
    )
    grouped = with_component_id(
        _cluster_fingerprints(fingerprints, max_distance, shard_points), "doc_id"
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("node"), 16, "0"))
    return grouped.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest `doc_id` (nulls last) is kept. Identical rows are deduplicated too.
    """
    fingerprints = docs.select(
        *key_columns(), fingerprint("text", shingle_words).alias("node")
    )
    groups = _cluster_fingerprints(fingerprints, max_distance, shard_points).groupBy(
        "component"
    )
    min_keys = groups.agg(F.min(F.struct(*DOC_KEY)).alias("key")).select("key.*")
    return (
        pack_keyed_rows(docs)
        .dropDuplicates(DOC_KEY)
        .join(min_keys, list(DOC_KEY))
        .select("row.*")
    )


def link_fingerprints(
    points: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Return per-shard group memberships for fingerprints that have a near duplicate.

    `points` holds materialized fingerprints in `node`. They are deduplicated within each task
    before routing, and again within each shard.
    """
    points = points.select("node")
    fraction = min(
        0.5,
        _SAMPLED_PER_SHARD / shard_points,
        _MAX_SAMPLE_SIZE / max(points.count(), 1),
    )
    sample = _unique_fingerprints(points.sample(fraction, seed=0).toArrow())
    leaf_size = max(shard_points * fraction, _FEWEST_SAMPLED_PER_SHARD)
    tree = CachedBroadcast(
        points.sparkSession, ShardTree.fit(sample, max_distance, leaf_size)
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_points = np.concatenate(
            [np.empty(0, np.uint64), *map(_unique_fingerprints, batches)]
        )
        for chunk in np.array_split(
            np.unique(partition_points),
            len(partition_points) // _ROUTING_BATCH_SIZE + 1,
        ):
            for routed_points, shards in tree.value.route(chunk):
                yield pa.record_batch(
                    {"node": routed_points.view(np.int64), "shard": shards}
                )

    def cluster_shard(shard: pa.Table) -> pa.Table:
        # Sorting keeps group ids deterministic across task retries.
        unique_points = _unique_fingerprints(shard)
        union_find = UnionFind(len(unique_points))
        for left, right in find_close_pairs(unique_points, max_distance):
            union_find.link(left, right)
        nodes = unique_points.view(np.int64)
        roots = union_find.roots()
        is_linked = np.bincount(roots)[roots] > 1
        return pa.table({"node": nodes[is_linked], "group": nodes[roots[is_linked]]})

    shards = points.mapInArrow(route_to_shards, "node long, shard long").groupBy(
        "shard"
    )
    return shards.applyInArrow(cluster_shard, "node long, group long")


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    fingerprints = materialize(fingerprints)
    return with_components(
        fingerprints, link_fingerprints(fingerprints, max_distance, shard_points)
    )


def _unique_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.unique(rows["node"].to_numpy().view(np.uint64))


def _compute_simhash(text: bytes, shingle_words: int) -> np.int64:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles in chunks to avoid splitting a very long text all at once."""
    start, word_count, words = 0, 0, []
    while start < len(text):
        stop = _SPACE.search(text, start + TEXT_CHUNK_BYTES).start()
        chunk_words = text[start:stop].lower().split()
        words = words[max(len(words) - width + 1, 0) :] + chunk_words
        yield map(b" ".join, zip(*(words[i:] for i in range(width))))
        start = stop
        word_count = word_count + len(chunk_words)
    if 0 < word_count < width:
        yield iter([b" ".join(words)])
