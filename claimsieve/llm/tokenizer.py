"""Map-side token counting and encoding with a two-tier lookup.

The first tier is a broadcast hash table of the corpus's frequent pre-tokens. The second is a cache
in each Python worker, populated by the tokenizer when both tiers miss. Pre-tokens are never
shuffled, and results match the `tokenizers` library regardless of what is cached.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsieve.llm.arrays import lengths_to_offsets, concat_ranges
from claimsieve.llm.documents import as_bytes, as_text
from claimsieve.llm.pretokens import (
    MAX_INLINE_PIECE_BYTES,
    PreTokenSplitter,
    PieceTable,
    build_piece_keys,
)
from claimsieve.llm.tasks import CachedBroadcast, map_texts, text_chunk_slices

_SAMPLE_TASKS = 4
_PIECES_PER_LOOKUP = 1 << 17


@dataclass(frozen=True)
class LookupTierConfig:
    """Lookup tier sizes. These bound memory and affect speed, but never results.

    The broadcast table holds the `frequent_pieces` most common pre-tokens in a sample of about
    `sampled_texts` texts. A worker's cache is reset when it reaches `cached_pieces` entries. Each
    entry takes about 50 bytes.
    """

    frequent_pieces: int = 1 << 17
    sampled_texts: int = 8_000
    cached_pieces: int = 1 << 21


class _PieceLookup(NamedTuple):
    """Lookup result for a subset of pieces: their indices and their token ranges in `ids`."""

    pieces: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


class TwoTierEncoder:
    """Tokenizer wrapper with a two-tier lookup cache. `encode` requires `keep_ids=True`."""

    def __init__(
        self,
        tokenizer_json: str,
        frequent_pieces: pa.Array,
        tier_config: LookupTierConfig,
        keep_ids: bool,
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._cutter = PreTokenSplitter(json.loads(tokenizer_json))
        self._keep_ids = keep_ids
        self._cache_size = tier_config.cached_pieces
        self._frequent = PieceTable(len(frequent_pieces))
        self._cache = PieceTable(0)
        self._encode_into(self._frequent, frequent_pieces)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return self._tokenize(texts, with_ids=False)[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids of all texts."""
        return self._tokenize(texts, with_ids=True)

    def _tokenize(
        self, texts: pa.Array, with_ids: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        pieces, text_offsets = self._cutter.cut(texts)
        lengths = np.zeros(len(pieces), np.int32)
        ids = [np.empty(0, np.uint32)]
        for start in range(0, len(pieces), _PIECES_PER_LOOKUP):
            chunk = slice(start, start + _PIECES_PER_LOOKUP)
            lookups = list(self._look_up(pieces[chunk]))
            for lookup in lookups:
                lengths[chunk][lookup.pieces] = lookup.lengths
            if with_ids:
                offsets = lengths_to_offsets(lengths[chunk])
                ids.append(np.empty(offsets[-1], np.uint32))
                for lookup in lookups:
                    positions = concat_ranges(offsets[lookup.pieces], lookup.lengths)
                    ids[-1][positions] = lookup.ids.take(
                        concat_ranges(lookup.starts, lookup.lengths)
                    )
        return np.diff(lengths_to_offsets(lengths)[text_offsets]), np.concatenate(ids)

    def _look_up(self, pieces: pa.Array) -> Iterator[_PieceLookup]:
        missing_idx = np.arange(len(pieces))
        keys = build_piece_keys(pieces)
        for table in (self._frequent, self._cache):
            entries = table.find(keys)
            hits = np.flatnonzero(entries >= 0)
            misses = np.flatnonzero(entries < 0)
            yield _build_piece_lookup(
                missing_idx[hits], entries[hits], table.offsets, table.ids
            )
            missing_idx = missing_idx[misses]
            keys = keys[misses]
        if not self._cache.room:
            self._cache = PieceTable(self._cache_size)
        uncached_pieces = pieces.take(missing_idx).dictionary_encode()
        offsets, ids = self._encode_into(self._cache, uncached_pieces.dictionary)
        yield _build_piece_lookup(
            missing_idx, uncached_pieces.indices.to_numpy(), offsets, ids
        )

    def _encode_into(
        self, table: PieceTable, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct pieces, cache those that fit in `table`, and return all offsets and ids."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = self._tokenizer.encode_batch_fast(
            pieces.to_pylist(), add_special_tokens=False
        )
        lengths = np.fromiter(map(len, encoded), np.int32)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encoded), np.uint32
        )
        is_cacheable = pc.binary_length(pieces).to_numpy() <= MAX_INLINE_PIECE_BYTES
        is_cacheable &= np.cumsum(is_cacheable) <= table.room
        cached_ids = ids[np.repeat(is_cacheable, lengths)] if self._keep_ids else None
        table.add(
            build_piece_keys(pieces)[is_cacheable], lengths[is_cacheable], cached_ids
        )
        return lengths_to_offsets(lengths), ids


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    docs: DataFrame, tokenizer_path: str, tier_config: LookupTierConfig, keep_ids: bool
) -> CachedBroadcast:
    """Broadcast a `TwoTierEncoder` preloaded with the frequent pre-tokens in `docs`.

    `tokenizer_path` points to a `tokenizers` JSON file, which only the driver needs to read.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    frequent_pieces = _find_frequent_pieces(
        docs, PreTokenSplitter(json.loads(tokenizer_json)), tier_config
    )
    return CachedBroadcast(
        docs.sparkSession,
        TwoTierEncoder(tokenizer_json, frequent_pieces, tier_config, keep_ids),
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    tier_config: LookupTierConfig = LookupTierConfig(),
) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` and `n_tokens` of its full text.

    Special tokens are not added, but any that appear in a text count as one token each. Null and
    empty texts have 0 bytes and 0 tokens. Rows with null ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    encoder = broadcast_encoder(docs, tokenizer_path, tier_config, keep_ids=False)
    token_count = map_texts(
        as_text("text"), lambda texts: encoder.value.count(texts), "long"
    )
    byte_count = F.octet_length(as_bytes("text")).cast("long")
    return docs.select(
        "doc_id", byte_count.alias("n_bytes"), token_count.alias("n_tokens")
    )


def _build_piece_lookup(
    pieces: np.ndarray, entries: np.ndarray, offsets: np.ndarray, ids: np.ndarray
) -> _PieceLookup:
    starts = offsets.take(entries)
    return _PieceLookup(pieces, starts, offsets.take(entries + 1) - starts, ids)


def _find_frequent_pieces(
    docs: DataFrame, splitter: PreTokenSplitter, tier_config: LookupTierConfig
) -> pa.Array:
    """Find frequent pieces in a sample by merging per-partition top-k counts on the driver."""

    def merge_top_k(partial_counts: list[pa.Table]) -> pa.Table:
        totals = pa.concat_tables(partial_counts).group_by("piece", use_threads=False)
        totals = totals.aggregate([("uses", "sum")]).rename_columns(
            {"uses_sum": "uses"}
        )
        return totals.sort_by([("uses", "descending")]).slice(
            0, tier_config.frequent_pieces
        )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for texts in (batch["text"] for batch in batches):
            for chunk in text_chunk_slices(texts):
                pieces, counts = splitter.cut(texts[chunk])[0].value_counts().flatten()
                is_cacheable = pc.less_equal(
                    pc.binary_length(pieces), MAX_INLINE_PIECE_BYTES
                )
                chunk_counts = pa.table(
                    {"piece": pieces.cast(pa.string()), "uses": counts}
                )
                partial_counts.append(chunk_counts.filter(is_cacheable))
            partial_counts = [merge_top_k(partial_counts)]
        yield from chain.from_iterable(table.to_batches() for table in partial_counts)

    fraction = min(1.0, tier_config.sampled_texts / max(docs.count(), 1))
    sample = (
        docs.select("text")
        .sample(fraction, seed=0)
        .select(as_text("text").alias("text"))
    )
    partial_counts = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        count_pieces, "piece string, uses long"
    )
    frequent_pieces = merge_top_k([partial_counts.toArrow()]).filter(
        pc.field("uses") > 1
    )
    return frequent_pieces["piece"].combine_chunks()
