"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

A BWT has one row per suffix, in sorted order, and stores the byte preceding that suffix. Each
string has its own terminator, so matches never cross string boundaries.

The merge (Holt and McMillan, 2014; Egidi and Manzini, 2017) never compares suffixes. It starts
from the concatenated shards. Each pass reads their bytes in the current interleave order and
stably sorts them, which orders all suffixes by one more byte. The pass that first separates two
adjacent rows gives their longest common prefix (LCP) length. A *block* of tied rows can split
only if the block one byte further on has just split, so later passes skip all other rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from claimsieve.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)

# Two ranks and a row index must fit in one 64-bit sort key.
MAX_ROWS_PER_BUILD = 1 << 21

_SYMBOL_BITS, _LAST_BYTE = 9, 255

# Nearly every block splits in the first passes, so tracking active blocks is not worth the cost.
_FULL_PASSES = 8


class BwtShards(NamedTuple):
    """The concatenated BWTs of several shards.

    `heads` holds the shard-local row of each full string. These rows have no preceding byte. Each
    shard starts with the empty suffixes of its strings, in string order.
    """

    symbols: np.ndarray
    heads: np.ndarray
    rows_per_shard: np.ndarray
    strings_per_shard: np.ndarray


class MergedSuffixes(NamedTuple):
    """The suffixes of all shards, sorted together up to the requested merge depth."""

    strings: np.ndarray
    lengths: np.ndarray
    common_prefixes: np.ndarray


def build_bwt(
    data: np.ndarray, lengths: np.ndarray, strings_per_shard: np.ndarray
) -> BwtShards:
    """Build the BWT of each shard from the concatenated string bytes in `data`."""
    num_rows = len(data) + len(lengths)
    if num_rows >= MAX_ROWS_PER_BUILD:
        raise ValueError(f"Cannot transform {num_rows} symbols at once")
    string_starts = lengths_to_offsets(lengths + 1)
    text = np.insert(data.astype(np.uint16) + 1, np.cumsum(lengths), 0)
    shard_starts = string_starts[lengths_to_offsets(strings_per_shard)]
    suffix_lengths = np.repeat(string_starts[1:] - 1, lengths + 1) - np.arange(num_rows)
    ranks = _rank_suffixes(text, suffix_lengths, segment_ids(np.diff(shard_starts)))

    symbols = np.zeros(num_rows, np.uint8)
    symbols[ranks[1:]] = text[:-1] - 1
    heads = ranks[string_starts[:-1]] - np.repeat(shard_starts[:-1], strings_per_shard)
    return BwtShards(symbols, heads, np.diff(shard_starts), strings_per_shard)


def merge_bwt(shards: BwtShards, depth: int) -> MergedSuffixes:
    """Sort the suffixes of all shards by their first `depth` bytes.

    For each suffix, return its string index, its length, and its LCP length with the previous
    suffix, capped at `depth`.
    """
    shard_starts = lengths_to_offsets(shards.rows_per_shard)[:-1]
    heads = shards.heads + np.repeat(shard_starts, shards.strings_per_shard)
    empty_suffix_rows = concat_ranges(shard_starts, shards.strings_per_shard)
    lf_mapping = _build_lf_mapping(shards, heads, empty_suffix_rows)
    interleave, lcp = _refine_interleave(
        shards.symbols, lf_mapping, empty_suffix_rows, depth
    )
    string_ids, suffix_lengths = _locate_suffixes(lf_mapping, empty_suffix_rows)
    return MergedSuffixes(
        string_ids.take(interleave), suffix_lengths.take(interleave), lcp
    )


def _refine_interleave(
    symbols: np.ndarray,
    lf_mapping: np.ndarray,
    empty_suffix_rows: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleave (the shard row at each merged position) and the LCP array."""
    size = len(symbols)
    transitions = lf_mapping << 8 | np.where(lf_mapping < size, symbols, _LAST_BYTE)
    transitions = transitions.astype(np.min_scalar_type((size + 1) << 8))

    def sort_by_symbol(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stably sort rows by preceding byte and return the sort order and the LF-mapped rows.

        Rows with no preceding byte go to the last bucket, which text never uses, and are dropped.
        """
        packed = transitions.take(rows)
        buckets = packed.astype(np.uint8)
        order = buckets.argsort(kind="stable")
        last_bucket_start = len(rows) - np.count_nonzero(buckets == _LAST_BYTE)
        valid_tail = order[last_bucket_start:][
            packed.take(order[last_bucket_start:]) < size << 8
        ]
        order = order[: last_bucket_start + len(valid_tail)]
        order[last_bucket_start:] = valid_tail
        return order, packed.take(order) >> 8

    rows = positions = np.arange(size)
    is_block_start = positions < len(empty_suffix_rows)
    match_lengths = np.zeros(size, np.uint8)
    for prefix_length in range(min(depth, _FULL_PASSES)):
        block_ids = is_block_start.cumsum(dtype=np.int32) if prefix_length else symbols
        order, rows = sort_by_symbol(rows)
        rows = np.concatenate([empty_suffix_rows, rows], dtype=np.intp)
        is_block_start[len(empty_suffix_rows) :] |= run_start_mask(
            block_ids.take(order)
        )
        match_lengths += ~is_block_start
    lcp = np.where(is_block_start, match_lengths, np.int32(depth))

    # From here on, `rows` covers only blocks that just split; `positions` holds their merged indices.
    interleave = rows.copy()
    block_start_by_row = np.empty(size, np.int32)
    for prefix_length in range(_FULL_PASSES, depth):
        block_ids = np.maximum.accumulate(positions.astype(np.int32) * is_block_start)
        block_start_by_row[rows] = block_ids
        order, rows = sort_by_symbol(rows)
        block_starts = block_start_by_row.take(rows)
        was_block_start = run_start_mask(block_starts)
        is_block_start = was_block_start | run_start_mask(block_ids.take(order))

        # Sorted rows are in merged order, so binary search finds the block around each new boundary.
        new_boundaries = np.flatnonzero(is_block_start ^ was_block_start)
        if not len(new_boundaries):
            break
        split_blocks = block_starts.take(new_boundaries)
        split_blocks = split_blocks[run_start_mask(split_blocks)]
        first_indices = block_starts.searchsorted(split_blocks)
        block_sizes = block_starts.searchsorted(split_blocks, "right") - first_indices
        active_indices = concat_ranges(first_indices, block_sizes)
        positions = active_indices + np.repeat(
            split_blocks - first_indices, block_sizes
        )
        rows, is_block_start = rows.take(active_indices).astype(
            np.intp
        ), is_block_start.take(active_indices)
        lcp[positions[is_block_start ^ was_block_start.take(active_indices)]] = (
            prefix_length
        )
        interleave[positions] = rows
    return interleave, lcp


def _build_lf_mapping(
    shards: BwtShards, heads: np.ndarray, empty_suffix_rows: np.ndarray
) -> np.ndarray:
    """Build the last-to-first (LF) mapping: the row of each suffix extended by its preceding byte.

    Full strings map to a sentinel one past the last row.
    """
    size = len(shards.symbols)
    shard_ids = segment_ids(shards.rows_per_shard).astype(
        np.min_scalar_type(len(shards.rows_per_shard))
    )
    source_rows = np.delete(np.arange(size), heads)
    for keys in (shards.symbols, shard_ids):
        source_rows = source_rows.take(keys.take(source_rows).argsort(kind="stable"))
    lf_mapping = np.full(size, size)
    lf_mapping[source_rows] = np.delete(np.arange(size), empty_suffix_rows)
    return lf_mapping


def _locate_suffixes(
    lf_mapping: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index and suffix length by following LF from the empty suffixes."""
    string_ids, suffix_lengths = np.empty((2, len(lf_mapping)), np.int32)
    active_ids, length = np.arange(len(rows)), 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows] = active_ids, length
        rows, length = lf_mapping.take(rows), length + 1
        rows, active_ids = (
            rows[rows < len(lf_mapping)],
            active_ids[rows < len(lf_mapping)],
        )
    return string_ids, suffix_lengths


def _rank_suffixes(
    text: np.ndarray, suffix_lengths: np.ndarray, shard_ids: np.ndarray
) -> np.ndarray:
    """Return the BWT row of every suffix, sorting within each shard by prefix doubling."""
    size = len(text)
    prefix_length = (
        63 - size.bit_length() - int(shard_ids.max(initial=0)).bit_length()
    ) // _SYMBOL_BITS
    keys = shard_ids
    padded = np.pad(text, (0, prefix_length))
    for offset in range(prefix_length):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size] * (
            suffix_lengths > offset
        )

    ranks = np.empty(size, np.int64)
    suffixes = positions = np.arange(size)
    while len(suffixes):
        keys, order = _sort_with_indices(keys)
        suffixes = suffixes.take(order)
        is_block_start = run_start_mask(keys) | (
            suffix_lengths.take(suffixes) < prefix_length
        )
        ranks[suffixes] = block_starts = np.maximum.accumulate(
            positions * is_block_start
        )
        tied = np.flatnonzero(~(is_block_start & np.append(is_block_start[1:], True)))
        suffixes = suffixes.take(tied)
        positions = positions.take(tied)
        keys = block_starts.take(tied) << size.bit_length() | ranks.take(
            suffixes + prefix_length
        )
        prefix_length *= 2
    return ranks


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and stable sort indices. A bit-packed sort is much faster than `argsort`."""
    index_bits = len(keys).bit_length()
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
