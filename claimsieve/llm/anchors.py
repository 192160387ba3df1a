"""Minimizer anchors: content-defined keys for the sliding windows of a text.

A window's anchor is the minimum hash of its fixed-length substrings. Identical windows always share
an anchor and adjacent windows usually do, so a text splits into short passages of consecutive
windows that can be shuffled to the same partition.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimsieve.llm.arrays import (
    HASH_MULTIPLIERS,
    run_start_mask,
    flatten_bytes,
    sliding_byte_view,
    concat_ranges,
    mix64,
)

_WINDOWS_PER_STEP = 1 << 15


class Passages(NamedTuple):
    """Runs of windows sharing an anchor, each with its text index, start offset and window count.

    Only passages marked as `periodic` can contain duplicate windows.
    """

    anchors: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    periodic: np.ndarray


def find_passages(texts: pa.Array, window: int, anchor_bytes: int) -> Passages:
    """Group each text's windows into passages, skipping texts shorter than one window."""
    data, offsets = flatten_bytes(texts)
    hashes_per_window = window - anchor_bytes + 1
    starts, anchors, periodic = _find_anchor_runs(data, window, anchor_bytes)

    # Runs were computed over the concatenated texts. Clip them to each text's own windows.
    text_ids = np.flatnonzero(np.diff(offsets) >= window)
    lower_bounds = offsets[text_ids]
    upper_bounds = offsets[text_ids + 1] - window + 1
    first_runs = starts.searchsorted(lower_bounds, "right") - 1
    run_counts = starts.searchsorted(upper_bounds) - first_runs
    run_ids = concat_ranges(first_runs, run_counts)
    text_ids = np.repeat(text_ids, run_counts)
    stops = np.minimum(
        np.append(starts, len(data))[run_ids + 1], np.repeat(upper_bounds, run_counts)
    )
    starts = np.maximum(starts[run_ids], offsets[text_ids])

    # Split runs of more than `hashes_per_window` windows, which only occur in periodic text.
    split_counts = -((starts - stops) // hashes_per_window)
    starts = np.repeat(starts, split_counts) + hashes_per_window * concat_ranges(
        0, split_counts
    )
    window_counts = np.minimum(
        np.repeat(stops, split_counts) - starts, hashes_per_window
    ).astype(np.int32)
    run_ids = np.repeat(run_ids, split_counts)
    text_ids = np.repeat(text_ids, split_counts)
    relative_starts = (starts - offsets[text_ids]).astype(np.int32)
    return Passages(
        anchors[run_ids], text_ids, relative_starts, window_counts, periodic[run_ids]
    )


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start offset, its anchor, and whether the anchor recurs within the run.

    Duplicate windows in a run imply that the anchor occurs at two different offsets, so one
    occurrence must leave the sliding window before the run ends.
    """
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    recurrences = [np.empty(0, np.int64)]
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        hashes = _hash_substrings(
            data[offset : offset + _WINDOWS_PER_STEP + window], anchor_bytes
        )
        min_hashes = _sliding_minimum(hashes, window - anchor_bytes + 1)
        is_run_start = run_start_mask(min_hashes)
        is_evicted = hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        starts.append(offset + np.flatnonzero(is_run_start))
        anchors.append(min_hashes[is_run_start])
        recurrences.append(offset + np.flatnonzero(is_evicted & ~is_run_start[1:]))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)
    is_run_start = run_start_mask(anchors)
    starts = starts[is_run_start]
    anchors = anchors[is_run_start]
    periodic = np.zeros(len(starts), bool)
    periodic[starts.searchsorted(np.concatenate(recurrences), "right") - 1] = True
    return starts, anchors, periodic


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes using prefix doubling."""
    width = 8 if length >= 8 else 1
    hashes = sliding_byte_view(data, f"<u{width}") * HASH_MULTIPLIERS[1]
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width += step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
