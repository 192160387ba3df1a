"""Smith-Waterman local alignment of word sequences, vectorized across pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from claimsieve.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

# Per-word match reward, mismatch penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

# Each cell packs its score into the high 32 bits and its alignment start into the low 32 bits.
_SCORE_UNIT = 1 << 32


def align(
    patterns: np.ndarray,
    words: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    no_reward_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align each row of `patterns` with its non-empty segment of `words`.

    Returns the best alignments' scores and their start and stop offsets in `words`. Patterns must
    be padded with a sentinel that matches no word. The score matrices are concatenated and filled
    row by row; the gap penalty is linear, so horizontal gaps reduce to a running maximum. Pattern
    words marked in `no_reward_mask` score 0 on a match.
    """
    lengths = stops - starts
    offsets = lengths_to_offsets(lengths)[:-1]
    pair_ids = segment_ids(lengths)
    positions = concat_ranges(starts, lengths)
    text = words[positions]

    # A prohibitive gap penalty keeps alignments from crossing segment boundaries.
    boundary_penalty = MATCH * patterns.shape[1]
    gap_costs = (GAP * np.arange(len(text)) + boundary_penalty * pair_ids) * _SCORE_UNIT
    empty_cells = positions + 1
    cells, best = empty_cells, empty_cells
    for i, column in enumerate(patterns.T):
        reward = (
            MATCH
            if no_reward_mask is None
            else np.where(no_reward_mask[:, i], 0, MATCH).repeat(lengths)
        )
        diagonal = np.roll(cells, 1)
        diagonal[offsets] = starts
        diagonal += np.where(
            text == column.repeat(lengths),
            reward * _SCORE_UNIT,
            -MISMATCH * _SCORE_UNIT,
        )
        cells = np.maximum(np.maximum(diagonal, cells - GAP * _SCORE_UNIT), empty_cells)
        cells = np.maximum.accumulate(cells + gap_costs) - gap_costs
        best = np.maximum(best, cells)

    pair_best = np.maximum.reduceat(best, offsets)
    ends = np.minimum.reduceat(
        np.where(best == pair_best[pair_ids], empty_cells, len(words)), offsets
    )
    return pair_best // _SCORE_UNIT, pair_best % _SCORE_UNIT, ends


def score_bounds(
    patterns: np.ndarray, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute upper bounds on the `align` scores in a single pass over the segments.

    A word counts as a match if it occurs anywhere in its pattern, otherwise as a mismatch or gap.
    """
    lengths = stops - starts
    offsets = lengths_to_offsets(lengths)[:-1]
    pair_ids = segment_ids(lengths)
    pattern_keys = patterns + _SCORE_UNIT * np.arange(len(patterns))[:, None]
    in_pattern = pd.Index(
        words[concat_ranges(starts, lengths)] + _SCORE_UNIT * pair_ids
    ).isin(pattern_keys.ravel())
    scores = np.where(in_pattern, MATCH, -min(MISMATCH, GAP))
    prefix_sums = scores.cumsum() - _SCORE_UNIT * pair_ids
    bounds = np.maximum.reduceat(
        prefix_sums - np.minimum.accumulate(prefix_sums - scores), offsets
    )
    return np.maximum(bounds, 0)
