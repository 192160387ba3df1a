"""Word n-gram index of test items, with seed-and-extend search for matches in texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike

from claimsieve.llm.alignment import GAP, MATCH, align, score_bounds
from claimsieve.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    chunk_slices,
    concat_ranges,
    find_runs,
    mix64,
)
from claimsieve.llm.words import CharNormalizer, Words

_PADDING = -2
_CELLS_PER_ALIGNMENT = 1 << 15
_HITS_PER_JOIN = 1 << 16


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a text to a test item.

    Every n-gram of `seed_words` words in an item is a seed, regardless of its frequency in the
    corpus or across items. A match must contain at least one exact seed.

    Items longer than `part_words` words are split into overlapping parts of that length. A match
    must reach `min_similarity`, the ratio of its alignment score to that of an exact match. A
    contiguous half of the words gives 0.5; the full text with every fourth word replaced gives
    over 0.6. It must also reach the score of `min_words` matching words, so shorter items only
    match in full.

    A passage that reaches the score of `passage_words` matching words is accepted at any
    similarity. Template text does not contribute to that score. It is defined as n-grams of
    `min_words` words shared by at least `template_items` items, such as task instructions.
    """

    seed_words: int = 3
    part_words: int = 64
    min_similarity: float = 0.5
    min_words: int = 8
    passage_words: int = 13
    template_items: int = 10


class SeedIndex:
    """Index of a bounded set of test items. `templates` holds `hash_ngrams` hashes of template text."""

    def __init__(
        self,
        items: pa.Table,
        normalizer: CharNormalizer,
        config: MatchConfig,
        templates: ArrayLike = (),
    ) -> None:
        self._alphabet = normalizer
        self._matching = config
        self._item_ids = items["item_id"].combine_chunks()
        words = normalizer.words(items["text"].combine_chunks())
        word_ids, vocabulary = pd.factorize(words.hashes)
        self._vocabulary = pd.Index(vocabulary)

        sizes = np.diff(words.offsets)
        width = config.part_words
        stride = -(-width // 2)
        max_starts = np.maximum(sizes - width, 0)
        part_counts = np.where(
            sizes >= config.seed_words, 1 - (-max_starts // stride), 0
        )
        self._items = segment_ids(part_counts)
        self._sizes = np.minimum(sizes, width)[self._items]
        part_starts = np.minimum(
            stride * concat_ranges(0, part_counts), max_starts[self._items]
        )
        self._parts = np.full((len(self._items), width), _PADDING, np.int32)
        word_idx = concat_ranges(words.offsets[self._items] + part_starts, self._sizes)
        is_filled = np.arange(width) < self._sizes[:, None]
        self._parts[is_filled] = word_ids[word_idx]

        _, starts, keys = hash_ngrams(words, config.min_words)
        in_template = np.zeros(len(word_ids), bool)
        in_template[
            starts[np.isin(keys, templates), None] + np.arange(config.min_words)
        ] = True
        self._in_template = np.zeros_like(is_filled)
        self._in_template[is_filled] = in_template[word_idx]
        self._index_seeds()

    def _index_seeds(self) -> None:
        """Build an inverted index from seeds to parts, with the first and last position in each."""
        width = self._matching.seed_words
        counts = self._sizes - width + 1
        parts, positions = segment_ids(counts), concat_ranges(0, counts)
        keys = _compute_ngram_keys(
            [self._parts[parts, positions + i] for i in range(width)]
        )
        order = np.lexsort((positions, parts, keys))
        keys, parts, positions = keys[order], parts[order], positions[order]
        postings, frequencies = find_runs(keys, parts)
        run_starts, run_lengths = find_runs(keys[postings])
        self._seeds, self._seed_offsets = pd.Index(
            keys[postings[run_starts]]
        ), lengths_to_offsets(run_lengths)
        self._seed_parts = parts[postings]
        self._first_places, self._last_places = (
            positions[postings],
            positions[postings + frequencies - 1],
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each item's best match in each text: `similarity`, `item_id`, `start`, `end`."""
        words = self._alphabet.words(texts)
        word_ids = self._vocabulary.get_indexer(words.hashes)
        candidates = self._candidates(word_ids, words.offsets)
        accepted = [self._copies(word_ids, batch) for batch in candidates]
        text_idx, parts, scores, starts, stops = np.hstack(
            [np.empty((5, 0), np.int64), *accepted]
        )

        items = self._items[parts]
        similarities = scores / (MATCH * self._sizes[parts])
        best_idx = np.lexsort((starts, -similarities, items, text_idx))
        best_idx = best_idx[run_start_mask(text_idx[best_idx], items[best_idx])]
        matches = {
            "similarity": similarities[best_idx],
            "item_id": self._item_ids.take(items[best_idx]),
            "start": words.starts[starts[best_idx]],
            "end": words.ends[stops[best_idx] - 1],
        }
        offsets = (
            text_idx[best_idx].searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
        )
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(matches).to_struct_array()
        )

    def _copies(self, word_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Align candidates and return the text index, part, score, start and stop of each match."""
        _, parts, starts, stops = candidates
        bounds = score_bounds(self._parts[parts], word_ids, starts, stops)
        text_idx, parts, starts, stops = candidates[
            :, bounds >= self._least_scores(parts)
        ]
        if len(parts) == 0:
            return np.empty((5, 0), np.int64)
        patterns = self._parts[parts, : self._sizes[parts].max()]
        scores, *spans = align(patterns, word_ids, starts, stops)
        is_match = scores >= self._least_scores(parts)

        is_passage = is_match & (scores < self._similar_scores(parts))
        rescore_idx = np.flatnonzero(is_passage & self._in_template[parts].any(axis=1))
        if len(rescore_idx):
            template_mask = self._in_template[parts[rescore_idx], : patterns.shape[1]]
            masked_scores, _, _ = align(
                patterns[rescore_idx],
                word_ids,
                starts[rescore_idx],
                stops[rescore_idx],
                template_mask,
            )
            is_match[rescore_idx] = (
                masked_scores >= MATCH * self._matching.passage_words
            )
        return np.array([text_idx, parts, scores, *spans])[:, is_match]

    def _similar_scores(self, parts: np.ndarray) -> np.ndarray:
        """Return the minimum score for a text to match each part by overall similarity."""
        config, sizes = self._matching, self._sizes[parts]
        return MATCH * np.maximum(
            sizes * config.min_similarity, np.minimum(sizes, config.min_words)
        )

    def _least_scores(self, parts: np.ndarray) -> np.ndarray:
        """Return the minimum score to match each part, either by similarity or as a passage."""
        return np.minimum(
            self._similar_scores(parts), MATCH * self._matching.passage_words
        )

    def _candidates(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Join n-grams to seeds and yield candidate batches of text index, part, start and stop.

        Parts are joined in batches to bound memory regardless of how many share a seed.
        """
        width = self._matching.seed_words
        num_ngrams = max(len(word_ids) - width + 1, 0)
        keys = _compute_ngram_keys([word_ids[i : i + num_ngrams] for i in range(width)])
        seeds = self._seeds.get_indexer(keys)
        hits = np.flatnonzero(seeds >= 0)
        hits = hits[hits + width <= offsets[offsets.searchsorted(hits, "right")]]
        hits = hits[seeds[hits].argsort()]
        run_starts, counts = find_runs(seeds[hits])
        matched_seeds = seeds[hits[run_starts]]

        posting_counts = (
            self._seed_offsets[matched_seeds + 1] - self._seed_offsets[matched_seeds]
        )
        postings = concat_ranges(self._seed_offsets[matched_seeds], posting_counts)
        order = self._seed_parts[postings].argsort()
        postings = postings[order]
        seed_idx = segment_ids(posting_counts)[order]
        run_starts = run_starts[seed_idx]
        counts = counts[seed_idx]
        part_starts, part_lengths = find_runs(self._seed_parts[postings])
        for part_slice in chunk_slices(
            np.add.reduceat(counts, part_starts), _HITS_PER_JOIN
        ):
            batch_idx = concat_ranges(part_starts[part_slice], part_lengths[part_slice])
            batch_hits = hits[concat_ranges(run_starts[batch_idx], counts[batch_idx])]
            windows = self._stretches(
                postings[batch_idx].repeat(counts[batch_idx]), batch_hits, offsets
            )
            _, _, starts, stops = windows
            for window_slice in chunk_slices(stops - starts, _CELLS_PER_ALIGNMENT):
                yield windows[:, window_slice]

    def _stretches(
        self, postings: np.ndarray, hits: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return alignment windows (text index, part, start, stop) around hits, merging overlaps."""
        parts = self._seed_parts[postings]
        text_idx = offsets.searchsorted(hits, "right") - 1

        # Pad each window by the maximum number of inserted words a match can contain.
        sizes = self._sizes[parts]
        margins = np.ceil((MATCH * sizes - self._least_scores(parts)) / GAP).astype(
            np.int64
        )
        starts = np.maximum(
            hits - self._last_places[postings] - margins, offsets[text_idx]
        )
        stops = np.minimum(
            hits - self._first_places[postings] + sizes + margins, offsets[text_idx + 1]
        )
        order = np.lexsort((stops, starts, parts, text_idx))
        text_idx = text_idx[order]
        parts = parts[order]
        starts = starts[order]
        stops = stops[order]
        is_group_start = run_start_mask(text_idx, parts)
        group_offsets = is_group_start.cumsum() * offsets[-1]
        max_stops = np.maximum.accumulate(stops + group_offsets) - group_offsets
        boundaries = np.flatnonzero(is_group_start | (starts > np.roll(max_stops, 1)))
        stops = np.maximum.reduceat(stops, boundaries)
        return np.array(
            [text_idx[boundaries], parts[boundaries], starts[boundaries], stops]
        )


def hash_ngrams(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and hash of every n-gram of `width` words."""
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    keys = _compute_ngram_keys([words.hashes[starts + i] for i in range(width)])
    return segment_ids(counts), starts, keys.view(np.int64)


def _compute_ngram_keys(columns: list[np.ndarray]) -> np.ndarray:
    keys = np.zeros(len(columns[0]), np.uint64)
    for words in columns:
        keys = mix64(keys + words.astype(np.uint64))
    return keys
