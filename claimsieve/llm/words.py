"""Vectorised word tokenisation for any script, ignoring case and punctuation."""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimsieve.llm.arrays import HASH_MULTIPLIERS, lengths_to_offsets

# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
]
_UNSPACED_SCRIPT_RANGES += [(0xF900, 0xFB00), (0x20000, 0x32400)]
_STANDALONE_FLAG = 1 << 24


class Words(NamedTuple):
    """A tokenised batch of texts: word hashes, code point spans and each text's word offset."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class CharNormalizer:
    """Normalises and case-folds letters, digits and marks, and maps all other characters to 0."""

    def __init__(self) -> None:
        self._folded = np.zeros(_UNSPACED_SCRIPT_RANGES[-1][1] + 1, np.uint32)
        for code, char in enumerate(map(chr, range(len(self._folded) - 1))):
            if unicodedata.category(char)[0] in "LMN":
                normalized = unicodedata.normalize("NFKC", char).casefold()
                self._folded[code] = ord(
                    normalized if len(normalized) == 1 else char.lower()[0]
                )
        for start, stop in _UNSPACED_SCRIPT_RANGES:
            script = self._folded[start:stop]
            script[script > 0] |= _STANDALONE_FLAG

    def letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised code points, with a 0 around each text, and text start offsets."""
        strings = texts.to_pylist()
        codes = np.frombuffer("\0".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, strings), np.int64)
        return (
            self._folded.take(codes, mode="clip"),
            lengths_to_offsets(lengths + 1) + 1,
        )

    def words(self, texts: pa.Array) -> Words:
        """Tokenise texts into runs of letters. In unspaced scripts, each character is a word."""
        letters, text_starts = self.letters(texts)
        is_letter = letters > 0
        is_joinable = is_letter & (letters < _STANDALONE_FLAG)
        is_boundary = ~(is_joinable[1:] & is_joinable[:-1])
        starts = np.flatnonzero(is_letter[1:] & is_boundary) + 1
        ends = np.flatnonzero(is_letter[:-1] & is_boundary) + 1

        # Compute a polynomial hash of each word. Separators are 0, so they do not contribute.
        spacing = np.diff(starts, prepend=0, append=len(letters))
        pos_in_word = np.arange(len(letters)) - np.repeat(np.append(0, starts), spacing)
        powers = np.cumprod(np.full(spacing.max(), HASH_MULTIPLIERS[0]))
        hashes = np.add.reduceat(powers.take(pos_in_word) * letters, starts)

        offsets = starts.searchsorted(text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
        return Words(hashes, starts - base_offsets, ends - base_offsets, offsets)


@cache
def alphabet() -> CharNormalizer:
    """Return the cached `CharNormalizer`. It ships with the model, so tasks need not rebuild it."""
    return CharNormalizer()
