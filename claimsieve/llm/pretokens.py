"""Split texts at guaranteed pre-token boundaries and look up the resulting pieces in bulk.

A piece is usually a single pre-token, and occasionally several consecutive ones. It encodes the
same in isolation as in context, so its tokens can be cached.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa

from claimsieve.llm.arrays import HASH_MULTIPLIERS, flatten_bytes, sliding_byte_view

# Key layout: the piece's bytes, zero-padded, with its length in the last byte.
_KEY_BYTES = 32
MAX_INLINE_PIECE_BYTES = _KEY_BYTES - 1
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)

# Non-ASCII characters that current or older regex engines treat as whitespace.
_MULTIBYTE_SPACES = [0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B)]
_MULTIBYTE_SPACES += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:]) for code in _MULTIBYTE_SPACES
]

# Tokenizer pipeline steps known not to depend on context across the split points used here.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


class PreTokenSplitter:
    """Splits text between a word and the whitespace or punctuation that follows it.

    Texts are left unsplit if the tokenizer is not supported.
    """

    def __init__(self, tokenizer_config: Mapping[str, Any]) -> None:
        can_split = np.zeros((256, 256), bool)
        if _is_supported_tokenizer(tokenizer_config):
            alphanumeric = list((string.ascii_letters + string.digits).encode())
            punctuation = list(string.punctuation.encode())
            visible = [*alphanumeric, *punctuation, *range(0x80, 0xC0)]
            can_split[np.ix_(visible, list(string.whitespace.encode()))] = True
            can_split[np.ix_(alphanumeric, punctuation)] = True
            for token in tokenizer_config["added_tokens"]:
                for pair in pairwise(token["content"].encode()):
                    can_split[pair] = False
        self._between = can_split.ravel()
        self._after = ~np.isin(np.arange(1 << 16), _MULTIBYTE_SPACE_SUFFIXES)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts and return a flat array of pieces, plus each text's offset into it."""
        data, offsets = flatten_bytes(texts)
        pairs = sliding_byte_view(data, ">u2")
        split_points = np.flatnonzero(self._between.take(pairs)) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = self._after.take(
            pairs[np.maximum(split_points - 2, 0)]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        return pieces, boundaries.searchsorted(offsets)


def build_piece_keys(pieces: pa.Array) -> np.ndarray:
    """Pack each piece into a row of uint64 words, losslessly up to `MAX_INLINE_PIECE_BYTES`."""
    data, offsets = flatten_bytes(pieces)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    padded = sliding_byte_view(np.pad(data, (0, _KEY_BYTES)), f"V{_KEY_BYTES}")
    keys = padded[offsets[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


class PieceTable:
    """An array-backed open-addressing hash table that maps pieces to their token counts.

    Token ids are also stored if provided. Full keys are compared, so lookups are exact.
    """

    def __init__(self, capacity: int) -> None:
        self.room = capacity
        self.offsets = np.zeros(capacity + 1, np.int32)
        self.ids = np.zeros(0, np.uint32)
        self._keys = np.zeros((max(capacity, 1), _KEY_BYTES // 8), np.uint64)
        self._slot_bits = max(2 * capacity - 1, 1).bit_length()
        self._slots = np.full(1 << self._slot_bits, -1, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the entry index of each key, or -1 if it is missing.

        The token ids of entry i are `ids[offsets[i]:offsets[i + 1]]`.
        """
        result = np.full(len(keys), -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            result[pending] = entries = self._slots.take(slots)
            is_mismatch = (self._keys.take(entries, axis=0) != keys).view(
                np.uint32
            ).ravel() > 0
            collided = np.flatnonzero(is_mismatch & (entries >= 0))
            pending = pending[collided]
            keys = keys[collided]
            slots = self._next(slots[collided])
        return result

    def add(
        self, keys: np.ndarray, token_counts: np.ndarray, ids: np.ndarray | None
    ) -> None:
        """Insert keys with their token counts and ids. Pass at most `room` new, distinct keys."""
        start = len(self.offsets) - 1 - self.room
        entries = np.arange(start, start + len(keys))
        slots = self._home_slots(keys)
        self.room -= len(keys)
        self._keys[entries] = keys
        self.offsets[entries + 1] = self.offsets[start] + np.cumsum(token_counts)
        if ids is not None:
            end = self.offsets[start] + len(ids)
            if end > len(self.ids):
                self.ids = np.pad(self.ids, (0, max(len(ids), len(self.ids))))
            self.ids[self.offsets[start] : end] = ids
        while len(entries):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = entries[is_free]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = self._next(slots[collided])

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys @ HASH_MULTIPLIERS) >> np.uint64(64 - self._slot_bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)


def _is_supported_tokenizer(config: Mapping[str, Any]) -> bool:
    def get_steps(name: str, sequence_key: str) -> list[Mapping[str, Any]]:
        return config[name].get(sequence_key, [config[name]]) if config[name] else []

    def matches_any(step: Mapping[str, Any], specs: tuple[dict[str, Any], ...]) -> bool:
        return any(all(step.get(key) == spec[key] for key in spec) for spec in specs)

    splitter, *other_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    context_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        matches_any(splitter, _SPLITTING_STEPS)
        and all(
            matches_any(step, _LOCAL_STEPS)
            for step in [*get_steps("normalizer", "normalizers"), *other_steps]
        )
        and not any(
            token[name] for token in config["added_tokens"] for name in context_flags
        )
    )
