"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit values.

A value is split into chunks, lowest bits first. Level 0 holds the first chunk of every value, and
each later level holds the next chunk of the values that need one. A level's continuation bitmap
marks those values, and the rank of a set bit is the value's position in the next level. A directory
of cumulative popcounts answers rank queries in constant time, allowing random access to any value.

The serialized format uses little-endian 64-bit words: the number of levels, each level's chunk width
and count, then each level's chunks, bitmap and directory. The last level stores only its chunks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from claimsieve.llm.arrays import lengths_to_offsets, sliding_byte_view

_WORD_DTYPE = np.dtype("<u8")
_WORDS_PER_RANK = 8
_BITS_PER_FLAG = 1 + 1 / _WORDS_PER_RANK


class _Level(NamedTuple):
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def read(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        words = sliding_byte_view(self.chunks.view(np.uint8), "<i8")[bit_offsets >> 3]
        return ((words >> (bit_offsets & 7)) & ((1 << self.width) - 1)).astype(
            np.uint32
        )

    def continues(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap.view(np.uint8).take(positions >> 3) >> (positions & 7)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        blocks, bit_offsets = np.divmod(positions, 64 * _WORDS_PER_RANK)
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
        )
        words = self.bitmap.reshape(-1, _WORDS_PER_RANK)[blocks]
        popcounts = np.bitwise_count(words << (64 - prefix_bits).astype(np.uint64))
        return (self.directory[blocks] + popcounts.sum(axis=1)).astype(np.int64)


class AddressableCodes:
    """Zero-copy reader that accesses only the words needed to decode the requested values."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        words = np.frombuffer(buffer, _WORD_DTYPE)
        start = 1 + 2 * int(words[0])
        level_headers = words[1:start].reshape(-1, 2).tolist()
        self._count = level_headers[0][1]
        self._levels = []
        for level_num, (width, count) in enumerate(level_headers, 1):
            num_blocks = (
                _count_rank_blocks(count) if level_num < len(level_headers) else 0
            )
            ends = start + np.cumsum(
                [
                    _count_chunk_words(count, width),
                    num_blocks * _WORDS_PER_RANK,
                    num_blocks,
                ]
            )
            self._levels.append(_Level(width, *np.split(words, [start, *ends])[1:-1]))
            start = ends[-1]

    def __len__(self) -> int:
        return self._count

    @property
    def widths(self) -> list[int]:
        """The chunk width of each level, in bits."""
        return [level.width for level in self._levels]

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at `positions`, using one rank query per position and level."""
        return self._read(np.asarray(positions, np.int64), consecutive=False)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in `[start, stop)`, using one rank query per level."""
        return self._read(np.arange(start, stop), consecutive=True)

    def _read(self, positions: np.ndarray, consecutive: bool) -> np.ndarray:
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError(f"Positions must lie between 0 and {len(self) - 1}")
        values = self._levels[0].read(positions)
        pending = np.arange(len(positions))
        shift = 0
        for level, next_level in zip(self._levels, self._levels[1:]):
            continued = np.flatnonzero(level.continues(positions))
            if consecutive:
                positions = level.rank(positions[continued[:1]]) + np.arange(
                    len(continued)
                )
            else:
                positions = level.rank(positions[continued])
            pending = pending[continued]
            shift = shift + level.width
            values[pending] |= next_level.read(positions) << np.uint32(shift)
        return values


def encode(values: np.ndarray) -> bytes:
    """Encode the values using the chunk widths that minimize the encoded size."""
    values = np.asarray(values, np.uint32)
    widths = _find_optimal_widths(values)
    header, sections = [len(widths)], []
    for level_num, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_bits(values & np.uint32((1 << width) - 1), width))
        if level_num < len(widths):
            high_bits = values >> np.uint32(width)
            flags = np.packbits(high_bits > 0, bitorder="little")
            padding = 8 * _WORDS_PER_RANK * _count_rank_blocks(len(values)) - len(flags)
            bitmap = np.pad(flags, (0, padding)).view(_WORD_DTYPE)
            popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_RANK).sum(1, np.int64)
            )
            sections += [bitmap, lengths_to_offsets(popcounts)[:-1]]
            values = high_bits.compress(high_bits > 0)
    return b"".join(
        np.asarray(section).astype(_WORD_DTYPE).tobytes()
        for section in [header, *sections]
    )


def _find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the size-minimizing chunk widths by dynamic programming from the highest bit down."""
    num_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_by_bit: dict[int, tuple[float, list[int]]] = {num_bits: (0.0, [])}
    for low in reversed(range(num_bits)):
        count = np.count_nonzero(values >= 1 << low) if low else len(values)
        best_by_bit[low] = min(
            (
                count * (high - low + _BITS_PER_FLAG * (high < num_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_bit.items()
        )
    return best_by_bit[0][1]


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks of `width` bits. Each group of 64 chunks fills exactly `width` words."""
    lanes = (
        np.pad(chunks, (0, -len(chunks) % 64))
        .reshape(-1, 64)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, 64)
        words[word_idx] |= lane << np.uint64(shift)
        if shift + width > 64:
            words[word_idx + 1] |= lane >> np.uint64(64 - shift)
    return np.append(words.T, np.uint64(0))


def _count_chunk_words(count: int, width: int) -> int:
    """Count the packed words, plus one padding word so the last chunk allows a full-word read."""
    return -(-count // 64) * width + 1


def _count_rank_blocks(count: int) -> int:
    return -(-count // (64 * _WORDS_PER_RANK))
