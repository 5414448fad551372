"""Near-optimal compression of non-decreasing integers, searchable without decompression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shopgauge.llm.arrays import run_start_mask

# Lookup table of set-bit positions for each byte value, least significant bit first.
_SELECT_IN_BYTE = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).ravel()


class EliasFano(NamedTuple):
    """An Elias-Fano encoded sequence (Vigna, "Quasi-succinct indices", 2013).

    ``lower`` packs the low bits of each value. ``upper`` stores the high bits in unary: value i
    sets the bit at its high part plus i. ``ranks`` counts the set bits before each word of
    ``upper``. ``shape`` holds the length, the number of low bits and the last value. All four are
    arrays and may be views of a memory-mapped file. All query methods are vectorized.
    """

    shape: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    ranks: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty sequence of fewer than 2^30 values, each below 2^56."""
        count, last = len(values), int(values[-1])
        width = max(0, (last // count).bit_length() - 1)
        low_bytes = values.astype("<i8").view(np.uint8).reshape(count, 8)
        lower = _pack_words(
            np.unpackbits(low_bytes, axis=1, count=width, bitorder="little").ravel()
        )

        unary = np.zeros(count + (last >> width) + 1, np.uint8)
        unary[(values >> width) + np.arange(count)] = 1
        upper = _pack_words(unary)
        popcounts = np.bitwise_count(upper).astype(np.int64)
        ranks = (np.cumsum(popcounts) - popcounts).astype(np.uint32)
        return cls(np.array([count, width, last]), lower, upper, ranks)

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        high = self._select(1, self.ranks, indexes) - indexes
        return high << self.shape[1] | self._low(indexes)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        The index is the length of the sequence if there is no such value.
        """
        _, width, last = self.shape.tolist()
        order = np.argsort(targets)
        sorted_targets = targets[order]
        high = np.minimum(sorted_targets, last) >> width
        is_first = run_start_mask(high)
        high = high[is_first]
        bucket = np.cumsum(is_first) - 1

        # Values with the same high bits form a bucket between consecutive zeros of the unary code.
        # Only the queried buckets are decoded, once each.
        zero_ranks = 64 * np.arange(len(self.ranks), dtype=np.uint32) - self.ranks
        starts = np.where(
            high > 0, self._select(0, zero_ranks, np.maximum(high - 1, 0)) - high + 1, 0
        )
        sizes = self._select(0, zero_ranks, high) - high - starts
        offsets = starts - (np.cumsum(sizes) - sizes)
        indexes = np.arange(sizes.sum()) + offsets.repeat(sizes)
        values = (high << width).repeat(sizes) | self._low(indexes)

        insertion_points = np.searchsorted(values, sorted_targets)
        positions = np.empty_like(order)
        is_match = np.empty(len(order), bool)
        positions[order] = insertion_points + offsets[bucket]
        is_match[order] = np.append(values, -1)[insertion_points] == sorted_targets
        return positions, is_match

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        """Read the low bits at each index. One unaligned 8-byte load covers any 56-bit field."""
        width = int(self.shape[1])
        unaligned_words = np.ndarray(
            self.lower.nbytes - 7, "<i8", self.lower, strides=(1,)
        )
        offsets = indexes * width
        return unaligned_words[offsets >> 3] >> (offsets & 7) & (1 << width) - 1

    def _select(self, bit: int, ranks: np.ndarray, ordinals: np.ndarray) -> np.ndarray:
        """Locate the n-th ``bit`` in ``upper`` for each ordinal n, given that bit's ``ranks``."""
        word_index = np.searchsorted(ranks, ordinals.astype(np.uint32), "right") - 1
        remaining = (ordinals - ranks[word_index]).astype(np.uint8)
        bits = self.upper[word_index] if bit else ~self.upper[word_index]
        bit_offset = np.zeros(len(word_index), np.uint8)
        for half_width, dtype in ((32, np.uint32), (16, np.uint16), (8, np.uint8)):
            low_popcount = np.bitwise_count(bits.astype(dtype))
            in_high_half = (remaining >= low_popcount).view(np.uint8)
            remaining -= low_popcount * in_high_half
            bit_offset += in_high_half * half_width
            bits = (bits >> in_high_half * half_width).astype(dtype)
        return (
            64 * word_index
            + bit_offset
            + _SELECT_IN_BYTE[bits.astype(np.intp) * 8 + remaining]
        )


def _pack_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, adding a padding word to keep trailing reads in bounds."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8 + 8)).view("<u8")
