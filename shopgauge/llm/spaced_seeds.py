"""Spaced-seed hashing of word sequences, for matching passages despite word substitutions."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shopgauge.llm.arrays import MULTIPLIER, combined_hash, normalize_code_points

# Kana and CJK unified ideographs are written without spaces, so each character counts as a word.
_UNSPACED_FIRST, _UNSPACED_LAST = 0x3040, 0x9FFF


class HashedWords(NamedTuple):
    """Nonzero word hashes for a batch of texts, with zero padding around each text."""

    hashes: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position in ``hashes`` to its text index and word offset within that text."""
        text_indices = np.searchsorted(self.firsts, positions, "right") - 1
        return text_indices, positions - self.firsts[text_indices]


@dataclass(frozen=True)
class SpacedSeeds:
    """Finds spans of ``window`` words that match across texts with at most ``substitutions``.

    A mask hashes the words at its 1s and ignores those at its 0s. The masks must be lossless:
    for any placement of the substitutions, some mask fits in the window and avoids them (Kucherov,
    Noé and Roytberg, "Multiseed lossless filtration", 2005).
    """

    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        for mask in self.masks:
            if (
                mask.strip("01")
                or mask[0] + mask[-1] != "11"
                or len(mask) > self.window
            ):
                raise ValueError(
                    f"{mask} is not a mask of 1s and inner 0s that fits the window."
                )
        if self.tolerated(self.window) < self.substitutions:
            raise ValueError(
                "These masks would miss some overlaps with so many substitutions."
            )

    @property
    def margin(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def tolerated(self, length: int) -> int:
        """Return how many substitutions a span of ``length`` words can have and always be found.

        The result is capped at ``substitutions``, and is -1 if no mask fits the span.
        """
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for mismatch_bits in itertools.combinations(
                [1 << i for i in range(length)], count
            ):
                if all(mask & sum(mismatch_bits) for mask in shifted_masks):
                    return count - 1
        return self.substitutions

    def words(self, texts: list[bytes]) -> HashedWords:
        """Split texts into words (lowercased runs of letters, marks and digits) and hash them."""
        codes, text_offsets = normalize_code_points(
            [text.decode(errors="replace") for text in texts], "LMN"
        )
        is_cjk = (codes >= _UNSPACED_FIRST) & (codes <= _UNSPACED_LAST)
        starts = 1 + np.flatnonzero(
            (codes[1:] != 0) & ((codes[:-1] == 0) | is_cjk[1:] | is_cjk[:-1])
        )
        word_offsets = np.searchsorted(starts, text_offsets)
        counts = np.diff(word_offsets, append=len(starts))
        padding = self.window * np.arange(1, len(texts) + 1)

        hashes = np.zeros(len(starts) + self.window * (len(texts) + 1), np.uint32)
        hashes[np.arange(len(starts)) + np.repeat(padding, counts)] = _word_hashes(
            codes, starts
        )
        return HashedWords(hashes, word_offsets + padding, counts)

    def seeds(self, words: HashedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each mask, yield the positions where it fits within a text and their seed hashes."""
        hashes = words.hashes.astype(np.uint64)
        is_word = words.hashes != 0
        for mask_index, mask in enumerate(self.masks):
            count = len(hashes) - len(mask) + 1
            columns = (
                hashes[i : i + count] for i, bit in enumerate(mask) if bit == "1"
            )
            positions = np.flatnonzero(is_word[:count] & is_word[-count:])
            yield positions, combined_hash(columns, count, mask_index)[positions]

    def contexts(self, words: HashedWords, positions: np.ndarray) -> np.ndarray:
        """For each seed, return the word hashes spanning all windows that contain it."""
        windows = sliding_window_view(words.hashes, self.margin + self.window)
        return windows[positions - self.margin]

    def verify(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> tuple[np.ndarray, ...]:
        """Check aligned contexts for spans of ``length`` words within the substitution limit.

        Returns whether each pair has such a span, and the offsets of the first and last matching
        words in those spans, relative to the seed.
        """
        both_present = (left != 0) & (right != 0)
        equal = both_present & (left == right)
        min_matches = length - self.tolerated(length)
        covered = np.zeros_like(equal)
        for start in range(equal.shape[1] - length + 1):
            span = slice(start, start + length)
            is_match = both_present[:, span].all(axis=1) & (
                equal[:, span].sum(axis=1) >= min_matches
            )
            covered[is_match, span] = equal[is_match, span]
        first = covered.argmax(axis=1)
        last = covered.shape[1] - 1 - covered[:, ::-1].argmax(axis=1)
        return covered.any(axis=1), first - self.margin, last - self.margin


def _word_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute each word's polynomial hash: its weighted code sum divided by its first weight."""
    weights = np.cumprod(np.full(len(codes), MULTIPLIER))
    sums = np.add.reduceat(weights * codes, starts)
    # Modulo 2^64, 1 / weights[i] equals weights[-1 - i] times a constant.
    mod_inverse = np.uint64(pow(int(weights[-1]), -1, 2**64))
    hashes = combined_hash([sums * weights[-1 - starts] * mod_inverse], len(starts))
    return np.maximum(hashes >> np.uint64(32), 1)
