"""NumPy building blocks that several operators use inside their tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import numpy as np

# The odd number nearest to 2^64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combined_hash(
    columns: Iterable[np.ndarray], rows: int, seed: int = 0
) -> np.ndarray:
    """One well-mixed 64-bit hash for each of ``rows`` sequences, given column by column."""
    hashes = np.full(rows, seed + 1, np.uint64) * MULTIPLIER
    for column in columns:
        hashes ^= column
        hashes *= MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def find_sorted_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[found] == wanted, found, -1)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each that differs from the row before in some column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def normalize_code_points(
    texts: list[str], kept: str, gap: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts in one array, in lower case, and where each text's part begins.

    Characters whose Unicode category does not start with one of the letters ``kept`` become 0.
    A text's part is ``gap`` zeros, its characters and one more zero.
    """
    lead = "\0" * gap
    joined = "".join([f"{lead}{text}\0" for text in texts])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    folding = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
    folding[codes] = 1
    for code in np.flatnonzero(folding).tolist():
        character = chr(code)
        is_kept = unicodedata.category(character)[0] in kept
        folding[code] = ord(character.lower()[0]) if is_kept else 0
    return folding[codes], np.cumsum([0, *(len(text) + gap + 1 for text in texts)])[:-1]
