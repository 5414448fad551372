"""Character n-gram models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from shopgauge.llm.arrays import (
    combined_hash,
    normalize_code_points,
    find_sorted_indices,
)

# Maximum number of n-grams extracted per batch, regardless of text length.
WINDOW = 1 << 20


class HashArray(NamedTuple):
    """A lookup table keyed by sorted n-gram hashes and queried with binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = find_sorted_indices(self.keys, hashes)
        return np.where(indices >= 0, self.values[indices], default)


class Level(NamedTuple):
    """Discounted probabilities (``shares``) and context backoff ``weights`` for one order."""

    shares: HashArray
    weights: HashArray


class NgramBatch(NamedTuple):
    """A batch's ``distinct`` n-grams, with the ``gram`` and ``text`` index of each character."""

    distinct: np.ndarray
    gram: np.ndarray
    text: np.ndarray


def character_grams(texts: list[str], order: int) -> Iterator[NgramBatch]:
    """Yield batches of the n-grams ending at each character of the texts.

    Letters are lowercased, and each run of characters other than letters and marks collapses to
    one word boundary, so digits and punctuation carry no signal. Each text is left-padded with
    boundaries and ends with one.
    """
    codes, starts = normalize_code_points(texts, "LM", gap=order - 1)
    is_scored = codes != 0
    is_scored[1:] |= codes[:-1] != 0
    mask = is_scored.copy()
    mask[(starts[:, None] + np.arange(order - 1)).ravel()] = True
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(starts, append=len(codes))
    )
    codes = codes[mask]
    is_scored = is_scored[mask][order - 1 :]
    text_ids = text_ids[mask][order - 1 :]

    for offset in range(0, len(is_scored), WINDOW):
        batch_slice = slice(offset, offset + WINDOW)
        windows = sliding_window_view(codes, order)[batch_slice]
        positions = np.flatnonzero(is_scored[batch_slice])
        gram_ids, hashes = pd.factorize(_hash_ngrams(windows)[positions])
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[gram_ids] = positions
        yield NgramBatch(
            windows[unique_indices], gram_ids, text_ids[batch_slice][positions]
        )


def estimate_levels(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Estimate a model's levels, lowest order first, from its highest-order n-gram counts.

    Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    Each level's discount is n1 / (n1 + 2 n2), where n1 and n2 are the numbers of its n-grams seen
    once and twice (Chen and Goodman, 1998).
    """
    levels = []
    while grams.shape[1]:
        n1, n2 = (max(1, np.count_nonzero(counts == frequency)) for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        contexts, context_ids = np.unique(
            _hash_ngrams(grams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        follower_counts = np.bincount(context_ids)
        keys = _hash_ngrams(grams)
        sort_indices = np.argsort(keys)
        discounted_probs = HashArray(
            keys[sort_indices],
            np.float32((counts - discount) / totals[context_ids])[sort_indices],
        )
        levels.append(
            Level(
                discounted_probs,
                HashArray(contexts, np.float32(discount * follower_counts / totals)),
            )
        )

        suffixes = grams[:, 1:]
        _, unique_indices, counts = np.unique(
            _hash_ngrams(suffixes), return_index=True, return_counts=True
        )
        grams = suffixes[unique_indices]
    return levels[::-1]


def probabilities(
    models: Sequence[list[Level]], grams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the probability of each n-gram's last character given its context."""
    # Deduplicate and sort the lookup keys: short n-grams repeat often, and sorted lookups are faster.
    queries = [
        [
            np.unique(_hash_ngrams(grams[:, -length:end]), return_inverse=True)
            for end in (None, -1)
        ]
        for length in range(1, grams.shape[1] + 1)
    ]
    for levels in models:
        probs = np.full(len(grams), 1 / (sys.maxunicode + 1))
        for (discounted_probs, backoff_weights), (
            (keys, key_ids),
            (contexts, context_ids),
        ) in zip(levels, queries):
            probs *= backoff_weights.get(contexts, 1.0)[context_ids]
            probs += discounted_probs.get(keys, 0.0)[key_ids]
        yield probs


def cross_entropies(
    models: Sequence[list[Level]], texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-entropies in bits per character, shaped (texts, models), and scored lengths."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    for batch in character_grams(texts, order=len(models[0])):
        text_ids = np.arange(len(texts))
        starts = np.searchsorted(batch.text, text_ids)
        sizes = np.diff(starts, append=len(batch.text))
        text_ids = text_ids[sizes > 0]
        starts = starts[sizes > 0]
        lengths += sizes
        for model_index, probs in enumerate(probabilities(models, batch.distinct)):
            bits[text_ids, model_index] -= np.add.reduceat(
                np.log2(probs)[batch.gram], starts
            )
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    return combined_hash(grams.T, len(grams))
