"""One n-gram model shard: a file-backed Elias-Fano trie with probabilities quantised to one byte.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets",
2017. N-grams are passed as matrices of word IDs with one row per word position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from shopgauge.llm.arrays import find_sorted_indices, run_start_mask
from shopgauge.llm.elias_fano import EliasFano

# Quantisation code for probability zero. Code 0 represents probability one.
ZERO_PROBABILITY_CODE = 255
# Word IDs below this threshold are short codes; the rest are hashes.
SHORT_CODES = 1 << 20


class PrefixNodes(NamedTuple):
    """The distinct prefixes of a given length in a set of sorted n-grams.

    For each prefix, ``first`` is the index of its first n-gram, ``count`` is its frequency and
    ``followers`` is the number of distinct words that follow it.
    """

    first: np.ndarray
    count: np.ndarray
    followers: np.ndarray


class Level(NamedTuple):
    """A trie level holding the n-grams of a single order, for n >= 2.

    The children of node i in the parent level span ``pointers[i]`` to ``pointers[i + 1]``,
    exclusive. Their word IDs are stored 1-based and offset by the last value of the preceding
    contexts, so ``words`` is a single increasing sequence with a leading 0. ``shares`` holds the
    children's discounted probabilities and ``weights`` holds each context's backoff weight.
    """

    pointers: EliasFano
    words: EliasFano
    shares: np.ndarray
    weights: np.ndarray

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word), or -1. Equal parents should be adjacent."""
        starts = run_start_mask(parents)
        context = np.cumsum(starts) - 1
        begin = self.pointers.at(parents[starts])
        end = self.pointers.at(parents[starts] + 1)
        position, is_stored = self.words.successor(
            self.words.at(begin)[context] + words + 1
        )
        return np.where(is_stored & (position <= end[context]), position - 1, -1)


class Trie(NamedTuple):
    """A shard's n-gram trie, with first words in ``roots`` and longer prefixes in ``levels``.

    ``totals`` holds cumulative sums of the exact root counts. A word's stored ID is its short code
    if it has one, or else ``SHORT_CODES`` plus its index in the sorted ``hashes``.
    """

    hashes: np.ndarray
    roots: EliasFano
    totals: EliasFano
    levels: list[Level]

    @classmethod
    def build(
        cls,
        ngrams: np.ndarray,
        nodes: Sequence[PrefixNodes],
        discounts: Sequence[float],
        step: float,
    ) -> Trie:
        """Build a trie from sorted, distinct ``ngrams`` using interpolated absolute discounting."""
        hashes = np.sort(ngrams[ngrams >= SHORT_CODES])
        hashes = hashes[run_start_mask(hashes)]
        levels = []
        for words, parents, level, discount in zip(
            ngrams[1:], nodes, nodes[1:], discounts
        ):
            pointers = np.searchsorted(
                level.first, np.append(parents.first, len(words))
            )
            word_ids = _to_stored_ids(words[level.first], hashes) + 1
            sizes = np.diff(pointers)
            word_ids += np.repeat(_running_sums(word_ids[pointers[1:-1] - 1]), sizes)
            levels.append(
                Level(
                    EliasFano.encode(pointers),
                    EliasFano.encode(np.append(0, word_ids)),
                    _quantise_ratios(
                        level.count - discount,
                        parents.count.repeat(sizes),
                        step,
                        ZERO_PROBABILITY_CODE,
                    ),
                    _quantise_ratios(
                        discount * parents.followers, parents.count, step, otherwise=0
                    ),
                )
            )
        roots = _to_stored_ids(ngrams[0, nodes[0].first], hashes)
        totals = _running_sums(nodes[0].count)
        return cls(hashes, EliasFano.encode(roots), EliasFano.encode(totals), levels)

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a row of first-word counts, then backoff and probability code rows per level."""
        results = np.zeros((1 + 2 * len(self.levels), ngrams.shape[1]), np.int64)
        # Sorted n-grams share prefixes, so look up each prefix only once.
        starts = run_start_mask(ngrams[0])
        prefix = np.cumsum(starts) - 1
        word_ids = _to_stored_ids(ngrams[0, starts], self.hashes)
        position, is_stored = self.roots.successor(np.maximum(word_ids, 0))
        node = np.where(is_stored & (word_ids >= 0), position, -1)
        clamped = np.maximum(node, 0)
        results[0] = (
            (self.totals.at(clamped + 1) - self.totals.at(clamped)) * (node >= 0)
        )[prefix]

        for depth, level in enumerate(self.levels, 1):
            results[2 * depth - 1] = np.where(node >= 0, level.weights[node], 0)[prefix]
            starts = starts | run_start_mask(ngrams[depth])
            parent = node[prefix[starts]]
            word_ids = _to_stored_ids(ngrams[depth, starts], self.hashes)
            valid_indices = np.flatnonzero((parent >= 0) & (word_ids >= 0))
            node = np.full(len(parent), -1)
            node[valid_indices] = level.children(
                parent[valid_indices], word_ids[valid_indices]
            )
            prefix = np.cumsum(starts) - 1
            results[2 * depth] = np.where(
                node >= 0, level.shares[node], ZERO_PROBABILITY_CODE
            )[prefix]
        return results

    def write(self, uri: str) -> None:
        """Write the arrays sequentially, uncompressed and aligned to 64 bytes."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path) as file:
            for array in self._arrays():
                pa.ipc.write_tensor(pa.Tensor.from_numpy(array), file)
                file.write(bytes(-file.tell() % 64))

    @classmethod
    def open(cls, uri: str) -> Trie:
        """Load a trie, memory-mapping the file if it is local and reading it otherwise."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        arrays = []
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as file:
            while file.tell() < file.size():
                arrays.append(pa.ipc.read_tensor(file).to_numpy())
                file.read(-file.tell() % 64)

        def pop_sequence() -> EliasFano:
            return EliasFano(*(arrays.pop(0) for _ in EliasFano._fields))

        trie = cls(arrays.pop(0), pop_sequence(), pop_sequence(), [])
        while arrays:
            trie.levels.append(
                Level(pop_sequence(), pop_sequence(), arrays.pop(0), arrays.pop(0))
            )
        return trie

    def _arrays(self) -> Iterator[np.ndarray]:
        yield from (self.hashes, *self.roots, *self.totals)
        for level in self.levels:
            yield from (*level.pointers, *level.words, level.shares, level.weights)


def prefix_nodes(ngrams: np.ndarray, counts: np.ndarray) -> list[PrefixNodes]:
    """Return the prefix nodes of each length for sorted, distinct ``ngrams``.

    Nodes with a count of 0 are not counted as followers.
    """
    first_indices = [
        np.flatnonzero(run_start_mask(*ngrams[: depth + 1]))
        for depth in range(len(ngrams))
    ]
    totals = [np.add.reduceat(counts, first) for first in first_indices]
    followers = [
        np.add.reduceat(
            child_counts > 0, np.searchsorted(child_first, first), dtype=np.int64
        )
        for first, child_first, child_counts in zip(
            first_indices, first_indices[1:], totals[1:]
        )
    ]
    return list(
        map(
            PrefixNodes,
            first_indices,
            totals,
            [*followers, np.zeros(len(counts), np.int8)],
        )
    )


def probability_table(step: float) -> np.ndarray:
    """Return the dequantisation table: ``10 ** (-step * code)``, or zero for the last code."""
    return np.append(10.0 ** (-step * np.arange(ZERO_PROBABILITY_CODE)), 0.0)


def _to_stored_ids(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Replace word hashes in place with their stored IDs, or with -1 if not found."""
    hashed_positions = np.flatnonzero(words >= SHORT_CODES)
    hash_indices = find_sorted_indices(hashes, words[hashed_positions])
    words[hashed_positions] = np.where(
        hash_indices >= 0, SHORT_CODES + hash_indices, -1
    )
    return words


def _quantise_ratios(
    numerators: np.ndarray, denominators: np.ndarray, step: float, otherwise: int
) -> np.ndarray:
    """Quantise each ratio to the nearest code on the log10 grid shared by all shards.

    Ratios with a non-positive numerator get the code ``otherwise``.
    """
    codes = np.full(len(numerators), otherwise, np.uint8)
    is_positive = numerators > 0
    steps = np.rint(
        np.log10(denominators[is_positive] / numerators[is_positive]) / step
    )
    codes[is_positive] = np.minimum(steps, ZERO_PROBABILITY_CODE - 1)
    return codes


def _running_sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(values))
