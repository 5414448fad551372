"""Encode chunks of texts as word IDs and sorted n-grams, and compress them for shuffling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from shopgauge.llm.arrays import find_sorted_indices, run_start_mask
from shopgauge.llm.ngram_trie import SHORT_CODES

# A text is encoded as START, its words, END and enough PADDING for an n-gram to begin at END.
PADDING, START, END = range(3)
_FIRST_WORD_CODE = 3
CODEBOOK_WORDS = SHORT_CODES - _FIRST_WORD_CODE
# Set on every word hash to prevent collisions with the short codes.
_HASHED_FLAG = 1 << 62
_ESCAPE = (1 << 24) - 1
_ZSTD_LEVEL = 1
_END_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK


class Codebook(NamedTuple):
    """Maps the sorted ``hashes`` of frequent words to short ``codes``. Other words use their hash.

    The codebook only improves compression; results do not depend on which words it contains.
    """

    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, hashes_by_frequency: np.ndarray) -> Codebook:
        sort_indices = np.argsort(hashes_by_frequency)
        return cls(
            hashes_by_frequency[sort_indices],
            (sort_indices + _FIRST_WORD_CODE).astype(np.int32),
        )

    def encode(self, texts: pa.Array, order: int) -> np.ndarray:
        """Encode the texts as one concatenated array of token IDs."""
        hashes, word_indices, counts = hash_words(texts)
        sort_indices = np.argsort(hashes)
        code_indices = find_sorted_indices(self.hashes, hashes[sort_indices])
        hashes[sort_indices[code_indices >= 0]] = self.codes[
            code_indices[code_indices >= 0]
        ]

        special_token_offsets = np.arange(len(counts)) * (order + 1)
        starts = np.cumsum(counts) - counts + special_token_offsets
        tokens = np.full(
            len(word_indices) + len(counts) * (order + 1), PADDING, np.int64
        )
        tokens[starts], tokens[starts + counts + 1] = START, END
        tokens[
            np.arange(len(word_indices)) + np.repeat(special_token_offsets + 1, counts)
        ] = hashes[word_indices]
        return tokens


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into them, and each text's word count.

    Text is ASCII-lowercased and split on ASCII whitespace.
    """
    parts = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = parts.flatten().view(pa.binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    counts = np.bincount(
        pc.list_parent_indices(parts).filter(is_word), minlength=len(texts)
    )
    encoded = words.filter(is_word).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return (
        (hashes >> np.uint64(2)).view(np.int64) | _HASHED_FLAG,
        encoded.indices.to_numpy(),
        counts,
    )


def window_ranks(tokens: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets of the sorted, distinct n-grams and each non-padding token's n-gram rank."""
    starts = np.flatnonzero(tokens != PADDING)
    unique_indices, ranks = _rank_distinct_keys(
        _sort_keys(sliding_window_view(_narrow_word_ids(tokens), order).T)[starts]
    )
    return starts[unique_indices], ranks


def count_distinct_ngrams(
    tokens: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams in ``tokens`` and their counts."""
    starts, ranks = window_ranks(tokens, order)
    grams = np.empty((order, len(starts)), np.int64)
    for shift, row in enumerate(grams):
        row[:] = tokens[shift:][starts]
    return grams, np.bincount(ranks)


def ngram_ranks(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the sorted, distinct n-grams and the dense rank of each input n-gram."""
    return _rank_distinct_keys(_sort_keys(_narrow_word_ids(grams)))


def sum_ngram_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams and their total counts. Overwrites ``grams`` in place."""
    unique_indices, ranks = ngram_ranks(grams)
    for row in grams:
        row[: len(unique_indices)] = row[unique_indices]
    return grams[:, : len(unique_indices)], np.bincount(ranks, counts).astype(np.int64)


def shard_ranges(
    grams: np.ndarray, boundaries: np.ndarray
) -> Iterator[tuple[int, slice]]:
    """Yield non-empty (shard, slice) ranges of sorted n-grams. Each boundary starts a shard."""
    split_points = np.searchsorted(_to_byte_keys(grams), _to_byte_keys(boundaries))
    offsets = np.concatenate([[0], split_points, [grams.shape[1]]])
    for shard in np.flatnonzero(np.diff(offsets)).tolist():
        yield shard, slice(offsets[shard], offsets[shard + 1])


def pack(rows: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length rows of non-negative integers.

    Each row is split into three byte planes, least significant first, because similar bytes
    compress better together. The few values that need more bytes are appended as full int64s.
    """
    row_bytes = [np.minimum(row, _ESCAPE).astype("<u4").view(np.uint8) for row in rows]
    parts = [data[byte::4].tobytes() for data in row_bytes for byte in range(3)]
    parts += [row[row >= _ESCAPE].astype("<i8").tobytes() for row in rows]
    # Flush each part as a separate block so that it gets its own Huffman table.
    stream = zstandard.ZstdCompressor(_ZSTD_LEVEL).compressobj(sum(map(len, parts)))
    blocks = [stream.compress(part) + stream.flush(_END_BLOCK) for part in parts]
    return b"".join([len(rows[0]).to_bytes(4, "little"), *blocks, stream.flush()])


def unpack(blobs: Sequence[bytes], height: int) -> np.ndarray:
    """Decompress the blobs and concatenate them horizontally into a matrix of ``height`` rows."""
    widths = [packed_width(blob) for blob in blobs]
    matrix = np.empty((height, sum(widths)), np.int64)
    for blob, part in zip(blobs, np.hsplit(matrix, np.cumsum(widths))):
        data = np.frombuffer(zstandard.decompress(blob[4:]), np.uint8)
        low, middle, high = (
            data[: 3 * part.size].reshape(height, 3, -1).transpose(1, 0, 2)
        )
        part[:] = values_24bit = (high.astype(np.int32) << 8 | middle) << 8 | low
        part[values_24bit == _ESCAPE] = data[3 * part.size :].view("<i8")
    return matrix


def packed_width(blob: bytes) -> int:
    """Read the row length from a packed blob's header."""
    return int.from_bytes(blob[:4], "little")


def _narrow_word_ids(words: np.ndarray) -> np.ndarray:
    """Narrow word IDs to int32, preserving order: hashes become ranks above the short codes."""
    is_hashed = words >= SHORT_CODES
    narrow_ids = words.astype(np.int32)
    narrow_ids[is_hashed] = (
        SHORT_CODES + np.unique(words[is_hashed], return_inverse=True)[1]
    )
    return narrow_ids


def _sort_keys(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Build an int64 sort key per n-gram, re-ranking whenever another word would overflow it."""
    keys = rows[0].astype(np.int64)
    for next_words in rows[1:]:
        base = int(next_words.max()) + 1
        if (int(keys.max()) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= base
        keys += next_words
    return keys


def _rank_distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.argsort(keys)
    is_run_start = run_start_mask(keys[sort_indices])
    ranks = np.empty(len(sort_indices), np.int32)
    ranks[sort_indices] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sort_indices[is_run_start], ranks


def _to_byte_keys(grams: np.ndarray) -> np.ndarray:
    """Encode n-grams as byte strings that preserve their sort order."""
    return np.ascontiguousarray(grams.T, ">i8").view(f"S{8 * len(grams)}").ravel()
