"""Train a word n-gram model on a full corpus and store it as a trie split into equal-sized shards.

The sorted n-grams are range-partitioned across shards, so a frequent word or phrase can span as
many shards as needed. Only prefixes of the boundary n-grams belong to more than one shard, so only
their counts need to be aggregated across shards.
"""

from __future__ import annotations

import json
import math
import secrets
from collections import Counter, defaultdict
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopgauge.llm import ngram_chunks as chunks
from shopgauge.llm.batches import split_batches, to_utf8_bytes
from shopgauge.llm.ngram_trie import ZERO_PROBABILITY_CODE, Trie, prefix_nodes
from shopgauge.session import (
    new_scratch_dir,
    settings,
    create_small_dataframe,
    temporary_table,
)
from shopgauge.sources import files
from shopgauge.sources.stored import load, store

CHUNK_BYTES = 6 << 20
SHARD_BYTES = 8 << 20
# Each shard adds about 32 bytes to every task. Once this limit is reached, shard size grows instead.
MAX_SHARDS = 1 << 20
# Sample sizes for the codebook and shard boundaries. They affect partitioning, not the counts.
CODEBOOK_SAMPLE_BYTES = 128 << 20
SAMPLES_PER_SHARD = 64
SAMPLED_TEXT_SHARE = 0.02

_INT64_LIST = pa.list_(pa.int64())
_MERGED_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "grams": pa.binary(),
        "tokens": pa.int64(),
        "inner": pa.list_(_INT64_LIST),
        "seams": pa.list_(
            pa.struct(dict(prefix=_INT64_LIST, count=pa.int64(), followers=pa.int64()))
        ),
    }
)


@dataclass(frozen=True)
class NgramModel:
    """Metadata for the tries in ``folder``. ``tags`` holds each shard's file tag, or 0 if no file.

    ``tokens`` is the number of training tokens and ``words`` is the vocabulary size; both include
    the end-of-text token. ``step`` is the quantization step of the stored log10 probabilities.
    """

    order: int
    tokens: int
    words: int
    step: float
    folder: str
    tags: np.ndarray
    boundaries: np.ndarray
    codebook: chunks.Codebook

    def trie(self, shard: int) -> Trie | None:
        """Open a shard's trie, or return None if no n-gram in its range was seen."""
        tag = self.tags[shard]
        return Trie.open(_trie_path(self.folder, shard, tag)) if tag else None


def train_ngram_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    chunk_bytes: int = CHUNK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> NgramModel:
    """Count all n-grams in the full ``text`` of each row and store the model under ``folder``.

    ``folder`` defaults to a new shared scratch directory. Executors write and memory-map the trie
    files through PyArrow, so it must be a mounted directory or storage that PyArrow can access.

    Text is ASCII-lowercased and split on ASCII whitespace, and words are identified by 62-bit
    hashes. Null text is treated as empty and still contributes an end token. Duplicate rows are
    each counted, and empty input produces a model with an empty vocabulary. Smoothing uses
    interpolated absolute discounting, backing off to add-one unigram probabilities. No n-grams are
    pruned.

    Tasks process ``chunk_bytes`` of text at a time, with one shard per ``shard_bytes`` of text. A
    task needs about 40 times the larger of the two in memory; scale both with executor memory.
    """
    if order < 2:
        raise ValueError("The order must be at least 2.")
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder or new_scratch_dir(spark, "ngram-model"))
    texts = docs.select(to_utf8_bytes("text").alias("text"))
    corpus_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_shards = min(math.ceil(corpus_bytes / shard_bytes), MAX_SHARDS)
    with low_footprint_settings(spark, chunk_bytes):
        sample = texts.sample(min(1.0, CODEBOOK_SAMPLE_BYTES / corpus_bytes), seed=0)
        codebook = _build_codebook(sample, chunk_bytes)
        boundaries = _compute_shard_boundaries(
            texts, corpus_bytes, num_shards, codebook, order, chunk_bytes
        )

    def count_partition(batches):
        for batch in split_batches(batches, "text", chunk_bytes):
            yield _count_chunk_ngrams(codebook.encode(batch["text"], order), boundaries)

    def merge_shard(shard_rows: pa.Table) -> pa.Table:
        shard = shard_rows["shard"][0].as_py()
        merged = _merge_shard_counts(
            shard_rows["grams"].to_pylist(),
            boundaries[:, max(shard - 1, 0) : shard + 1],
        )
        return pa.Table.from_pylist([{"shard": shard, **merged}], _MERGED_SCHEMA)

    partial_counts = texts.mapInArrow(count_partition, "shard int, grams binary")
    merged = partial_counts.groupBy("shard").applyInArrow(
        merge_shard, from_arrow_schema(_MERGED_SCHEMA)
    )
    with low_footprint_settings(spark, chunk_bytes), temporary_table(
        merged, "ngram-counts"
    ) as counts:
        corpus_stats = _CorpusStats(counts.drop("grams").toArrow().to_pylist(), order)
        shard_tags = _write_tries(counts, corpus_stats, order, folder).toArrow()

    tags = np.zeros(boundaries.shape[1] + 1, np.int64)
    tags[shard_tags["shard"].to_numpy()] = shard_tags["tag"].to_numpy()
    model_stats = (corpus_stats.tokens, corpus_stats.words, corpus_stats.step)
    return NgramModel(order, *model_stats, folder, tags, boundaries, codebook)


def save_ngram_model(spark: SparkSession, model: NgramModel, folder: str) -> None:
    """Save the metadata needed by :func:`load_ngram_model`. The trie files are not copied."""
    metadata = {
        name: getattr(model, name)
        for name in ("order", "tokens", "words", "step", "folder")
    }
    arrays = dict(
        tags=model.tags, boundaries=model.boundaries.ravel(), **model.codebook._asdict()
    )
    columns = {name: [values] for name, values in arrays.items()}
    store(
        create_small_dataframe(spark, facts=[json.dumps(metadata)], **columns),
        f"{folder}/model",
    )


def load_ngram_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model most recently saved in ``folder``."""
    table = load(spark, f"{folder}/model").toArrow()
    metadata = json.loads(table["facts"][0].as_py())
    tags, boundaries, hashes, codes = (
        table[name][0].values.to_numpy()
        for name in ("tags", "boundaries", "hashes", "codes")
    )
    boundaries = boundaries.reshape(metadata["order"], -1)
    codebook = chunks.Codebook(hashes, codes)
    return NgramModel(**metadata, tags=tags, boundaries=boundaries, codebook=codebook)


def low_footprint_settings(
    spark: SparkSession, chunk_bytes: int
) -> AbstractContextManager:
    """Return a context manager that limits memory and disk use for eagerly materialized steps.

    Arrow batches sent to Python are capped at about one chunk, and shuffle files are deleted when
    the step finishes instead of at the next garbage collection.
    """
    overrides = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(chunk_bytes * 15 // 16 + 1),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return settings(spark, overrides)


def _build_codebook(sample: DataFrame, chunk_bytes: int) -> chunks.Codebook:
    def count_words(batches):
        for batch in split_batches(batches, "text", chunk_bytes):
            hashes, word_indices, _ = chunks.hash_words(batch["text"])
            yield pa.record_batch({"hash": hashes, "count": np.bincount(word_indices)})

    counts = (
        sample.mapInArrow(count_words, "hash bigint, count bigint")
        .groupBy("hash")
        .sum("count")
    )
    top_words = counts.orderBy(F.desc("sum(count)"), "hash").limit(
        chunks.CODEBOOK_WORDS
    )
    return chunks.Codebook.of(top_words.select("hash").toArrow()["hash"].to_numpy())


def _compute_shard_boundaries(
    texts: DataFrame,
    corpus_bytes: int,
    num_shards: int,
    codebook: chunks.Codebook,
    order: int,
    chunk_bytes: int,
) -> np.ndarray:
    """Choose boundary n-grams so that shards receive similar numbers of rows from each chunk."""
    fraction = min(1.0, max(SAMPLED_TEXT_SHARE, 2 * chunk_bytes / corpus_bytes))
    samples_per_byte = SAMPLES_PER_SHARD * num_shards / (fraction * corpus_bytes)

    def sample_ngrams(batches):
        rng = np.random.default_rng(0)
        for batch in split_batches(batches, "text", chunk_bytes):
            grams, _ = chunks.count_distinct_ngrams(
                codebook.encode(batch["text"], order), order
            )
            sampled_grams = rng.choice(
                grams, math.ceil(samples_per_byte * batch["text"].nbytes), axis=1
            )
            yield pa.record_batch({"grams": [chunks.pack(sampled_grams)]})

    # Repartition the sample into full chunks so that n-grams repeat at the same rate as in counting.
    sample = texts.sample(fraction, seed=1).repartition(
        math.ceil(fraction * corpus_bytes / chunk_bytes)
    )
    blobs = (
        sample.mapInArrow(sample_ngrams, "grams binary").toArrow()["grams"].to_pylist()
    )
    if not blobs:
        return np.empty((order, 0), np.int64)
    grams = chunks.unpack(blobs, order)
    boundary_indices = np.lexsort(grams[::-1])[
        np.arange(1, num_shards) * grams.shape[1] // num_shards
    ]
    return np.unique(grams[:, boundary_indices], axis=1)


def _count_chunk_ngrams(tokens: np.ndarray, boundaries: np.ndarray) -> pa.RecordBatch:
    """Count a chunk's n-grams and pack them with their counts into one row per shard."""
    grams, counts = chunks.count_distinct_ngrams(tokens, order=len(boundaries))
    shards, spans = zip(*chunks.shard_ranges(grams, boundaries))
    blobs = [chunks.pack([*grams[:, span], counts[span]]) for span in spans]
    return pa.record_batch({"shard": pa.array(shards, pa.int32()), "grams": blobs})


def _merge_shard_counts(blobs: list[bytes], boundaries: np.ndarray) -> dict:
    """Merge a shard's partial counts and compute the statistics needed across shards.

    The shard's boundary n-grams are added with a count of 0, so the prefixes it may share with
    adjacent shards (``seams``) are exactly the first and last of each length. For the remaining
    prefixes of each length, ``inner`` reports how many occur at least once, exactly once and
    exactly twice.
    """
    boundary_blob = chunks.pack([*boundaries, np.zeros_like(boundaries[0])])
    unpacked = chunks.unpack([*blobs, boundary_blob], len(boundaries) + 1)
    grams, counts = chunks.sum_ngram_counts(unpacked[:-1], unpacked[-1])

    boundary_stats, interior_stats = [], []
    for length, nodes in enumerate(prefix_nodes(grams, counts), 1):
        for node in {0, len(nodes.first) - 1}:
            prefix = grams[:length, nodes.first[node]]
            boundary_stats.append(
                {
                    "prefix": prefix,
                    "count": nodes.count[node],
                    "followers": nodes.followers[node],
                }
            )
        interior_stats.append(
            _counts_of_counts(nodes.count[1:-1], grams[length - 1, nodes.first[1:-1]])
        )
    return {
        "grams": chunks.pack([*grams, counts]),
        "tokens": counts[grams[0] != chunks.START].sum(),
        "inner": interior_stats,
        "seams": boundary_stats,
    }


def _counts_of_counts(counts: np.ndarray, last_words: np.ndarray) -> np.ndarray:
    """Count the n-grams ending in a word or END whose frequency is nonzero, one and two."""
    counts = counts[last_words >= chunks.END]
    return np.array([np.sum(counts > 0), np.sum(counts == 1), np.sum(counts == 2)])


class _CorpusStats:
    """Corpus-wide statistics aggregated from per-shard summaries.

    ``seams`` maps each prefix that may span shards to its count and number of distinct followers.
    """

    def __init__(self, shards: Iterable[dict], order: int) -> None:
        self.tokens = 0
        boundary_stats = defaultdict(lambda: np.zeros(2, np.int64))
        shards_per_prefix = Counter()
        counts_of_counts = np.zeros((order, 3), np.int64)
        for shard in shards:
            self.tokens += shard["tokens"]
            counts_of_counts += shard["inner"]
            for entry in shard["seams"]:
                boundary_stats[tuple(entry["prefix"])] += (
                    entry["count"],
                    entry["followers"],
                )
                shards_per_prefix[tuple(entry["prefix"])] += entry["count"] > 0
        self.seams = dict(boundary_stats)
        for prefix, prefix_stats in self.seams.items():
            counts_of_counts[len(prefix) - 1] += _counts_of_counts(
                prefix_stats[:1], np.array(prefix[-1:])
            )
            if len(prefix) > 1 and shards_per_prefix[prefix]:
                # Undo double counting: each shard with this prefix counted it as a context follower.
                self.seams[prefix[:-1]][1] -= shards_per_prefix[prefix] - 1

        self.words = int(counts_of_counts[0, 0])
        n1, n2 = np.maximum(counts_of_counts[1:, 1:], 1).T
        self.discounts = n1 / (n1 + 2 * n2)
        min_prob = min(self.discounts.min(), 1 - self.discounts.max()) / max(
            self.tokens, 1
        )
        self.step = -math.log10(min_prob) / (ZERO_PROBABILITY_CODE - 1)


def _trie_path(folder: str, shard: int, tag: int) -> str:
    return f"{folder}/tries/{shard:07d}-{tag:016x}.trie"


def _write_tries(
    counts: DataFrame, corpus_stats: _CorpusStats, order: int, folder: str
) -> DataFrame:
    """Write each trie with a unique ``tag`` per attempt; only successful tasks return their tags."""

    def write_shard(shard: int, blob: bytes) -> int:
        unpacked = chunks.unpack([blob], order + 1)
        grams = unpacked[:-1]
        levels = prefix_nodes(unpacked[:-1], unpacked[-1])
        for length, nodes in enumerate(levels, 1):
            for node in (0, -1):
                prefix = tuple(grams[:length, nodes.first[node]].tolist())
                nodes.count[node], nodes.followers[node] = corpus_stats.seams[prefix]
        tag = 1 + secrets.randbits(62)
        trie = Trie.build(grams, levels, corpus_stats.discounts, corpus_stats.step)
        trie.write(_trie_path(folder, shard, tag))
        return tag

    def write_partition(batches):
        for batch in batches:
            for shard, blob in zip(batch["shard"].to_pylist(), batch["grams"]):
                yield pa.record_batch(
                    {"shard": [shard], "tag": [write_shard(shard, blob.as_py())]}
                )

    return counts.select("shard", "grams").mapInArrow(
        write_partition, "shard bigint, tag bigint"
    )
