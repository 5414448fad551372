"""Detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopgauge.llm.batches import split_batches, to_utf8_bytes
from shopgauge.llm.bloom import BloomFilter
from shopgauge.llm.documents import document_key, drop_flagged_documents
from shopgauge.llm.spaced_seeds import SpacedSeeds
from shopgauge.session import materialized

_SEED_FIELDS = "seed bigint, word bigint, words bigint, context array<int>"


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find passages shared between ``docs`` and ``benchmark``.

    By default, a match is 13 consecutive words with at most two substitutions, ignoring case and
    punctuation. Shorter items must match in full, with as many substitutions as the masks tolerate
    at that length. Items shorter than the shortest mask (7 words) are never reported.

    Returns one row per document, item and alignment: ``doc_id``, ``item_id``, the document span
    from ``start_word`` to ``end_word`` (exclusive), and ``item_word``, the span's start offset in
    the item. Null and empty texts never match. Duplicate rows produce one result, null IDs are
    preserved, and other columns are ignored.
    """
    overlaps = _join_on_seeds(docs, benchmark, seeds)
    return overlaps.select(
        "key.doc_id", "item_id", "start_word", "end_word", "item_word"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Aggregate :func:`find_overlaps` results for each row of ``docs``, including duplicates.

    Returns ``doc_id``, a ``contaminated`` flag, the number of matching items (``n_items``), the
    minimum matching ``item_id`` and the ``longest_overlap`` in words.
    """
    summary = (
        _join_on_seeds(docs, benchmark, seeds)
        .groupBy("key", "item_id")
        .agg(F.max(F.col("end_word") - F.col("start_word")).alias("words"))
        .groupBy("key")
        .agg(
            F.count("*").alias("items"),
            F.min("item_id").alias("item_id"),
            F.max("words").alias("words"),
        )
    )
    keys = docs.select(document_key().alias("key"))
    return keys.join(materialized(summary, "contamination"), "key", "left").select(
        "key.doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("words", F.lit(0)).alias("longest_overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows of ``docs`` matched by :func:`find_overlaps`, preserving all columns."""
    contaminated = _join_on_seeds(docs, benchmark, seeds).select("key").distinct()
    return drop_flagged_documents(
        docs, contaminated.withColumn("keep_one", F.lit(False))
    )


def _join_on_seeds(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join on seed hash and verify matches. Seeds include their context to avoid shuffling text."""
    items = benchmark.select("item_id", to_utf8_bytes("text").alias("text")).distinct()
    item_seeds = materialized(_explode_seeds(items, seeds), "benchmark-seeds")
    texts = docs.select(
        document_key().alias("key"), to_utf8_bytes("text").alias("text")
    )
    doc_seeds = _explode_seeds(
        texts, seeds, BloomFilter(item_seeds.select("seed"))
    ).drop("words")
    candidates = doc_seeds.join(
        item_seeds.withColumnsRenamed({"word": "item_word", "context": "item_context"}),
        "seed",
    )

    @F.arrow_udf("first bigint, last bigint")
    def verify_matches(
        doc_ctx: pa.Array, item_ctx: pa.Array, item_lengths: pa.Array
    ) -> pa.Array:
        doc_ctx, item_ctx = (
            c.flatten().to_numpy().reshape(len(c), -1) for c in (doc_ctx, item_ctx)
        )
        lengths = np.minimum(item_lengths.to_numpy(), seeds.window)
        matched, first, last = results = np.zeros((3, len(lengths)), np.int64)
        for length in np.unique(lengths).tolist():
            row_mask = lengths == length
            results[:, row_mask] = seeds.verify(
                doc_ctx[row_mask], item_ctx[row_mask], length
            )
        null_mask = pa.array(matched == 0)
        return pa.StructArray.from_arrays(
            [first, last], ["first", "last"], mask=null_mask
        )

    return (
        candidates.withColumn("run", verify_matches("context", "item_context", "words"))
        .groupBy("key", "item_id", (F.col("word") - F.col("item_word")).alias("shift"))
        .agg(
            F.min(F.col("word") + F.col("run.first")).alias("start_word"),
            F.max(F.col("word") + F.col("run.last") + 1).alias("end_word"),
        )
        .filter(F.col("start_word").isNotNull())
        .withColumn("item_word", F.col("start_word") - F.col("shift"))
    )


def _explode_seeds(
    texts: DataFrame, seeds: SpacedSeeds, bloom: BloomFilter | None = None
) -> DataFrame:
    """Explode each ``text`` into one row per seed, optionally pre-filtered by ``bloom``."""
    key_field = texts.schema[0]

    def extract_seeds(batches):
        for batch in split_batches(batches, "text"):
            words = seeds.words(batch["text"].to_pylist())
            for positions, hashes in seeds.seeds(words):
                if bloom is not None:
                    is_candidate = bloom.might_hold(hashes)
                    positions = positions[is_candidate]
                    hashes = hashes[is_candidate]
                row_indexes, word_indexes = words.locate(positions)
                contexts = seeds.contexts(words, positions).view(np.int32)
                offsets = (
                    np.arange(len(positions) + 1, dtype=np.int32) * contexts.shape[1]
                )
                yield pa.record_batch(
                    {
                        key_field.name: batch[key_field.name].take(row_indexes),
                        "seed": hashes.view(np.int64),
                        "word": word_indexes,
                        "words": words.counts[row_indexes],
                        "context": pa.ListArray.from_arrays(offsets, contexts.ravel()),
                    }
                )

    return texts.mapInArrow(
        extract_seeds, StructType([key_field, *StructType.fromDDL(_SEED_FIELDS)])
    )
