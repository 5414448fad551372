"""Document keys and filters that handle null or duplicate IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.llm.bloom import BloomFilter
from shopgauge.session import materialized


def document_key() -> Column:
    """Build a composite key of ``doc_id`` and the ``text`` hash. Struct fields are null-safe."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def drop_flagged_documents(docs: DataFrame, flagged: DataFrame) -> DataFrame:
    """Drop rows whose :func:`document_key` is in ``flagged``, or deduplicate them if ``keep_one``.

    A Bloom filter lets most unflagged rows skip the shuffle, at the cost of a second scan.
    """
    flagged = materialized(flagged.select("key", "keep_one"), "verdicts")
    is_candidate = BloomFilter(flagged.select(F.xxhash64("key"))).admits(
        F.xxhash64(document_key())
    )
    keyed = docs.filter(is_candidate).select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    unflagged = keyed.join(flagged, "key", "left_anti")
    # Materialize separately: this is usually empty, which lets Spark skip a scan of the documents.
    duplicate_keys = materialized(flagged.filter("keep_one"), "repeats")
    deduplicated = keyed.join(duplicate_keys, "key", "left_semi").dropDuplicates(
        ["key"]
    )
    return docs.filter(~is_candidate).union(
        unflagged.union(deduplicated).select("row.*")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by CRC-32 of the ``doc_id`` string. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
