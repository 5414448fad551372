"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from shopgauge.functions.components import connected_components
from shopgauge.functions.joins import skew_safe_join
from shopgauge.llm.batches import map_texts
from shopgauge.llm.documents import document_key, drop_flagged_documents
from shopgauge.llm.hamming_pivots import find_hamming_edges
from shopgauge.session import materialized

SHINGLE_WORDS = 3
MAX_BITS = 3
TILE_ROWS = 512
# Matches the seed of Spark's built-in xxhash64.
HASH_SEED = 42


def simhash(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a bigint (Charikar, 2002).

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms one shingle. Null texts and texts without words hash to 0.
    """
    return map_texts(
        text_col,
        lambda texts: [_simhash(text, shingle_words) for text in texts],
        "bigint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within a Hamming distance of ``max_bits`` are linked by an edge. ``component_id``
    is the minimum ``doc_id`` in the connected component, and is null only if all its IDs are null.
    Texts without words are duplicates of each other. Duplicate rows are preserved, other columns
    are ignored, and empty input returns no rows. ``tile_rows`` only affects performance.
    """
    members = _assign_groups(docs, shingle_words, max_bits, tile_rows)
    component_ids = members.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return skew_safe_join(members, component_ids, ["group"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept (nulls last), with ties broken by text hash. Any
    remaining ties are broken arbitrarily.
    """
    members = _assign_groups(docs, shingle_words, max_bits, tile_rows)
    key_counts = members.groupBy("group", "key").agg(F.count("*").alias("rows"))
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    canonical_keys = members.groupBy("group").agg(
        F.min(sort_key)["key"].alias("keeper")
    )
    flagged_keys = skew_safe_join(key_counts, canonical_keys, ["group"]).withColumn(
        "keep_one", F.expr("key = keeper")
    )
    return drop_flagged_documents(docs, flagged_keys.filter("NOT keep_one OR rows > 1"))


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``, searching each fingerprint once."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialized(
        docs.select(document_key().alias("key"), fingerprint), "fingerprints"
    )
    edges = find_hamming_edges(
        doc_fingerprints.select("fingerprint").distinct(), max_bits, tile_rows
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return skew_safe_join(doc_fingerprints, components, ["fingerprint"]).select(
        "key", "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while block := b"".join(islice(hashes, np.iinfo(np.uint16).max)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
