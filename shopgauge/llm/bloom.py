"""A size-bounded Bloom filter for pruning non-matching rows before a shuffle join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is serialized with each task, so cap it at this many 64-bit words (32 MB). Very large
# inputs raise the false positive rate, which sends more rows to the join without affecting results.
MAX_WORDS = 1 << 22
WORDS_PER_MEMBER = 4


class BloomFilter:
    """Bloom filter built from a single-column DataFrame of 64-bit hashes."""

    def __init__(self, hashes: DataFrame) -> None:
        size = min(MAX_WORDS, 1 << (WORDS_PER_MEMBER * hashes.count()).bit_length())

        def compute_bitmasks(batches):
            for batch in batches:
                slots, bits = _bit_positions(batch[0].to_numpy(), size)
                yield pa.record_batch({"slot": slots, "bits": bits.view(np.int64)})

        bitmasks = hashes.mapInArrow(compute_bitmasks, "slot bigint, bits bigint")
        merged = bitmasks.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.words = np.zeros(size, np.uint64)
        self.words[merged["slot"].to_numpy()] = (
            merged["bits"].to_numpy().view(np.uint64)
        )

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        slots, bits = _bit_positions(hashes, len(self.words))
        return self.words[slots] & bits == bits

    def admits(self, hashes: Column) -> Column:
        """Return a boolean column that applies :meth:`might_hold` to each row."""

        @F.arrow_udf("boolean")
        def might_contain(values: pa.Array) -> pa.Array:
            return pa.array(self.might_hold(values.to_numpy()))

        return might_contain(hashes)


def _bit_positions(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and three-bit mask, given ``size`` words (a power of two)."""
    hashes, bits = hashes.view(np.uint64), np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (hashes >> np.uint64(32)).view(np.int64) & (size - 1), bits
