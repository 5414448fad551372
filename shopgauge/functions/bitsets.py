"""Exact sets of integer IDs, stored as bitsets of 64-bit words.

Grouping by :func:`word` and aggregating with :func:`bitset_agg` packs up to 64 sequential IDs into
one row for shuffling and storage. Sparse IDs take one row each, as they would with ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word(id_col: str) -> Column:
    """Return the index of the 64-bit word that contains an ID."""
    return F.shiftright(id_col, 6).alias("word")


def bitset_agg(id_col: str, condition: Column | None = None) -> Column:
    """Aggregate a group's IDs into a bitset. All IDs must belong to the same word."""
    mask = F.expr(f"shiftleft(1L, int(`{id_col}` & 63))")
    return F.bit_or(mask if condition is None else F.when(condition, mask).otherwise(0))


def count(id_col: str, condition: Column | None = None) -> Column:
    """Count a group's distinct IDs. All IDs must belong to the same word."""
    return F.bit_count(bitset_agg(id_col, condition))


def bitset_contains(bitset_col: str, id_col: str) -> Column:
    """Check whether an ID is set in the bitset for its word. A null bitset returns false."""
    return F.expr(f"bit_get(`{bitset_col}`, int(`{id_col}` & 63)) <=> 1")


def next_set_bit(bitset_col: str, id_col: str) -> Column:
    """Return the smallest ID above ``id_col`` encoded by the row's ``word`` and bitset, or null."""
    id_word = F.shiftright(id_col, 6)
    masked = F.expr(f"`{bitset_col}` & shiftleft(-2L, int(`{id_col}` & 63))")
    higher_bits = F.when(F.col("word") > id_word, F.col(bitset_col)).when(
        F.col("word") == id_word, masked
    )
    # Subtracting 1 sets only the bits below the lowest set bit. It overflows if that is bit 63.
    trailing_zeros = F.bit_count(
        F.bitwise_not(higher_bits).bitwiseAND(F.try_subtract(higher_bits, F.lit(1)))
    )
    return F.when(
        higher_bits != 0, F.shiftleft("word", 6) + F.coalesce(trailing_zeros, F.lit(63))
    )
