"""Apply Python functions to text in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for the arrays derived from a slice to have good CPU cache locality.
SLICE_BYTES = 1 << 20


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to bytes (empty for null), so Python never receives an invalid string."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def slice_by_size(sizes: Sequence[int], max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = max_size + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of ``column``, or a single oversized row."""
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[chunk]


def map_texts(
    text_col: str, batch_fn: Callable[[list[bytes]], Sequence], return_type: str
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF that maps a list of UTF-8 texts to one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
                yield pa.array(batch_fn(texts[chunk].to_pylist()), arrow_type)

    return F.arrow_udf(process_batches, return_type)(to_utf8_bytes(text_col))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten an expensive struct into columns, replacing any existing ones with the same names.

    The struct passes through ``explode``, so a later filter cannot make Spark evaluate it twice.
    """
    temp_col = unique_column_name(df, "fields")
    exploded = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    field_names = exploded.schema[temp_col].dataType.names
    return exploded.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


class WordCache(dict):
    """A bounded cache that memoizes a per-word function."""

    MAX_WORDS = 500_000
    MAX_LENGTH = 48

    def __init__(self, compute: Callable[[str], object]) -> None:
        self.compute = compute

    def __missing__(self, word: str) -> object:
        value = self.compute(word)
        if len(word) <= self.MAX_LENGTH:
            if len(self) >= self.MAX_WORDS:
                self.clear()
            self[word] = value
        return value
