"""Small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import arrow_table, data_folder, create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi nu pe ra si to".split()

# Covers no words, unusual whitespace, combining marks, length-changing casing, and no spaces.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12345 -- 678",
    "nul\0inside no\u00a0break\u2003em\x1csplit\x85next",
    "ÉCOLE e\u0301cole İSTANBUL ΟΔΟΣ Straße ǅ",
    "日本語のテキスト 한국어 🙂👍🏽",
    "x" * 5_000,
]


def generate_text(
    num_words: int, seed: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate synthetic words of one to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_dataframe(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in ("key", "fields", "row", *names)}
    )


def write_table(folder: Path, name: str, schema: str, rows: Iterable[Sequence]) -> str:
    pq.write_table(arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(data_folder(scale)) / f"{name}.parquet").to_pylist()


def hash_bucket(doc_id: int, num_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_buckets
