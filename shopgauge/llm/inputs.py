"""Resolve input tables, tokenizer files and the pseudonymization key for corpus pipelines."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession

KEY_SETTING = "spark.shopgauge.pseudonyms.secret"
# This key is public. Use it only for trying out the library.
TRIAL_KEY = "shopgauge trial key"

BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet`` with at least ``defaultParallelism`` partitions."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    min_partitions = spark.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def tokenizer_path(name: str) -> str:
    """Resolve a tokenizer file against ``TOKENIZER_DIR``. Absolute paths are returned unchanged.

    The file is read once, on the driver.
    """
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """Read the key from the session config. Spark redacts settings named "secret" in its logs."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{KEY_SETTING} is not set, so anyone can undo the pseudonyms.",
            stacklevel=2,
        )
    return (key or TRIAL_KEY).encode()
