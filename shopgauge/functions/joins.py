"""Join helpers that let adaptive query execution (AQE) split skewed partitions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keeps the filter small enough to compile efficiently. Above this limit, adjacent ranges merge.
MAX_RANGES = 24


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    Null keys match each other, as in ``groupBy``, and the join keys appear once in the output.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Joining a DataFrame to its own aggregate on the
    grouping keys violates both conditions. Joining on a hash of the keys and then comparing the keys
    gives the join its own shuffles, or a broadcast if runtime statistics show that one side is
    small. Matching a single integer is also about three times as fast as matching null-safe keys.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched_keys := [
        key for key in join_keys if left_types[key] != right_types[key]
    ]:
        raise TypeError(
            f"Keys must have the same type on both sides to hash alike: {mismatched_keys}."
        )

    aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = [F.xxhash64(*aliases) == F.xxhash64(*aliases.values())]
    for key, alias in aliases.items():
        conditions.append(
            F.expr(f"coalesce(`{key}` = `{alias}`, `{key}` <=> `{alias}`)")
        )
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Keep rows whose keys appear in ``keys_df``. Small key sets are broadcast to avoid a shuffle."""
    return skew_safe_join(
        df, keys_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def build_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a range predicate covering all values of the integer or date ``key`` in ``keys_df``.

    The predicate is pushed down to the scan, so a join against files sorted by the key reads only a
    few ranges. An old outlier adds its own range instead of pulling in all the history in between.
    """
    is_date = dict(keys_df.dtypes)[key] == "date"
    numeric_df = keys_df.select(
        (F.unix_date(key) if is_date else F.col(key)).alias("number")
    ).dropna()
    # Buckets are narrowest near the maximum, where new keys appear. There are at most 2,900.
    max_key = numeric_df.agg(F.max("number").cast("double")).scalar()
    bucketed_df = numeric_df.withColumn(
        "cell", F.floor(64 * F.log1p(max_key - F.col("number")))
    )
    bounds_df = (
        bucketed_df.groupBy("cell").agg(F.min("number"), F.max("number")).drop("cell")
    )
    bounds = sorted(bounds_df.collect())

    widest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_indices = sorted({0, *widest_gaps[: MAX_RANGES - 1], len(bounds)})
    literal = "date_from_unix_date({})" if is_date else "{}L"
    predicates = (
        f"`{key}` BETWEEN {literal.format(bounds[start][0])} AND {literal.format(bounds[end - 1][1])}"
        for start, end in pairwise(split_indices)
    )
    return F.expr(" OR ".join(predicates) or "false")
