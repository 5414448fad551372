"""First and last rows, top-k ranks and exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.joins import skew_safe_join

# Bands are 0.4% wide, so even signed 38-digit values span fewer than 50,000 bands.
BANDS_PER_LOG_UNIT = 256


def first_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each group's first row by ``order``, nulls first. Tasks shuffle one row per group."""
    return _select_row_per_key(rows, keys, order, F.min)


def last_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each group's last row by ``order``, with nulls sorted first."""
    return _select_row_per_key(rows, keys, order, F.max)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    selected_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_cols)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*rows.columns)


def top_dense_ranks(
    rows: DataFrame, key: str, value_col: str, rank_col: str, k: int
) -> DataFrame:
    """Return the rows in each group's top ``k`` dense ranks, by descending value with nulls last.

    Spark applies the limit in each task before the shuffle, so no task receives a whole large group.
    """
    rank = F.dense_rank().over(Window.partitionBy(key).orderBy(F.desc(value_col)))
    top_k_df = rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)
    return top_k_df.withColumn(rank_col, F.col(rank_col).cast("long"))


def value_positions(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Count rows per key and numeric value as ``ties``, then apply :func:`with_positions`."""
    return with_positions(
        rows.groupBy(key, value_col).agg(F.count("*").alias("ties")), key, value_col
    )


def with_positions(counts_df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add each histogram value's position within its group, in ascending order with nulls first.

    ``counts_df`` has one row per key and value, with the row count in ``ties``. Adds ``below`` (the
    number of rows with a smaller value) and ``total`` (the group size). To avoid sorting a group in
    one task, running counts are computed within narrow value bands and only band totals are merged.
    """
    numeric_value = F.col(value_col).cast("double")
    band = F.floor(
        F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * BANDS_PER_LOG_UNIT
    )
    banded_df = counts_df.withColumn("_band", band)

    key_window = Window.partitionBy(key)
    band_totals_df = (
        banded_df.groupBy(key, "_band")
        .agg(F.sum("ties").alias("size"))
        .select(
            key,
            "_band",
            (F.sum("size").over(key_window.orderBy("_band")) - F.col("size")).alias(
                "_lower_bands"
            ),
            F.sum("size").over(key_window).alias("total"),
        )
    )
    offset_in_band = F.sum("ties").over(
        Window.partitionBy(key, "_band").orderBy(value_col)
    ) - F.col("ties")
    return skew_safe_join(
        banded_df.withColumn("_own_band", offset_in_band),
        band_totals_df,
        [key, "_band"],
    ).select(
        *counts_df.columns,
        (F.col("_lower_bands") + F.col("_own_band")).alias("below"),
        "total",
    )


def value_at_position(value_col: str, position: Column) -> Column:
    """Aggregate :func:`with_positions` output to get the value at a 1-based position.

    Fractional positions are rounded up.
    """
    return F.max(F.when(F.col("below") < position, F.col(value_col)))
