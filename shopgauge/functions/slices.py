"""Order-preserving salting, so that window functions never sort a whole hot key in one task.

Random salting does not work for window functions, which need adjacent rows in the same partition.
Instead, each hot key is range-partitioned into consecutive slices using sampled boundaries. The
boundaries follow the data distribution, so a one-second burst is split as evenly as a year of steady
traffic. Other keys are not split. Boundaries affect only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.joins import skew_safe_join
from shopgauge.session import checkpoint_dataframe

SLICE = "_slice"
FIRST_SLICE = "_first_slice"
LAST_SLICE = "_last_slice"

SLICES_PER_PARTITION = 16
MIN_SLICE_ROWS = 10_000
SAMPLES_PER_SLICE = 32
# A key is hot if it would fill at least this many slices (half an average shuffle partition).
HOT_KEY_SLICES = 8
# Caps the sample and the broadcast boundaries (a few megabytes) regardless of input size.
MAX_SLICES = 1 << 17


@dataclass(frozen=True)
class Slices:
    """A DataFrame and the slice boundaries for its hot keys. Built by :func:`slice_hot_keys`."""

    rows: DataFrame
    key: str
    order: Sequence[str]
    overlap: int = 0
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @property
    def any_hot(self) -> bool:
        return self.cuts is not None

    @property
    def partition(self) -> list[str]:
        """Partition columns for a window over the output of :meth:`assigned`."""
        return [self.key, SLICE] if self.any_hot else [self.key]

    def ordinary_rows(self) -> DataFrame:
        """Return the rows whose keys are not hot."""
        if not self.any_hot:
            return self.rows
        return skew_safe_join(
            self.rows, F.broadcast(self.cuts.select(self.key)), [self.key], "left_anti"
        )

    def assigned(self, *, hot_only: bool = False) -> DataFrame:
        """Assign each row a ``SLICE`` index that increases with ``order`` and is 0 for non-hot keys.

        If ``overlap`` is set, at least that many distinct rows from the end of each slice are
        repeated at the start of the next. ``FIRST_SLICE`` and ``LAST_SLICE`` differ for those rows.
        """
        if not self.any_hot:
            return self.rows.withColumns(
                dict.fromkeys((SLICE, FIRST_SLICE, LAST_SLICE), F.lit(0))
            )

        how = "inner" if hot_only else "left"
        df = skew_safe_join(self.rows, F.broadcast(self.cuts), [self.key], how)
        df = df.withColumns({"_position": F.struct(*self.order), FIRST_SLICE: F.lit(0)})
        position = F.col("_position")
        slice_index = F.col(FIRST_SLICE)
        # Binary search with one projection per step, since array lambdas do not support codegen.
        for bit in reversed(range(self.most_cuts.bit_length())):
            past_boundary = F.get("_cuts", slice_index + (2**bit - 1))["end"] < position
            df = df.withColumn(
                FIRST_SLICE, slice_index + F.when(past_boundary, 2**bit).otherwise(0)
            )

        if self.overlap:
            in_overlap = F.get("_cuts", slice_index)["shared_from"] <= position
            df = df.withColumn(
                LAST_SLICE, slice_index + F.when(in_overlap, 1).otherwise(0)
            )
            df = df.withColumn(SLICE, F.explode(F.sequence(FIRST_SLICE, LAST_SLICE)))
        else:
            df = df.withColumns({SLICE: slice_index, LAST_SLICE: slice_index})
        return df.drop("_cuts", "_position")


def slice_hot_keys(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    overlap: int = 0,
    keep_copies: bool = False,
) -> Slices:
    """Eagerly sample ``rows`` and compute slice boundaries for keys too large for one task.

    The last column of ``order`` must uniquely identify a row, apart from exact duplicates, and
    ``rows`` must be deterministic. Duplicates share a sort position, so no boundary can separate
    them. If one row has enough duplicates to be hot by itself, rows are deduplicated before the
    shuffle or, with ``keep_copies``, given unique IDs so that they can be split like other rows.
    """
    spark = rows.sparkSession
    hot_keys_df = _sample_hot_keys(rows, key, order, overlap)
    if hot_keys_df is None:
        return Slices(rows, key, order)

    hot_keys = hot_keys_df.toArrow()
    if any(hot_keys["hot_copies"].to_pylist()):
        if keep_copies:
            numbered_df = checkpoint_dataframe(
                rows.withColumn("_copy", F.monotonically_increasing_id())
            )
            return slice_hot_keys(numbered_df, key, [*order, "_copy"], overlap=overlap)
        return slice_hot_keys(
            rows.dropDuplicates([key, *order]), key, order, overlap=overlap
        )
    if hot_keys.num_rows == 0:
        return Slices(rows, key, order)

    boundaries_df = spark.createDataFrame(hot_keys, hot_keys_df.schema).select(
        key, "_cuts"
    )
    return Slices(
        rows, key, order, overlap, boundaries_df, max(hot_keys["cut_count"].to_pylist())
    )


def _sample_hot_keys(
    rows: DataFrame, key: str, order: Sequence[str], overlap: int
) -> DataFrame | None:
    """Return each hot key's sorted boundaries, or None if an initial sample finds no hot keys."""
    fraction = min(1.0, SAMPLES_PER_SLICE / MIN_SLICE_ROWS)
    counts_df = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    total_rows, max_key_rows = counts_df.agg(
        F.sum("count") / fraction, F.max("count") / fraction
    ).first()
    if total_rows is None:
        return None
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = max(
        total_rows / min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES),
        MIN_SLICE_ROWS,
    )
    if max_key_rows < HOT_KEY_SLICES * rows_per_slice:
        return None

    sample_df = (
        rows.select(key, *order)
        .sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)
        .repartition(key)
        .groupBy(key, F.struct(*order).alias("end"))
        .agg(F.count("*").alias("copies"))
    )
    key_window = Window.partitionBy(key).orderBy("end")
    numbered_df = sample_df.withColumns(
        {
            "number": F.row_number().over(key_window),
            "shared_from": F.lag("end", max(overlap - 1, 0)).over(key_window),
        }
    )
    stride = max(SAMPLES_PER_SLICE, overlap)
    boundary = F.when(F.col("number") % stride == 0, F.struct("end", "shared_from"))
    hot_threshold = HOT_KEY_SLICES * SAMPLES_PER_SLICE
    return (
        numbered_df.groupBy(key)
        .agg(
            F.sort_array(F.collect_list(boundary)).alias("_cuts"),
            F.count(boundary).alias("cut_count"),
            F.sum("copies").alias("samples"),
            (F.max("copies") >= hot_threshold).alias("hot_copies"),
        )
        .filter(F.col("samples") >= hot_threshold)
    )
