"""Partition an ordered corpus into shards, minimising the size of the largest shard."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.llm.batches import unique_column_name
from shopgauge.session import materialized

# Group boundaries are fetched in pages, each covering this many consecutive rows.
PAGE_ROWS = 256
# Row IDs hold the index within the partition in this many low bits, and the partition ID above.
_PARTITION_BIT = 33


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    *,
    group: Sequence[str],
    size: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (the zero-based row index in the shard).

    Rows with the same ``group`` key stay together. Groups are sorted by that key, nulls first, and
    each shard gets a contiguous range of them. A binary search finds the minimum capacity at which
    greedy packing needs at most ``n_shards`` shards, and that packing defines the boundaries. No
    contiguous partitioning has a smaller maximum shard size. A group that exceeds the capacity gets
    its own shard so that it does not inflate the others. The search is repeated for the trailing
    shards if they fit a lower capacity, so that none is underfilled. Shards are empty only if there
    are more shards than groups.

    A ``size`` that is null or less than 1 counts as 1. Slots in a group are ordered by ``within``;
    ties and duplicate rows get consecutive slots. Existing ``shard`` and ``slot`` columns are
    replaced, and empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_id_col = unique_column_name(rows, "serial")
    # Use the source partition ID as the last sort key so that even identical rows can be spread out.
    sort_keys = [*group, *within, row_id_col]
    indexed_rows = materialized(
        rows.withColumn(row_id_col, F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(row_id_col, F.monotonically_increasing_id()),
        "ordered-rows",
    )
    groups = indexed_rows.groupBy(F.struct(*group).alias("group")).agg(
        F.min(row_id_col).alias("serial"),
        F.sum(F.greatest(size, F.lit(1))).cast("long").alias("size"),
    )
    first_row_ids = _minimax_cuts(
        materialized(_paginate_groups(groups), "group-pages"), n_shards
    )
    return _with_shard_and_slot(indexed_rows, row_id_col, first_row_ids)


def write_shards(
    sharded: DataFrame, output_dir: str, *, file_rows: int = 100_000
) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned as ``shard=N/part=M``.

    Each part holds up to ``file_rows`` consecutive slots in order, so multiple tasks can write a
    large shard in parallel.
    """
    parts = sharded.withColumn("part", F.floor(F.col("slot") / file_rows))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(output_dir)


def _paginate_groups(groups: DataFrame) -> DataFrame:
    """Batch consecutive ``groups`` into pages with cumulative size offsets ``start`` and ``end``.

    Sizes are summed within each partition of the sorted rows, so only the partition totals go
    through the global window.
    """
    pages = groups.groupBy(F.expr(f"serial div {PAGE_ROWS}").alias("page")).agg(
        F.shiftright(F.min("serial"), _PARTITION_BIT).alias("partition"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        F.sort_array(F.collect_list(F.struct("serial", "size"))).alias("groups"),
    )
    partition_offset = F.sum("size").over(Window.orderBy("partition")) - F.col("size")
    partitions = (
        groups.groupBy(F.shiftright("serial", _PARTITION_BIT).alias("partition"))
        .agg(F.sum("size").alias("size"))
        .select("partition", partition_offset.alias("earlier"))
    )
    end = F.col("earlier") + F.sum("size").over(
        Window.partitionBy("partition").orderBy("page")
    )
    return pages.join(partitions, "partition").select(
        (end - F.col("size")).alias("start"), end.alias("end"), "largest", "groups"
    )


class _GroupCache:
    """Caches fetched group boundaries. Outside cached groups, a shard may start at any offset."""

    def __init__(self, total: int) -> None:
        self.total = total
        self.starts: list[int] = []
        self.ends: dict[int, int] = {}
        self.serials: dict[int, int] = {}

    def learn(self, pages: DataFrame) -> None:
        for page in pages.select("start", "groups").toArrow().to_pylist():
            start = page["start"]
            for group in page["groups"]:
                self.serials[start], self.ends[start] = (
                    group["serial"],
                    start + group["size"],
                )
                start += group["size"]
        self.starts = sorted(self.ends)

    def greedy_starts(
        self, offset: int, n_shards: int, capacity: int
    ) -> list[int] | None:
        """Pack greedily from ``offset`` and return shard starts, or None if the data doesn't fit."""
        starts = []
        while offset < self.total:
            if len(starts) == n_shards or capacity < 1:
                return None
            starts.append(offset)
            offset += capacity
            if index := bisect_right(self.starts, offset):
                start = self.starts[index - 1]
                if offset < self.ends[start]:
                    offset = start if start > starts[-1] else self.ends[start]
        return starts

    def least_capacity(self, offset: int, n_shards: int) -> int:
        """Return the minimum capacity that fits all data from ``offset`` into ``n_shards``."""
        low, high = 0, self.total - offset
        while high - low > 1:
            capacity = (low + high) // 2
            if self.greedy_starts(offset, n_shards, capacity):
                high = capacity
            else:
                low = capacity
        return high

    def tightest_starts(self, n_shards: int) -> list[int]:
        """Return shard starts at minimum capacity, reducing it once the remaining shards allow."""
        final_starts, offset = [], 0
        while offset < self.total:
            n_remaining = n_shards - len(final_starts)
            capacity = self.least_capacity(offset, n_remaining)
            starts = [*self.greedy_starts(offset, n_remaining, capacity), self.total]

            def can_shrink(n_used: int) -> bool:
                return (
                    self.greedy_starts(
                        starts[n_used], n_remaining - n_used, capacity - 1
                    )
                    is not None
                )

            n_used = bisect_left(range(len(starts)), True, lo=1, key=can_shrink)
            final_starts = final_starts + starts[:n_used]
            offset = starts[n_used]
        return final_starts


def _minimax_cuts(pages: DataFrame, n_shards: int) -> list[int]:
    """Return the ID of each shard's first row.

    The search starts with only the largest groups cached, so its capacity is a lower bound. Each
    iteration fetches the pages containing the candidate split points, at most one per shard. Once
    every split point is an actual group boundary, the bound is attained and therefore optimal.
    """
    cache = _GroupCache(pages.agg(F.max("end")).first()[0] or 0)
    cache.learn(pages.orderBy(F.desc("largest"), "start").limit(n_shards))
    while True:
        starts = cache.tightest_starts(n_shards)
        uncached_starts = [start for start in starts if start not in cache.serials]
        if not uncached_starts:
            return [cache.serials[start] for start in starts]
        cache.learn(_find_covering_pages(pages, np.array(uncached_starts)))


def _find_covering_pages(pages: DataFrame, offsets: np.ndarray) -> DataFrame:
    @F.arrow_udf("boolean")
    def contains_offset(start: pa.Array, end: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(offsets, start) < np.searchsorted(offsets, end))

    return pages.filter(contains_offset("start", "end"))


def _with_shard_and_slot(
    indexed_rows: DataFrame, row_id_col: str, first_row_ids: list[int]
) -> DataFrame:
    """Convert row IDs, which have gaps between partitions, to shards and consecutive slots."""
    partition = F.shiftright(row_id_col, _PARTITION_BIT).alias("partition")
    counts = indexed_rows.groupBy(partition).count().toArrow().sort_by("partition")
    partitions, sizes = (counts[name].to_numpy() for name in ("partition", "count"))
    partition_offsets = np.cumsum(sizes) - sizes
    boundary_ids = np.array(first_row_ids, np.int64)

    def to_global_index(row_ids: np.ndarray) -> np.ndarray:
        partition_ids, local_indices = np.divmod(row_ids, 1 << _PARTITION_BIT)
        return (
            partition_offsets[np.searchsorted(partitions, partition_ids)]
            + local_indices
        )

    @F.arrow_udf("shard int, slot bigint")
    def assign_rows(row_ids: pa.Array) -> pa.Array:
        shard = np.searchsorted(boundary_ids, row_ids, "right") - 1
        slot = to_global_index(row_ids.to_numpy()) - to_global_index(
            boundary_ids[shard]
        )
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    assignment = assign_rows(row_id_col)
    return indexed_rows.withColumns(
        {name: assignment[name] for name in ("shard", "slot")}
    ).drop(row_id_col)
