from __future__ import annotations

import functools
import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopgauge import session
from shopgauge.llm import plans, sharding
from shopgauge.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows, create_dataframe, collect_rows

SIZE_SCHEMA = "name bigint, size bigint"


def optimal_max_partition_size(sizes: list[int], num_partitions: int) -> int:
    """Return the minimum size of the largest contiguous partition by trying all split points."""
    prefix_sums = [0, *itertools.accumulate(sizes)]

    @functools.cache
    def minimize_max_size(end: int, num_partitions: int) -> int:
        if num_partitions == 1:
            return prefix_sums[end]
        return min(
            max(
                minimize_max_size(split, num_partitions - 1),
                prefix_sums[end] - prefix_sums[split],
            )
            for split in range(end + 1)
        )

    return minimize_max_size(len(sizes), num_partitions)


def assert_contiguous_slots(assignments) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(("shards", "hot_rows"), [(1, 0), (7, 0), (20, 150)])
def test_contiguous_partitioning_minimizes_max_shard_size(
    spark, monkeypatch, shards, hot_rows
):
    monkeypatch.setattr(sharding, "PAGE_ROWS", 4)
    rng = random.Random(shards)
    rows = [(rng.randrange(200), int(rng.paretovariate(1.5) * 10)) for _ in range(300)]
    rows += [(77, 20)] * hot_rows
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = create_dataframe(spark, SIZE_SCHEMA, rows)
        sharded_rows = collect_rows(
            assign_shards(df, shards, group=["name"], size="size")
        )

    group_sizes, shard_sizes = Counter(), Counter()
    for name, size, shard, _ in sharded_rows:
        group_sizes[name] += size
        shard_sizes[shard] += size
    assert sorted(row[:2] for row in sharded_rows) == sorted(rows)
    assert max(shard_sizes.values()) == optimal_max_partition_size(
        [group_sizes[n] for n in sorted(group_sizes)], shards
    )
    assert set(shard_sizes) == set(range(shards))
    assert len({(name, shard) for name, _, shard, _ in sharded_rows}) == len(
        group_sizes
    )
    names = [row[0] for row in sorted(sharded_rows, key=lambda row: row[2:])]
    assert names == sorted(names)
    assert_contiguous_slots(row[2:] for row in sharded_rows)


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 4) | st.integers(1, 99), min_size=1, max_size=25),
    st.integers(1, 9),
)
def test_boundary_search_is_optimal_and_maximizes_nonempty_shards(sizes, shards):
    group_bounds = [0, *itertools.accumulate(sizes)]
    cache = sharding._GroupCache(group_bounds[-1])
    cache.starts, cache.ends = group_bounds[:-1], dict(itertools.pairwise(group_bounds))
    shard_bounds = [*cache.tightest_starts(shards), group_bounds[-1]]
    shard_sizes = [end - start for start, end in itertools.pairwise(shard_bounds)]
    assert set(shard_bounds) <= set(group_bounds) and len(shard_sizes) == min(
        shards, len(sizes)
    )
    assert max(shard_sizes) == optimal_max_partition_size(sizes, shards)


def test_handles_nulls_conflicting_columns_and_fewer_groups_than_shards(
    spark, tmp_path
):
    df = create_dataframe(
        spark, SIZE_SCHEMA, [(2, 5), (None, None), (None, -3), (2, 5), (2, 5)]
    )
    sharded_df = assign_shards(
        with_conflicting_columns(df, "shard", "serial"), 8, group=["name"], size="size"
    )
    expected = [(None, 0, 0), (None, 0, 1), (2, 1, 0), (2, 1, 1), (2, 1, 2)]
    assert_same_rows(sharded_df.select("name", "shard", "slot"), expected)
    assert collect_rows(sharded_df.select("serial").distinct()) == [("extra",)]

    write_shards(sharded_df, str(tmp_path / "shards"), file_rows=2)
    partition_dirs = sorted(
        str(path.parent.relative_to(tmp_path)) for path in tmp_path.rglob("*.parquet")
    )
    assert partition_dirs == [
        "shards/shard=0/part=0",
        "shards/shard=1/part=0",
        "shards/shard=1/part=1",
    ]


def test_documents_with_identical_text_share_a_shard(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(100, seed % 150) for seed in range(200))]
    source = write_table(tmp_path, "documents", DOCUMENT_SCHEMA, enumerate(texts))
    actual = sorted(collect_rows(plans.balanced_shards(spark, source)))

    encoded = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in actual] == [
        (len(e) + 1, zlib.crc32(e), "bytes") for e in encoded
    ]
    assert len({(text, row[4]) for text, row in zip(encoded, actual)}) == len(
        set(encoded)
    )
    assert {row[4] for row in actual} == set(range(8))
    assert_contiguous_slots(row[4:6] for row in actual)


def test_handles_empty_table(spark):
    assert assign_shards(
        create_dataframe(spark, SIZE_SCHEMA, []), 3, group=["name"], size="size"
    ).isEmpty()
