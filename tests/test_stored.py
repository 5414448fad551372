from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopgauge.functions.joins import build_range_filter
from shopgauge.sources import files, stored
from shopgauge.sources.stored import (
    REMOVED,
    VersionedTable,
    load,
    store,
    list_superseded_folders,
)
from tests.support import assert_same_rows, create_dataframe, stopped_while_writing

SCHEMA = "key string, value bigint"
CHANGES_SCHEMA = f"{SCHEMA}, {REMOVED} boolean"


@pytest.mark.parametrize("period", [16, 2, 3])
def test_upserts_and_deletes_with_null_key(spark, tmp_path, combine_every, period):
    combine_every(period)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    batches = [
        [("a", 1, False), (None, 2, False), ("never there", 0, True)],
        [(None, 3, False), ("b", None, False)],
        [("a", None, True), ("", 4, False)],
        [("a", 5, False), (None, 0, True)],
        [],
    ]
    snapshots = [{}]
    for changes in batches:
        table.upsert(create_dataframe(spark, CHANGES_SCHEMA, changes))
        merged = {**snapshots[-1], **{row[0]: row for row in changes}}
        snapshots.append({key: row for key, row in merged.items() if not row[2]})
    for version, snapshot in enumerate(snapshots, -1):
        assert_same_rows(table.read(version), [row[:2] for row in snapshot.values()])


def test_append_skips_replayed_version_and_rejects_older_version(
    spark, tmp_path, combine_every
):
    combine_every(2)
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (1, 1, 2, 3, 3, 4, 4):
        table.append(create_dataframe(spark, SCHEMA, [("a", version)]), version)
    assert_same_rows(table.read(), [("a", version) for version in (1, 2, 3, 4)])
    with pytest.raises(ValueError, match="version 4"):
        table.append(create_dataframe(spark, SCHEMA, []), 2)


def test_compaction_rewrites_recent_writes_but_not_initial_load(
    spark, tmp_path, combine_every
):
    combine_every(3)
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.seed(create_dataframe(spark, SCHEMA, [("history", 0)] * 100))
    for version in range(1, 11):
        table.append(create_dataframe(spark, SCHEMA, [("new", version)]))
    row_counts = [
        pq.read_table(version_dir).num_rows
        for version_dir in sorted(tmp_path.glob("*/*/*"))
    ]
    assert row_counts == [100, 1, 1, 3, 1, 1, 3, 1, 1, 9, 1]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert_same_rows(
        table.read(where=F.col("key") == "new"), [("new", n) for n in range(1, 11)]
    )


def test_filtered_read_returns_latest_row_per_key(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(
        create_dataframe(
            spark, SCHEMA, [("old", 1), ("grown", 1), ("removed", 5), ("other", 9)]
        )
    )
    table.upsert(
        create_dataframe(spark, CHANGES_SCHEMA, [("grown", 5, False), (None, 7, False)])
    )
    table.upsert(
        create_dataframe(
            spark, CHANGES_SCHEMA, [("grown", 6, False), ("removed", 5, True)]
        )
    )
    keys_df = create_dataframe(
        spark, "key string", [("old",), ("grown",), ("grown",), ("removed",), (None,)]
    )
    assert_same_rows(
        table.read(where=F.col("value") >= 5, among=keys_df), [("grown", 6), (None, 7)]
    )


def test_precedence_columns_override_write_order(spark, tmp_path, combine_every):
    combine_every(2)
    schema = f"{SCHEMA}, note string"
    table = VersionedTable(spark, str(tmp_path), schema, ["key"], precedence=["value"])
    table.seed(
        create_dataframe(
            spark, schema, [("a", 5, "first"), ("b", 1, "first"), ("c", 1, "first")]
        )
    )
    table.upsert(
        create_dataframe(spark, schema, [("a", 4, "second"), ("b", 3, "second")])
    )
    table.upsert(
        create_dataframe(spark, schema, [("b", 2, "third"), ("c", 1, "third")])
    )
    assert_same_rows(
        table.read(), [("a", 5, "first"), ("b", 3, "second"), ("c", 1, "third")]
    )


def test_range_filter_covers_requested_keys_and_skips_gaps(spark):
    def get_matching_ids(keys: list) -> set[int]:
        range_filter = build_range_filter(
            create_dataframe(spark, "id bigint", zip(keys)), "id"
        )
        return {row.id for row in spark.range(100_000).filter(range_filter).collect()}

    assert (
        get_matching_ids([])
        == get_matching_ids([None])
        == get_matching_ids([-(2**63), 2**63 - 1])
        == set()
    )
    assert get_matching_ids([7, *range(99_000, 100_000)]) >= {
        7,
        *range(99_000, 100_000),
    }
    assert len(get_matching_ids([7, *range(99_000, 100_000)])) == 1001
    assert get_matching_ids(list(range(0, 100_000, 997))) >= set(range(0, 100_000, 997))


def test_version_lookup_listing_stays_bounded_as_writes_grow(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "FOLDER_SIZE", 16)
    listed_names = []
    original_names_in = files.names_in

    def record_listing(*args):
        listed_names.extend(names := original_names_in(*args))
        return names

    monkeypatch.setattr(files, "names_in", record_listing)
    for num_writes in (256, 2560):
        for version in range(num_writes):
            bucket_dir = (
                tmp_path / f"{version // 256 * 256:010}" / f"{version // 16 * 16:010}"
            )
            version_dir = bucket_dir / f"{version:010}-append-since{version}-00000000"
            version_dir.mkdir(parents=True, exist_ok=True)
            (version_dir / "_SUCCESS").touch()
        listed_names.clear()
        assert VersionedTable(spark, str(tmp_path), SCHEMA).version() == num_writes - 1
        assert len(listed_names) <= 3 * 16


def test_interrupted_write_is_not_visible(spark, tmp_path):
    path = str(tmp_path / "table")
    store(create_dataframe(spark, SCHEMA, [("old", 1)]), path)
    with stopped_while_writing("table"):
        store(create_dataframe(spark, SCHEMA, [("lost", 2)]), path)
    assert_same_rows(load(spark, path), [("old", 1)])
    assert_same_rows(
        store(create_dataframe(spark, SCHEMA, [("new", 3)]), path), [("new", 3)]
    )


def test_superseded_folders_exclude_versions_needed_for_replay(
    spark, tmp_path, combine_every
):
    combine_every(2)
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    superseded_versions = []
    for value in range(4):
        table.append(create_dataframe(spark, SCHEMA, [("a", value)]))
        superseded_versions.append(
            [
                int(Path(path).name[:10])
                for path in list_superseded_folders(spark, table.path)
            ]
        )
    assert superseded_versions == [[], [], [], [1]]


def test_invalid_operations_raise_errors(spark, tmp_path):
    empty_df = create_dataframe(spark, SCHEMA, [])
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load(spark, path)
    with pytest.raises(ValueError, match="has no key"):
        VersionedTable(spark, path, SCHEMA).upsert(empty_df)
    with pytest.raises(ValueError, match="has a key"):
        VersionedTable(spark, path, SCHEMA, ["key"]).append(empty_df)
