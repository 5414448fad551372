"""Versioned result tables on plain Parquet, with atomic commits."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopgauge.functions.joins import skew_safe_join, semi_join, build_range_filter
from shopgauge.functions.ranks import last_rows
from shopgauge.sources import files

DAY = "_day"
REMOVED = "_removed"
COMBINE_EVERY = 16
# Commits are nested two folders deep with this fan-out, to keep directory listings small.
FOLDER_SIZE = 64

_VERSION = "_version"
_FOLDER_NAME = re.compile(r"(\d{10})-(full|append|upsert)-since(\d+)-[0-9a-f]{8}")


class _Commit(NamedTuple):
    """A subfolder holding the data written in versions ``since`` through ``version``."""

    version: int
    kind: str
    since: int
    path: str


class VersionedTable:
    """A single-writer table stored as one numbered Parquet subfolder per commit.

    Commits are atomic: a write becomes visible once Spark puts ``_SUCCESS`` in its subfolder.
    Files are never overwritten or deleted. A write with the table's current ``version`` is
    skipped, which makes replaying a micro-batch idempotent.

    A table with a ``key`` supports upserts and one without supports appends; both store only
    deltas. With ``combine`` enabled, every 16th write compacts the deltas since the previous
    compaction, and the compacted commits are in turn compacted the same way. A row is therefore
    rewritten only a few times in a million writes, and the base snapshot never is.

    Files are sorted by ``sort_by`` to enable data skipping. Spark cannot skip data on a
    ``timestamp_ntz`` column, so a table ``dated_by`` one is sorted and filtered by ``DAY``.

    The latest row per key wins, unless an earlier one is greater in the ``precedence`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        dated_by: str | None = None,
        combine: bool = True,
        precedence: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key
        self.sort_by = [DAY, *sort_by] if dated_by else sort_by
        self.dated_by = dated_by
        self.combine = combine
        self.precedence = precedence

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return next(
            (
                commit.version
                for commit in _iter_snapshot_commits(self.spark, self.path)
            ),
            None,
        )

    def read(
        self,
        as_of: int | None = None,
        *,
        where: Column | None = None,
        near: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the one at version ``as_of``, isolated from later writes.

        ``where`` is a row filter, and ``among`` is semi-joined on all of its columns. ``near`` is
        a data-skipping hint with values of the first sort column; other rows may be skipped.
        All three apply before any shuffle, while a key may still have several rows, so if they
        match a row they must also match all later rows with the same key.
        """
        commits = list(_iter_snapshot_commits(self.spark, self.path, as_of))
        if not commits:
            # A false filter lets the optimizer prune joins and unions involving the empty table.
            null_row = self.spark.range(1).withColumns(
                dict.fromkeys(self.schema.names, F.lit(None))
            )
            return self._conformed(null_row).filter(F.lit(False))
        if near is not None:
            range_filter = build_range_filter(near, self.sort_by[0])
            where = range_filter if where is None else where & range_filter

        def scan_filtered(selected_commits: Sequence[_Commit]) -> DataFrame:
            rows = self._scan(selected_commits, where)
            return rows if among is None else semi_join(rows, among, among.columns)

        if not self.key or len(commits) == 1:
            return scan_filtered(commits)
        *upserts, base_commit = commits
        changes = scan_filtered(upserts)
        if self.precedence:
            base_rows = scan_filtered([base_commit]).withColumns(
                {REMOVED: F.lit(False), _VERSION: F.lit(-1)}
            )
            current = self._latest(changes.unionByName(base_rows))
            return current.filter(~F.col(REMOVED)).select(*self.schema.names)
        if len(upserts) > 1:
            changes = self._latest(changes)
        # Spark broadcasts the keys of a small change set, so the base snapshot is not shuffled.
        unchanged = skew_safe_join(
            scan_filtered([base_commit]),
            changes.select(*self.key),
            self.key,
            "left_anti",
        )
        return unchanged.unionByName(
            changes.filter(~F.col(REMOVED)).select(*self.schema.names)
        )

    def seed(self, rows: DataFrame) -> None:
        """Write ``rows`` as version 0 if the table has no commits yet."""
        if self.version() is None:
            self.replace(rows)

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``rows`` as a full snapshot. Only replace-only tables may be partitioned."""
        self._write(self._conformed(rows), "full", version, partition_by)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` to a table without a key."""
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert.")
        self._write(
            self._conformed(rows),
            "full" if self.version() is None else "append",
            version,
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert one row per key, deleting keys whose optional ``REMOVED`` column is true."""
        if not self.key:
            raise ValueError(f"{self.path} has no key; use append.")
        if REMOVED not in rows.columns:
            rows = rows.withColumn(REMOVED, F.lit(False))
        if self.version() is None:
            self.replace(rows.filter(~F.col(REMOVED)), version)
        else:
            self._write(self._conformed(rows, REMOVED), "upsert", version)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return last_rows(changes, self.key, [*self.precedence, _VERSION])

    def _conformed(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        cast_exprs = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in self.schema
        )
        return rows.selectExpr(*cast_exprs, *extra_columns)

    def _scan(
        self, commits: Sequence[_Commit], where: Column | None = None
    ) -> DataFrame:
        schema = StructType(list(self.schema))
        if self.dated_by:
            schema.add(DAY, "date")
        if commits[0].kind == "upsert":
            schema.add(REMOVED, "boolean").add(_VERSION, "long")
        rows = self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )
        return (rows if where is None else rows.filter(where)).drop(DAY)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        version: int | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        current = self.version()
        if version is None:
            version = 0 if current is None else current + 1
        elif version == current:
            return
        elif current is not None and version < current:
            raise ValueError(
                f"{self.path} is at version {current} and cannot take {version}."
            )

        since = 0 if kind == "full" else version
        if kind == "upsert":
            rows = rows.withColumn(_VERSION, F.lit(version).cast("long"))
        if kind != "full" and (to_compact := self._due_for_combining(version)):
            rows = rows.unionByName(self._scan(to_compact))
            since = to_compact[-1].since
            if self.key:
                rows = self._latest(rows)
        if self.dated_by:
            rows = rows.withColumn(DAY, F.col(self.dated_by).cast("date"))
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.sort_by)
        prefix = "/".join(
            f"{version // span * span:010d}" for span in (FOLDER_SIZE**2, FOLDER_SIZE)
        )
        folder = f"{self.path}/{prefix}/{version:010d}-{kind}-since{since}-{uuid.uuid4().hex[:8]}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(folder, partitionBy=list(partition_by) or None)

    def _due_for_combining(self, version: int) -> list[_Commit]:
        """List the commits to compact: from 1 at version 16, from 17 at 32, from 1 at 256, etc."""
        span = 1
        while self.combine and version % (span * COMBINE_EVERY) == 0:
            span *= COMBINE_EVERY
        commits = _iter_snapshot_commits(self.spark, self.path) if span > 1 else ()
        return list(takewhile(lambda commit: commit.since > version - span, commits))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and return the stored snapshot."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written to ``path`` by :func:`store`."""
    latest = next(_iter_snapshot_commits(spark, path), None)
    if latest is None:
        raise FileNotFoundError(f"Nothing has been stored in {path}.")
    if latest.kind != "full":
        raise ValueError(
            f"{path} is updated in parts; read it through its StoredTable."
        )
    return spark.read.parquet(latest.path)


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the subfolders that can be expired because the last two versions do not need them."""
    latest = next(_iter_snapshot_commits(spark, path), None)
    if latest is None:
        return []
    retained = {
        *_iter_snapshot_commits(spark, path),
        *_iter_snapshot_commits(spark, path, latest.version - 1),
    }
    attempts = set(_iter_commit_attempts(spark, path)) - retained
    return sorted(
        attempt.path for attempt in attempts if attempt.version <= latest.version
    )


def _iter_snapshot_commits(
    spark: SparkSession, path: str, as_of: int | None = None
) -> Iterator[_Commit]:
    """Yield a snapshot's successful commits, newest first, back to the last full commit."""
    # The predicate sees updates to as_of, so folders covered by a compacted commit are not listed.
    for attempt in _iter_commit_attempts(
        spark, path, lambda version: as_of is None or version <= as_of
    ):
        if files.exists(spark, f"{attempt.path}/_SUCCESS"):
            yield attempt
            if attempt.kind == "full":
                return
            as_of = attempt.since - 1


def _iter_commit_attempts(
    spark: SparkSession,
    path: str,
    is_wanted: Callable[[int], bool] = lambda version: True,
) -> Iterator[_Commit]:
    """Yield the commit attempts under ``path``, including incomplete ones, newest first."""
    for name in sorted(files.names_in(spark, path), reverse=True):
        if name.isdecimal() and is_wanted(int(name)):
            yield from _iter_commit_attempts(spark, f"{path}/{name}", is_wanted)
        elif (match := _FOLDER_NAME.fullmatch(name)) and is_wanted(int(match[1])):
            yield _Commit(int(match[1]), match[2], int(match[3]), f"{path}/{name}")
