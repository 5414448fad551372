"""Sessionize the event stream, allowing late events to extend or merge sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopgauge.functions import bitsets
from shopgauge.functions.columns import time_window_start
from shopgauge.operators.common import PURCHASE, timeline_events
from shopgauge.operators.sessions import SESSION_GAP, merge_spans
from shopgauge.sources.stored import REMOVED, VersionedTable
from shopgauge.streaming.batches import (
    filter_on_time_events,
    start_batches,
    deduplicate_across_batches,
    lookback_filter,
)

_KEY = ["user_id", "session_start"]
_SCHEMA = (
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "event_count bigint, purchase_count bigint"
)


def _output_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/sessions", _SCHEMA, key=_KEY, dated_by="session_end"
    )


def start(
    events: DataFrame,
    output: str,
    *,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate each micro-batch into partial sessions and merge with each user's recent sessions.

    Spark's built-in session windows would withhold open sessions until the watermark passed them,
    drop events older than the watermark, and send all of a hot user's events to a single task.
    """
    table = _output_table(events.sparkSession, output)

    def process_batch(batch_df: DataFrame, version: int) -> None:
        recent_filter = lookback_filter(batch_df, gap)
        existing_df = table.read(
            version - 1, where=recent_filter, among=batch_df.select("user_id")
        )
        partial_df = _partial_sessions(
            deduplicate_across_batches(batch_df, output, version), gap
        )
        merged_df = merge_spans(existing_df.unionByName(partial_df), ["user_id"], gap)
        # A stored session whose key is missing from the result was merged into an earlier session.
        # Its tombstone keeps session_end, so any read matching the session also sees the tombstone.
        stored_ends_df = existing_df.select(
            *_KEY, F.col("session_end").alias("stored_end")
        )
        changes_df = merged_df.join(stored_ends_df, _KEY, "full").withColumns(
            {
                REMOVED: F.col("session_end").isNull(),
                "session_end": F.coalesce("session_end", "stored_end"),
            }
        )
        table.upsert(changes_df, version)

    return start_batches(
        timeline_events(filter_on_time_events(events), "event_type"),
        output,
        process_batch,
        every,
    )


def _partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate events into one partial session per user and tumbling window of length ``gap``.

    A session cannot time out within such a window. Grouping by event ID bucket first spreads a
    hot user's burst across tasks, so batches need not be sampled for skew. Even a hot user
    produces at most one row per window.
    """

    def session_bounds(start_col: str, end_col: str) -> list[Column]:
        return [
            F.min(start_col).alias("session_start"),
            F.max(end_col).alias("session_end"),
        ]

    return (
        events.withColumn("cell", time_window_start("event_ts", gap))
        .groupBy("user_id", "cell", bitsets.word("event_id"))
        .agg(
            *session_bounds("event_ts", "event_ts"),
            bitsets.count("event_id").alias("events"),
            bitsets.count("event_id", F.col("event_type") == PURCHASE).alias(
                "purchases"
            ),
        )
        .groupBy("user_id", "cell")
        .agg(
            *session_bounds("session_start", "session_end"),
            F.sum("events").alias("event_count"),
            F.sum("purchases").alias("purchase_count"),
        )
        .drop("cell")
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return all sessions, including those still open."""
    return _output_table(spark, output).read()
