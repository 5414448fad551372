"""Shared streaming helpers: micro-batching, event filtering, deduplication and running totals."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack, nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopgauge.functions import bitsets
from shopgauge.functions.columns import zero_if_null, sum_or_zero
from shopgauge.functions.joins import skew_safe_join
from shopgauge.session import cached
from shopgauge.sources.stored import DAY, REMOVED, VersionedTable

# How far event time may lag behind, or run ahead of, the collector's receive time.
MAX_DELAY = timedelta(hours=72)
MAX_CLOCK_SKEW = timedelta(hours=1)


def start_batches(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    *,
    cache: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch, version)`` for each micro-batch, with versions starting at 1.

    The callback must read its tables as of ``version - 1`` and write them as ``version``. A batch
    replayed after a restart then sees the same state, and only uncommitted writes are retried.

    ``every`` is a trigger interval such as "1 minute". Without it, the query processes the
    available data and stops. ``cache`` helps when a batch is a small part of its source and is
    read several times.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) if cache else nullcontext():
            process_batch(batch, batch_id + 1)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def filter_on_time_events(events: DataFrame) -> DataFrame:
    """Keep events whose event time is within the allowed delay and clock skew of ``received_ts``.

    Unlike a watermark, this evaluates each row independently, so arrival order does not matter.
    """
    received_ts = F.col("received_ts")
    return events.filter(
        F.col("event_ts").between(
            received_ts - F.lit(MAX_DELAY), received_ts + F.lit(MAX_CLOCK_SKEW)
        )
    )


def lookback_filter(batch: DataFrame, lookback: timedelta) -> Column:
    """Build a ``DAY`` filter that starts ``lookback`` before the batch's earliest event."""
    return (
        F.col(DAY)
        >= batch.agg((F.min("event_ts") - F.lit(lookback)).cast("date")).scalar()
    )


def days_in_window(
    df: DataFrame,
    time_column: str,
    before: timedelta = timedelta(),
    after: timedelta = timedelta(),
) -> DataFrame:
    """Return the ``DAY`` values covering ``[time_column - before, time_column + after]``."""
    first_day, last_day = (
        (F.col(time_column) + F.lit(offset)).cast("date") for offset in (-before, after)
    )
    day_ranges = df.select(
        F.unix_date(first_day).alias("first"), F.unix_date(last_day).alias("last")
    )
    days = day_ranges.distinct().select(
        F.explode(F.sequence("first", "last")).alias("number")
    )
    return days.select(F.date_from_unix_date("number").alias(DAY))


def deduplicate_across_batches(
    batch: DataFrame,
    output: str,
    version: int,
    *,
    reused_within: ExitStack | None = None,
) -> DataFrame:
    """Record the batch's event IDs and return the rows not seen in an earlier batch.

    Duplicates within the batch are left to the caller, which can often drop them at no extra cost.

    A duplicate can arrive arbitrarily late, so no watermark could expire the state of a streaming
    ``dropDuplicates``, and executor state would grow without bound. Instead, each event takes one
    bit in a versioned table, and a batch reads only the ID ranges it needs.

    If the result is used more than once, pass ``reused_within`` to cache the bitset lookup until
    that stack exits. Spark then knows its size and avoids shuffling the batch when it is small.
    """
    schema = "word bigint, members bigint, version bigint"
    seen_events = VersionedTable(
        batch.sparkSession, f"{output}/seen_events", schema, sort_by=["word"]
    )
    batch_bitsets = batch.groupBy(bitsets.word("event_id")).agg(
        bitsets.bitset_agg("event_id").alias("members")
    )
    seen_events.append(batch_bitsets.withColumn("version", F.lit(version)), version)

    batch_words = seen_events.read(version, where=F.col("version") == version).select(
        "word"
    )
    matching_bitsets = seen_events.read(
        version - 1, near=batch_words, among=batch_words
    )
    seen_bitsets = matching_bitsets.groupBy("word").agg(
        F.bit_or("members").alias("seen")
    )
    if reused_within is not None and version > 1:
        reused_within.enter_context(cached(seen_bitsets)).count()
    return (
        skew_safe_join(
            batch.select("*", bitsets.word("event_id")), seen_bitsets, ["word"]
        )
        .filter(~bitsets.bitset_contains("seen", "event_id"))
        .select(*batch.columns)
    )


def increment_totals(
    table: VersionedTable,
    deltas: DataFrame,
    version: int,
    *,
    drop_at_zero: str | None = None,
) -> None:
    """Add ``deltas``, which may be negative, to the running totals for their keys.

    A key is deleted when its ``drop_at_zero`` total reaches 0. If the table is sorted, only the
    ranges covering the deltas are read.
    """
    measures = [name for name in table.schema.names if name not in table.key]
    increments = deltas.groupBy(*table.key).agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )
    affected = (
        days_in_window(increments, table.dated_by) if table.dated_by else increments
    )
    stored = table.read(version - 1, near=affected if table.sort_by else None)
    previous_totals = stored.select(*table.key, F.struct(*measures).alias("_before"))
    totals = skew_safe_join(increments, previous_totals, table.key).withColumns(
        {name: F.col(name) + zero_if_null(f"_before.{name}") for name in measures}
    )
    if drop_at_zero:
        totals = totals.withColumn(REMOVED, F.col(drop_at_zero) == 0)
    table.upsert(totals, version)
