"""Detect add-to-cart events with no purchase by the same user in the next 24 hours."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopgauge.functions.columns import timestamp_ntz_lit
from shopgauge.operators.common import ADD_TO_CART, PURCHASE, timeline_events
from shopgauge.operators.funnels import SPAN_SCHEMA, purchase_spans, with_purchase_after
from shopgauge.session import run_concurrently
from shopgauge.sources.stored import REMOVED, VersionedTable
from shopgauge.streaming.batches import (
    MAX_DELAY,
    filter_on_time_events,
    start_batches,
    lookback_filter,
)

ABANDONMENT_TIMEOUT = timedelta(hours=24)

_SCHEMA = (
    "event_id bigint, user_id bigint, carted_at timestamp_ntz, traffic_source string"
)


def _output_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/carts", _SCHEMA, key=["event_id"], dated_by="carted_at"
    )


def start(
    events: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Store unconverted add-to-cart events, and delete them when a matching purchase arrives."""
    spark = events.sparkSession
    carts = _output_table(spark, output)
    purchases = VersionedTable(
        spark, f"{output}/purchases", SPAN_SCHEMA, dated_by="last_purchase"
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        is_recent = lookback_filter(batch, ABANDONMENT_TIMEOUT)
        users = batch.select("user_id")
        new_spans = purchase_spans(
            batch.filter(F.col("event_type") == PURCHASE), ABANDONMENT_TIMEOUT
        )
        stored_carts = carts.read(version - 1, where=is_recent, among=users)
        new_carts = (
            batch.filter(F.col("event_type") == ADD_TO_CART)
            .withColumnRenamed("event_ts", "carted_at")
            .select(*stored_carts.columns)
        )
        candidate_carts = (
            stored_carts.withColumn("stored", F.lit(True))
            .unionByName(new_carts.withColumn("stored", F.lit(False)))
            .groupBy(*stored_carts.columns)
            .agg(F.bool_or("stored").alias("stored"))
        )
        spans = purchases.read(version - 1, where=is_recent, among=users).unionByName(
            new_spans
        )
        # Write only the changes: delete stored carts that converted, insert new ones that did not.
        changes = (
            with_purchase_after(
                candidate_carts, "carted_at", spans, ABANDONMENT_TIMEOUT
            )
            .filter(F.col("stored") == F.col("converted"))
            .withColumnRenamed("converted", REMOVED)
        )
        run_concurrently(
            spark,
            lambda: purchases.append(new_spans, version),
            lambda: carts.upsert(changes, version),
        )

    relevant_events = filter_on_time_events(events).filter(
        F.col("event_type").isin(ADD_TO_CART, PURCHASE)
    )
    stream = timeline_events(relevant_events, "event_type", "traffic_source")
    return start_batches(stream, output, process_batch, every, cache=True)


def read(
    spark: SparkSession, output: str, *, received_until: datetime | None = None
) -> DataFrame:
    """Return the add-to-cart events that have not converted so far.

    If the stream is known to be complete up to ``received_until``, pass it to get only the
    events that can no longer convert, for example before sending reminders.
    """
    carts = _output_table(spark, output).read()
    if received_until is None:
        return carts
    return carts.filter(
        F.col("carted_at")
        < timestamp_ntz_lit(received_until - MAX_DELAY - ABANDONMENT_TIMEOUT)
    )
