"""Event and purchase counts per device over a one-hour window that slides every 15 minutes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopgauge.functions import bitsets
from shopgauge.functions.columns import time_window_start
from shopgauge.functions.joins import semi_join
from shopgauge.operators.common import PURCHASE, with_profile
from shopgauge.session import cached
from shopgauge.sources.stored import VersionedTable
from shopgauge.streaming.batches import (
    increment_totals,
    filter_on_time_events,
    start_batches,
    deduplicate_across_batches,
)

WINDOW_DURATION = timedelta(hours=1)
SLIDE_DURATION = timedelta(minutes=15)

_SCHEMA = "period_start timestamp_ntz, device string, event_count bigint, purchase_count bigint"


def _output_table(spark: SparkSession, output: str) -> VersionedTable:
    key = ["period_start", "device"]
    return VersionedTable(
        spark, f"{output}/periods", _SCHEMA, key, dated_by="period_start"
    )


def build_device_lookup(users: DataFrame) -> DataFrame:
    """Return the device lookup that the stream caches. Unpersist it once the stream has stopped."""
    return users.select("user_id", "device")


def start(
    events: DataFrame, users: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Count each on-time event once in every sliding window that contains it.

    Events are pre-aggregated into 15-minute buckets, and only those totals are expanded into
    windows. The device lookup is read once and cached while the stream runs. It is filtered to the
    batch's users before the join, and adaptive query execution handles skew from hot user IDs.
    """
    table = _output_table(events.sparkSession, output)
    devices = build_device_lookup(users).persist()

    def process_batch(batch: DataFrame, version: int) -> None:
        batch_devices = semi_join(devices, batch, ["user_id"])
        bucket_counts = (
            with_profile(
                deduplicate_across_batches(batch, output, version),
                batch_devices,
                "device",
            )
            .groupBy("step", "device", "purchased", bitsets.word("event_id"))
            .agg(bitsets.count("event_id").alias("events"))
            .groupBy("step", "device")
            .agg(
                F.sum("events").alias("event_count"),
                F.sum(F.when(F.col("purchased"), F.col("events"))).alias(
                    "purchase_count"
                ),
            )
        )
        with cached(bucket_counts):
            window_deltas = bucket_counts.withColumn(
                "period_start",
                time_window_start("step", WINDOW_DURATION, every=SLIDE_DURATION),
            )
            increment_totals(table, window_deltas, version)

    stream = filter_on_time_events(events).select(
        "event_id",
        "user_id",
        time_window_start("event_ts", SLIDE_DURATION).alias("step"),
        (F.col("event_type") == PURCHASE).alias("purchased"),
    )
    return start_batches(stream, output, process_batch, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return counts by window and device, including windows that are still open."""
    return _output_table(spark, output).read()
