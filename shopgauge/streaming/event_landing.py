"""Ingest the event stream exactly once, routing very late events to a separate table."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopgauge.session import cached, run_concurrently
from shopgauge.sources.stored import VersionedTable
from shopgauge.sources.tables import EVENTS
from shopgauge.streaming.batches import (
    MAX_DELAY,
    start_batches,
    deduplicate_across_batches,
)


def table(spark: SparkSession, output: str, destination: str) -> VersionedTable:
    """Return the ``main`` or ``late`` event table, sorted so that date filters skip row groups."""
    path = f"{output}/{destination}"
    sort_columns = ["event_date", "event_id"]
    return VersionedTable(
        spark, path, EVENTS.schema, sort_by=sort_columns, combine=False
    )


def start(
    events: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Append events received more than 72 hours late to ``late``, and all others to ``main``."""
    spark = events.sparkSession
    main = table(spark, output, "main")
    late = table(spark, output, "late")
    is_late = (F.col("event_ts") < F.col("received_ts") - F.lit(MAX_DELAY)).eqNullSafe(
        True
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        with cached(
            _deduplicate_events(batch)
        ) as unique_events, ExitStack() as cache_scope:
            # Recording the event IDs materializes the cache, so neither write recomputes the batch.
            new_events = deduplicate_across_batches(
                unique_events, output, version, reused_within=cache_scope
            )
            run_concurrently(
                spark,
                lambda: main.append(new_events.filter(~is_late), version),
                lambda: late.append(new_events.filter(is_late), version),
            )

    return start_batches(events, output, process_batch, every)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id`` only. Like ``distinct``, this also drops duplicates map-side."""
    row_number = F.row_number().over(Window.partitionBy("event_id").orderBy("event_id"))
    return events.withColumn("copy", row_number).filter(F.col("copy") == 1).drop("copy")


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of both tables, with each event's table name in ``destination``."""
    main, late = (
        table(spark, output, name).read().withColumn("destination", F.lit(name))
        for name in ("main", "late")
    )
    return main.unionByName(late)
