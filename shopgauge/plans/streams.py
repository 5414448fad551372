"""Streaming plans that process all available files in the source directory and then stop.

Rerunning a plan with the same ``output`` processes only new files. Set ``every`` to a trigger
interval such as "5 minutes" to keep the query running until it is stopped.
"""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shopgauge.plans.presentation import format_report
from shopgauge.session import cached, new_scratch_dir
from shopgauge.sources.tables import EVENTS, EXPOSURES, ORDER_CHANGES, ORDERS, USERS
from shopgauge.streaming import (
    abandoned_carts,
    daily_conversion,
    daily_gmv,
    event_landing,
    experiment_conversions,
    funnel_progress,
    segment_activity,
    sessions,
)


def _run_stream(
    job: ModuleType, output: str | None, every: str | None, *inputs: DataFrame
) -> DataFrame:
    spark = inputs[0].sparkSession
    output = output or new_scratch_dir(spark, "stream")
    query = job.start(*inputs, output, every=every)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return format_report(job.read(spark, output))


def stream_event_landing(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each event exactly once, routing very late events to a separate table."""
    return _run_stream(event_landing, output, every, EVENTS.stream(spark, source))


def stream_daily_conversion(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update daily user counts and conversion per traffic source."""
    return _run_stream(daily_conversion, output, every, EVENTS.stream(spark, source))


def stream_daily_gmv(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update daily GMV as orders are placed, refunded, corrected and deleted."""
    changes = ORDER_CHANGES.stream(spark, source)
    orders = ORDERS.read(spark, source)
    return _run_stream(daily_gmv, output, every, changes, orders)


def stream_segment_activity(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count events and purchases per device in one-hour windows sliding every 15 minutes."""
    events = EVENTS.stream(spark, source)
    users = USERS.read(spark, source)
    with cached(segment_activity.build_device_lookup(users)):
        return _run_stream(segment_activity, output, every, events, users)


def stream_sessions(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize the event stream, allowing late events to extend or merge sessions."""
    return _run_stream(sessions, output, every, EVENTS.stream(spark, source))


def stream_funnel_progress(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each user's progress through the purchase funnel."""
    return _run_stream(funnel_progress, output, every, EVENTS.stream(spark, source))


def stream_abandoned_carts(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect add-to-cart events that are not followed by a purchase within one day."""
    return _run_stream(abandoned_carts, output, every, EVENTS.stream(spark, source))


def stream_experiment_conversions(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update conversions per A/B test variant."""
    exposures = EXPOSURES.stream(spark, source)
    events = EVENTS.stream(spark, source)
    return _run_stream(experiment_conversions, output, every, exposures, events)
