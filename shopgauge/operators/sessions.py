"""Sessionization: group each user's events into sessions separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.columns import safe_divide, seconds_between
from shopgauge.functions.ranks import with_positions, value_at_position
from shopgauge.functions.slices import SLICE, slice_hot_keys
from shopgauge.operators.common import EVENT_ORDER, PURCHASE, timeline_events
from shopgauge.session import checkpoint_dataframe

SESSION_GAP = timedelta(minutes=30)


def sessions(
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    purchase: str = PURCHASE,
    entry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per session with its user, start, end, ``event_count`` and ``purchase_count``.

    ``entry`` lists the columns to take from the session's first event. Duplicate events count once.
    To handle skew, hot keys are split into slices, and sessions that cross a slice boundary are
    merged afterwards. The merge requires a second shuffle, but only for the hot keys.
    """
    slices = slice_hot_keys(
        timeline_events(events, "event_type", *entry), "user_id", EVENT_ORDER
    )
    regular_sessions = _sessionize(
        slices.ordinary_rows(), ["user_id"], gap, purchase, entry
    )
    if not slices.any_hot:
        return regular_sessions
    partial_sessions = _sessionize(
        slices.assigned(hot_only=True), slices.partition, gap, purchase, entry
    )
    return regular_sessions.unionByName(
        merge_spans(partial_sessions, ["user_id"], gap, entry, [SLICE])
    )


def _sessionize(
    events: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    purchase: str,
    entry: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("session_start", "event_id")
    is_duplicate = F.lag("event_id").over(window).eqNullSafe(F.col("event_id"))
    spans = (
        events.withColumnRenamed("event_ts", "session_start")
        .withColumn("event_count", (~is_duplicate).cast("long"))
        .withColumns(
            {
                "session_end": F.col("session_start"),
                "purchase_count": F.when(
                    F.col("event_type") == purchase, F.col("event_count")
                ).otherwise(0),
            }
        )
    )
    return merge_spans(spans, keys, gap, entry, tiebreak=["event_id"])


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    entry: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``gap`` apart, summing their counts.

    ``entry`` columns come from the earliest span, with ties on start time broken by ``tiebreak``.
    """
    window = Window.partitionBy(*keys).orderBy("session_start", *tiebreak)
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("_reached").isNull() | (
        F.col("session_start") > F.col("_reached") + F.lit(gap)
    )
    first_span = F.last(
        F.when(is_new_session, F.struct("session_start", *entry)), ignorenulls=True
    )
    return (
        spans.withColumn("_reached", max_previous_end)
        .withColumn(
            "_opening",
            first_span.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumns(
            {name: F.col("_opening")[name] for name in ("session_start", *entry)}
        )
        .groupBy(*keys, "session_start", *entry)
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchase_count").alias("purchase_count"),
        )
    )


def session_quality_by_source(
    events: DataFrame, gap: timedelta = SESSION_GAP, purchase: str = PURCHASE
) -> DataFrame:
    """Return sessions, bounce and purchase rates and exact median duration per entry source."""
    duration_counts = (
        sessions(events, gap, purchase, entry=["traffic_source"])
        .groupBy(
            "traffic_source",
            seconds_between("session_start", "session_end").alias("seconds"),
        )
        .agg(
            F.count("*").alias("ties"),
            F.count_if(F.col("event_count") == 1).alias("bounced"),
            F.count_if(F.col("purchase_count") > 0).alias("converted"),
            F.sum("event_count").alias("events"),
        )
    )
    midpoint = F.col("total") / 2
    median = (
        value_at_position("seconds", midpoint)
        + value_at_position("seconds", midpoint + 0.5)
    ).cast("double") / 2
    return (
        with_positions(
            checkpoint_dataframe(duration_counts), "traffic_source", "seconds"
        )
        .groupBy("traffic_source")
        .agg(
            F.sum("ties").alias("sessions"),
            safe_divide(F.sum("bounced"), F.sum("ties")).alias("bounce_rate"),
            safe_divide(F.sum("converted"), F.sum("ties")).alias("purchase_rate"),
            safe_divide(F.sum("events"), F.sum("ties")).alias("events_per_session"),
            median.alias("median_seconds"),
        )
    )
