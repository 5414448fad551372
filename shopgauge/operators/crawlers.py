"""Rate-based crawler detection and the impact of crawlers on daily activity metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.columns import zero_if_null, all_not_null, time_window_start
from shopgauge.functions.joins import skew_safe_join
from shopgauge.functions.slices import slice_hot_keys
from shopgauge.operators.common import EVENT_ORDER

BURST_EVENTS = 20
BURST_SPAN = timedelta(seconds=60)


def find_crawler_candidates(
    events: DataFrame, min_events: int = BURST_EVENTS, span: timedelta = BURST_SPAN
) -> DataFrame:
    """Return a superset of the visitors with events flagged by :func:`crawler_event_ids`.

    A burst covers at most two time buckets of length ``span``, so one has at least half its events.
    """
    _validate_min_events(min_events)
    bucket = time_window_start("event_ts", max(span, timedelta(seconds=1)))
    counts = (
        events.filter(all_not_null("visitor_id", "event_ts"))
        .groupBy("visitor_id", bucket)
        .count()
    )
    return (
        counts.filter(2 * F.col("count") >= min_events).select("visitor_id").distinct()
    )


def crawler_event_ids(
    events: DataFrame, min_events: int = BURST_EVENTS, span: timedelta = BURST_SPAN
) -> DataFrame:
    """Return event IDs in bursts of at least ``min_events`` per visitor within ``span``, inclusive.

    Duplicate events count once, and events without a visitor ID or timestamp are never flagged.

    Each burst event belongs to a run of exactly ``min_events`` consecutive events within the span.
    Slices of a hot key overlap by ``min_events - 1`` events, so every run fits entirely in a slice.
    """
    _validate_min_events(min_events)
    valid_events = events.filter(all_not_null("visitor_id", "event_ts")).select(
        "visitor_id", *EVENT_ORDER
    )
    slices = slice_hot_keys(
        valid_events, "visitor_id", EVENT_ORDER, overlap=min_events - 1
    )
    slice_window = Window.partitionBy(*slices.partition).orderBy(*EVENT_ORDER)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    within_span = F.col("run_end") <= F.col("event_ts") + F.lit(span)
    return (
        slices.assigned()
        .withColumn(
            "is_copy",
            F.lag("event_id").over(slice_window).eqNullSafe(F.col("event_id")),
        )
        .filter("NOT is_copy")
        .withColumn("run_end", F.lead("event_ts", min_events - 1).over(slice_window))
        .withColumn(
            "burst_end",
            F.max(F.when(within_span, F.col("run_end"))).over(running_window),
        )
        .filter(F.col("event_ts") <= F.col("burst_end"))
        .select("event_id")
        .distinct()
    )


def _validate_min_events(min_events: int) -> None:
    if min_events < 1:
        raise ValueError(f"A burst must have at least one event, not {min_events}.")


def daily_crawler_impact(
    crawler_events: DataFrame, clean_events: DataFrame
) -> DataFrame:
    """Compute daily totals of events and users, crawler events and visitors, and ``clean_dau``.

    Each event must appear exactly once across the two inputs.
    """
    events = crawler_events.withColumn("crawled", F.lit(True)).unionByName(
        clean_events.withColumn("crawled", F.lit(False))
    )
    has_clean_events = F.col("events") > F.col("crawled")
    daily_totals = (
        events.groupBy("event_date", "user_id")
        .agg(F.count("*").alias("events"), F.count_if("crawled").alias("crawled"))
        .groupBy("event_date")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("crawled").alias("crawler_events"),
            F.count("user_id").alias("dau"),
            F.count(F.when(has_clean_events, F.col("user_id"))).alias("clean_dau"),
        )
    )
    crawler_counts = crawler_events.groupBy("event_date").agg(
        F.count_distinct("visitor_id").alias("browsers")
    )
    crawler_visitors = zero_if_null("browsers").alias("crawler_visitors")
    return skew_safe_join(daily_totals, crawler_counts, ["event_date"]).select(
        "event_date",
        "event_count",
        "crawler_events",
        crawler_visitors,
        "dau",
        "clean_dau",
    )
