"""Separate crawler events from human events."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopgauge.functions.columns import all_not_null
from shopgauge.functions.joins import skew_safe_join
from shopgauge.operators.crawlers import (
    BURST_EVENTS,
    BURST_SPAN,
    find_crawler_candidates,
    crawler_event_ids,
    daily_crawler_impact,
)
from shopgauge.session import run_concurrently, temporary_table
from shopgauge.sources.stored import store


def filter_crawler_events(
    events: DataFrame,
    output: str,
    min_events: int = BURST_EVENTS,
    span: timedelta = BURST_SPAN,
) -> DataFrame:
    """Write each distinct event, unchanged, to ``human_events`` or the ``crawler_events`` quarantine.

    A rerun overwrites both tables. Returns the :func:`daily_crawler_impact` of the written data.

    Events from the few high-volume visitors are staged first, so that burst detection and the
    quarantine write do not need to rescan all events.
    """
    tracked_events = events.filter(all_not_null("visitor_id"))
    with (
        temporary_table(
            find_crawler_candidates(events, min_events, span), "busy"
        ) as candidates,
        temporary_table(
            skew_safe_join(tracked_events, candidates, ["visitor_id"], "left_semi"),
            "suspects",
        ) as candidate_events,
        temporary_table(
            crawler_event_ids(candidate_events, min_events, span), "crawled"
        ) as flagged_ids,
    ):

        def write_distinct(name: str, df: DataFrame) -> DataFrame:
            return store(df.distinct(), f"{output}/{name}")

        observation = Observation()
        crawler_events = skew_safe_join(
            candidate_events, flagged_ids, ["event_id"], "left_semi"
        )
        human_events, crawler_row_count = run_concurrently(
            events.sparkSession,
            partial(
                write_distinct,
                "human_events",
                _exclude_crawler_events(events, flagged_ids, observation),
            ),
            crawler_events.count,
        )
        # If a faulty feed reused a crawler's event_id for other visitors, more rows were excluded
        # than would be quarantined, so rescan all events to avoid data loss. Spark reports no
        # observed count for an empty result.
        if human_events.isEmpty() or observation.get["rows"] != crawler_row_count:
            crawler_events = skew_safe_join(
                events, flagged_ids, ["event_id"], "left_semi"
            )
        quarantined = write_distinct("crawler_events", crawler_events)
    return daily_crawler_impact(quarantined, human_events)


def _exclude_crawler_events(
    events: DataFrame, flagged_ids: DataFrame, observation: Observation
) -> DataFrame:
    """Drop the events in ``flagged_ids``, recording their count as ``rows`` in ``observation``."""
    return (
        skew_safe_join(
            events, flagged_ids.withColumn("_crawled", F.lit(True)), ["event_id"]
        )
        .observe(observation, F.count("_crawled").alias("rows"))
        .filter(~all_not_null("_crawled"))
        .drop("_crawled")
    )
