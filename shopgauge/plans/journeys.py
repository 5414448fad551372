"""Funnel, path and session analysis plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shopgauge.operators import funnels, journeys, patterns
from shopgauge.operators import sessions as visits
from shopgauge.operators.common import PURCHASE, SIGNUP
from shopgauge.sources.tables import EVENTS, USERS


def funnel(
    spark: SparkSession,
    source: str,
    *,
    hours: int = 72,
    steps: Sequence[str] = funnels.PURCHASE_STEPS,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Count users reaching product view, cart, checkout and purchase in the conversion window."""
    events = EVENTS.read(spark, source, since, until)
    return funnels.funnel(events, steps, timedelta(hours=hours))


def funnel_by_segment(
    spark: SparkSession, source: str, *, hours: int = 72
) -> DataFrame:
    """Compute the purchase funnel by entry traffic source and device."""
    events = EVENTS.read(spark, source)
    users = USERS.read(spark, source)
    return funnels.funnel_by_segment(events, users, timedelta(hours=hours))


def funnel_step_durations(
    spark: SparkSession,
    source: str,
    *,
    hours: int = 72,
    steps: Sequence[str] = funnels.PURCHASE_STEPS,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Compute the time between consecutive steps of the purchase funnel."""
    events = EVENTS.read(spark, source, since, until)
    return funnels.funnel_step_durations(events, steps, timedelta(hours=hours))


def time_to_conversion(
    spark: SparkSession, source: str, *, start: str = SIGNUP, goal: str = PURCHASE
) -> DataFrame:
    """Compute the time from each user's signup event to their first subsequent purchase."""
    return funnels.time_to_conversion(EVENTS.read(spark, source), start, goal)


def viewer_eventual_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute 7-day and eventual conversion rates for each day's product viewers."""
    return funnels.viewer_eventual_conversion(EVENTS.read(spark, source))


def next_event(spark: SparkSession, source: str) -> DataFrame:
    """Return each event with the same user's next event and the gap in days."""
    return journeys.next_event(EVENTS.read(spark, source))


def event_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Compute counts and shares of transitions between consecutive event types."""
    return journeys.event_transitions(EVENTS.read(spark, source))


def top_paths_to_purchase(
    spark: SparkSession, source: str, *, steps: int = 4, top: int = 50
) -> DataFrame:
    """Return the most common event sequences immediately preceding a purchase."""
    return journeys.top_paths_to_purchase(EVENTS.read(spark, source), steps, top)


def frequent_journey_patterns(
    spark: SparkSession,
    source: str,
    *,
    min_share: float = 0.001,
    max_steps: int = 5,
    gap_minutes: int = 30,
    purchase: str = PURCHASE,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Mine sessions for frequent sequential patterns (candidate funnels) with conversion rates."""
    events = EVENTS.read(spark, source, since, until)
    gap = timedelta(minutes=gap_minutes)
    return patterns.frequent_journey_patterns(
        events, min_share, max_steps, gap, purchase
    )


def journey_purchase_probability(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probability of purchase before session end by traffic source and event type."""
    return journeys.journey_purchase_probability(EVENTS.read(spark, source))


def sessions(spark: SparkSession, source: str, *, gap_minutes: int = 30) -> DataFrame:
    """Sessionize each user's events by inactivity gap."""
    gap = timedelta(minutes=gap_minutes)
    return visits.sessions(EVENTS.read(spark, source), gap).drop("purchase_count")


def session_quality_by_source(
    spark: SparkSession, source: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Compute session count, bounce rate, conversion and median length per traffic source."""
    gap = timedelta(minutes=gap_minutes)
    return visits.session_quality_by_source(EVENTS.read(spark, source), gap)
