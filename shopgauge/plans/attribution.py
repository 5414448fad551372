"""Attribution of buyers, orders and revenue to traffic sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopgauge.operators import attribution
from shopgauge.plans.presentation import format_report
from shopgauge.sources.tables import EVENTS, ORDERS, USERS


def attributed_top_spenders(
    spark: SparkSession, source: str, *, touch: str = "first", k: int = 3
) -> DataFrame:
    """Return the top buyers per traffic source, attributing each to their first or last touch."""
    orders = ORDERS.read(spark, source)
    events = EVENTS.read(spark, source)
    return format_report(attribution.attributed_top_spenders(orders, events, touch, k))


def last_touch_order_attribution(
    spark: SparkSession, source: str, *, lookback_days: int = 7
) -> DataFrame:
    """Attribute each completed order to the buyer's last traffic source before it."""
    orders = ORDERS.read(spark, source)
    events = EVENTS.read(spark, source)
    return format_report(
        attribution.last_touch_order_attribution(orders, events, lookback_days)
    )


def linear_attribution(
    spark: SparkSession, source: str, *, lookback_days: int = 30
) -> DataFrame:
    """Attribute orders and revenue to traffic sources, weighting recent touches equally."""
    orders = ORDERS.read(spark, source)
    events = EVENTS.read(spark, source)
    return attribution.linear_attribution(orders, events, lookback_days)


def markov_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute purchases to traffic sources by their Markov chain removal effect."""
    return attribution.markov_attribution(EVENTS.read(spark, source))


def channel_customer_value(
    spark: SparkSession, source: str, *, days: int = 90
) -> DataFrame:
    """Return users' spend in their first ``days`` days, by signup month and acquisition source."""
    users, orders, events = (
        table.read(spark, source) for table in (USERS, ORDERS, EVENTS)
    )
    return format_report(
        attribution.channel_customer_value(users, orders, events, days)
    )
