"""Approximate counts and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopgauge.operators import sketches
from shopgauge.session import new_scratch_dir
from shopgauge.sources.stored import store
from shopgauge.sources.tables import EVENTS, ORDERS, USERS


def approx_active_users(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write a sketch per day and source, then estimate daily, weekly and monthly active users."""
    path = f"{output or new_scratch_dir(spark, 'sketches')}/daily_user_sketches"
    daily_sketches = store(
        sketches.daily_user_sketches(EVENTS.read(spark, source)), path
    )
    return sketches.approx_active_users(daily_sketches)


def approx_source_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the user overlap and combined reach of each pair of traffic sources."""
    return sketches.approx_source_overlap(EVENTS.read(spark, source))


def approx_order_value_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and country."""
    orders = ORDERS.read(spark, source)
    users = USERS.read(spark, source)
    return sketches.approx_order_value_percentiles(orders, users)


def approx_heavy_users(
    spark: SparkSession, source: str, *, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters: accounts that produce a disproportionate share of events."""
    return sketches.approx_heavy_users(EVENTS.read(spark, source), one_in)
