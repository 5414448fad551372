"""Per-user sequences of orders and events, sorted by date.

Null dates sort first, ties are broken by ID, and rows with a null user ID form one sequence.
Operators that return one row per input row sample the input first to split hot keys into slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.columns import days_between
from shopgauge.functions.ranks import first_rows, last_rows
from shopgauge.functions.windows import (
    with_lags,
    with_running_sum,
    with_running_sum_by_period,
)
from shopgauge.operators.common import PURCHASE

_ORDERS_BY_DATE = ("order_date", "order_id")
_EVENTS_BY_DATE = ("event_date", "event_id")
_ORDER_COLUMNS = ("order_id", "user_id", "order_date", "amount")


def order_sequence(orders: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Number each user's orders chronologically, starting at 1."""
    df = orders.select(*_ORDER_COLUMNS)
    return with_running_sum(
        df, "user_id", _ORDERS_BY_DATE, "order_sequence", F.lit(1), ordered=ordered
    )


def first_order(orders: DataFrame) -> DataFrame:
    """Return each user's earliest order, regardless of status."""
    return first_rows(
        orders.select(*_ORDER_COLUMNS, "status"), ["user_id"], _ORDERS_BY_DATE
    )


def latest_order(orders: DataFrame) -> DataFrame:
    """Return each user's most recent order, regardless of status."""
    return last_rows(
        orders.select(*_ORDER_COLUMNS, "status"), ["user_id"], _ORDERS_BY_DATE
    )


def order_gaps(orders: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Return the days between each order and the user's previous one, or null for their first."""
    df = orders.select("user_id", *_ORDERS_BY_DATE)
    lags = {"previous_date": ("order_date", 1)}
    return with_lags(
        df, "user_id", _ORDERS_BY_DATE, lags, keep_copies=True, ordered=ordered
    ).select("user_id", days_between("previous_date", "order_date").alias("gap_days"))


def cumulative_spend(orders: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Return each order with the user's cumulative spend through the end of that day."""
    df = orders.select(*_ORDER_COLUMNS)
    return with_running_sum_by_period(
        df,
        "user_id",
        _ORDERS_BY_DATE,
        "spend_to_date",
        F.col("amount"),
        ordered=ordered,
    )


def cumulative_spend_by_order(orders: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Return each order with the user's cumulative spend up to and including that order."""
    df = orders.select(*_ORDER_COLUMNS)
    return with_running_sum(
        df,
        "user_id",
        _ORDERS_BY_DATE,
        "spend_to_date",
        F.col("amount"),
        ordered=ordered,
    )


def first_purchase_event(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Return each user's first purchase event and its traffic source."""
    purchases = events.filter(F.col("event_type") == purchase).select(
        "user_id", "event_id", "event_date", "traffic_source"
    )
    return first_rows(purchases, ["user_id"], _EVENTS_BY_DATE)


def event_gaps(events: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Return each event with the user's previous event date and gap in days, keeping duplicates."""
    df = events.select("user_id", "event_id", "event_type", "event_date")
    lags = {"last_event_date": ("event_date", 1)}
    return with_lags(
        df, "user_id", _EVENTS_BY_DATE, lags, keep_copies=True, ordered=ordered
    ).withColumn("time_gap", days_between("last_event_date", "event_date"))
