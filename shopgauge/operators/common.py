"""Domain constants, filters and aggregations shared across metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.columns import all_not_null, sum_or_zero
from shopgauge.functions.ranks import first_rows, last_rows

# The order status that counts as revenue, and the event types used by metrics.
COMPLETED = "completed"
SIGNUP = "signup"
PAGE_VIEW = "view"
PRODUCT_VIEW = "view_product"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"
PURCHASE = "purchase"

EVENT_ORDER = ("event_ts", "event_id")


def completed_orders(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Filter to the orders that count as revenue."""
    return orders.filter(F.col("status") == completed)


def buyer_totals(orders: DataFrame) -> DataFrame:
    """Compute ``order_count`` and ``total_amount`` per user.

    Guests (null ``user_id``) count as one buyer. Profile joins use this aggregate so that each
    buyer contributes only one row.
    """
    return orders.groupBy("user_id").agg(
        F.count("*").alias("order_count"), F.sum("amount").alias("total_amount")
    )


def daily_buyer_totals(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Aggregate completed ``orders`` and ``spend`` per known user and ``order_date``."""
    return (
        completed_orders(orders, completed)
        .filter(all_not_null("user_id", "order_date"))
        .groupBy("user_id", "order_date")
        .agg(F.count("*").alias("orders"), sum_or_zero("amount").alias("spend"))
    )


def timeline_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``user_id``, the sort keys and ``columns`` from events with a user and a timestamp."""
    return events.filter(all_not_null("user_id", "event_ts")).select(
        "user_id", *EVENT_ORDER, *columns
    )


def user_sources(events: DataFrame, touch: str = "first") -> DataFrame:
    """Return the ``traffic_source`` of each user's first or last event, even if it is null."""
    if touch not in ("first", "last"):
        raise ValueError(f"touch must be 'first' or 'last', not {touch!r}.")
    select_rows = first_rows if touch == "first" else last_rows
    touches = select_rows(
        timeline_events(events, "traffic_source"), ["user_id"], EVENT_ORDER
    )
    return touches.select("user_id", "traffic_source")


def fully_observed_users(users: DataFrame, dates: DataFrame, days: int) -> DataFrame:
    """Filter to users whose first ``days`` days fall entirely within the range of ``dates``."""
    date_range = dates.toDF("day").agg(
        F.struct(F.min("day").alias("start"), F.max("day").alias("end"))
    )
    return (
        users.withColumn("span", date_range.scalar())
        .filter(F.col("signup_date") >= F.col("span.start"))
        .filter(F.datediff("span.end", "signup_date") >= days - 1)
        .drop("span")
    )


def with_profile(df: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    """Add profile ``columns``, which are null for guests and deleted accounts."""
    return df.join(users.select("user_id", *columns), "user_id", "left")
