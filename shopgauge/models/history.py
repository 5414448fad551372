"""Point-in-time user snapshots and the model features derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.columns import all_not_null, sum_or_zero
from shopgauge.operators.common import ADD_TO_CART, completed_orders, with_profile

RECENT_DAYS = 90

# Features as SQL expressions over snapshot columns. All are log-scaled or bounded ratios, so even
# an account with a third of all orders is not an outlier for a linear model.
FEATURES = {
    "recency": "ln(1 + least(coalesce(recency_days, 365), 365))",
    "lapse": f"least(coalesce(recency_days, 365), 365) / {RECENT_DAYS}",
    "loyalty": "orders / (orders + 3)",
    "recent_loyalty": "recent_orders / (recent_orders + 3)",
    "bulk_buying": "recent_orders / (recent_orders + 100)",
    "order_value": "ln(1 + greatest(try_divide(double(spend), orders), 0))",
    "idleness": f"ln(1 + coalesce(unseen_days, {RECENT_DAYS}))",
    "month_activity": "ln(1 + active_days_30)",
    "recent_activity": "ln(1 + active_days)",
    "cart_activity": "ln(1 + cart_days)",
    "has_profile": "if(account_days IS NULL, 0, 1)",
    "account_age": "ln(1 + least(coalesce(account_days, 0), 180))",
}


def feature(name: str) -> Column:
    """Return the named ``FEATURES`` expression as a double column."""
    return F.expr(FEATURES[name]).cast("double")


def event_available_date() -> Column:
    """Return the date an event became available: for late-arriving events, the date received."""
    return F.greatest("event_date", F.greatest("event_ts", "received_ts").cast("date"))


def daily_user_activity(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate events and completed orders to one row per known user and active ``day``."""
    visits = events.filter(all_not_null("user_id", "event_date")).select(
        "user_id",
        F.col("event_date").alias("day"),
        event_available_date().alias("visit_known_on"),
        F.when(F.col("event_type") == ADD_TO_CART, event_available_date()).alias(
            "cart_known_on"
        ),
    )
    sales = completed_orders(orders).filter(all_not_null("user_id", "order_date"))
    sales = sales.select(
        "user_id", F.col("order_date").alias("day"), "order_id", "amount"
    )
    return (
        visits.unionByName(sales, allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(
            F.min("visit_known_on").alias("visit_known_on"),
            F.min("cart_known_on").alias("cart_known_on"),
            F.count("order_id").alias("day_orders"),
            F.sum("amount").alias("day_spend"),
        )
    )


def history_aggregates(as_of: Column) -> list[Column]:
    """Return aggregates over :func:`daily_user_activity` using only data available by ``as_of``.

    The exception is ``idle_days``, which includes late arrivals. It is descriptive, not a feature.
    """
    age = F.datediff(as_of, "day")
    is_past = age >= 0
    is_recent = age.between(0, RECENT_DAYS - 1)
    orders = F.col("day_orders")
    spend = F.col("day_spend")
    has_known_visit = is_recent & (F.col("visit_known_on") <= as_of)
    return [
        F.min(F.when(is_past & (orders > 0), age)).cast("long").alias("recency_days"),
        sum_or_zero(F.when(is_past, orders)).alias("orders"),
        sum_or_zero(F.when(is_past, spend)).alias("spend"),
        sum_or_zero(F.when(is_recent, orders)).alias("recent_orders"),
        sum_or_zero(F.when(is_recent, spend)).alias("recent_spend"),
        F.min(F.when(is_recent & all_not_null("visit_known_on"), age))
        .cast("long")
        .alias("idle_days"),
        F.min(F.when(has_known_visit, age)).alias("unseen_days"),
        F.count_if(has_known_visit).alias("active_days"),
        F.count_if(has_known_visit & (age < 30)).alias("active_days_30"),
        F.count_if(is_recent & (F.col("cart_known_on") <= as_of)).alias("cart_days"),
    ]


def with_account_age(snapshots: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``account_days``, the account age at ``as_of``; null if no account existed by then."""
    age = F.datediff("as_of", "signup_date")
    with_signup = with_profile(snapshots, users, "signup_date")
    return with_signup.withColumn("account_days", F.when(age >= 0, age)).drop(
        "signup_date"
    )


def activity_for_snapshots(
    orders: DataFrame, events: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build :func:`daily_user_activity` for snapshot ``dates``, reading only the events needed."""
    in_range = F.col("event_date").between(
        min(dates) - timedelta(RECENT_DAYS - 1), max(dates)
    )
    return daily_user_activity(orders, events.filter(in_range))


def activity_as_of(activity: DataFrame, cutoff: date) -> DataFrame:
    """Restrict :func:`daily_user_activity` to data both dated and received by ``cutoff``."""
    availability_cols = ("visit_known_on", "cart_known_on")
    masked_cols = {
        name: F.when(F.col(name) <= cutoff, F.col(name)) for name in availability_cols
    }
    return activity.filter(F.col("day") <= cutoff).withColumns(masked_cols)


def build_snapshots(
    users: DataFrame, activity: DataFrame, dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build user snapshots as of each of ``dates``, in one pass over :func:`daily_user_activity`.

    ``future_orders`` and ``future_spend`` cover the ``horizon_days`` after each snapshot date.
    """
    in_horizon = F.datediff("day", "as_of").between(1, horizon_days)
    snapshots = (
        activity.withColumn("as_of", F.explode(F.lit(list(dates))))
        .groupBy("user_id", "as_of")
        .agg(
            *history_aggregates(F.col("as_of")),
            sum_or_zero(F.when(in_horizon, F.col("day_orders"))).alias("future_orders"),
            sum_or_zero(F.when(in_horizon, F.col("day_spend"))).alias("future_spend"),
        )
    )
    return with_account_age(snapshots, users)
