"""Customer profiles, spend metrics and segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions import bitsets
from shopgauge.functions.columns import (
    days_between,
    zero_if_null,
    all_not_null,
    safe_divide,
    sum_or_zero,
)
from shopgauge.functions.joins import skew_safe_join
from shopgauge.functions.ranks import value_at_position, value_positions
from shopgauge.operators.common import (
    COMPLETED,
    buyer_totals,
    completed_orders,
    with_profile,
)

PROFILE = ("signup_date", "country", "device")


def users_in_country(users: DataFrame, country: str = "US") -> DataFrame:
    """Filter users by country."""
    return users.filter(F.col("country") == country)


def users_by(users: DataFrame, attribute: str) -> DataFrame:
    """Count users per value of a profile attribute, including null."""
    return users.groupBy(attribute).agg(F.count("*").alias("user_count"))


def user_order_totals(orders: DataFrame) -> DataFrame:
    """Compute order count and spend per user, regardless of order status."""
    return buyer_totals(orders)


def users_above_spend(orders: DataFrame, threshold: Decimal | int = 100) -> DataFrame:
    """Return users whose spend, regardless of order status, is strictly above ``threshold``."""
    return (
        buyer_totals(orders)
        .filter(F.col("total_amount") > threshold)
        .drop("order_count")
    )


def orders_with_users(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Join orders to user profiles, dropping orders from guests and unknown buyers.

    Both sides come directly from scans, so adaptive query execution splits skewed partitions.
    """
    return users.join(orders, "user_id")


def high_value_profiles(
    users: DataFrame,
    orders: DataFrame,
    threshold: Decimal | int = 200,
    completed: str = COMPLETED,
) -> DataFrame:
    """Return full profiles of buyers whose completed spend is strictly above ``threshold``."""
    totals = buyer_totals(completed_orders(orders, completed))
    return with_profile(
        totals.filter(F.col("total_amount") > threshold), users, *PROFILE
    ).select(
        "user_id", *PROFILE, "total_amount", F.col("order_count").alias("order_counts")
    )


def high_value_users(
    orders: DataFrame,
    users: DataFrame,
    threshold: Decimal | int = 200,
    completed: str = COMPLETED,
) -> DataFrame:
    """Build a marketing list of buyers whose completed spend is at least ``threshold``."""
    totals = buyer_totals(completed_orders(orders, completed))
    high_value_buyers = totals.filter(F.col("total_amount") >= threshold)
    return with_profile(high_value_buyers, users, "country", "device").select(
        "user_id",
        "country",
        "device",
        "order_count",
        F.col("total_amount").alias("total_spend"),
    )


def repeat_purchase_rate(
    orders: DataFrame, min_orders: int = 2, completed: str = COMPLETED
) -> DataFrame:
    """Return one row with the share of buyers who have at least ``min_orders`` completed orders.

    Guests count as a single non-repeat buyer, since their orders cannot be linked to one person.
    """
    repeat_buyers = F.count(
        F.when(F.col("order_count") >= min_orders, F.col("user_id"))
    )
    return buyer_totals(completed_orders(orders, completed)).agg(
        safe_divide(repeat_buyers, F.count("*")).alias("repeat_purchase_rate")
    )


def spend_rank(
    orders: DataFrame, users: DataFrame, by: str = "country", completed: str = COMPLETED
) -> DataFrame:
    """Rank buyers by completed spend within their segment, with gaps after ties."""
    buyers = with_profile(
        buyer_totals(completed_orders(orders, completed)), users, by
    ).select(by, "user_id", F.col("total_amount").alias("total_spend"))
    count_above = F.col("total") - F.col("below") - F.col("ties")
    ranks = value_positions(buyers, by, "total_spend").select(
        by, "total_spend", (count_above + 1).alias("spend_rank")
    )
    return skew_safe_join(buyers, ranks, [by, "total_spend"])


def buyer_histories(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Compute recency, frequency and spend per known buyer from completed orders with a date."""
    return (
        completed_orders(orders, completed)
        .filter(all_not_null("user_id", "order_date"))
        .groupBy("user_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("order_count"),
            sum_or_zero("amount").alias("total_spend"),
        )
    )


def customer_lifecycle(
    orders: DataFrame,
    as_of: date,
    active_days: int = 30,
    churn_days: int = 90,
    completed: str = COMPLETED,
) -> DataFrame:
    """Label buyers as active, at risk or churned on ``as_of``, by days since their last order."""
    recency = days_between("last_order_date", F.lit(as_of))
    segment = _lifecycle_segment(recency, active_days, churn_days)
    return buyer_histories(
        orders.filter(F.col("order_date") <= as_of), completed
    ).select(
        "user_id",
        "last_order_date",
        recency.alias("recency_days"),
        segment.alias("segment"),
    )


def _lifecycle_segment(recency: Column, active_days: int, churn_days: int) -> Column:
    return (
        F.when(recency <= active_days, "active")
        .when(recency <= churn_days, "at_risk")
        .when(recency > churn_days, "churned")
        .otherwise("not_yet_buying")
    )


def lifecycle_transitions(
    orders: DataFrame,
    since: date,
    as_of: date,
    active_days: int = 30,
    churn_days: int = 90,
    completed: str = COMPLETED,
) -> DataFrame:
    """Count transitions between :func:`customer_lifecycle` segments from ``since`` to ``as_of``.

    ``share`` is relative to the earlier segment, so it can be read as a win-back or churn rate.
    ``total_spend`` is these buyers' spend up to ``as_of``, indicating the customer value affected.
    """

    def segment_as_of(day: date) -> Column:
        last_order_date = F.max(F.when(F.col("order_date") <= day, F.col("order_date")))
        return _lifecycle_segment(
            F.datediff(F.lit(day), last_order_date), active_days, churn_days
        )

    transitions = (
        completed_orders(orders, completed)
        .filter(all_not_null("user_id") & (F.col("order_date") <= as_of))
        .groupBy("user_id")
        .agg(
            segment_as_of(since).alias("earlier_segment"),
            segment_as_of(as_of).alias("segment"),
            F.sum("amount").alias("spend"),
        )
        .groupBy("earlier_segment", "segment")
        .agg(F.count("*").alias("buyers"), sum_or_zero("spend").alias("total_spend"))
    )
    earlier_segment_size = F.sum("buyers").over(Window.partitionBy("earlier_segment"))
    return transitions.withColumn("share", safe_divide("buyers", earlier_segment_size))


def rfm_segments(
    orders: DataFrame, num_bins: int = 5, completed: str = COMPLETED
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to ``num_bins``.

    Scores use exact quantiles over all buyers, and ties share the lower score. Only the quantile
    boundaries are joined back, which avoids sorting the buyers.
    """
    buyers = buyer_histories(orders, completed)
    measures = {
        "recency_score": F.unix_date("last_order_date"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("total_spend"),
    }
    values = buyers.withColumns(measures).unpivot([], list(measures), "score", "value")
    upper_bounds = [
        value_at_position("value", F.col("total") * i / num_bins)
        for i in range(1, num_bins)
    ]
    boundaries = (
        value_positions(values, "score", "value")
        .groupBy("score")
        .agg(F.array(*upper_bounds).alias("tops"))
        .agg(F.map_from_entries(F.collect_list(F.struct("score", "tops"))))
    )

    scores = {}
    for name, value in measures.items():
        exceeds_bounds = (
            value > F.col("_tops")[name][index] for index in range(num_bins - 1)
        )
        scores[name] = sum(
            (flag.cast("long") for flag in exceeds_bounds), F.lit(1).cast("long")
        )
    return (
        buyers.withColumn("_tops", boundaries.scalar())
        .withColumns(scores)
        .drop("_tops")
    )


def revenue_concentration(
    orders: DataFrame,
    percents: Sequence[int] = (1, 5, 10, 20, 50),
    completed: str = COMPLETED,
) -> DataFrame:
    """Compute GMV and the spend cutoff (``least_spend``) for the top ``percents`` of known buyers.

    The cutoff can be used as a data-driven threshold for :func:`high_value_users`.
    """
    buyers = buyer_histories(orders, completed).withColumn("everyone", F.lit(True))
    target_count = F.ceil(F.col("total") * F.col("top_percent") / 100)
    count_above = F.col("total") - F.col("below") - F.col("ties")
    included_count = F.when(
        target_count > count_above, F.least(target_count - count_above, "ties")
    )
    spend = F.col("total_spend")
    return (
        value_positions(buyers, "everyone", "total_spend")
        .withColumn("top_percent", F.explode(F.lit(list(percents)).cast("array<long>")))
        .groupBy("top_percent")
        .agg(
            F.sum(included_count).alias("buyers"),
            F.min(F.when(target_count > count_above, spend)).alias("least_spend"),
            F.sum(included_count * spend).alias("gmv"),
            safe_divide(
                F.sum(included_count * spend), F.sum(F.col("ties") * spend)
            ).alias("gmv_share"),
        )
    )


def user_summary(
    users: DataFrame, orders: DataFrame, events: DataFrame, completed: str = COMPLETED
) -> DataFrame:
    """Return one row per account with its profile, activity and purchases, for segmentation."""
    # Deduplicate events with a bitset. The collected set is bounded by the number of calendar days.
    activity = (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id", "event_date", bitsets.word("event_id"))
        .agg(bitsets.count("event_id").alias("events"))
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.size(F.collect_set("event_date")).cast("long").alias("active_days"),
            F.max("event_date").alias("last_active_date"),
        )
    )
    purchases = (
        completed_orders(orders, completed)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").alias("total_spend"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    metric_columns = ("event_count", "active_days", "order_count", "total_spend")
    return (
        users.join(activity, "user_id", "left")
        .join(purchases, "user_id", "left")
        .withColumns({name: zero_if_null(name) for name in metric_columns})
    )
