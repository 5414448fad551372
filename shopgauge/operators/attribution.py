"""Attribution of buyers, orders and revenue to traffic sources.

Orders and events are aggregated per user before they are joined, which avoids a many-to-many join
between a user's orders and events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.columns import (
    month_start,
    all_not_null,
    safe_divide,
    sum_or_zero,
)
from shopgauge.functions.joins import skew_safe_join
from shopgauge.functions.ranks import top_dense_ranks
from shopgauge.functions.walks import with_expected_rewards
from shopgauge.operators.common import (
    COMPLETED,
    PURCHASE,
    daily_buyer_totals,
    buyer_totals,
    completed_orders,
    fully_observed_users,
    timeline_events,
    user_sources,
)
from shopgauge.operators.journeys import build_markov_chain, with_next_event_columns
from shopgauge.session import checkpoint_dataframe


def top_spenders_by_source(
    orders: DataFrame, events: DataFrame, k: int = 3, completed: str = COMPLETED
) -> DataFrame:
    """Return the top ``k`` buyers per source, counting spend once per event from that source.

    This matches a plain join of orders to events, so spend is weighted by activity and sums to far
    more than revenue. :func:`attributed_top_spenders` counts each buyer once.
    """
    touch_counts = events.groupBy("user_id", "traffic_source").agg(
        F.count("*").alias("touches")
    )
    weighted_spend = F.col("total_amount") * F.coalesce("touches", F.lit(1))
    spenders = (
        buyer_totals(completed_orders(orders, completed))
        .join(touch_counts, "user_id", "left")
        .select("traffic_source", "user_id", weighted_spend.alias("total_amount"))
    )
    return top_dense_ranks(
        spenders, "traffic_source", "total_amount", "spending_rank", k
    )


def attributed_top_spenders(
    orders: DataFrame,
    events: DataFrame,
    touch: str = "first",
    k: int = 3,
    completed: str = COMPLETED,
) -> DataFrame:
    """Return the top ``k`` buyers per source, using first-touch or last-touch attribution."""
    spenders = (
        buyer_totals(
            completed_orders(orders, completed).filter(all_not_null("user_id"))
        )
        .join(user_sources(events, touch), "user_id", "left")
        .select("traffic_source", "user_id", "total_amount")
    )
    return top_dense_ranks(
        spenders, "traffic_source", "total_amount", "spending_rank", k
    )


def last_touch_order_attribution(
    orders: DataFrame,
    events: DataFrame,
    lookback_days: int = 7,
    completed: str = COMPLETED,
) -> DataFrame:
    """Attribute each completed order to the buyer's last event with a source in the lookback window.

    The window includes the order date. This as-of join forward-fills the last touch over one row
    per user and day.
    """
    sales = completed_orders(orders, completed).drop("status")
    touch = F.struct("event_date", "event_ts", "event_id", "traffic_source").alias(
        "touch"
    )
    touches = events.filter(
        all_not_null("user_id", "event_date", "traffic_source")
    ).select("user_id", F.col("event_date").alias("order_date"), touch)
    order_days = sales.filter(all_not_null("user_id", "order_date")).select(
        "user_id", "order_date", F.lit(True).alias("ordered")
    )
    last_touch = F.max("touch").over(
        Window.partitionBy("user_id").orderBy("order_date")
    )
    attributed_days = (
        touches.unionByName(order_days, allowMissingColumns=True)
        .groupBy("user_id", "order_date")
        .agg(F.max("touch").alias("touch"), F.bool_or("ordered").alias("ordered"))
        .withColumn("touch", last_touch)
        .filter(
            F.col("ordered")
            & (F.datediff("order_date", "touch.event_date") <= lookback_days)
        )
        .select(
            "user_id",
            "order_date",
            F.col("touch.event_id").alias("touch_event_id"),
            "touch.traffic_source",
        )
    )
    return skew_safe_join(sales, attributed_days, ["user_id", "order_date"])


def linear_attribution(
    orders: DataFrame,
    events: DataFrame,
    lookback_days: int = 30,
    completed: str = COMPLETED,
) -> DataFrame:
    """Attribute orders and revenue to sources, splitting each order equally among recent touches.

    A touch is a distinct user, day and source. Orders without touches go to the null source, so
    totals match all completed orders. Over one row per user and day, a lookback window counts each
    order day's touches, and a lookahead window sums the credit each day receives. Sources are
    joined back afterwards, so a user with many sources can be split across partitions.
    """
    touches = events.filter(
        all_not_null("user_id", "event_date", "traffic_source")
    ).select("user_id", F.unix_date("event_date").alias("day"), "traffic_source")
    touches = touches.distinct()
    sales = completed_orders(orders, completed).select(
        "user_id",
        F.unix_date("order_date").alias("day"),
        "amount",
        F.lit(1).alias("orders"),
    )
    window = Window.partitionBy("user_id").orderBy("day")
    lookback = window.rangeBetween(-lookback_days, 0)
    lookahead = window.rangeBetween(0, lookback_days)
    shares = {
        f"{name}_share": F.sum(safe_divide(name, "reach")).over(lookahead)
        for name in ("orders", "gmv")
    }
    daily_shares = checkpoint_dataframe(
        touches.unionByName(sales, allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(
            F.count("traffic_source").alias("touches"),
            F.sum("orders").alias("orders"),
            F.sum("amount").cast("double").alias("gmv"),
        )
        .withColumn("reach", F.sum("touches").over(lookback))
        .withColumns(shares)
        .filter(all_not_null("orders_share") | (F.col("reach") == 0))
    )
    attributed = skew_safe_join(touches, daily_shares, ["user_id", "day"], "inner")
    unattributed = daily_shares.filter("reach = 0").select(
        F.lit(None).alias("traffic_source"), "orders", "gmv"
    )
    return (
        unattributed.union(attributed.select("traffic_source", *shares))
        .groupBy("traffic_source")
        .agg(
            F.sum("orders").alias("attributed_orders"),
            sum_or_zero("gmv").alias("attributed_gmv"),
        )
    )


def channel_customer_value(
    users: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    days: int = 90,
    completed: str = COMPLETED,
) -> DataFrame:
    """Compute spend in users' first ``days`` days, by signup month and first-touch source.

    Only users whose full period is covered by the order history are included, so the value of
    recent cohorts is not understated.
    """
    eligible_users = fully_observed_users(users, orders.select("order_date"), days)
    in_period = F.datediff("order_date", "signup_date").between(0, days - 1)
    period_totals = (
        eligible_users.join(daily_buyer_totals(orders, completed), "user_id", "left")
        .groupBy("user_id", month_start("signup_date").alias("signup_month"))
        .agg(
            *(
                F.sum(F.when(in_period, F.col(name))).alias(name)
                for name in ("orders", "spend")
            )
        )
    )
    return (
        period_totals.join(user_sources(events), "user_id", "left")
        .groupBy("signup_month", "traffic_source")
        .agg(
            F.count("*").alias("users"),
            F.count("orders").alias("buyers"),
            F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
            sum_or_zero("spend").alias("gmv"),
        )
        .withColumn("gmv_per_user", safe_divide("gmv", "users"))
    )


def markov_attribution(events: DataFrame, purchase_event: str = PURCHASE) -> DataFrame:
    """Attribute purchases to sources by removal effect: the share of conversions lost without each.

    Journeys are sequences of a user's sources up to a purchase, modelled as a Markov chain.
    Removing a source loses the paths that visit it and then convert. The number of visiting paths
    is total visits divided by visits per visiting path, so the chain is solved once for all sources.
    """
    # Keep purchases without a source as a separate state that always converts.
    touches = (
        timeline_events(events, "traffic_source", "event_type")
        .withColumn("buys", F.col("event_type").eqNullSafe(purchase_event))
        .filter(F.col("buys") | all_not_null("traffic_source"))
    )
    states, transitions = build_markov_chain(
        with_next_event_columns(touches, "traffic_source", "buys"),
        ["traffic_source"],
        succeeds=F.col("buys"),
        goes_on=all_not_null("next_buys"),
    )
    rewards = with_expected_rewards(
        states, transitions, {"success": safe_divide("successes", "event_count")}
    )
    removal_loss = (
        F.col("event_count") / F.col("own_visits") * F.greatest("success", F.lit(0.0))
    )
    losses = checkpoint_dataframe(
        rewards.withColumn("lost", F.when(all_not_null("traffic_source"), removal_loss))
    )
    totals = F.struct(
        F.sum("successes").alias("purchases"), F.sum("lost").alias("lost")
    )
    return (
        losses.filter(all_not_null("traffic_source"))
        .withColumn("all", losses.agg(totals).scalar())
        .select(
            "traffic_source",
            safe_divide("lost", "all.purchases").alias("removal_effect"),
            (safe_divide("lost", "all.lost") * F.col("all.purchases")).alias(
                "attributed_purchases"
            ),
        )
    )
