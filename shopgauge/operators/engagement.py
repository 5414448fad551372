"""Active users and conversion, by day, week and traffic source. All counts are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.columns import (
    month_start,
    zero_if_null,
    all_not_null,
    safe_divide,
    week_start,
)
from shopgauge.operators.common import PAGE_VIEW, PRODUCT_VIEW, PURCHASE


def conversion_rate() -> Column:
    """Return the ratio of buyers to viewers. They are counted independently, so it can exceed 1."""
    return safe_divide("purchase_users", "view_users").alias("purchase_conversion_rate")


def user_counts(
    events: DataFrame,
    keys: Sequence[str],
    view: str = PRODUCT_VIEW,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Count ``active_users``, ``purchase_users`` and ``view_users`` for each group with events.

    Three ``count_distinct`` calls would triple the rows before the shuffle. Pre-aggregating to one
    row of flags per group and user avoids that, and distributes a skewed day or source by user.
    """
    user_flags = events.groupBy(*keys, "user_id").agg(
        F.bool_or(F.col("event_type") == purchase).alias("purchased"),
        F.bool_or(F.col("event_type") == view).alias("viewed"),
    )
    return user_flags.groupBy(*keys).agg(
        F.count("user_id").alias("active_users"),
        F.count(F.when(F.col("purchased"), F.col("user_id"))).alias("purchase_users"),
        F.count(F.when(F.col("viewed"), F.col("user_id"))).alias("view_users"),
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Count signed-in users with any event per day (DAU)."""
    return user_counts(events, ["event_date"]).selectExpr(
        "event_date", "active_users AS dau"
    )


def daily_purchase_users(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Count signed-in users with a purchase event per day, omitting days without purchases."""
    purchases = events.filter(F.col("event_type") == purchase)
    return daily_active_users(purchases).withColumnRenamed("dau", "dpu")


def daily_conversion(
    events: DataFrame, view: str = PRODUCT_VIEW, purchase: str = PURCHASE
) -> DataFrame:
    """Compute the ratio of buyers to product viewers per day."""
    return user_counts(events, ["event_date"], view, purchase).select(
        "event_date", "purchase_users", "view_users", conversion_rate()
    )


def purchases_by_source(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Count purchase rows (not distinct users) per traffic source."""
    purchases = events.filter(F.col("event_type") == purchase)
    return purchases.groupBy("traffic_source").agg(F.count("*").alias("purchase_count"))


def source_conversion(
    events: DataFrame, view: str = PAGE_VIEW, purchase: str = PURCHASE
) -> DataFrame:
    """Compute the ratio of buyers to page viewers per traffic source."""
    return user_counts(events, ["traffic_source"], view, purchase).select(
        "traffic_source", "view_users", "purchase_users", conversion_rate()
    )


def source_performance(
    events: DataFrame, view: str = PRODUCT_VIEW, purchase: str = PURCHASE
) -> DataFrame:
    """Compute active users, buyers, product viewers and conversion rate per traffic source."""
    return user_counts(events, ["traffic_source"], view, purchase).select(
        "*", conversion_rate()
    )


def rolling_active_users(
    events: DataFrame, week_days: int = 7, month_days: int = 30
) -> DataFrame:
    """Compute DAU, rolling WAU and MAU, and stickiness (DAU / MAU) per day.

    To avoid exploding each user-day into every window that contains it, active days are grouped
    into streaks whose gaps are no longer than the window (gaps and islands). A user counts from a
    streak's first day until one window length after its last, so the rolling count is the streaks
    started minus those that ended at least one window length ago.
    """
    window_lengths = {"wau": week_days, "mau": month_days}
    user_days = (
        events.filter(all_not_null("user_id", "event_date"))
        .select("user_id", "event_date")
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    activity_gaps = user_days.select(
        "event_date",
        F.datediff("event_date", F.lag("event_date").over(user_window)).alias("begun"),
        F.datediff(F.lead("event_date").over(user_window), "event_date").alias("ended"),
    )
    daily_counts = activity_gaps.groupBy("event_date").agg(
        F.count("*").alias("dau"),
        *(
            F.count_if(F.col(boundary).isNull() | (F.col(boundary) > length)).alias(
                f"{name}_{boundary}"
            )
            for name, length in window_lengths.items()
            for boundary in ("begun", "ended")
        ),
    )

    def cumulative_sum(column: str, lag_days: int) -> Column:
        date_window = Window.orderBy(F.unix_date("event_date"))
        frame = date_window.rangeBetween(Window.unboundedPreceding, -lag_days)
        return zero_if_null(F.sum(column).over(frame))

    rolling_cols = (
        (
            cumulative_sum(f"{name}_begun", 0) - cumulative_sum(f"{name}_ended", length)
        ).alias(name)
        for name, length in window_lengths.items()
    )
    counts = daily_counts.select("event_date", "dau", *rolling_cols)
    return counts.withColumn("stickiness", safe_divide("dau", "mau"))


def engagement_frequency(events: DataFrame, purchase: str = PURCHASE) -> DataFrame:
    """Count users and buyers per month and number of active days.

    Stickiness is only an average; this distribution shows whether it is driven by a few frequent
    users or by the whole user base.
    """
    frequency_counts = (
        events.filter(all_not_null("user_id", "event_date"))
        .groupBy("user_id", month_start("event_date").alias("month_start"))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1L, day(event_date))))").alias(
                "active_days"
            ),
            F.bool_or(F.col("event_type") == purchase).alias("purchased"),
        )
        .groupBy("month_start", F.col("active_days").cast("long").alias("active_days"))
        .agg(
            F.count("*").alias("users"), F.count_if("purchased").alias("purchase_users")
        )
    )
    monthly_users = F.sum("users").over(Window.partitionBy("month_start"))
    return frequency_counts.withColumn(
        "user_share", safe_divide("users", monthly_users)
    )


def weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Count active, new, retained, resurrected and churned users per week."""
    user_weeks = (
        events.filter(all_not_null("user_id", "event_date"))
        .select("user_id", week_start("event_date").alias("week_start"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    gap_days = F.datediff("week_start", F.lag("week_start").over(user_window))
    metric_conditions = {
        "active_users": F.lit(True),
        "new_users": F.col("away").isNull(),
        "retained_users": F.col("away") == 7,
        "resurrected_users": F.col("away") > 7,
    }
    weekly_counts = (
        user_weeks.withColumn("away", gap_days)
        .groupBy("week_start")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )

    week_window = Window.orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    churned_users = F.lag("active_users").over(week_window) - F.col("retained_users")
    weekly_counts = weekly_counts.withColumns(
        {
            "churned_users": zero_if_null(F.when(is_consecutive_week, churned_users)),
            "before_silence": F.datediff(
                F.lead("week_start").over(week_window), "week_start"
            )
            > 7,
        }
    )
    # A week with no activity has no row, so add one in which all the previous week's users churn.
    active_week = F.struct("week_start", *metric_conditions, "churned_users")
    inactive_week = F.struct(
        F.date_add("week_start", 7).alias("week_start"),
        *(F.lit(0).cast("long").alias(name) for name in metric_conditions),
        F.col("active_users").alias("churned_users"),
    )
    rows = F.when(
        F.col("before_silence"), F.array(active_week, inactive_week)
    ).otherwise(F.array(active_week))
    return weekly_counts.select(F.inline(rows))
