"""Gross merchandise value (GMV), average order value (AOV) and revenue per active user (ARPU).

Unpartitioned windows are used only on daily aggregates, which stay small at one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopgauge.functions.columns import (
    month_start,
    zero_if_null,
    all_not_null,
    safe_divide,
    sum_or_zero,
    week_start,
)
from shopgauge.operators.common import (
    COMPLETED,
    buyer_totals,
    completed_orders,
    with_profile,
)
from shopgauge.operators.engagement import daily_active_users


def daily_gmv(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Return the completed order count and GMV for each day with sales. Null dates form one row."""
    return (
        completed_orders(orders, completed)
        .groupBy("order_date")
        .agg(F.count("*").alias("order_count"), F.sum("amount").alias("gmv"))
    )


def daily_aov(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Return daily GMV per completed order. Orders with a null amount count in the denominator."""
    aov = safe_divide("gmv", "order_count").alias("aov")
    return daily_gmv(orders, completed).select("order_date", aov)


def daily_arpu(
    events: DataFrame, orders: DataFrame, completed: str = COMPLETED
) -> DataFrame:
    """Return GMV per active user for each day with events, including GMV from inactive buyers."""
    revenue = daily_gmv(orders, completed).withColumnRenamed("order_date", "event_date")
    return (
        daily_active_users(events)
        .join(revenue, "event_date", "left")
        .select("event_date", "dau", zero_if_null("gmv").alias("daily_gmv"))
        .withColumn("arpu", safe_divide("daily_gmv", "dau"))
    )


def cumulative_gmv(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Return daily completed order counts and GMV with running totals. Null dates sort first."""
    cumulative_window = Window.orderBy("order_date")
    return daily_gmv(orders, completed).select(
        "order_date",
        F.col("order_count").alias("completed_order_count"),
        F.col("gmv").alias("daily_gmv"),
        F.sum("order_count").over(cumulative_window).alias("cumulative_order_count"),
        F.sum("gmv").over(cumulative_window).alias("cumulative_gmv"),
    )


def gmv_moving_average(
    orders: DataFrame, window_size: int = 7, completed: str = COMPLETED
) -> DataFrame:
    """Average daily GMV over the last ``window_size`` days with sales, skipping calendar gaps."""
    window = _trailing_window(window_size)
    moving_avg = safe_divide(F.sum("gmv").over(window), F.count("gmv").over(window))
    return daily_gmv(orders, completed).select(
        "order_date", "gmv", moving_avg.alias(f"gmv_{window_size}day_moving_avg")
    )


def gmv_calendar_average(
    orders: DataFrame, days: int = 7, completed: str = COMPLETED
) -> DataFrame:
    """Zero-fill daily GMV from the first sale to the last and average it over ``days`` days."""
    next_sale_date = F.lead("sold_on").over(Window.orderBy("sold_on"))
    calendar_gmv = (
        daily_gmv(orders.filter(all_not_null("order_date")), completed)
        .withColumnRenamed("order_date", "sold_on")
        .withColumn("quiet_until", F.coalesce(F.date_sub(next_sale_date, 1), "sold_on"))
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.datediff("quiet_until", "sold_on"))),
        )
        .select(
            F.date_add("sold_on", "offset").alias("order_date"),
            zero_if_null(F.when(F.col("offset") == 0, F.col("gmv"))).alias("gmv"),
        )
    )
    window = _trailing_window(days)
    moving_avg = safe_divide(F.sum("gmv").over(window), F.count("*").over(window))
    return calendar_gmv.withColumn("gmv_moving_avg", moving_avg)


def _trailing_window(window_size: int) -> WindowSpec:
    return Window.orderBy("order_date").rowsBetween(1 - window_size, 0)


def avg_order_by_device(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the mean order amount per device for buyers with a profile, across all statuses."""
    per_buyer = orders.groupBy("user_id").agg(
        F.sum("amount").alias("amount"), F.count("amount").alias("priced")
    )
    return (
        per_buyer.join(users, "user_id")
        .groupBy("device")
        .agg(safe_divide(F.sum("amount"), F.sum("priced")).alias("average_amount"))
    )


def device_performance(
    orders: DataFrame, users: DataFrame, completed: str = COMPLETED
) -> DataFrame:
    """Return the completed order count, GMV and AOV per device.

    Buyers without a profile are grouped under a null device.
    """
    return (
        with_profile(buyer_totals(completed_orders(orders, completed)), users, "device")
        .groupBy("device")
        .agg(
            F.sum("order_count").alias("completed_order_count"),
            F.sum("total_amount").alias("total_gmv"),
        )
        .withColumn("aov", safe_divide("total_gmv", "completed_order_count"))
    )


def order_status_mix(
    orders: DataFrame, users: DataFrame, segment_col: str = "device"
) -> DataFrame:
    """Return each status's share of the order count and amount, per month and buyer segment.

    GMV counts only completed orders; this shows where the rest fail, are cancelled or refunded.
    """
    per_buyer = (
        orders.filter(all_not_null("order_date"))
        .groupBy("user_id", month_start("order_date").alias("month_start"), "status")
        .agg(F.count("*").alias("order_count"), F.sum("amount").alias("amount"))
    )
    status_totals = (
        with_profile(per_buyer, users, segment_col)
        .groupBy("month_start", segment_col, "status")
        .agg(
            F.sum("order_count").alias("order_count"),
            sum_or_zero("amount").alias("amount"),
        )
    )
    segment_window = Window.partitionBy("month_start", segment_col)
    return status_totals.withColumns(
        {
            "order_share": safe_divide(
                "order_count", F.sum("order_count").over(segment_window)
            ),
            "amount_share": safe_divide("amount", F.sum("amount").over(segment_window)),
        }
    )


def country_gmv(
    orders: DataFrame, users: DataFrame, period_col: str, completed: str = COMPLETED
) -> DataFrame:
    """Return ``order_count`` and ``gmv`` per period and buyer country, excluding null dates."""
    per_buyer = (
        completed_orders(orders, completed)
        .filter(all_not_null("order_date"))
        .groupBy("user_id", period_col)
        .agg(F.count("*").alias("order_count"), F.sum("amount").alias("gmv"))
    )
    return (
        with_profile(per_buyer, users, "country")
        .groupBy(period_col, "country")
        .agg(F.sum("order_count").alias("order_count"), sum_or_zero("gmv").alias("gmv"))
    )


def gmv_change_drivers(
    orders: DataFrame, users: DataFrame, completed: str = COMPLETED
) -> DataFrame:
    """Decompose each country's week-over-week GMV ratio into order volume and AOV factors."""
    orders_with_week = orders.withColumn("week_start", week_start("order_date"))
    window = Window.partitionBy("country").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window)) == 7
    )
    measures = {
        "gmv_factor": F.col("gmv"),
        "volume_factor": F.col("order_count"),
        "size_factor": safe_divide("gmv", "order_count"),
    }
    return country_gmv(orders_with_week, users, "week_start", completed).withColumns(
        {
            name: F.when(
                is_consecutive_week, safe_divide(measure, F.lag(measure).over(window))
            )
            for name, measure in measures.items()
        }
    )


def segment_metrics_cube(
    users: DataFrame, orders: DataFrame, events: DataFrame, completed: str = COMPLETED
) -> DataFrame:
    """Aggregate active users, buyers and revenue by month, country and device, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4 month, 2 country, 1 device), which
    distinguishes subtotals from null dimension values.

    The cube runs on pre-aggregated rows rather than raw facts. A user has one country and one
    device, so distinct counts are additive across those dimensions. When months are rolled up, each
    user is counted only in their first month.
    """
    activity = events.filter(all_not_null("event_date")).select(
        "user_id",
        month_start("event_date").alias("month_start"),
        F.lit(True).alias("active"),
    )
    dated_sales = completed_orders(orders, completed).filter(all_not_null("order_date"))
    sales = dated_sales.select(
        "user_id",
        month_start("order_date").alias("month_start"),
        F.lit(True).alias("buying"),
        "amount",
    )
    user_months = (
        activity.unionByName(sales, allowMissingColumns=True)
        .groupBy("user_id", "month_start")
        .agg(
            F.bool_or("active").alias("active"),
            F.bool_or("buying").alias("buying"),
            F.count("buying").alias("order_count"),
            F.sum("amount").alias("gmv"),
        )
    )

    metric_flags = {"active_users": "active", "buyers": "buying"}
    for flag in metric_flags.values():
        first_month = F.min(F.when(F.col(flag), F.col("month_start"))).over(
            Window.partitionBy("user_id")
        )
        user_months = user_months.withColumn(
            f"newly_{flag}", F.col("month_start") == first_month
        )

    dimensions = ("month_start", "country", "device")
    flag_cols = [
        name for flag in metric_flags.values() for name in (flag, f"newly_{flag}")
    ]
    segment_totals = (
        with_profile(user_months, users, "country", "device")
        .groupBy(*dimensions)
        .agg(
            *(
                F.count(F.when(F.col(flag), F.col("user_id"))).alias(flag)
                for flag in flag_cols
            ),
            F.sum("order_count").alias("order_count"),
            F.sum("gmv").alias("gmv"),
        )
    )
    is_month_rolled_up = F.grouping("month_start") == 1
    cube = segment_totals.cube(*dimensions).agg(
        F.grouping_id().alias("rollup_level"),
        *(
            F.when(is_month_rolled_up, F.sum(f"newly_{flag}"))
            .otherwise(F.sum(flag))
            .alias(name)
            for name, flag in metric_flags.items()
        ),
        F.sum("order_count").alias("order_count"),
        sum_or_zero("gmv").alias("gmv"),
    )
    return cube.select(
        "rollup_level", *dimensions, *metric_flags, "order_count", "gmv"
    ).withColumns(
        {
            "aov": safe_divide("gmv", "order_count"),
            "arpu": safe_divide("gmv", "active_users"),
        }
    )
