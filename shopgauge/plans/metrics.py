"""Product metrics: activity, conversion, revenue and loyalty."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.jobs.period_review import MetricDefinitions, Period, review_period
from shopgauge.jobs.reports import Report, run_reports
from shopgauge.operators import customers, engagement, revenue
from shopgauge.operators.common import (
    ADD_TO_CART,
    COMPLETED,
    PAGE_VIEW,
    PRODUCT_VIEW,
    PURCHASE,
    buyer_totals,
    completed_orders,
)
from shopgauge.plans.presentation import format_report
from shopgauge.session import new_scratch_dir
from shopgauge.sources.tables import EVENTS, ORDERS, USERS


def daily_active_users(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Count distinct active users per day (DAU)."""
    events = EVENTS.read(spark, source, since, until)
    return format_report(engagement.daily_active_users(events), "event_date")


def daily_purchase_users(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Count distinct users with a purchase event per day."""
    events = EVENTS.read(spark, source, since, until)
    return format_report(
        engagement.daily_purchase_users(events, purchase), "event_date"
    )


def daily_conversion(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
    view: str = PRODUCT_VIEW,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Compute the daily conversion rate as buyers divided by product viewers."""
    events = EVENTS.read(spark, source, since, until)
    return format_report(
        engagement.daily_conversion(events, view, purchase), "event_date"
    )


def daily_gmv(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
    completed: str = COMPLETED,
) -> DataFrame:
    """Compute completed order count and gross merchandise value (GMV) per day."""
    orders = ORDERS.read(spark, source, since, until)
    return format_report(revenue.daily_gmv(orders, completed), "order_date")


def daily_aov(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
    completed: str = COMPLETED,
) -> DataFrame:
    """Compute daily average order value (AOV) from completed orders."""
    orders = ORDERS.read(spark, source, since, until)
    return format_report(revenue.daily_aov(orders, completed), "order_date")


def daily_arpu(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
    completed: str = COMPLETED,
) -> DataFrame:
    """Compute daily average revenue per active user (ARPU) from completed orders."""
    events, orders = (
        table.read(spark, source, since, until) for table in (EVENTS, ORDERS)
    )
    return format_report(revenue.daily_arpu(events, orders, completed), "event_date")


def source_performance(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
    view: str = PRODUCT_VIEW,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Count active users, viewers and buyers per traffic source, highest conversion rate first."""
    events = EVENTS.read(spark, source, since, until)
    source_metrics = engagement.source_performance(events, view, purchase)
    return format_report(source_metrics, F.desc("purchase_conversion_rate"))


def device_performance(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
    completed: str = COMPLETED,
) -> DataFrame:
    """Compute completed order count, GMV and AOV by buyer device, highest GMV first."""
    orders = ORDERS.read(spark, source, since, until)
    users = USERS.read(spark, source)
    device_metrics = revenue.device_performance(orders, users, completed)
    return format_report(device_metrics, F.desc("total_gmv"))


def repeat_purchase_rate(
    spark: SparkSession,
    source: str,
    *,
    min_orders: int = 2,
    since: date | None = None,
    until: date | None = None,
    completed: str = COMPLETED,
) -> DataFrame:
    """Compute the share of buyers with at least ``min_orders`` completed orders."""
    orders = ORDERS.read(spark, source, since, until)
    return customers.repeat_purchase_rate(orders, min_orders, completed)


def high_value_users(
    spark: SparkSession,
    source: str,
    *,
    threshold: Decimal = Decimal(200),
    since: date | None = None,
    until: date | None = None,
    completed: str = COMPLETED,
) -> DataFrame:
    """Return buyers whose spend on completed orders is at least ``threshold``, highest first."""
    orders = ORDERS.read(spark, source, since, until)
    users = USERS.read(spark, source)
    buyers = customers.high_value_users(orders, users, threshold, completed)
    return format_report(buyers, F.desc("total_spend"), "user_id")


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 30-day active users, with stickiness."""
    return engagement.rolling_active_users(EVENTS.read(spark, source))


def engagement_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Count monthly users and buyers by number of active days."""
    return engagement.engagement_frequency(EVENTS.read(spark, source))


def weekly_growth_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained, resurrected and churned users per week."""
    return engagement.weekly_growth_accounting(EVENTS.read(spark, source))


def gmv_change_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each country's weekly GMV change into order volume and order value effects."""
    return format_report(
        revenue.gmv_change_drivers(
            ORDERS.read(spark, source), USERS.read(spark, source)
        )
    )


def order_status_mix(
    spark: SparkSession, source: str, *, by: str = "device"
) -> DataFrame:
    """Compute completed, failed and refunded shares of orders and value by month and segment."""
    orders = ORDERS.read(spark, source)
    users = USERS.read(spark, source)
    return format_report(revenue.order_status_mix(orders, users, by))


def segment_metrics_cube(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate users, buyers and revenue by month, country and device, with all subtotals."""
    users, orders, events = (
        table.read(spark, source) for table in (USERS, ORDERS, EVENTS)
    )
    return format_report(revenue.segment_metrics_cube(users, orders, events))


REPORTS = (
    Report(daily_active_users, "dau"),
    Report(daily_purchase_users, "dpu"),
    Report(daily_conversion, "purchase_conversion_rate"),
    Report(daily_gmv, "gmv"),
    Report(daily_aov, "aov"),
    Report(daily_arpu, "arpu"),
    Report(source_performance, "active_users"),
    Report(device_performance, "total_gmv"),
    Report(repeat_purchase_rate, "repeat_purchase_rate"),
    Report(high_value_users, "total_spend"),
)


def product_metrics_report_run(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the ten product metric reports and return their row counts and control totals."""
    events = EVENTS.read(spark, source)
    orders = ORDERS.read(spark, source)
    shared_aggregates = [
        engagement.user_counts(events, ["event_date"]),
        revenue.daily_gmv(orders),
        buyer_totals(completed_orders(orders)),
    ]
    return run_reports(
        spark,
        REPORTS,
        source,
        output or new_scratch_dir(spark, "metrics"),
        shared_aggregates,
    )


def period_review_run(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = date(2024, 9, 1),
    last_day: date = date(2024, 9, 30),
    view: str = PAGE_VIEW,
    purchase: str = PURCHASE,
    completed: str = COMPLETED,
    steps: Sequence[str] = ("search", ADD_TO_CART, PURCHASE),
    retention_days: Sequence[int] = (3, 10),
    output: str | None = None,
) -> DataFrame:
    """Write a period-over-period scorecard of user, sales, funnel and retention metrics."""
    period = Period(first_day, last_day)
    definitions = MetricDefinitions(view, purchase, completed, steps, retention_days)
    output = output or new_scratch_dir(spark, "review")
    return review_period(spark, source, output, period, definitions)
