"""Basic reports on users, orders and traffic sources."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.jobs.reports import Report, run_reports
from shopgauge.operators import customers, engagement, revenue
from shopgauge.operators.common import COMPLETED, PAGE_VIEW, PURCHASE
from shopgauge.plans.presentation import format_report
from shopgauge.session import new_scratch_dir
from shopgauge.sources.tables import EVENTS, ORDERS, USERS


def users_in_country(
    spark: SparkSession, source: str, *, country: str = "US"
) -> DataFrame:
    """Return the users in the given country."""
    return customers.users_in_country(USERS.read(spark, source), country)


def users_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Count users per country, in descending order."""
    return format_report(
        customers.users_by(USERS.read(spark, source), "country"), F.desc("user_count")
    )


def users_by_device(spark: SparkSession, source: str) -> DataFrame:
    """Count users per device, in descending order."""
    return format_report(
        customers.users_by(USERS.read(spark, source), "device"), F.desc("user_count")
    )


def user_order_totals(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return the order count and spend per user across all statuses, highest spend first."""
    totals = customers.user_order_totals(ORDERS.read(spark, source, since, until))
    return format_report(totals, F.desc("total_amount"), "user_id")


def users_above_spend(
    spark: SparkSession,
    source: str,
    *,
    threshold: Decimal = Decimal(100),
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return users whose spend across all statuses exceeds a threshold, highest first."""
    totals = customers.users_above_spend(
        ORDERS.read(spark, source, since, until), threshold
    )
    return format_report(totals, F.desc("total_amount"), "user_id")


def orders_with_users(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Join orders to their buyers' profiles, dropping unmatched orders."""
    users = USERS.read(spark, source)
    orders = ORDERS.read(spark, source, since, until)
    return format_report(customers.orders_with_users(users, orders))


def avg_order_by_device(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Return the mean order amount per buyer device, highest first."""
    users = USERS.read(spark, source)
    orders = ORDERS.read(spark, source, since, until)
    averages = revenue.avg_order_by_device(users, orders)
    return format_report(averages, F.desc("average_amount"))


def purchases_by_source(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Count purchase events per traffic source, in descending order."""
    counts = engagement.purchases_by_source(
        EVENTS.read(spark, source, since, until), purchase
    )
    return format_report(counts, F.desc("purchase_count"))


def source_conversion(
    spark: SparkSession,
    source: str,
    *,
    since: date | None = None,
    until: date | None = None,
    view: str = PAGE_VIEW,
    purchase: str = PURCHASE,
) -> DataFrame:
    """Return the conversion rate (buyers / page viewers) per traffic source, highest first."""
    rates = engagement.source_conversion(
        EVENTS.read(spark, source, since, until), view, purchase
    )
    return format_report(rates, F.desc("purchase_conversion_rate"))


def high_value_profiles(
    spark: SparkSession,
    source: str,
    *,
    threshold: Decimal = Decimal(200),
    since: date | None = None,
    until: date | None = None,
    completed: str = COMPLETED,
) -> DataFrame:
    """Return profiles of buyers whose completed order spend exceeds a threshold, highest first."""
    users = USERS.read(spark, source)
    orders = ORDERS.read(spark, source, since, until)
    profiles = customers.high_value_profiles(users, orders, threshold, completed)
    return format_report(profiles, F.desc("total_amount"), "user_id")


REPORTS = (
    Report(users_in_country, None),
    Report(users_by_country, "user_count"),
    Report(users_by_device, "user_count"),
    Report(user_order_totals, "total_amount"),
    Report(users_above_spend, "total_amount"),
    Report(orders_with_users, "amount"),
    Report(avg_order_by_device, "average_amount"),
    Report(purchases_by_source, "purchase_count"),
    Report(source_conversion, "purchase_conversion_rate"),
    Report(high_value_profiles, "total_amount"),
)


def basics_report_run(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the ten basic reports and return the row count and control total of each."""
    return run_reports(
        spark, REPORTS, source, output or new_scratch_dir(spark, "basics")
    )
