"""Cohorts, retention and customer segments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shopgauge.functions.neighbours import PROBES
from shopgauge.models import lookalikes
from shopgauge.operators import cohorts, customers, early_habits, identity
from shopgauge.operators.common import SIGNUP
from shopgauge.plans.presentation import format_report
from shopgauge.session import new_scratch_dir
from shopgauge.sources.stored import store
from shopgauge.sources.tables import EVENTS, ORDERS, USERS


def retention(
    spark: SparkSession,
    source: str,
    *,
    start_event: str = SIGNUP,
    days: Sequence[int] = (1, 7, 14),
) -> DataFrame:
    """Return day-N retention for daily signup cohorts (days 1, 7 and 14 by default)."""
    return cohorts.retention(EVENTS.read(spark, source), start_event, days)


def retention_drivers(
    spark: SparkSession, source: str, *, start_event: str = SIGNUP, early_days: int = 7
) -> DataFrame:
    """Find the first-week actions and frequencies that separate retained from churned new users."""
    return early_habits.retention_drivers(
        EVENTS.read(spark, source), start_event, early_days
    )


def signup_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return the weekly retention triangle for signup cohorts, per device."""
    return cohorts.signup_cohort_retention(
        USERS.read(spark, source), EVENTS.read(spark, source)
    )


def signup_activation(spark: SparkSession, source: str, *, days: int = 7) -> DataFrame:
    """Count each week's new users who view, add to cart and purchase within ``days`` days."""
    return cohorts.signup_activation(
        USERS.read(spark, source), EVENTS.read(spark, source), days
    )


def cohort_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return buyers, revenue and cumulative revenue per user for monthly first-purchase cohorts."""
    return format_report(cohorts.cohort_revenue(ORDERS.read(spark, source)))


def monthly_revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Break down monthly GMV change by new, returning, expanding, contracting and lost buyers."""
    return format_report(
        cohorts.monthly_revenue_bridge(ORDERS.read(spark, source)), "month_start"
    )


def new_customers(spark: SparkSession, source: str) -> DataFrame:
    """Count new and returning buyers per day."""
    return cohorts.new_customers(ORDERS.read(spark, source))


def order_progression(spark: SparkSession, source: str) -> DataFrame:
    """Return the buyer count, time to reorder, spend and repeat rate for each nth order day."""
    return cohorts.order_progression(ORDERS.read(spark, source))


def repeat_purchase_by_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Return the 30-, 60- and 90-day repeat purchase rates for each month's new buyers."""
    return cohorts.repeat_purchase_by_cohort(ORDERS.read(spark, source))


def second_order_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the time to a buyer's second order, accounting for right-censoring."""
    return cohorts.second_order_survival(ORDERS.read(spark, source))


def customer_lifecycle(
    spark: SparkSession, source: str, *, as_of: date = date(2024, 8, 31)
) -> DataFrame:
    """Classify each buyer as active, at risk or churned as of a given date."""
    return customers.customer_lifecycle(ORDERS.read(spark, source), as_of)


def lifecycle_transitions(
    spark: SparkSession, source: str, *, as_of: date = date(2024, 8, 31), days: int = 30
) -> DataFrame:
    """Count buyer transitions between active, at risk and churned in the period up to ``as_of``."""
    orders = ORDERS.read(spark, source)
    return format_report(
        customers.lifecycle_transitions(orders, as_of - timedelta(days), as_of)
    )


def rfm_segments(spark: SparkSession, source: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 against all buyers."""
    return format_report(customers.rfm_segments(ORDERS.read(spark, source)))


def spend_rank(spark: SparkSession, source: str, *, by: str = "country") -> DataFrame:
    """Rank buyers by completed order spend within their country or another segment."""
    return format_report(
        customers.spend_rank(ORDERS.read(spark, source), USERS.read(spark, source), by)
    )


def revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Return the GMV share and spend threshold for the top 1% to 50% of buyers."""
    return format_report(customers.revenue_concentration(ORDERS.read(spark, source)))


def user_summary(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write one row per account that combines its profile, activity and purchases."""
    users, orders, events = (
        table.read(spark, source) for table in (USERS, ORDERS, EVENTS)
    )
    summary = format_report(customers.user_summary(users, orders, events))
    return store(summary, f"{output or new_scratch_dir(spark, 'summary')}/user_summary")


def stitch_user_identities(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that share browsers, including the signed-out events from those browsers."""
    return identity.stitch_user_identities(EVENTS.read(spark, source))


def lookalike_audience(
    spark: SparkSession,
    source: str,
    *,
    threshold: Decimal = Decimal(200),
    matches: int = 5,
    probes: int = PROBES,
) -> DataFrame:
    """Find the users whose behaviour is most similar to that of each high-value user."""
    events = EVENTS.read(spark, source)
    orders = ORDERS.read(spark, source)
    return lookalikes.lookalike_audience(events, orders, threshold, matches, probes)
