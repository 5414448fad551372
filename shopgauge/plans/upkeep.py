"""Data quality checks and table maintenance plans."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shopgauge.jobs import (
    crawler_filter,
    daily_refresh,
    erasure,
    event_cleaning,
    event_load,
    order_history,
    order_merge,
    user_upsert,
    validation,
)
from shopgauge.operators import quality
from shopgauge.plans.presentation import format_report
from shopgauge.session import new_scratch_dir
from shopgauge.sources.tables import (
    EVENT_LINES,
    EVENTS,
    EXPOSURES,
    ORDER_CHANGES,
    ORDERS,
    USER_LINES,
    USERS,
)


def validate_source_tables(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Count and store missing values, duplicates and orphaned rows in users, orders and events."""
    return validation.validate_sources(
        spark, source, output or new_scratch_dir(spark, "validation")
    )


def purchase_order_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return the user-days on which purchase events and completed orders do not match."""
    events = EVENTS.read(spark, source)
    orders = ORDERS.read(spark, source)
    return format_report(quality.purchase_order_reconciliation(events, orders))


def daily_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each day's final DAU received that day and within 1, 3 and 7 days."""
    return quality.daily_completeness(EVENTS.read(spark, source))


def daily_metric_anomalies(
    spark: SparkSession, source: str, *, factor: float = 2.0
) -> DataFrame:
    """Detect days with anomalous users, orders or GMV for the weekday, such as during an outage."""
    events = EVENTS.read(spark, source)
    orders = ORDERS.read(spark, source)
    return quality.daily_metric_anomalies(events, orders, factor)


def load_event_lines(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Load raw JSON lines into the stored events table and report each line's outcome."""
    lines = EVENT_LINES.read(spark, source)
    events = EVENTS.read(spark, source)
    return event_load.load_event_lines(
        lines, events, output or new_scratch_dir(spark, "events")
    )


def upsert_user_export(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Upsert CSV exports into the stored users table and report each user's outcome."""
    lines = USER_LINES.read(spark, source)
    users = USERS.read(spark, source)
    return user_upsert.upsert_user_export(
        lines, users, output or new_scratch_dir(spark, "users")
    )


def merge_order_changes(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Merge CDC inserts, updates and deletes into the stored orders table."""
    changes = ORDER_CHANGES.read(spark, source)
    orders = ORDERS.read(spark, source)
    output = output or new_scratch_dir(spark, "orders")
    return format_report(order_merge.merge_order_changes(changes, orders, output))


def refresh_daily_metrics(
    spark: SparkSession,
    source: str,
    *,
    first_build_until: datetime = datetime(2024, 9, 16),
    output: str | None = None,
) -> DataFrame:
    """Build the daily metrics table if missing, then refresh the dates affected by new events."""
    events = EVENTS.read(spark, source)
    orders = ORDERS.read(spark, source)
    output = output or new_scratch_dir(spark, "metrics")
    if daily_refresh.metrics_table(spark, output).version() is None:
        daily_refresh.refresh_daily_metrics(events, orders, output, first_build_until)
    return format_report(daily_refresh.refresh_daily_metrics(events, orders, output))


def clean_event_table(
    spark: SparkSession,
    source: str,
    *,
    days_ahead: int = event_cleaning.DAYS_AHEAD,
    days_behind: int = event_cleaning.DAYS_BEHIND,
    output: str | None = None,
) -> DataFrame:
    """Write deduplicated events by date, with normalized types and sources and plausible dates."""
    events = EVENTS.read(spark, source)
    output = output or new_scratch_dir(spark, "clean")
    return event_cleaning.store_clean_events(events, output, days_ahead, days_behind)


def filter_crawler_events(
    spark: SparkSession,
    source: str,
    *,
    min_events: int = 20,
    seconds: int = 60,
    output: str | None = None,
) -> DataFrame:
    """Quarantine suspected crawler events based on event rate and count them per day."""
    events = EVENTS.read(spark, source)
    output = output or new_scratch_dir(spark, "crawlers")
    window_duration = timedelta(seconds=seconds)
    return crawler_filter.filter_crawler_events(
        events, output, min_events, window_duration
    )


def order_version_history(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Maintain every version of each order with its validity interval (SCD Type 2)."""
    changes = ORDER_CHANGES.read(spark, source)
    orders = ORDERS.read(spark, source)
    output = output or new_scratch_dir(spark, "history")
    return format_report(order_history.update_order_history(changes, orders, output))


def erase_deleted_accounts(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write events, exposures and orders with deleted accounts erased; return erasure counts."""
    tables = (table.read(spark, source) for table in (USERS, ORDERS, EVENTS, EXPOSURES))
    return erasure.erase_deleted_accounts(
        *tables, output or new_scratch_dir(spark, "erased")
    )
