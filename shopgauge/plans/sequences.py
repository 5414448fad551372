"""Reports on order sequences, event sequences and revenue trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopgauge.jobs.reports import Report, run_reports
from shopgauge.operators import attribution, revenue, sequences
from shopgauge.operators.common import COMPLETED, PURCHASE
from shopgauge.plans.presentation import format_report
from shopgauge.session import new_scratch_dir
from shopgauge.sources.tables import EVENTS, ORDERS


def order_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Number each user's orders by date."""
    return format_report(
        sequences.order_sequence(ORDERS.read(spark, source), ordered=True)
    )


def first_order(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's first order."""
    return format_report(sequences.first_order(ORDERS.read(spark, source)), "user_id")


def latest_order(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's most recent order."""
    return format_report(sequences.latest_order(ORDERS.read(spark, source)), "user_id")


def order_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Compute the gap in days between each user's consecutive orders."""
    return sequences.order_gaps(ORDERS.read(spark, source), ordered=True)


def cumulative_spend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's cumulative spend through the date of each order."""
    return format_report(
        sequences.cumulative_spend(ORDERS.read(spark, source), ordered=True)
    )


def cumulative_spend_by_order(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's cumulative spend after each individual order."""
    return format_report(
        sequences.cumulative_spend_by_order(ORDERS.read(spark, source))
    )


def cumulative_gmv(
    spark: SparkSession, source: str, *, completed: str = COMPLETED
) -> DataFrame:
    """Compute daily completed order count and GMV, with running totals."""
    return format_report(
        revenue.cumulative_gmv(ORDERS.read(spark, source), completed), "order_date"
    )


def gmv_moving_average(
    spark: SparkSession, source: str, *, rows: int = 7, completed: str = COMPLETED
) -> DataFrame:
    """Compute a moving average of daily GMV over the last ``rows`` days with sales."""
    orders = ORDERS.read(spark, source)
    return format_report(
        revenue.gmv_moving_average(orders, rows, completed), "order_date"
    )


def gmv_calendar_average(
    spark: SparkSession, source: str, *, days: int = 7, completed: str = COMPLETED
) -> DataFrame:
    """Compute a moving average of daily GMV over calendar days, zero-filling days without sales."""
    orders = ORDERS.read(spark, source)
    return format_report(
        revenue.gmv_calendar_average(orders, days, completed), "order_date"
    )


def top_spenders_by_source(
    spark: SparkSession, source: str, *, k: int = 3, completed: str = COMPLETED
) -> DataFrame:
    """Return the top buyers per traffic source, counting spend once per event from that source."""
    orders = ORDERS.read(spark, source)
    events = EVENTS.read(spark, source)
    top_spenders = attribution.top_spenders_by_source(orders, events, k, completed)
    return format_report(top_spenders, "traffic_source", "spending_rank", "user_id")


def first_purchase_event(
    spark: SparkSession, source: str, *, purchase: str = PURCHASE
) -> DataFrame:
    """Return each user's first purchase event and its traffic source."""
    return format_report(
        sequences.first_purchase_event(EVENTS.read(spark, source), purchase), "user_id"
    )


def event_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Compute the gap in days between each user's consecutive events."""
    return sequences.event_gaps(EVENTS.read(spark, source), ordered=True)


REPORTS = (
    Report(order_sequence, "order_sequence"),
    Report(first_order, "amount"),
    Report(latest_order, "amount"),
    Report(order_gaps, "gap_days"),
    Report(cumulative_spend, "spend_to_date"),
    Report(cumulative_gmv, "cumulative_gmv"),
    Report(gmv_moving_average, "gmv_7day_moving_avg"),
    Report(top_spenders_by_source, "total_amount"),
    Report(first_purchase_event, None),
    Report(event_gaps, "time_gap"),
)


def sequence_report_run(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the ten sequence and trend reports and return their row counts and control totals."""
    return run_reports(
        spark, REPORTS, source, output or new_scratch_dir(spark, "sequences")
    )
