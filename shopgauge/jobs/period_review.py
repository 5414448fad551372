"""Build a scorecard comparing a date range with the preceding period of the same length."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.functions.columns import safe_divide, sum_or_zero
from shopgauge.operators.cohorts import retention
from shopgauge.operators.common import completed_orders
from shopgauge.operators.engagement import conversion_rate, user_counts
from shopgauge.operators.funnels import funnel
from shopgauge.session import run_concurrently
from shopgauge.sources.stored import store
from shopgauge.sources.tables import EVENTS, ORDERS


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The period ends on {self.last}, before it starts on {self.first}."
            )

    def previous(self) -> Period:
        """Return the immediately preceding period of the same length."""
        length = self.last - self.first + timedelta(days=1)
        return Period(self.first - length, self.last - length)


@dataclass(frozen=True)
class MetricDefinitions:
    """A shop's view and purchase event types, paid order status, funnel steps and retention days."""

    view: str
    purchase: str
    completed: str
    steps: Sequence[str]
    retention_days: Sequence[int]


def build_scorecard(
    events: DataFrame, orders: DataFrame, definitions: MetricDefinitions
) -> DataFrame:
    """Return one ``value`` per ``metric``. Missing counts and sums are 0; division by 0 is null."""
    funnel_metrics = funnel(events, definitions.steps).select(
        F.concat(F.lit("funnel_"), "step"), F.col("users").cast("double")
    )
    retention_metrics = _retention_rates(
        events, sorted(set(definitions.retention_days))
    )
    return (
        _compute_totals(events, orders, definitions)
        .union(funnel_metrics)
        .union(retention_metrics)
    )


def scorecard_path(output: str, period: Period) -> str:
    """Return the path where :func:`review_period` writes a period's scorecard."""
    return f"{output}/scorecards/{period.first}_{period.last}"


def review_period(
    spark: SparkSession,
    source: str,
    output: str,
    period: Period,
    definitions: MetricDefinitions,
) -> DataFrame:
    """Write and return each ``metric`` with its ``value`` and its ``previous_value``.

    Each value is computed only from rows in its own period, and no other dates are read. A rerun
    overwrites this period's scorecard without affecting those of other periods.
    """

    def compute_metrics(date_range: Period, value_col: str) -> DataFrame:
        tables = (
            table.read(spark, source, date_range.first, date_range.last)
            for table in (EVENTS, ORDERS)
        )
        return build_scorecard(*tables, definitions).withColumnRenamed(
            "value", value_col
        )

    current, previous = run_concurrently(
        spark,
        partial(compute_metrics, period, "value"),
        partial(compute_metrics, period.previous(), "previous_value"),
    )
    return store(
        current.join(previous, "metric").repartition(1), scorecard_path(output, period)
    )


def _compute_totals(
    events: DataFrame, orders: DataFrame, definitions: MetricDefinitions
) -> DataFrame:
    sales = completed_orders(orders, definitions.completed).agg(
        F.struct(F.count("*").alias("order_count"), sum_or_zero("amount").alias("gmv"))
    )
    users = user_counts(events, [], definitions.view, definitions.purchase)
    totals = users.withColumn("sales", sales.scalar()).select(*users.columns, "sales.*")
    metrics = {name: F.col(name) for name in totals.columns} | {
        "conversion": conversion_rate(),
        "aov": safe_divide("gmv", "order_count"),
        "arpu": safe_divide("gmv", "active_users"),
    }
    return _unpivot_metrics(totals, metrics)


def _retention_rates(events: DataFrame, days: Sequence[int]) -> DataFrame:
    """Compute retention rates pooled across all daily cohorts, weighting each user equally."""

    def sum_for_day(column: str, day: int) -> Column:
        return F.sum(F.when(F.col("day_offset") == day, F.col(column)))

    rates = {
        f"retention_{day}": safe_divide(
            sum_for_day("retained_users", day), sum_for_day("cohort_size", day)
        )
        for day in days
    }
    return _unpivot_metrics(retention(events, days=days), rates)


def _unpivot_metrics(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    wide_df = df.select(
        *(value.cast("double").alias(name) for name, value in metrics.items())
    )
    return wide_df.unpivot([], list(metrics), "metric", "value")
