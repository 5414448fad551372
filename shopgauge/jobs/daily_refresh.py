"""Incrementally refresh the daily metrics table with new and late-arriving events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.functions.columns import (
    zero_if_null,
    all_not_null,
    safe_divide,
    timestamp_ntz_lit,
)
from shopgauge.operators.engagement import conversion_rate, user_counts
from shopgauge.operators.revenue import daily_gmv
from shopgauge.session import checkpoint_dataframe
from shopgauge.sources.arrivals import IncrementalFileSource
from shopgauge.sources.stored import VersionedTable

_SCHEMA = (
    "event_date date, dau bigint, view_users bigint, purchase_users bigint, "
    "purchase_conversion_rate double, order_count bigint, gmv decimal(28,2), aov double, "
    "arpu double, refresh_action string, rows_read bigint"
)


def metrics_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the metrics table, which has one row per day and includes its input row count."""
    return VersionedTable(spark, f"{output}/daily_metrics", _SCHEMA, key=["event_date"])


def daily_metrics(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute activity, conversion and revenue metrics for each day that has events."""
    revenue = daily_gmv(orders).withColumnRenamed("order_date", "event_date")
    return (
        user_counts(events.filter(all_not_null("event_date")), ["event_date"])
        .join(revenue, "event_date", "left")
        .select(
            "event_date",
            F.col("active_users").alias("dau"),
            "view_users",
            "purchase_users",
            conversion_rate(),
            zero_if_null("order_count").alias("order_count"),
            zero_if_null("gmv").alias("gmv"),
        )
        .withColumns(
            {
                "aov": safe_divide("gmv", "order_count"),
                "arpu": safe_divide("gmv", "dau"),
            }
        )
    )


def refresh_daily_metrics(
    events: DataFrame, orders: DataFrame, output: str, cutoff: datetime | None = None
) -> DataFrame:
    """Refresh the table with events received before ``cutoff`` (default: all), and return it.

    The first run builds every day, with ``refresh_action`` set to ``kept``. Later runs check only
    files that have not been fully processed, regardless of their row timestamps. Dates in those
    files whose row count has grown are recomputed and marked ``inserted`` or ``updated``. File
    progress is recorded last and up-to-date days are skipped, so an interrupted or repeated run
    results in the same table.

    An order change is reflected only once an event arrives for its date; ``streaming.daily_gmv``
    tracks order changes.
    """
    table = metrics_table(events.sparkSession, output)
    source = IncrementalFileSource(events, f"{output}/files_read")
    before_cutoff = (
        F.lit(True)
        if cutoff is None
        else F.col("received_ts") < timestamp_ntz_lit(cutoff)
    )
    eligible_events = events.filter(all_not_null("event_date") & before_cutoff)

    if table.version() is None:
        initial_metrics = daily_metrics(eligible_events, orders).join(
            _count_rows_by_date(eligible_events), "event_date"
        )
        table.upsert(initial_metrics.withColumn("refresh_action", F.lit("kept")))
    elif candidate_dates := _collect_dates(source.rows.filter(before_cutoff)):
        previous_counts = table.read().select(
            "event_date", F.col("rows_read").alias("rows_before")
        )
        action = F.when(all_not_null("rows_before"), "updated").otherwise("inserted")
        changed_counts = checkpoint_dataframe(
            _count_rows_by_date(
                eligible_events.filter(_date_filter("event_date", candidate_dates))
            )
            .join(previous_counts, "event_date", "left")
            .filter(F.col("rows_read") > zero_if_null("rows_before"))
            .withColumn("refresh_action", action)
        )
        if dates := _collect_dates(changed_counts):
            metrics = daily_metrics(
                eligible_events.filter(_date_filter("event_date", dates)),
                orders.filter(_date_filter("order_date", dates)),
            )
            table.upsert(metrics.join(changed_counts, "event_date"))
    source.record(left_over=None if cutoff is None else ~before_cutoff)
    return table.read().drop("rows_read")


def _count_rows_by_date(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date").agg(F.count("*").alias("rows_read"))


def _collect_dates(df: DataFrame) -> list[str]:
    """Collect the distinct event dates to the driver. Their low cardinality makes this safe."""
    return df.agg(F.collect_set("event_date").cast("array<string>")).first()[0]


def _date_filter(column: str, dates: list[str]) -> Column:
    """Build an IN filter from date literals, enabling partition and row group pruning."""
    return F.expr(f"{column} IN ({', '.join(f'DATE {day!r}' for day in dates)})")
