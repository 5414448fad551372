"""Daily revenue, updated as orders are placed, refunded, corrected and deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopgauge.functions.columns import all_not_null, safe_divide
from shopgauge.jobs.order_merge import initial_states, state_changes
from shopgauge.operators.common import completed_orders
from shopgauge.session import cached, run_concurrently
from shopgauge.sources.stored import VersionedTable
from shopgauge.sources.tables import ORDERS
from shopgauge.streaming.batches import increment_totals, start_batches

_SCHEMA = "order_date date, order_count bigint, gmv decimal(28,2)"


def _output_table(spark: SparkSession, output: str) -> VersionedTable:
    key = ["order_date"]
    return VersionedTable(spark, f"{output}/daily_gmv", _SCHEMA, key=key, sort_by=key)


def start(
    changes: DataFrame, orders: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Bootstrap from the ``orders`` snapshot, then apply the CDC stream ``changes``.

    Each applied change adds the order's new state to the daily totals and retracts the old one.
    """
    spark = changes.sparkSession
    states = ORDERS.stored(spark, output)
    daily_totals = _output_table(spark, output)
    if daily_totals.version() is None or states.version() is None:
        snapshot = initial_states(orders)
        run_concurrently(
            spark,
            lambda: states.seed(snapshot),
            lambda: increment_totals(daily_totals, _sales_deltas(snapshot, 1), 0),
        )

    def process_batch(batch: DataFrame, version: int) -> None:
        with cached(state_changes(batch, states, version - 1)) as updates:
            deltas = _sales_deltas(updates, 1).unionByName(
                _sales_deltas(updates.select("before.*"), -1)
            )
            run_concurrently(
                spark,
                lambda: states.upsert(updates, version),
                lambda: increment_totals(
                    daily_totals, deltas, version, drop_at_zero="order_count"
                ),
            )

    return start_batches(changes, output, process_batch, every)


def _sales_deltas(states: DataFrame, sign: int) -> DataFrame:
    sales = completed_orders(states).filter(
        ~F.col("deleted") & all_not_null("order_date")
    )
    return sales.select(
        "order_date",
        F.lit(sign).alias("order_count"),
        (F.col("amount") * sign).alias("gmv"),
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the count, GMV and average value of completed orders for each day that has any."""
    return (
        _output_table(spark, output)
        .read()
        .withColumn("aov", safe_divide("gmv", "order_count"))
    )
