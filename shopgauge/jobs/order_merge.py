"""Merge the order system's change data capture (CDC) feed into the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.ranks import last_rows
from shopgauge.sources.stored import VersionedTable
from shopgauge.sources.tables import ORDERS

DELETE = "delete"

_VALUE_COLUMNS = ("user_id", "order_date", "amount", "status")
_CHANGE_ORDER = ("changed_ts", "last_change_id")


def initial_states(orders: DataFrame) -> DataFrame:
    """Convert an order snapshot to state table rows that sort before every change."""
    null_metadata = dict.fromkeys(_CHANGE_ORDER, F.lit(None))
    return orders.withColumns({**null_metadata, "deleted": F.lit(False)})


def state_changes(
    changes: DataFrame, state_table: VersionedTable, as_of: int | None = None
) -> DataFrame:
    """Return the new state of each order whose latest change is newer than its ``state_table`` row.

    The ``before`` struct holds the existing row, or null for a new order.
    """
    incoming = changes.select(
        "order_id",
        *_VALUE_COLUMNS,
        "changed_ts",
        F.col("change_id").alias("last_change_id"),
        (F.col("change_type") == DELETE).alias("deleted"),
    )
    changed_ids = changes.select("order_id")
    existing = state_table.read(as_of, near=changed_ids, among=changed_ids)
    previous_states = existing.selectExpr("order_id", "struct(*) AS before")
    is_newer = F.struct(*_CHANGE_ORDER) > F.struct(
        *(f"before.{name}" for name in _CHANGE_ORDER)
    )
    latest_changes = last_rows(incoming, ["order_id"], _CHANGE_ORDER)
    return latest_changes.join(previous_states, "order_id", "left").filter(is_newer)


def merge_order_changes(
    changes: DataFrame, orders: DataFrame, output: str
) -> DataFrame:
    """Atomically merge ``changes`` into the stored table, which is seeded from ``orders``.

    Only each order's latest change is applied, so duplicates, arrival order and batching do not
    affect the result. Returns the non-deleted orders, each with its ``last_change_id``.
    """
    table = ORDERS.stored(changes.sparkSession, output)
    table.seed(initial_states(orders))
    table.upsert(state_changes(changes, table))
    return table.read().filter(~F.col("deleted")).drop("changed_ts", "deleted")
