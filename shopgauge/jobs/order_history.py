"""Maintain an SCD Type 2 history of orders, with a validity interval for each version.

The table has one row per order and change timestamp. A row that starts a version holds its version
number and end time. Deletes and no-op changes are retained without a version number, because a
late-arriving change can make them relevant.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.functions.columns import all_not_null, timestamp_ntz_lit
from shopgauge.functions.ranks import last_rows
from shopgauge.functions.windows import with_lags, with_leads, with_running_sum
from shopgauge.jobs.order_merge import DELETE
from shopgauge.session import checkpoint_dataframe
from shopgauge.sources.stored import VersionedTable
from shopgauge.sources.tables import ORDERS

_VALUE_COLUMNS = ("user_id", "order_date", "amount", "status")
_KEY_COLUMNS = ("order_id", "valid_from")
_SCHEMA = (
    f"{ORDERS.schema}, version bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "change_id bigint, deleted boolean"
)


def update_order_history(
    changes: DataFrame, orders: DataFrame, output: str
) -> DataFrame:
    """Merge a batch of ``changes`` into the history table, which is seeded from ``orders``.

    Changes are applied in timestamp order, keeping only the last log entry on a tie. Only orders in
    the batch are recomputed, and they are upserted in one atomic write. Duplicates, arrival order
    and batching therefore do not affect the result. Returns the full history.
    """
    table = _history_table(changes.sparkSession, output)
    null_metadata = dict.fromkeys(("valid_from", "valid_to", "change_id"), F.lit(None))
    table.seed(
        orders.withColumns(
            {**null_metadata, "version": F.lit(1), "deleted": F.lit(False)}
        )
    )

    incoming = changes.select(
        "order_id",
        *_VALUE_COLUMNS,
        F.col("changed_ts").alias("valid_from"),
        "change_id",
        (F.col("change_type") == DELETE).alias("deleted"),
    )
    changed_ids = changes.select("order_id")
    existing = table.read(near=changed_ids, among=changed_ids).select(*incoming.columns)
    table.upsert(
        _assign_versions(
            last_rows(existing.union(incoming), _KEY_COLUMNS, ["change_id"])
        )
    )
    return read_order_history(changes.sparkSession, output)


def read_order_history(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per order and ``version``, numbered from 1.

    ``valid_from`` is null for the initial snapshot and ``valid_to`` is null for the current
    version. Only deletes leave gaps between validity intervals.
    """
    versions = _history_table(spark, output).read().filter(all_not_null("version"))
    return versions.select(
        "order_id", "version", *_VALUE_COLUMNS, "valid_from", "valid_to"
    )


def orders_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the order table, for any report that takes orders."""
    has_started = F.col("valid_from").isNull() | (
        F.col("valid_from") <= timestamp_ntz_lit(as_of)
    )
    not_expired = F.col("valid_to").isNull() | (
        F.col("valid_to") > timestamp_ntz_lit(as_of)
    )
    return history.filter(has_started & not_expired).select("order_id", *_VALUE_COLUMNS)


def _assign_versions(changes: DataFrame) -> DataFrame:
    """Add ``version`` and ``valid_to`` to rows that move an order to a new, non-deleted state."""
    # Wrapping the timestamp in a struct lets it identify a row even when it is null.
    order_by = ["moment"]
    state = F.when(~F.col("deleted"), F.struct(*_VALUE_COLUMNS))
    states = checkpoint_dataframe(
        changes.withColumns({"moment": F.struct("valid_from"), "state": state})
    )
    flagged_changes = checkpoint_dataframe(
        with_lags(states, "order_id", order_by, {"before": ("state", 1)})
        .withColumn("is_turn", ~F.col("state").eqNullSafe(F.col("before")))
        .drop("state", "before")
    )
    leads = {"valid_to": ("valid_from", 1)}
    transitions = with_leads(
        flagged_changes.filter("is_turn"), "order_id", order_by, leads
    )
    not_deleted = ~F.col("deleted")
    versioned = with_running_sum(
        transitions, "order_id", order_by, "version", not_deleted.cast("long")
    )
    return versioned.withColumn(
        "version", F.when(not_deleted, F.col("version"))
    ).unionByName(flagged_changes.filter("NOT is_turn"), allowMissingColumns=True)


def _history_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{output}/order_history",
        _SCHEMA,
        key=_KEY_COLUMNS,
        sort_by=["order_id"],
    )
