"""Exact daily active, viewing and purchasing users per traffic source, from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopgauge.functions.columns import all_not_null
from shopgauge.operators.common import PRODUCT_VIEW, PURCHASE
from shopgauge.operators.engagement import conversion_rate
from shopgauge.sources.stored import VersionedTable
from shopgauge.streaming.batches import increment_totals, start_batches

_KEY = ("event_date", "traffic_source")
# Bit flag for each role in which a user can be counted.
_ROLE_BITS = {"active_users": 1, "view_users": 2, "purchase_users": 4}
_SCHEMA = (
    "event_date date, traffic_source string, "
    "active_users bigint, view_users bigint, purchase_users bigint"
)
_ROLE_SCHEMA = (
    "event_date date, traffic_source string, user_id bigint, roles int, version bigint"
)


def _output_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/daily_conversion", _SCHEMA, _KEY, sort_by=["event_date"]
    )


def start(
    events: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Count distinct users by event date and traffic source, with no limit on lateness.

    The roles already counted for each user are stored by day, and a batch reads only the days it
    contains. Older days are read only when a late event arrives, so state never has to expire.
    """
    spark = events.sparkSession
    totals = _output_table(spark, output)
    user_roles = VersionedTable(
        spark, f"{output}/user_roles", _ROLE_SCHEMA, sort_by=["event_date"]
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        is_new = F.col("version") == version
        previous_roles = user_roles.read(
            version - 1, near=batch, among=batch.select("user_id")
        )
        previous_mask = F.bit_or(F.when(is_new, 0).otherwise(F.col("roles")))
        new_roles = (
            previous_roles.unionByName(batch.withColumn("version", F.lit(version)))
            .groupBy(*_KEY, "user_id")
            .agg(
                (F.bit_or("roles") - previous_mask).alias("roles"),
                F.max("version").alias("version"),
            )
        )
        user_roles.append(new_roles.filter("roles != 0"), version)

        increments = {
            name: (
                all_not_null("user_id") & (F.col("roles").bitwiseAND(bit) != 0)
            ).cast("int")
            for name, bit in _ROLE_BITS.items()
        }
        increment_totals(
            totals,
            user_roles.read(version, where=is_new).withColumns(increments),
            version,
        )

    event_type = F.col("event_type")
    event_bit = F.when(event_type == PRODUCT_VIEW, _ROLE_BITS["view_users"])
    event_bit = event_bit.when(
        event_type == PURCHASE, _ROLE_BITS["purchase_users"]
    ).otherwise(0)
    roles = (event_bit + _ROLE_BITS["active_users"]).alias("roles")
    stream = events.filter(all_not_null("event_date")).select(*_KEY, "user_id", roles)
    return start_batches(stream, output, process_batch, every)


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return user counts and the conversion rate by day and traffic source."""
    return _output_table(spark, output).read().select("*", conversion_rate())
