"""Build the clean event table: deduplicate events, normalize text and repair invalid dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.functions.text import canonical
from shopgauge.sources.stored import VersionedTable
from shopgauge.sources.tables import EVENTS

DAYS_AHEAD = 1
DAYS_BEHIND = 60


def clean_events(
    events: DataFrame, days_ahead: int = DAYS_AHEAD, days_behind: int = DAYS_BEHIND
) -> DataFrame:
    """Deduplicate events and normalize their type and source. No distinct event is dropped.

    Client clock skew can be large. A date that is null, more than ``days_ahead`` after the received
    date or more than ``days_behind`` before it is replaced with the received date and flagged in
    ``date_repaired``. Cleaning the result again changes no text or date.
    """
    received_date = F.col("received_ts").cast("date")
    is_valid_date = F.datediff("event_date", received_date).between(
        -days_behind, days_ahead
    )
    return events.dropDuplicates().withColumns(
        {
            "event_date": F.when(is_valid_date, F.col("event_date")).otherwise(
                received_date
            ),
            "event_type": canonical("event_type"),
            "traffic_source": canonical("traffic_source"),
            "date_repaired": ~is_valid_date.eqNullSafe(True),
        }
    )


def store_clean_events(
    events: DataFrame,
    output: str,
    days_ahead: int = DAYS_AHEAD,
    days_behind: int = DAYS_BEHIND,
) -> DataFrame:
    """Overwrite the table with :func:`clean_events` output, partitioned by date, and return it."""
    spark = events.sparkSession
    # Rebalancing writes one file for a small partition and splits a large one across tasks.
    rebalanced = clean_events(events, days_ahead, days_behind).hint(
        "rebalance", "event_date"
    )
    _clean_events_table(spark, output).replace(rebalanced, partition_by=["event_date"])
    return read_clean_events(spark, output)


def read_clean_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the clean event table. Filtering on ``event_date`` prunes partitions."""
    table = _clean_events_table(spark, output)
    return table.read().select(*table.schema.names)


def _clean_events_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/clean_events", f"{EVENTS.schema}, date_repaired boolean"
    )
