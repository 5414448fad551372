"""Quarantine invalid raw lines for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopgauge.functions.columns import all_not_null
from shopgauge.sources.stored import VersionedTable
from shopgauge.sources.tables import SourceTable


def quarantine_table(
    spark: SparkSession, output: str, feed: SourceTable
) -> VersionedTable:
    """Return the table holding a feed's rejected lines, unchanged, each with its ``reason``."""
    return VersionedTable(
        spark, f"{output}/rejected_{feed.name}", f"{feed.schema}, reason string"
    )


def quarantine(parsed: DataFrame, output: str, feed: SourceTable) -> None:
    """Append lines that have a rejection ``reason``, skipping any already quarantined."""
    table = quarantine_table(parsed.sparkSession, output, feed)
    table.append(
        parsed.filter(all_not_null("reason")).join(table.read(), "line_id", "left_anti")
    )
