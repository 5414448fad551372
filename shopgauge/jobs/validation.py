"""Run schema and data quality checks on the source tables before reporting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopgauge.operators.quality import source_checks
from shopgauge.session import run_concurrently
from shopgauge.sources.stored import store
from shopgauge.sources.tables import EVENTS, ORDERS, USERS, SourceTable


def validate_sources(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count invalid rows in users, orders and events, and write the counts to ``output/checks``.

    Raises ``SchemaMismatch`` first if a column is missing or has the wrong type, because reading
    with the declared schema would silently fill a missing column with nulls.
    """

    def validate_and_read(table: SourceTable) -> DataFrame:
        table.require_schema(table.actual_schema(spark, source))
        return table.read(spark, source)

    tables = run_concurrently(
        spark, *(partial(validate_and_read, table) for table in (USERS, ORDERS, EVENTS))
    )
    return store(source_checks(*tables), f"{output}/checks")
