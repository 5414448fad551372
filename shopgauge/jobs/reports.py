"""Run a set of reports as one job and compute control totals for reconciliation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.session import cached, run_concurrently
from shopgauge.sources.stored import store

REPORT_TOTALS_SQL = """
SELECT '{name}' AS report, {number}::BIGINT AS report_number, count(*) AS row_count,
       sum({control})::DOUBLE AS control_total
FROM ({rows})
"""


class Report(NamedTuple):
    """A report builder taking (session, source folder), and the column for its control total."""

    build: Callable[[SparkSession, str], DataFrame]
    control: str | None


def run_reports(
    spark: SparkSession,
    reports: Sequence[Report],
    source: str,
    output: str,
    shared_aggregates: Sequence[DataFrame] = (),
) -> DataFrame:
    """Write each report to ``output/<function name>``, overwriting the previous result.

    ``shared_aggregates`` are used by several reports and cached so they are computed only once.
    Returns one row per report with the ``row_count`` and ``control_total`` of the written data.
    """

    def run_report(report_number: int, report: Report) -> DataFrame:
        name = report.build.__name__
        report_df = store(report.build(spark, source), f"{output}/{name}")
        control_total = F.sum(report.control) if report.control else F.lit(None)
        return report_df.agg(
            F.lit(name).alias("report"),
            F.lit(report_number).cast("long").alias("report_number"),
            F.count("*").alias("row_count"),
            control_total.cast("double").alias("control_total"),
        )

    tasks = (
        partial(run_report, number, report) for number, report in enumerate(reports, 1)
    )
    with ExitStack() as stack:
        for aggregate in shared_aggregates:
            stack.enter_context(cached(aggregate))
        return reduce(DataFrame.unionByName, run_concurrently(spark, *tasks))
