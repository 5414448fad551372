"""Look up plans and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from shopgauge.jobs.reports import REPORT_TOTALS_SQL
from shopgauge.plans import (
    attribution,
    basics,
    customers,
    estimates,
    experiments,
    journeys,
    metrics,
    predictions,
    sequences,
    streams,
    upkeep,
)

_PLAN_MODULES = (
    basics,
    sequences,
    metrics,
    journeys,
    customers,
    attribution,
    experiments,
    estimates,
    predictions,
    upkeep,
    streams,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by name, in module order."""
    return plans_in(*_PLAN_MODULES)


def plans_in(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def plain_sql() -> dict[str, str]:
    """Return a DuckDB query over the source tables for each plan that can be expressed in SQL.

    The queries are written for clarity rather than scale and serve as the reference in tests.
    """
    statements = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("operators", "jobs", "streaming")
        for file in (resources.files(f"shopgauge.{package}") / "sql").iterdir()
    }
    report_runs = {
        basics.basics_report_run: basics.REPORTS,
        sequences.sequence_report_run: sequences.REPORTS,
        metrics.product_metrics_report_run: metrics.REPORTS,
    }
    for run, reports in report_runs.items():
        statements[run.__name__] = "UNION ALL".join(
            REPORT_TOTALS_SQL.format(
                name=plan.__name__,
                number=number,
                control=control_col or "NULL",
                rows=statements[plan.__name__],
            )
            for number, (plan, control_col) in enumerate(reports, 1)
        )
    return statements
