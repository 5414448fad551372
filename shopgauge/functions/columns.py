"""Column expression helpers for ratios, sums, dates and timestamps."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def zero_if_null(col: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(col, F.lit(0))


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(col))


def clamped_log1p(col: Column | str) -> Column:
    """Return ln(1 + x) with negative inputs clamped to 0, to compress long-tailed distributions."""
    return F.log1p(F.greatest(_to_column(col).cast("double"), F.lit(0.0)))


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    condition = F.lit(True)
    for col_name in col_names:
        condition &= F.col(col_name).isNotNull()
    return condition


def timestamp_ntz_lit(timestamp: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal. A plain ``lit`` would shift it by the local time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(date_col, "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds between two wall-clock timestamps.

    Uses subtraction because ``timestamp_diff`` converts through the session time zone and would be
    off by an hour around a daylight saving transition.
    """
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def time_window_start(
    time_col: Column | str, duration: timedelta, every: timedelta | None = None
) -> Column:
    """Return the start of a timestamp's window of length ``duration``. Null timestamps are dropped.

    If the slide interval ``every`` is shorter, a row is repeated for each window that contains it.
    """
    length, slide = (
        f"{interval.total_seconds():f} seconds"
        for interval in (duration, every or duration)
    )
    return F.window(time_col, length, slide)["start"]
