"""Skew-tolerant lag, lead and running sum window functions, partitioned by key.

Each function shuffles the data once. With ``ordered=True`` that shuffle uses range partitioning,
so the result is sorted by key and order without a second shuffle. In ``order``, nulls sort first
and the last column identifies the row. Broadcast tables have one row per slice, and the number of
slices is bounded regardless of input size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.columns import all_not_null
from shopgauge.functions.joins import skew_safe_join
from shopgauge.functions.slices import (
    FIRST_SLICE,
    LAST_SLICE,
    SLICE,
    Slices,
    slice_hot_keys,
)

Shifts = Mapping[str, tuple[str, int]]


def with_lags(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    lags: Shifts,
    *,
    keep_copies: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Add lag columns; ``lags`` maps each output column to a source column and an offset.

    Duplicate rows are counted and returned only once unless ``keep_copies`` is set.
    """
    return _with_shifts(
        rows, key, order, lags, F.lag, FIRST_SLICE, keep_copies, ordered
    )


def with_leads(
    rows: DataFrame, key: str, order: Sequence[str], leads: Shifts
) -> DataFrame:
    """Add lead columns; the counterpart of :func:`with_lags`."""
    return _with_shifts(rows, key, order, leads, F.lead, LAST_SLICE, False, False)


def _with_shifts(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    shifts: Shifts,
    shift_fn: Callable[[str, int], Column],
    output_slice_col: str,
    keep_copies: bool,
    ordered: bool,
) -> DataFrame:
    """Add lag or lead columns, computed over slices that overlap by the maximum offset.

    A row that appears in several slices is returned from the one containing its neighbours.
    """
    max_offset = max(offset for _, offset in shifts.values())
    slices = slice_hot_keys(
        rows, key, order, overlap=max_offset, keep_copies=keep_copies
    )
    window = Window.partitionBy(*slices.partition).orderBy(*slices.order)

    is_duplicate = shift_fn(order[-1], 1).over(window).eqNullSafe(F.col(order[-1]))
    sliced = _repartition_if_ordered(slices, ordered).withColumn(
        "_counts", F.lit(True) if keep_copies else ~is_duplicate
    )
    if max_offset > 1:
        # Deduplicate first: an offset of 1 from the retained row reaches a distinct row, but a
        # larger offset could land on a duplicate.
        sliced = sliced.filter("_counts")
    shifted = sliced.withColumns(
        {name: shift_fn(*spec).over(window) for name, spec in shifts.items()}
    )
    result = shifted.filter(
        F.col("_counts") & (F.col(SLICE) == F.col(output_slice_col))
    )
    return _sort_if_ordered(result, slices, slices.order, ordered).select(
        *rows.columns, *shifts
    )


def with_running_sum(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    output_col: str,
    value: Column,
    *,
    ordered: bool = False,
) -> DataFrame:
    """Add the running sum of ``value`` through each row; null until the first non-null value."""
    slices = slice_hot_keys(rows, key, order, keep_copies=True)
    window = Window.partitionBy(*slices.partition).orderBy(*slices.order)
    running_sum = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
    result = _repartition_if_ordered(slices, ordered).withColumn(
        output_col, running_sum
    )

    if slices.any_hot:
        slice_sums = (
            slices.assigned(hot_only=True)
            .groupBy(key, SLICE)
            .agg(F.sum(value).alias("part"))
        )
        prefix_sums = slice_sums.select(
            key, SLICE, _sum_preceding_slices(key).alias("_carried")
        )
        result = skew_safe_join(result, F.broadcast(prefix_sums), [key, SLICE])
        result = result.withColumn(output_col, _null_safe_add("_carried", output_col))
    return _sort_if_ordered(result, slices, slices.order, ordered).select(
        *rows.columns, output_col
    )


def with_running_sum_by_period(
    rows: DataFrame,
    key: str,
    order: tuple[str, str],
    output_col: str,
    value: Column,
    *,
    ordered: bool = False,
) -> DataFrame:
    """Add the running sum of ``value`` by period, so rows in the same period share a total.

    ``order`` is the period column and the row ID, which allows a skewed period to be split too.
    """
    period = order[0]
    slices = slice_hot_keys(rows, key, order, keep_copies=True)
    running_sum = F.sum(value).over(
        Window.partitionBy(*slices.partition).orderBy(period)
    )
    result = _repartition_if_ordered(slices, ordered).withColumn(
        output_col, running_sum
    )

    if slices.any_hot:
        # A slice's last period may continue in later slices, so join in its full running total.
        running_total = F.sum("part").over(Window.partitionBy(key).orderBy(period))
        prefix_sums = (
            slices.assigned(hot_only=True)
            .groupBy(key, SLICE, period)
            .agg(F.sum(value).alias("part"))
            .withColumns(
                {"_carried": _sum_preceding_slices(key), "total": running_total}
            )
            .groupBy(key, SLICE, "_carried")
            .agg(F.max(F.struct(period, "total")).alias("_last"))
        )
        in_last_period = all_not_null("_last") & F.col(period).eqNullSafe(
            F.col("_last")[period]
        )
        result = skew_safe_join(
            result, F.broadcast(prefix_sums), [key, SLICE]
        ).withColumn(
            output_col,
            F.when(in_last_period, F.col("_last.total")).otherwise(
                _null_safe_add("_carried", output_col)
            ),
        )
    return _sort_if_ordered(result, slices, [period], ordered).select(
        *rows.columns, output_col
    )


def _sum_preceding_slices(key: str) -> Column:
    window = (
        Window.partitionBy(key)
        .orderBy(SLICE)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.sum("part").over(window)


def _null_safe_add(left: str, right: str) -> Column:
    """Add two columns, ignoring nulls as ``sum`` does."""
    return F.coalesce(F.col(left) + F.col(right), left, right)


def _repartition_if_ordered(slices: Slices, ordered: bool) -> DataFrame:
    rows = slices.assigned()
    return rows.repartitionByRange(*slices.partition) if ordered else rows


def _sort_if_ordered(
    rows: DataFrame, slices: Slices, order: Sequence[str], ordered: bool
) -> DataFrame:
    """Sort the rows if ``ordered`` is set.

    :func:`_repartition_if_ordered` and the window already produce this order, so Spark does no
    extra work.
    """
    return rows.orderBy(*slices.partition, *order) if ordered else rows
