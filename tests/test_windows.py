"""Test that sliced windows match native windows under skew and spread hot keys across slices."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopgauge.functions.slices import SLICE, slice_hot_keys
from shopgauge.functions.windows import (
    with_lags,
    with_leads,
    with_running_sum,
    with_running_sum_by_period,
)
from tests.support import assert_same_rows, create_dataframe, collect_rows

SCHEMA = "key bigint, period bigint, id bigint, value bigint"
ORDER_COLUMNS = ("period", "id")


def build_reference_window():
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


@pytest.fixture(
    params=["hot key", "hot null key", "hot period", "hot copies", "null values"]
)
def rows(spark, request, tiny_slices):
    rng = random.Random(request.param)
    records = []
    for row_id in range(900):
        key = rng.choice([None, *range(12)])
        period = rng.choice([None, *range(20)])
        value = rng.choice([None, *range(-3, 9)])
        if row_id % 3 == 0:
            key = None if request.param == "hot null key" else 0
            period = 5 if request.param == "hot period" else period
            value = (
                None if request.param == "null values" and (period or 0) < 15 else value
            )
        records.append((key, period, row_id, value))
    records += (
        [(0, 7, 1000, 2)] * 450
        if request.param == "hot copies"
        else rng.choices(records, k=90)
    )
    rng.shuffle(records)
    return create_dataframe(spark, SCHEMA, records)


@pytest.mark.parametrize("distance", [1, 5])
def test_lags_and_leads_deduplicate_rows(rows, distance):
    offset_specs = {"near": ("value", 1), "far": ("id", distance)}
    for sliced_fn, native_fn in ((with_lags, F.lag), (with_leads, F.lead)):
        offset_columns = (
            native_fn(*spec).over(build_reference_window())
            for spec in offset_specs.values()
        )
        expected = rows.distinct().select("*", *offset_columns)
        assert_same_rows(
            sliced_fn(rows, "key", ORDER_COLUMNS, offset_specs), collect_rows(expected)
        )


def test_lags_can_keep_duplicates_and_sort_output(rows):
    lags = {"last": ("id", 1)}
    actual = collect_rows(
        with_lags(rows, "key", ORDER_COLUMNS, lags, keep_copies=True, ordered=True)
    )
    expected = collect_rows(
        rows.select("*", F.lag("id").over(build_reference_window())).orderBy(
            "key", *ORDER_COLUMNS
        )
    )
    assert_same_rows(actual, expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]


def test_running_sum(rows):
    running_sum = F.sum("value").over(
        build_reference_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    actual = with_running_sum(rows, "key", ORDER_COLUMNS, "total", F.col("value"))
    assert_same_rows(actual, collect_rows(rows.select("*", running_sum)))


def test_running_sum_by_period(rows):
    running_sum = F.sum("value").over(Window.partitionBy("key").orderBy("period"))
    actual = collect_rows(
        with_running_sum_by_period(
            rows, "key", ORDER_COLUMNS, "total", F.col("value"), ordered=True
        )
    )
    expected = collect_rows(rows.select("*", running_sum).orderBy("key", "period"))
    assert_same_rows(actual, expected)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]


@pytest.mark.parametrize("keep_copies", [False, True])
@pytest.mark.parametrize(
    "hot_position",
    [("id % 365", "id"), ("0", "id"), ("0", "0")],
    ids=["steady", "burst", "copies"],
)
def test_hot_key_is_split_into_small_slices(spark, hot_position, keep_copies):
    period_expr, id_expr = hot_position
    skewed_df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key",
        f"if(id % 3 = 0, {period_expr}, id % 365) AS period",
        f"if(id % 3 = 0, {id_expr}, id) AS id",
    )
    sliced_df = slice_hot_keys(
        skewed_df, "key", ORDER_COLUMNS, keep_copies=keep_copies
    ).assigned()
    slice_sizes = sliced_df.groupBy("key", SLICE).count().collect()
    assert max(row["count"] for row in slice_sizes) < 3_000_000 / 50
    assert {row[SLICE] for row in slice_sizes if row.key != -1} == {0}


def test_uniform_keys_are_not_sliced(spark):
    uniform_df = spark.range(100_000).selectExpr(
        "id % 100 AS key", "id % 7 AS period", "id"
    )
    assert not slice_hot_keys(uniform_df, "key", ORDER_COLUMNS).any_hot
