"""Test that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from shopgauge.operators import sketches
from shopgauge.plans import estimates
from shopgauge.session import settings
from shopgauge.sources.stored import load
from shopgauge.sources.tables import EVENTS, ORDERS, USERS
from tests.support import data_folder, collect_rows, table_rows


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_shop):
    return awkward_shop if request.param == "awkward" else data_folder("sf0.1")


def test_active_users(spark, folder, tmp_path):
    exact_users = defaultdict(set)
    for _, user_id, day, _, source, *_ in table_rows(folder, EVENTS):
        if user_id is not None and day is not None:
            exact_users["day", day, source].add(user_id)
            exact_users["week", day - timedelta(day.weekday()), source].add(user_id)
            exact_users["month", day.replace(day=1), source].add(user_id)

    actual = collect_rows(
        estimates.approx_active_users(spark, folder, output=str(tmp_path))
    )
    assert len(actual) == len(exact_users)
    for *key, estimate in actual:
        assert estimate == pytest.approx(len(exact_users[tuple(key)]), rel=0.05, abs=2)
    stored_sketches = load(spark, f"{tmp_path}/daily_user_sketches")
    assert stored_sketches.selectExpr("max(length(sketch))").first()[0] < 17_000


def test_source_overlap(spark, folder):
    users_by_source = defaultdict(set)
    for _, user_id, _, _, source, *_ in table_rows(folder, EVENTS):
        if user_id is not None and source is not None:
            users_by_source[source].add(user_id)

    actual = collect_rows(estimates.approx_source_overlap(spark, folder))
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(users_by_source), 2)
    )
    for a, b, union_size, intersection_size in actual:
        tolerance = max(0.06 * len(users_by_source[a] | users_by_source[b]), 3)
        assert (
            abs(union_size - len(users_by_source[a] | users_by_source[b])) <= tolerance
        )
        assert (
            abs(intersection_size - len(users_by_source[a] & users_by_source[b]))
            <= tolerance
        )
        assert 0 <= intersection_size <= union_size


def test_source_overlap_when_cardinality_exceeds_sketch_size(spark):
    a = spark.range(0, 300_000).selectExpr("id AS user_id", "'a' AS traffic_source")
    b = spark.range(200_000, 500_000).selectExpr(
        "id AS user_id", "'b' AS traffic_source"
    )
    (row,) = sketches.approx_source_overlap(a.union(b)).collect()
    assert row.approx_either_users == pytest.approx(500_000, rel=0.04)
    assert row.approx_shared_users == pytest.approx(100_000, rel=0.08)


def test_order_value_percentiles(spark, folder):
    country_by_user = {row[0]: row[2] for row in table_rows(folder, USERS)}
    amounts = defaultdict(list)
    for _, user_id, day, amount, status in table_rows(folder, ORDERS):
        if status == "completed" and day is not None and amount is not None:
            amounts[day.replace(day=1), country_by_user.get(user_id)].append(
                float(amount)
            )

    actual = collect_rows(estimates.approx_order_value_percentiles(spark, folder))
    assert len(actual) == len(amounts)
    for month, country, count, *percentiles in actual:
        sorted_amounts = sorted(amounts[month, country])
        assert count == len(sorted_amounts) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert value in sorted_amounts[max(min_rank - 1, 0) : max_rank]
