"""Test plans against hand-computed results on a small dataset covering ties, nulls and boundaries."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shopgauge.operators import quality
from shopgauge.plans.catalog import all_plans
from shopgauge.sources.tables import EVENTS, EXPERIMENTS, EXPOSURES, ORDERS, USERS
from tests.support import add_file, assert_same_rows, create_dataframe

PLANS = all_plans()


def day(day_offset: int) -> date:
    """Return the date at an offset from Monday, 2024-01-01 (Feb 1 = 31, Mar 1 = 60, Apr 1 = 91)."""
    return date(2024, 1, 1) + timedelta(day_offset)


def at(day_offset: int, minutes: int = 0) -> datetime:
    return datetime(2024, 1, 1, 10) + timedelta(day_offset, minutes=minutes)


def make_event_row(
    event_id, user_id, day_offset, minutes, event_type, traffic_source, late=0
) -> tuple:
    timestamps = at(day_offset, minutes), at(day_offset + late, minutes)
    return (event_id, user_id, day(day_offset), event_type, traffic_source, *timestamps)


JAN = day(0)
FEB = day(31)
MAR = day(60)
APR = day(91)
SHOP_TABLE_ROWS = {
    USERS: [
        (1, day(0), "US", "tv"),
        (2, day(1), "US", None),
        (3, day(7), "", "tv"),
        (4,),
    ],
    ORDERS: [
        (11, 1, day(0), Decimal(30), "completed"),
        (10, 1, day(0), Decimal(10), "completed"),
        (12, 1, day(31), Decimal(60), "completed"),
        (13, 2, day(7), Decimal(100), "completed"),
        (14, 2, None, Decimal(5), "cancelled"),
        (15, 2, day(91), None, "completed"),
        (16, None, day(7), None, "completed"),
        (17, 9, day(31), Decimal(20), "completed"),
        (18, 3, day(8), Decimal(-10), "refunded"),
    ],
    EVENTS: [
        make_event_row(1, 1, 0, 0, "signup", "ads"),
        make_event_row(2, 1, 0, 0, "view_product", "mail"),
        make_event_row(3, 1, 0, 30, "add_to_cart", "ads"),
        make_event_row(4, 1, 0, 61, "checkout", "ads"),
        # Duplicated purchase event, exactly 72 hours after the product view.
        *[make_event_row(5, 1, 3, 0, "purchase", "ads")] * 2,
        make_event_row(6, 2, 0, 0, "view_product", None, late=2),
        make_event_row(7, 2, 0, 0, "signup", "mail", late=2),
        make_event_row(8, 2, 0, 0, "purchase", "mail", late=2),
        make_event_row(9, 2, 30, 0, None, "ads"),
        make_event_row(10, None, 7, 0, "purchase", None),
    ],
    EXPERIMENTS: [
        (1, "test", "old", 0.75, day(0), day(30)),
        (2, "unstarted", "old", 0.5),
    ],
    EXPOSURES: [
        (1, 1, 1, "new", at(0)),
        (2, 1, 1, "old", at(0)),
        (3, 1, 3, "old", at(1)),
        (4, 1, 2, "new", at(8)),
        (5, 1, None, "old", at(0)),
    ],
}
PLAN_OPTIONS = {
    "customer_lifecycle": {"as_of": day(121)},
    "lifecycle_transitions": {"as_of": day(91)},
}


@pytest.fixture(scope="module")
def tiny_shop(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("tiny"))
    for table, rows in SHOP_TABLE_ROWS.items():
        add_file(data_dir, table, rows)
    return data_dir


def test_subtotals_count_distinct_users_and_are_separate_from_null_groups(
    spark, tiny_shop
):
    cube_df = PLANS["segment_metrics_cube"](spark, tiny_shop).filter(
        "rollup_level IN (5, 7)"
    )
    assert_same_rows(
        cube_df.select(
            "rollup_level", "country", "active_users", "buyers", "order_count", "arpu"
        ),
        [
            (5, "US", 2, 2, 5, 100.0),
            (5, None, 0, 1, 2, None),
            (7, None, 2, 3, 7, 110.0),
        ],
    )


def test_missing_day_and_first_sale_are_flagged_as_anomalies(spark):
    event_rows = [
        make_event_row(offset, 1, offset, 0, "view", None)
        for offset in range(42)
        if offset != 35
    ]
    orders_df = create_dataframe(
        spark, ORDERS, [(1, 1, day(40), Decimal(7), "completed")]
    )
    anomalies_df = quality.daily_metric_anomalies(
        create_dataframe(spark, EVENTS, event_rows), orders_df
    )
    assert_same_rows(
        anomalies_df,
        [
            (day(35), "active_users", 0.0, 1.0, 0.0),
            (day(40), "order_count", 1.0, 0.0, None),
            (day(40), "gmv", 7.0, 0.0, None),
        ],
    )
