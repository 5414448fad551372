"""Test operators against hand-computed results, with each input row covering a specific rule."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shopgauge.operators import (
    attribution,
    cohorts,
    customers,
    engagement,
    funnels,
    journeys,
    revenue,
    sequences,
)
from shopgauge.operators.sessions import sessions
from shopgauge.plans.presentation import format_report
from shopgauge.sources.tables import EVENTS, ORDERS, USERS
from tests.support import assert_same_rows, create_dataframe


def jan(day: int) -> date:
    return date(2024, 1, day)


def at(minutes: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=minutes)


def assert_report_rows(result_df, columns: str, expected: list[tuple]) -> None:
    assert_same_rows(format_report(result_df).select(*columns.split()), expected)


def create_events_df(spark, *event_specs: tuple[int, float, str]):
    """Create an events DataFrame from (user_id, minute_offset, event_type) tuples."""
    rows = [
        (
            event_id,
            user_id,
            at(minute_offset).date(),
            event_type,
            "ads",
            at(minute_offset),
            at(minute_offset),
        )
        for event_id, (user_id, minute_offset, event_type) in enumerate(event_specs)
    ]
    return create_dataframe(spark, EVENTS, rows)


@pytest.fixture(scope="module")
def users(spark):
    rows = [
        (1, jan(1), "US", "mobile"),
        (2, jan(1), "US", "desktop"),
        (3, jan(2), "DE", "mobile"),
        (4, jan(3), "us", None),
        (5, jan(5), None, "tablet"),
    ]
    return create_dataframe(spark, USERS, rows)


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (101, 1, jan(1), Decimal(120), "completed"),
        (102, 1, jan(1), Decimal(80), "completed"),
        (103, 1, jan(4), Decimal(50), "cancelled"),
        (104, 2, jan(2), Decimal(100), "completed"),
        (105, 2, jan(10), None, "completed"),
        (106, 3, jan(10), Decimal(300), "completed"),
        (107, 9, jan(2), Decimal(250), "completed"),
        (108, 4, jan(3), Decimal(40), "cancelled"),
    ]
    return create_dataframe(spark, ORDERS, rows)


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (1, 1, jan(1), "view_product", "ads", at(1)),
        (2, 1, jan(1), "purchase", "ads", at(2)),
        (3, 1, jan(1), "purchase", "ads", at(3)),
        (4, 2, jan(1), "purchase", "ads", at(4)),
        (5, 2, jan(2), "purchase", "email", at(1500)),
        (6, 3, jan(3), "view", "ads", at(3000)),
        (7, 3, jan(3), "view_product", "ads", at(3001)),
        (8, 4, jan(3), "view_product", None, at(3002)),
    ]
    return create_dataframe(spark, EVENTS, rows)


def test_country_filter_is_case_sensitive(users):
    assert_report_rows(customers.users_in_country(users), "user_id", [(1,), (2,)])
    assert_report_rows(customers.users_in_country(users, "us"), "user_id", [(4,)])


def test_spend_thresholds_differ_at_the_boundary(users, orders):
    assert_report_rows(
        customers.users_above_spend(orders), "user_id", [(1,), (3,), (9,)]
    )
    assert_report_rows(
        customers.high_value_profiles(users, orders),
        "user_id country",
        [(3, "DE"), (9, None)],
    )
    assert_report_rows(
        customers.high_value_users(orders, users), "user_id", [(1,), (3,), (9,)]
    )


def test_null_amounts_are_excluded_from_mean_but_counted_in_aov(users, orders):
    averages_df = revenue.avg_order_by_device(users, orders)
    assert_report_rows(
        averages_df,
        "device average_amount",
        [("mobile", 137.5), ("desktop", 100.0), (None, 40.0)],
    )
    device_metrics_df = revenue.device_performance(orders, users)
    assert_report_rows(
        device_metrics_df,
        "device aov",
        [("mobile", 500 / 3), ("desktop", 50.0), (None, 250.0)],
    )


def test_conversion_may_exceed_one_and_is_null_without_viewers(events):
    assert_report_rows(
        engagement.source_conversion(events),
        "traffic_source view_users purchase_users purchase_conversion_rate",
        [("ads", 1, 2, 2.0), ("email", 0, 1, None), (None, 0, 0, None)],
    )
    assert_report_rows(
        engagement.daily_conversion(events),
        "event_date purchase_conversion_rate",
        [(jan(1), 2.0), (jan(2), None), (jan(3), 0.0)],
    )


def test_cumulative_spend_by_day_and_by_order(orders):
    user_orders_df = orders.filter("user_id = 1")
    columns = "order_id spend_to_date"
    by_day_df = sequences.cumulative_spend(user_orders_df)
    assert_report_rows(by_day_df, columns, [(101, 200.0), (102, 200.0), (103, 250.0)])
    by_order_df = sequences.cumulative_spend_by_order(user_orders_df)
    assert_report_rows(by_order_df, columns, [(101, 120.0), (102, 200.0), (103, 250.0)])


def test_moving_average_by_rows_and_by_calendar(orders):
    by_rows_df = revenue.gmv_moving_average(orders)
    assert_report_rows(
        by_rows_df, "gmv_7day_moving_avg", [(200.0,), (275.0,), (850 / 3,)]
    )
    by_calendar_df = revenue.gmv_calendar_average(orders)
    assert by_calendar_df.count() == 10
    assert_report_rows(
        by_calendar_df.filter("order_date = '2024-01-10'"),
        "gmv_moving_avg",
        [(300 / 7,)],
    )


def test_daily_arpu_includes_only_dates_with_events(events, orders):
    assert_report_rows(
        revenue.daily_arpu(events, orders),
        "event_date dau daily_gmv arpu",
        [(jan(1), 2, 200.0, 100.0), (jan(2), 1, 350.0, 350.0), (jan(3), 2, 0.0, 0.0)],
    )


def test_daily_gmv_accepts_custom_order_status(orders):
    cancelled_gmv_df = revenue.daily_gmv(orders, "cancelled")
    assert_report_rows(
        cancelled_gmv_df, "order_date gmv", [(jan(3), 40.0), (jan(4), 50.0)]
    )


def test_null_user_ids_count_as_one_non_repeat_buyer(spark, orders):
    assert_report_rows(
        customers.repeat_purchase_rate(orders), "repeat_purchase_rate", [(0.5,)]
    )
    guest_orders_df = create_dataframe(
        spark, ORDERS, [(n, None, jan(1), Decimal(1), "completed") for n in (1, 2)]
    )
    assert_report_rows(
        customers.repeat_purchase_rate(orders.union(guest_orders_df)),
        "repeat_purchase_rate",
        [(0.4,)],
    )


def test_spend_is_counted_per_event_unless_attributed(orders, events):
    columns = "traffic_source user_id total_amount spending_rank"
    null_source_row = (None, 9, 250.0, 1)
    assert_report_rows(
        attribution.top_spenders_by_source(orders, events, k=1),
        columns,
        [
            null_source_row,
            ("ads", 1, 600.0, 1),
            ("ads", 3, 600.0, 1),
            ("email", 2, 100.0, 1),
        ],
    )
    common_rows = [null_source_row, ("ads", 3, 300.0, 1), ("ads", 1, 200.0, 2)]
    first_touch_df = attribution.attributed_top_spenders(orders, events)
    assert_report_rows(first_touch_df, columns, [*common_rows, ("ads", 2, 100.0, 3)])
    last_touch_df = attribution.attributed_top_spenders(orders, events, touch="last")
    assert_report_rows(last_touch_df, columns, [*common_rows, ("email", 2, 100.0, 1)])
    with pytest.raises(ValueError, match="first"):
        attribution.attributed_top_spenders(orders, events, touch="middle")


def test_funnel_steps_are_strictly_ordered_and_time_limit_is_inclusive(spark):
    events_df = create_events_df(
        spark,
        *[(1, 0, "a"), (1, 1, "b"), (1, 60, "a")],
        *[(2, 0, "a"), (2, 0, "b"), (2, 5, "a")],
        *[(3, 0, "a"), (3, 1, "b"), (3, 61, "a")],
        (4, 0, "b"),
    )
    assert_report_rows(
        funnels.funnel(events_df, ["a", "b", "a", "c"], timedelta(hours=1)),
        "step users rate_from_previous",
        [(1, 3, None), (2, 2, 2 / 3), (3, 1, 0.5), (4, 0, 0.0)],
    )
    assert_report_rows(
        funnels.funnel(events_df, ["a", "b", "a"], None),
        "step users",
        [(1, 3), (2, 2), (3, 2)],
    )


def test_gap_equal_to_timeout_does_not_split_session(spark):
    events_df = create_events_df(
        spark, (1, 0, "view"), (1, 30, "purchase"), (1, 60.001, "view")
    )
    assert_report_rows(
        sessions(events_df.union(events_df)),
        "session_start session_end event_count purchase_count",
        [(at(0), at(30), 2, 1), (at(60.001), at(60.001), 1, 0)],
    )


def test_paths_stop_at_the_previous_purchase(spark):
    event_types = ["a", "b", "c", "purchase", "", "purchase", "purchase"]
    events_df = create_events_df(
        spark,
        *((1, minute, event_type) for minute, event_type in enumerate(event_types)),
    )
    paths_df = journeys.top_paths_to_purchase(events_df, steps=2, top=1)
    assert_report_rows(
        paths_df, "path", [("b>c>purchase",), (">purchase",), ("purchase",)]
    )


def test_retention_includes_zero_counts_and_excludes_future_offsets(events):
    assert_report_rows(
        cohorts.retention(events, start_event=None, days=(1, 2, 3)),
        "cohort_date day_offset cohort_size retained_users",
        [(jan(1), 1, 2, 1), (jan(1), 2, 2, 0)],
    )


EXPERIMENT_UNITS_SCHEMA = (
    "experiment_id bigint, variant string, is_control boolean, converted boolean, "
    "revenue decimal(18,2), prior_spend decimal(18,2)"
)
