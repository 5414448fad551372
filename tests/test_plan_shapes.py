"""Test the physical plan properties that determine whether queries scale on a cluster."""

from __future__ import annotations

import inspect
import re
from datetime import date, timedelta

import pytest

from shopgauge.plans.catalog import all_plans
from shopgauge.session import settings
from shopgauge.sources.stored import VersionedTable
from shopgauge.sources.tables import EVENTS, ORDERS, USERS
from shopgauge.streaming.batches import lookback_filter
from tests.support import data_folder, collect_rows

PLANS = all_plans()
READ_ONLY_PLAN_NAMES = [
    n for n, plan in PLANS.items() if "output" not in inspect.signature(plan).parameters
]
# Simulate cluster scale: disable automatic broadcast joins and lower AQE size thresholds to 2 KB.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}


def final_plan(result) -> str:
    result.toArrow()
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def capture_executed_plans(spark, name: str, data_dir: str) -> str:
    """Return the final physical plans of a result and all its checkpointed intermediates."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: captured_dfs.append(df) or original_checkpoint(df),
        )
        captured_dfs.append(PLANS[name](spark, data_dir))
    return "\n".join(map(final_plan, captured_dfs))


@pytest.fixture(scope="module")
def burst_shop(spark, tmp_path_factory) -> str:
    """Write skewed data: one user has a third of all orders and events, on one day and source."""
    data_dir = str(tmp_path_factory.mktemp("burst"))
    base_df = spark.range(300_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 4999) AS user_id",
        "date_add('2024-01-01', if(id % 3 = 0, 0, int(id % 199))) AS day",
    )
    timestamp_expr = (
        "CAST(day AS timestamp_ntz) + make_dt_interval(0, 0, 0, id % 86399)"
    )
    event_type_expr = "elt(int(id % 5) + 1, 'signup', 'view_product', 'add_to_cart', 'checkout', 'purchase')"
    amount_expr = "CAST(id % 500 AS decimal(18,2))"
    tables = {
        USERS: spark.range(4999).selectExpr("id", "DATE '2024-01-01'", "'US'", "'tv'"),
        ORDERS: base_df.selectExpr("*", amount_expr, "'completed'"),
        EVENTS: base_df.selectExpr(
            "*",
            event_type_expr,
            "'ads'",
            timestamp_expr,
            timestamp_expr,
            "string(user_id)",
        ),
    }
    for table, df in tables.items():
        column_names = [column.split()[0] for column in table.schema.split(", ")]
        df.toDF(*column_names).write.parquet(table.path(data_dir))
    return data_dir


@pytest.mark.parametrize("name", READ_ONLY_PLAN_NAMES)
def test_plan_has_no_cartesian_product_broadcast_or_python_udf(spark, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = PLANS[name](spark, data_folder("sf0.001"))
        plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|Broadcast|EvalPython", plan)


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        ("users_in_country", "EqualTo(country,US)"),
        ("daily_gmv", "EqualTo(status,completed)"),
        ("first_purchase_event", "EqualTo(event_type,purchase)"),
        ("daily_active_users", "ReadSchema: struct<user_id:bigint,event_date:date>"),
        ("top_spenders_by_source", "3, Partial"),
        ("top_paths_to_purchase", "50, Partial"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(spark, name, wanted):
    assert wanted in final_plan(PLANS[name](spark, data_folder("sf0.1")))


def test_lookback_filter_prunes_versioned_table_scan(spark, tmp_path):
    def create_events(hours_expr: str):
        timestamp_expr = f"TIMESTAMP_NTZ '2000-01-01' + make_dt_interval(0, int({hours_expr})) AS event_ts"
        return spark.range(200_000, numPartitions=2).selectExpr(timestamp_expr)

    table = VersionedTable(
        spark, str(tmp_path), "event_ts timestamp_ntz", dated_by="event_ts"
    )
    table.seed(create_events("id * 7 % 200000"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        recent_df = table.read(
            where=lookback_filter(create_events("199999"), timedelta(days=1))
        )
        assert len(recent_df.collect()) == 32
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 200_000 / 4


@pytest.mark.parametrize(
    "name", ["source_conversion", "daily_conversion", "source_performance"]
)
def test_distinct_counts_avoid_expand_operator(spark, name):
    assert "Expand" not in final_plan(PLANS[name](spark, data_folder("sf0.001")))


@pytest.mark.parametrize("name", ["event_gaps", "order_gaps", "next_event"])
def test_hot_key_is_sliced_in_single_shuffle(spark, burst_shop, name):
    plan = final_plan(PLANS[name](spark, burst_shop))
    (shuffle,) = re.findall(r"Exchange \w+partitioning\(.*", plan)
    assert "_slice" in shuffle
    assert plan.count(" Sort [") == 1


def test_only_hot_key_sessions_are_reshuffled(spark, burst_shop):
    unsliced_branch, sliced_branch = final_plan(
        PLANS["sessions"](spark, burst_shop)
    ).split("FileScan")[:2]
    assert (
        "LeftAnti" in unsliced_branch
        and unsliced_branch.count("Exchange hashpartitioning") == 1
    )
    assert (
        "Inner" in sliced_branch
        and sliced_branch.count("Exchange hashpartitioning") == 2
    )


@pytest.mark.parametrize(
    ("name", "joins"),
    [
        ("orders_with_users", 1),
        ("approx_order_value_percentiles", 1),
        ("last_touch_order_attribution", 1),
        ("time_to_conversion", 1),
        ("funnel", 3),
        ("funnel_by_segment", 3),
    ],
)
def test_row_level_fact_joins_use_skew_join_optimization(
    spark, burst_shop, name, joins
):
    with settings(spark, CLUSTER_CONF):
        assert (
            capture_executed_plans(spark, name, burst_shop).count("Join(skew=true)")
            == joins
        )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("funnel", 2),
        ("funnel_by_segment", 2),
        ("funnel_step_durations", 2),
        ("approx_source_overlap", 1),
    ],
)
def test_reused_subplan_is_scanned_once(spark, burst_shop, name, scans):
    with settings(spark, CLUSTER_CONF):
        plans = capture_executed_plans(spark, name, burst_shop)
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*(event_ts|traffic_source)", plans))
        == scans
    )


def test_attribution_aggregates_by_user_and_day_before_windows(spark, burst_shop):
    window_input_plan = capture_executed_plans(
        spark, "linear_attribution", burst_shop
    ).rpartition("Window [")[2]
    assert (
        re.search(r"keys=\[(.*?)\]", re.sub(r"#\d+L?", "", window_input_plan))[1]
        == "user_id, day"
    )


def test_date_range_and_custom_status_filters_are_pushed_down(spark):
    options = {
        "since": date(2024, 3, 1),
        "until": date(2024, 3, 2),
        "completed": "cancelled",
    }
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result = PLANS["daily_arpu"](spark, data_folder("sf0.1"), **options)
        pushed_filters = "".join(
            re.findall(r"PushedFilters: \[.*?\]", final_plan(result))
        )
    assert "EqualTo(status,cancelled)" in pushed_filters
    assert (
        "GreaterThanOrEqual(event_date,2024-03-01), LessThanOrEqual(event_date"
        in pushed_filters
    )
    assert result.count() == 2


@pytest.mark.parametrize(
    ("names", "order"),
    [
        ("users_by_country users_by_device", "-user_count"),
        ("user_order_totals users_above_spend high_value_profiles", "-total_amount"),
        ("avg_order_by_device", "-average_amount"),
        ("purchases_by_source", "-purchase_count"),
        ("source_conversion source_performance", "-purchase_conversion_rate"),
        ("device_performance", "-total_gmv"),
        ("high_value_users", "-total_spend"),
        ("first_order latest_order order_gaps first_purchase_event", "user_id"),
        ("order_sequence cumulative_spend", "user_id order_date"),
        ("event_gaps", "user_id event_date"),
        ("top_spenders_by_source", "traffic_source spending_rank"),
        ("cumulative_gmv gmv_moving_average daily_gmv daily_aov", "order_date"),
        (
            "daily_active_users daily_purchase_users daily_conversion daily_arpu",
            "event_date",
        ),
    ],
)
def test_reports_are_sorted(spark, awkward_shop, tiny_slices, names, order):
    for name in names.split():
        keys = collect_rows(
            PLANS[name](spark, awkward_shop).toArrow().select(order.lstrip("-").split())
        )
        null_safe_keys = [[(value is not None, value) for value in key] for key in keys]
        assert null_safe_keys == sorted(
            null_safe_keys, reverse=order.startswith("-")
        ), name
