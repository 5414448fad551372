"""Test that models beat simple baselines on held-out data and do not leak post-cutoff data."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopgauge.models import clusters, uplift
from shopgauge.models.forecast import gmv_forecast
from shopgauge.models.history import activity_for_snapshots
from shopgauge.models.predictions import FUTURE_SPEND, train
from shopgauge.plans import predictions
from shopgauge.sources.tables import EVENTS, ORDERS, USERS
from tests.support import (
    add_file,
    assert_same_rows,
    data_folder,
    create_dataframe,
    collect_rows,
    run_sql,
    table_rows,
)

USER_FEATURES_SQL = """
WITH sales AS (
    SELECT user_id, DATE '{cutoff}' - order_date AS age, amount
    FROM shop_orders WHERE status = 'completed'
),
bought AS (
    SELECT user_id, min(age) FILTER (age >= 0) AS recency,
           bool_or(age BETWEEN -{horizon} AND -1) AS buys,
           coalesce(sum(amount) FILTER (age BETWEEN 0 AND 89), 0)::DOUBLE AS recent,
           coalesce(sum(amount) FILTER (age BETWEEN -{horizon} AND -1), 0)::DOUBLE AS future
    FROM sales GROUP BY ALL
),
seen AS (
    SELECT user_id, DATE '{cutoff}' - max(event_date) AS idle
    FROM shop_events WHERE event_date <= DATE '{cutoff}' GROUP BY ALL
)
SELECT user_id, {columns} FROM bought FULL JOIN seen USING (user_id)
WHERE user_id IS NOT NULL AND {population}
"""
MODEL_REFERENCE_SPECS = {
    "churn_prediction": (90, "recency, NOT buys", "recency < 90"),
    "first_purchase_propensity": (
        30,
        "idle, buys IS TRUE",
        "idle < 30 AND recency IS NULL",
    ),
    "customer_value_prediction": (90, "recent, future", "recency IS NOT NULL"),
}


def assert_features_match_sql(
    result, name: str, data_dir: str, cutoff: date
) -> pd.DataFrame:
    """Assert that all columns except the last (the prediction) match the reference SQL."""
    horizon, columns, population = MODEL_REFERENCE_SPECS[name]
    sql = USER_FEATURES_SQL.format(
        cutoff=cutoff, horizon=horizon, columns=columns, population=population
    )
    table = result.toArrow()
    assert_same_rows(
        [row[:-1] for row in collect_rows(table)], collect_rows(run_sql(sql, data_dir))
    )
    scores_pdf = table.to_pandas()
    assert (scores_pdf.iloc[:, -1] >= 0).all()
    return scores_pdf


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def test_churn_beats_recency_baseline_and_saved_model_reproduces_scores(
    spark, tmp_path, monkeypatch
):
    data_dir = data_folder("sf0.1")
    cutoff = date(2024, 7, 2)
    result = predictions.churn_prediction(spark, data_dir, output=str(tmp_path))
    scores_pdf = assert_features_match_sql(result, "churn_prediction", data_dir, cutoff)
    baseline_auc = compute_roc_auc(scores_pdf.recency_days, scores_pdf.churned)
    assert (
        compute_roc_auc(scores_pdf.churn_probability, scores_pdf.churned)
        > baseline_auc + 0.05
    )
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        scores_pdf.churned.mean(), abs=0.05
    )

    monkeypatch.delattr("shopgauge.models.predictions.train")
    rescored_df = predictions.churn_prediction(spark, data_dir, model=str(tmp_path))
    original_scores = zip(scores_pdf.user_id, scores_pdf.churn_probability)
    assert_same_rows(
        rescored_df.select("user_id", "churn_probability"), original_scores
    )


def test_first_purchase_propensity_beats_idle_days_baseline(spark):
    data_dir = data_folder("sf0.1")
    result = predictions.first_purchase_propensity(spark, data_dir)
    scores_pdf = assert_features_match_sql(
        result, "first_purchase_propensity", data_dir, date(2024, 8, 31)
    )
    baseline_auc = compute_roc_auc(-scores_pdf.idle_days, scores_pdf.converted)
    assert (
        compute_roc_auc(scores_pdf.purchase_probability, scores_pdf.converted)
        > baseline_auc
    )
    assert scores_pdf.purchase_probability.mean() == pytest.approx(
        scores_pdf.converted.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    "bulk_account", [False, True], ids=["as it is", "a third by one account"]
)
def test_spend_model_beats_recent_spend_baseline(spark, tmp_path, bulk_account):
    data_dir = data_folder("sf0.1")
    if bulk_account:
        orders = table_rows(data_dir, ORDERS)
        add_file(
            tmp_path, ORDERS, orders + [(-row[0], 1, *row[2:]) for row in orders[::2]]
        )
        for table in (USERS, EVENTS):
            (tmp_path / f"{table.name}.parquet").symlink_to(table.path(data_dir))
        data_dir = str(tmp_path)
    result = predictions.customer_value_prediction(spark, data_dir)
    scores_pdf = assert_features_match_sql(
        result, "customer_value_prediction", data_dir, date(2024, 7, 2)
    )

    def sum_top_decile_spend(rank_column: str) -> float:
        return scores_pdf.nlargest(
            len(scores_pdf) // 10 + 1, rank_column
        ).future_spend.sum()

    assert sum_top_decile_spend("predicted_spend") > sum_top_decile_spend(
        "recent_spend"
    )
    assert scores_pdf.predicted_spend.sum() == pytest.approx(
        scores_pdf.future_spend.sum(), rel=0.15
    )


def test_spend_model_is_robust_to_single_outlier_amount(spark):
    data_dir = data_folder("sf0.01")
    cutoff = date(2024, 7, 2)
    users, orders, events = (
        table.read(spark, data_dir) for table in (USERS, ORDERS, EVENTS)
    )
    buyer_df = orders.where("status = 'completed' AND order_date < '2024-01-01'").agg(
        F.max("user_id")
    )
    outlier_df = create_dataframe(
        spark, ORDERS, [(-1, buyer_df.first()[0], cutoff, Decimal(10**12), "completed")]
    )
    snapshot_dates = FUTURE_SPEND.training_days(cutoff)
    clean_model, outlier_model = (
        train(
            FUTURE_SPEND,
            users,
            activity_for_snapshots(training_orders, events, snapshot_dates),
            cutoff,
        )
        for training_orders in (orders, orders.union(outlier_df))
    )
    assert outlier_model == pytest.approx(clean_model, abs=0.1)


@pytest.mark.parametrize("name", [*MODEL_REFERENCE_SPECS, "gmv_forecast"])
def test_rows_after_cutoff_do_not_change_predictions(spark, tmp_path, name):
    data_dir = data_folder("sf0.01")
    cutoff = date(2024, 7, 15)
    for table, date_index in ((USERS, 1), (ORDERS, 2), (EVENTS, 2)):
        rows = table_rows(data_dir, table)
        # The forecast trains on orders only; the users table just maps each order to a country.
        if (name, table) != ("gmv_forecast", USERS):
            rows = [
                row for row in rows if row[date_index] and row[date_index] <= cutoff
            ]
        # Late-arriving events (dated by the cutoff but received after it) must not affect
        # predictions either, except where event dates define the scoring population.
        if table is EVENTS and name != "first_purchase_propensity":
            rows = [row for row in rows if row[6].date() <= cutoff]
        add_file(tmp_path, table, rows[::-1])

    def collect_predictions(source_dir: str) -> list[tuple]:
        result = getattr(predictions, name)(spark, source_dir, cutoff=cutoff)
        return collect_rows(result.select(*result.columns[:2], result.columns[-1]))

    assert_same_rows(collect_predictions(str(tmp_path)), collect_predictions(data_dir))


@pytest.mark.parametrize(
    "cutoff", [date(2024, 3, 1), date(2024, 4, 2), date(2024, 6, 5)], ids=str
)
@pytest.mark.parametrize("name", MODEL_REFERENCE_SPECS)
def test_models_predict_with_little_or_no_history(spark, awkward_shop, name, cutoff):
    result = getattr(predictions, name)(spark, awkward_shop, cutoff=cutoff)
    assert_features_match_sql(result, name, awkward_shop, cutoff)


def test_cluster_inertia_is_close_to_best_local_kmeans_run(spark):
    clusters_pdf = (
        predictions.customer_clusters(spark, data_folder("sf0.1")).toArrow().to_pandas()
    )
    points = np.log1p(
        clusters_pdf[list(clusters.RFM_FEATURES)].clip(lower=0).to_numpy()
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    best_inertia = np.inf
    for seed in range(15):
        initial_centroids = np.random.default_rng(seed).choice(points, 5)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(50):
            labels = compute_squared_distances(labels).argmin(axis=1)
        best_inertia = min(
            best_inertia, compute_squared_distances(labels).min(axis=1).sum()
        )

    labels = clusters_pdf.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.98
    assert (
        compute_squared_distances(labels)[np.arange(len(labels)), labels].sum()
        <= 1.05 * best_inertia
    )


def test_clustering_handles_few_distinct_buyers_and_assigns_new_customers(
    spark, tmp_path
):
    amounts = [Decimal(-5), None, Decimal(900), Decimal(900)]
    orders = [
        (n, n, date(2024, 1, 1), amount, "completed")
        for n, amount in enumerate(amounts)
    ]
    add_file(tmp_path, ORDERS, orders)
    result = predictions.customer_clusters(spark, str(tmp_path), output=str(tmp_path))
    expected = [
        (0, 0, 1, -5.0, 0),
        (1, 0, 1, 0.0, 0),
        (2, 0, 1, 900.0, 1),
        (3, 0, 1, 900.0, 1),
    ]
    assert_same_rows(result, expected)

    new_customer_df = spark.sql(
        "SELECT 9 AS recency_days, 9 AS order_count, 700 AS total_spend"
    )
    saved_model = clusters.Segmentation.load(spark, f"{tmp_path}/segmentation")
    assert saved_model.assign(new_customer_df).first().cluster_id == 1


def test_forecast_beats_seasonal_naive_baseline(spark):
    data_dir = data_folder("sf0.1")
    cutoff = date(2024, 9, 2)
    country_by_user = {row[0]: row[2] for row in table_rows(data_dir, USERS)}
    sales = defaultdict(float)
    for _, user_id, day, amount, status in table_rows(data_dir, ORDERS):
        if status == "completed" and day is not None:
            sales[country_by_user.get(user_id), day] += float(amount or 0)
    training_countries = {country for country, day in sales if day <= cutoff}
    forecast_dates = [cutoff + timedelta(offset) for offset in range(1, 29)]

    forecast_rows = collect_rows(predictions.gmv_forecast(spark, data_dir))
    expected = [
        (country, day, sales[country, day])
        for country in training_countries
        for day in forecast_dates
    ]
    assert_same_rows([row[:3] for row in forecast_rows], expected)
    baseline_error = sum(
        abs(actual - sales[country, cutoff - timedelta((cutoff - day).days % 7)])
        for country, day, actual, _ in forecast_rows
    )
    assert min(row[3] for row in forecast_rows) >= 0
    assert all(forecast > 0 for *_, actual, forecast in forecast_rows if actual > 0)
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in forecast_rows)
        < 0.85 * baseline_error
    )


def test_forecast_captures_weekly_seasonality_from_short_history(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(49)]
    orders = [
        (n, None, day, Decimal(day.weekday()), "completed")
        for n, day in enumerate(days)
    ]
    forecast_rows = gmv_forecast(
        create_dataframe(spark, ORDERS, orders),
        create_dataframe(spark, USERS, []),
        days[20],
    ).collect()
    assert len(forecast_rows) == 28
    assert all(
        row.forecast_gmv == pytest.approx(float(row.actual_gmv))
        for row in forecast_rows
    )


@pytest.mark.parametrize(
    "step", [1.0, 1.5], ids=["steady growth", "one country steps up"]
)
def test_forecast_beats_seasonal_naive_baseline_on_low_noise_sales(spark, step):
    rng = np.random.default_rng(0)
    cutoff = date(2024, 9, 2)
    day_offsets = np.arange(-300, 29)
    promo_factor = np.where((day_offsets > -60) & (day_offsets < -52), 1.6, 1)
    signal = (
        1e6
        * 1.001**day_offsets
        * np.array([1, 0.9, 0.9, 0.95, 1, 1.3, 1.4])[day_offsets % 7]
        * promo_factor
    )
    sales = signal * rng.normal(1, 0.01, (3, len(day_offsets)))
    sales[0, day_offsets > -10] *= step

    users = create_dataframe(
        spark, USERS, [(user_id, None, str(user_id)) for user_id in range(3)]
    )
    orders = [
        (
            0,
            user_id,
            cutoff + timedelta(int(day_offsets[day_index])),
            Decimal(int(amount)),
            "completed",
        )
        for (user_id, day_index), amount in np.ndenumerate(sales)
    ]
    forecast_rows = gmv_forecast(
        create_dataframe(spark, ORDERS, orders), users, cutoff
    ).collect()
    baseline_forecast = np.tile(sales[:, -35:-28], 4)
    forecast_error = sum(
        abs(row.forecast_gmv - float(row.actual_gmv)) for row in forecast_rows
    )
    assert forecast_error < 0.7 * abs(sales[:, -28:] - baseline_forecast).sum()


def test_uplift_recovers_synthetic_treatment_effect_on_held_out_users(spark):
    # The variant raises conversion by 20 percentage points, but only for users whose first
    # feature ("keen") is 1.
    units_df = (
        spark.range(40_000, numPartitions=4)
        .selectExpr("1L AS experiment_id", "id AS user_id", "id % 5 AS fold")
        .withColumn("is_control", F.expr("user_id % 2 = 0"))
        .withColumn("variant", F.expr("if(is_control, 'control', 'new')"))
        .withColumn("keen", (F.rand(1) < 0.5).cast("double"))
        .withColumn(
            "traits",
            F.array(F.lit(1.0), "keen", *(F.rand(n * 99) for n in range(1, 6))),
        )
        .withColumn(
            "converted", F.expr("rand(1000) < 0.1 + if(is_control, 0, 0.2 * keen)")
        )
    )
    scores_df = uplift.uplift_scores(units_df, uplift.fit_uplift(units_df))
    groups = {
        row.above_average: row for row in uplift.uplift_check(scores_df).collect()
    }
    for above_average, effect in ((True, 0.2), (False, 0.0)):
        assert groups[above_average].observed_uplift == pytest.approx(effect, abs=0.02)
        assert groups[above_average].predicted_uplift == pytest.approx(effect, abs=0.03)


@pytest.mark.parametrize(
    ("won", "expected"),
    [
        (["loyal", "flat"], [("loyal", 1, 0.1, True), ("loyal", 2, -0.1, False)]),
        (["flat"], [("flat", 1, 0.01, True), ("flat", 2, 0.01, True)]),
        ([], [("loyal", 1, 0.1, False), ("loyal", 2, -0.1, False)]),
    ],
)
def test_rollout_targets_users_with_positive_uplift_for_best_winning_variant(
    spark, won, expected
):
    # For the "loyal" variant, uplift = -0.1 + 0.4 * loyalty, where loyalty is 0.5 at three orders.
    zero_weights = [0.0] * (len(uplift.FEATURE_NAMES) - 1)
    folds = [
        ("loyal", -0.1, 0.3, 0.05),
        ("loyal", -0.1, 0.5, 0.03),
        ("flat", 0.01, 0.0, 0.01),
    ]
    models_df = spark.createDataFrame(
        [
            (1, variant, [intercept, slope, *zero_weights], avg_uplift)
            for variant, intercept, slope, avg_uplift in folds
        ],
        "experiment_id bigint, variant string, uplift array<double>, average_uplift double",
    )
    cutoff = date(2024, 1, 1)
    orders = [(n, 1, cutoff, Decimal(5), "completed") for n in range(3)]
    orders.append((3, 2, cutoff + timedelta(1), Decimal(5), "completed"))
    tables = (USERS, [(1,), (2,)]), (ORDERS, orders), (EVENTS, [])
    winners = (
        "experiment_id bigint, variant string",
        [(1, variant) for variant in won],
    )
    input_dfs = (create_dataframe(spark, *table) for table in (winners, *tables))
    assert_same_rows(
        uplift.rollout_targets(models_df, *input_dfs, cutoff).drop("experiment_id"),
        expected,
    )
