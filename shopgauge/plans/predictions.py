"""Predictions as of a cutoff date, reported alongside actual outcomes.

A plan that trains a model saves it to ``output`` and scores with the saved copy. Pass that
directory as ``model`` in a later run to score without retraining.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopgauge.models import clusters, forecast, predictions
from shopgauge.models.history import activity_for_snapshots
from shopgauge.plans.presentation import format_report
from shopgauge.session import checkpoint_dataframe, materialized, new_scratch_dir
from shopgauge.sources.tables import EVENTS, ORDERS, USERS


def _run_prediction(
    target: predictions.Target,
    spark: SparkSession,
    source: str,
    cutoff: date,
    output: str | None,
    model: str | None,
) -> DataFrame:
    users, orders, events = (
        table.read(spark, source) for table in (USERS, ORDERS, EVENTS)
    )
    model_path = (
        f"{model or output or new_scratch_dir(spark, 'model')}/{target.name}_model"
    )
    if model is None:
        # Scan the fact tables once for both training and scoring.
        snapshot_dates = [*target.training_days(cutoff), cutoff]
        activity = materialized(
            activity_for_snapshots(orders, events, snapshot_dates), "user-days"
        )
        predictions.save_weights(
            spark, predictions.train(target, users, activity, cutoff), model_path
        )
    else:
        activity = activity_for_snapshots(orders, events, [cutoff])
    weights = predictions.load_weights(spark, model_path)
    return format_report(predictions.score(target, weights, users, activity, cutoff))


def churn_prediction(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = date(2024, 7, 2),
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict each recent buyer's probability of completing no order in the next 90 days."""
    return _run_prediction(
        predictions.CHURN, spark, source, cutoff, output, model
    ).selectExpr(
        "user_id",
        "recency_days",
        "outcome AS churned",
        "prediction AS churn_probability",
    )


def first_purchase_propensity(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = date(2024, 8, 31),
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict each active non-buyer's probability of completing a first order within 30 days."""
    return _run_prediction(
        predictions.FIRST_PURCHASE, spark, source, cutoff, output, model
    ).selectExpr(
        "user_id",
        "idle_days",
        "outcome AS converted",
        "prediction AS purchase_probability",
    )


def customer_value_prediction(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = date(2024, 7, 2),
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict each buyer's spend on completed orders over the next 90 days."""
    return _run_prediction(
        predictions.FUTURE_SPEND, spark, source, cutoff, output, model
    ).selectExpr(
        "user_id", "recent_spend", "future_spend", "prediction AS predicted_spend"
    )


def customer_clusters(
    spark: SparkSession,
    source: str,
    *,
    k: int = 5,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM)."""
    rfm_features = checkpoint_dataframe(
        clusters.compute_rfm_features(ORDERS.read(spark, source))
    )
    model_path = f"{model or output or new_scratch_dir(spark, 'model')}/segmentation"
    if model is None:
        clusters.fit_segmentation(rfm_features, k).save(spark, model_path)
    return format_report(
        clusters.Segmentation.load(spark, model_path).assign(rfm_features)
    )


def gmv_forecast(
    spark: SparkSession,
    source: str,
    *,
    cutoff: date = date(2024, 9, 2),
    half_life_days: float = forecast.HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast daily GMV per country for the next four weeks, alongside actuals."""
    orders = ORDERS.read(spark, source)
    users = USERS.read(spark, source)
    return format_report(
        forecast.gmv_forecast(orders, users, cutoff, half_life_days=half_life_days)
    )
