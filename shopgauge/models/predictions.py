"""Generalised linear models for per-user churn, first purchase and future spend.

To prevent data leakage, models are trained on earlier snapshots whose outcomes are fully observed
by the cutoff. Each model is stored as a table of weights and scored with a native column
expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.models.history import feature, activity_as_of, build_snapshots
from shopgauge.session import cached, checkpoint_dataframe, create_small_dataframe
from shopgauge.sources.stored import load, store

Weights = Mapping[str, float]

INTERCEPT = "intercept"
# The ridge penalty is roughly equivalent to this many examples, so it weakens as the data grows.
PRIOR_EXAMPLES = 5


@dataclass(frozen=True)
class Target:
    """A prediction target and its training configuration.

    ``population``, ``outcome`` and ``offset`` are SQL expressions over a user snapshot.

    Training downweights outliers as under a Cauchy loss: an example's weight halves when its
    outcome is ``outlier_scale`` times the typical value, and keeps falling beyond that. No outcome
    is clipped or dropped, but a mistyped amount cannot dominate the fit.
    """

    name: str
    population: str
    outcome: str
    family: str
    horizon_days: int
    training_days_back: tuple[int, ...]
    features: tuple[str, ...]
    offset: str = "0"
    outlier_scale: float = 200.0

    def __post_init__(self) -> None:
        if min(self.training_days_back) < self.horizon_days:
            raise ValueError("Training outcomes would reach past the cutoff.")

    def training_days(self, cutoff: date) -> list[date]:
        """Return the training snapshot dates for the given ``cutoff``."""
        return [cutoff - timedelta(days_back) for days_back in self.training_days_back]


_ACTIVITY_FEATURES = ("idleness", "month_activity", "recent_activity")

CHURN = Target(
    name="churn",
    population="recent_orders > 0",
    outcome="future_orders = 0",
    family="binomial",
    horizon_days=90,
    training_days_back=(90, 135),
    features=("recency", "loyalty", "recent_loyalty", *_ACTIVITY_FEATURES),
)
FIRST_PURCHASE = Target(
    name="first_purchase",
    population="idle_days < 30 AND orders = 0",
    outcome="future_orders > 0",
    family="binomial",
    horizon_days=30,
    training_days_back=(30, 60, 90),
    features=(*_ACTIVITY_FEATURES, "cart_activity", "has_profile", "account_age"),
)
# The offset makes spend proportional to recent orders, so the largest accounts are extrapolated
# linearly and the features only have to explain the multiplier.
FUTURE_SPEND = Target(
    name="future_spend",
    population="orders > 0",
    outcome="greatest(future_spend, 0)",
    family="poisson",
    horizon_days=90,
    training_days_back=(90, 135),
    features=(
        "lapse",
        "recent_loyalty",
        "bulk_buying",
        "order_value",
        *_ACTIVITY_FEATURES,
    ),
    offset="ln(1 + recent_orders)",
)


def train(
    target: Target, users: DataFrame, activity: DataFrame, cutoff: date
) -> Weights:
    """Fit the target's model on the data available as of ``cutoff``.

    ``activity`` comes from ``history.activity_for_snapshots`` and must cover the target's training
    dates.
    """
    known_activity = activity_as_of(activity, cutoff)
    examples = (
        build_snapshots(
            users, known_activity, target.training_days(cutoff), target.horizon_days
        )
        .filter(target.population)
        .select(
            F.expr(target.outcome).cast("double").alias("label"),
            F.expr(target.offset).cast("double").alias("offset"),
            array_to_vector(F.array(*map(feature, target.features))).alias("features"),
        )
    )
    with cached(checkpoint_dataframe(examples)) as examples:
        return _fit(target, examples)


def _fit(target: Target, examples: DataFrame) -> Weights:
    count, min_label, max_label, label_scale = examples.selectExpr(
        "count(*)", "min(label)", "max(label)", "exp(avg(ln(label)))"
    ).first()
    if min_label == max_label:
        return _constant_model(target, count, max_label or 0.0)
    # The solver's initialisation suits labels near 1 and diverges on monetary amounts, so divide
    # labels by the geometric mean of the positive ones.
    label = F.col("label") / label_scale
    weight = 1 / (1 + (label / F.exp("offset") / target.outlier_scale) ** 2)
    model = GeneralizedLinearRegression(
        family=target.family,
        offsetCol="offset",
        weightCol="weight",
        regParam=PRIOR_EXAMPLES / count,
        tol=1e-3,
    ).fit(examples.withColumns({"label": label, "weight": weight}))
    coefficients = dict(zip(target.features, model.coefficients.tolist()))
    return {INTERCEPT: model.intercept + math.log(label_scale), **coefficients}


def _constant_model(target: Target, count: int, outcome: float) -> Weights:
    """Return an intercept-only model of the smoothed mean, for empty data or constant labels."""
    mean = (outcome * count + 0.5) / (count + 1)
    return {
        INTERCEPT: math.log(mean / (1 - mean) if target.family == "binomial" else mean)
    }


def score(
    target: Target, weights: Weights, users: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Return the snapshot and ``prediction`` for each user in the target population at ``as_of``.

    ``outcome`` is the observed result, limited to the orders available in ``activity``.
    """
    linear_predictor = F.expr(target.offset) + weights[INTERCEPT]
    for name in sorted(weights.keys() - {INTERCEPT}):
        linear_predictor += feature(name) * weights[name]
    prediction = (
        1 / (1 + F.exp(-linear_predictor))
        if target.family == "binomial"
        else F.exp(linear_predictor)
    )
    snapshots = build_snapshots(users, activity, [as_of], target.horizon_days)
    # Round to six decimals to hide noise in the weights from floating-point summation order.
    return snapshots.filter(target.population).withColumns(
        {"outcome": F.expr(target.outcome), "prediction": F.round(prediction, 6)}
    )


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Save a trained model's weights to ``path``."""
    store(
        create_small_dataframe(
            spark, term=list(weights), weight=list(weights.values())
        ),
        path,
    )


def load_weights(spark: SparkSession, path: str) -> Weights:
    """Load the model weights most recently saved to ``path``."""
    return dict(load(spark, path).collect())
