"""Uplift models trained on A/B test data to predict which users benefit most from a variant.

Each variant gets a linear conversion model with baseline weights shared by all users and treatment
interaction weights that give the uplift. The uplift slopes are regularized toward 0, so without
evidence of heterogeneous effects, predictions fall back to the average treatment effect.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.columns import safe_divide
from shopgauge.functions.joins import skew_safe_join
from shopgauge.models.history import (
    RECENT_DAYS,
    feature,
    history_aggregates,
    daily_user_activity,
    with_account_age,
)
from shopgauge.operators.experiments import ARM, UNIT
from shopgauge.session import checkpoint_dataframe

FEATURE_NAMES = (
    "loyalty",
    "order_value",
    "idleness",
    "recent_activity",
    "cart_activity",
    "account_age",
)
FOLDS = 5
# Ridge penalties on the baseline and uplift slopes, expressed as equivalent sample sizes.
BASELINE_PENALTY = 10.0
UPLIFT_PENALTY = 200.0


def _with_features(
    subjects: DataFrame, users: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Add the ``traits`` feature vector, intercept first, as of each row's ``as_of`` date.

    Rows must be distinct and have a ``user_id``. Only events in the overall lookback range are
    read, and each row uses only its own lookback window. Orders have no lookback limit.
    """
    date_bounds = (F.date_sub(F.min("as_of"), RECENT_DAYS - 1), F.max("as_of"))
    start, end = (
        F.lit(day).cast("int")
        for day in subjects.agg(*map(F.unix_date, date_bounds)).first()
    )
    in_range = F.col("event_date").between(
        F.date_from_unix_date(start), F.date_from_unix_date(end)
    )
    activity = daily_user_activity(orders, events.where(in_range)).withColumnRenamed(
        "user_id", "active_user"
    )
    is_relevant = (F.col("day_orders") > 0) | (F.datediff("as_of", "day") < RECENT_DAYS)
    as_of_condition = (F.col("user_id") == F.col("active_user")) & (
        F.col("day") <= F.col("as_of")
    )
    histories = (
        subjects.join(activity, as_of_condition & is_relevant, "left")
        .groupBy(*subjects.columns)
        .agg(*history_aggregates(F.col("as_of")))
    )
    features = F.array(F.lit(1.0), *map(feature, FEATURE_NAMES))
    return with_account_age(histories, users).select(
        *subjects.columns, features.alias("traits")
    )


def build_unit_features(
    units: DataFrame, users: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Return experiment units with their ``fold`` and ``traits`` as of the day before exposure."""
    subjects = units.select(
        *UNIT,
        "variant",
        "is_control",
        "converted",
        F.pmod(F.xxhash64("user_id"), F.lit(FOLDS)).alias("fold"),
        F.date_sub("exposed_on", 1).alias("as_of"),
    )
    return _with_features(checkpoint_dataframe(subjects), users, orders, events).drop(
        "as_of"
    )


def fit_uplift(units: DataFrame) -> DataFrame:
    """Fit ``baseline`` and ``uplift`` weights per variant and ``fold``, using the other folds.

    Spark aggregates units into one small moment matrix per arm and fold; only these go to Python.
    """
    dim = len(FEATURE_NAMES) + 1
    terms = [*(f"traits[{index}]" for index in range(dim)), "int(converted)"]
    products = (f"sum({terms[row]} * {term})" for row in range(dim) for term in terms)
    moments = units.groupBy(*ARM, "is_control", "fold").agg(
        F.expr(f"array({', '.join(products)})").alias("moments")
    )
    penalties = [
        0.0,
        *[BASELINE_PENALTY] * len(FEATURE_NAMES),
        0.0,
        *[UPLIFT_PENALTY] * len(FEATURE_NAMES),
    ]

    # Nested so that it is pickled by value and executors do not need this package installed.
    def fit_experiment(key, pdf):
        import numpy as np
        import pandas as pd

        matrices = np.stack(pdf["moments"]).reshape(-1, dim, dim + 1)
        models = []
        for variant in pdf.loc[~pdf["is_control"], "variant"].unique():
            for fold in pdf["fold"].unique():
                train_mask = pdf["fold"] != fold
                control = matrices[train_mask & pdf["is_control"]].sum(axis=0)
                treated = matrices[train_mask & (pdf["variant"] == variant)].sum(axis=0)
                if control[0, 0] and treated[0, 0]:
                    pooled, gram = control + treated, treated[:, :dim]
                    weights = np.linalg.solve(
                        np.block([[pooled[:, :dim], gram], [gram, gram]])
                        + np.diag(penalties),
                        np.concatenate([pooled[:, dim], treated[:, dim]]),
                    )
                    avg_uplift = pooled[0, :dim] @ weights[dim:] / pooled[0, 0]
                    models.append(
                        (
                            key[0],
                            variant,
                            fold,
                            weights[:dim],
                            weights[dim:],
                            avg_uplift,
                        )
                    )
        return pd.DataFrame(models)

    return moments.groupBy("experiment_id").applyInPandas(
        fit_experiment,
        "experiment_id bigint, variant string, fold bigint, "
        "baseline array<double>, uplift array<double>, average_uplift double",
    )


def _prediction_sql(weights_col: str, lower_bound: int) -> str:
    """Build SQL for the dot product of features and weights, clipped to [``lower_bound``, 1]."""
    dot_product = " + ".join(
        f"traits[{i}] * {weights_col}[{i}]" for i in range(len(FEATURE_NAMES) + 1)
    )
    return f"round(least(greatest({dot_product}, {lower_bound}), 1), 6)"


def uplift_scores(units: DataFrame, models: DataFrame) -> DataFrame:
    """Predict each unit's conversion uplift for every variant of its experiment.

    Predictions are out-of-fold. ``above_average`` flags units whose predicted uplift exceeds the
    average, which a rollout should target first.
    """
    exposures = units.withColumnRenamed("variant", "shown_variant")
    return skew_safe_join(
        exposures, models, ["experiment_id", "fold"], "inner"
    ).selectExpr(
        *ARM,
        "user_id",
        "shown_variant",
        "is_control",
        "converted",
        f"{_prediction_sql('baseline', 0)} AS baseline_rate",
        f"{_prediction_sql('uplift', -1)} AS uplift_score",
        "uplift_score > round(average_uplift, 6) AS above_average",
    )


def rollout_targets(
    models: DataFrame,
    winners: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    as_of: date,
) -> DataFrame:
    """Predict the uplift of the best variant in ``models`` for every account, tested or not.

    The best variant has the highest average uplift among ``winners``; its weights are averaged
    across folds. It is ``recommended`` for users with positive predicted uplift, using data up to
    ``as_of``. If there is no winner, the leading variant is scored but not recommended.
    """
    avg_weights = F.array(
        *(F.avg(F.col("uplift")[index]) for index in range(len(FEATURE_NAMES) + 1))
    )
    best_variant = (
        models.groupBy(*ARM)
        .agg(F.avg("average_uplift").alias("average"), avg_weights.alias("uplift"))
        .join(winners.select(*ARM, F.lit(True).alias("won")), list(ARM), "left")
        .agg(F.max(F.struct("won", "average", *ARM, "uplift")))
    )
    accounts = users.select("user_id", F.lit(as_of).alias("as_of"))
    return (
        _with_features(accounts, users, orders, events)
        .withColumn("best", best_variant.scalar())
        .where(F.col("best").isNotNull())
        .selectExpr(
            "best.experiment_id",
            "best.variant",
            "user_id",
            f"{_prediction_sql('best.uplift', -1)} AS uplift_score",
            "best.won IS TRUE AND uplift_score > 0 AS recommended",
        )
    )


def uplift_check(scores: DataFrame) -> DataFrame:
    """Compare observed and predicted uplift for units scored above and below average.

    Targeting is worthwhile only if the above-average group's uplift is significantly higher than
    the other group's, given the standard errors.
    """

    def conversion_stats(in_arm: Column) -> tuple[Column, Column]:
        rate = F.avg(F.when(in_arm, F.col("converted").cast("int")))
        return rate, safe_divide(rate * (1 - rate), F.count_if(in_arm))

    is_treated = F.col("shown_variant") == F.col("variant")
    treated_rate, treated_variance = conversion_stats(is_treated)
    control_rate, control_variance = conversion_stats(F.col("is_control"))
    return (
        scores.where(is_treated | F.col("is_control"))
        .groupBy(*ARM, "above_average")
        .agg(
            F.count("*").alias("users"),
            F.avg("uplift_score").alias("predicted_uplift"),
            (treated_rate - control_rate).alias("observed_uplift"),
            F.sqrt(treated_variance + control_variance).alias("standard_error"),
        )
    )
