"""Forecast daily gross merchandise value (GMV) by country."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.columns import zero_if_null, safe_divide
from shopgauge.operators.revenue import country_gmv
from shopgauge.session import checkpoint_dataframe, create_small_dataframe

HALF_LIFE_DAYS = 56
# The trend is damped over roughly this many days, both before and after the cutoff.
TREND_DAYS = 365
# Ridge penalty on growth, equivalent to one zero-growth observation 84 days from the rest.
TREND_PENALTY = 84**2
# A day's weight halves when its residual is this multiple of the median absolute residual.
CAUCHY_LOSS_SCALE = 3.0
FIT_ITERATIONS = 20
# Measured in daily standard deviations; equals about 2.5 standard errors of a weekly median.
SHARE_SHIFT_THRESHOLD = 1.2


def gmv_forecast(
    orders: DataFrame,
    users: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return daily ``forecast_gmv`` and ``actual_gmv`` after ``cutoff``, per country seen by then.

    The forecast is the shop-wide baseline times the country's share. Most countries have too few
    sales to estimate weekly seasonality or a trend, so both are fitted on shop-wide daily totals.
    All days through the cutoff are used, with weights that halve every ``half_life_days``. Outliers
    such as promotions, outages or a single huge order are downweighted further.
    """
    orders_in_range = orders.filter(
        F.col("order_date") <= cutoff + timedelta(horizon_days)
    )
    day = F.datediff("order_date", F.lit(cutoff)).alias("day")
    sales = checkpoint_dataframe(
        country_gmv(orders_in_range, users, "order_date").select("country", day, "gmv")
    )
    past_sales = sales.filter("day <= 0").withColumn("gmv", F.greatest("gmv", F.lit(0)))

    totals = (
        past_sales.groupBy("day")
        .agg(F.sum("gmv").cast("double").alias("gmv"))
        .toArrow()
    )
    days = np.arange(
        totals["day"].to_numpy().min(initial=0), horizon_days + 1, dtype=np.int32
    )
    history = np.zeros(len(days) - horizon_days)
    history[totals["day"].to_numpy() - days[0]] = totals["gmv"].to_numpy()
    baseline, weights = _fit_seasonal_trend(days, history, half_life_days)
    calendar = create_small_dataframe(
        orders.sparkSession, day=days, course=baseline, weight=weights
    )

    forecast = _estimate_country_shares(past_sales.join(calendar, "day")).select(
        "*", F.posexplode(F.lit(baseline[days > 0].tolist())).alias("index", "course")
    )
    actuals = sales.toDF("seller", "day", "gmv")
    join_condition = F.col("country").eqNullSafe(F.col("seller")) & (
        F.col("day") == F.col("index") + 1
    )
    return forecast.join(actuals.filter("day > 0"), join_condition, "left").select(
        "country",
        F.date_add(F.lit(cutoff), F.col("index") + 1).alias("forecast_date"),
        zero_if_null("gmv").alias("actual_gmv"),
        F.greatest(F.col("share") * F.col("course"), F.lit(0.0)).alias("forecast_gmv"),
    )


def _fit_seasonal_trend(
    days: np.ndarray, history: np.ndarray, half_life: float
) -> tuple[np.ndarray, np.ndarray]:
    """A level per weekday times steady growth on all ``days``, and a weight for each of them.

    The fit starts from medians and minimises a Cauchy loss by reweighted least squares.
    """
    is_past, weekday = days <= 0, days % 7
    damped_time = TREND_DAYS * np.tanh(days / TREND_DAYS)
    decay = 2.0 ** (days[is_past] / half_life)
    design = np.column_stack(
        [weekday[is_past, None] == np.arange(7), damped_time[is_past]]
    )
    # A weekday with no observations is initialised to the overall median and stays there.
    levels = np.array(
        [
            _weighted_median(history, decay * mask if mask.any() else decay)
            for mask in design.T[:7]
        ]
    )
    growth = 0.0
    prior = np.diag([1e-9] * 7 + [TREND_PENALTY])
    for _ in range(FIT_ITERATIONS):
        fitted = (levels[weekday] * np.exp(growth * damped_time))[is_past]
        # Approximates the log ratio, but is also defined for days with no sales.
        residuals = (
            2 * (history - fitted) / np.maximum(history + fitted, np.finfo(float).tiny)
        )
        residual_scale = max(_weighted_median(np.abs(residuals), decay), 1e-9)
        weights = decay / (1 + (residuals / (CAUCHY_LOSS_SCALE * residual_scale)) ** 2)
        gradient = design.T @ (weights * residuals) - prior[-1] * growth
        step = np.linalg.solve((design.T * weights) @ design + prior, gradient)
        levels = levels * np.exp(step[:7])
        growth = growth + step[7]
    baseline = levels[weekday] * np.exp(growth * damped_time)
    # Weight days by expected GMV, since busier days are more informative about country shares.
    share_weights = baseline * np.pad(weights, (0, len(days) - len(history)))
    return baseline, share_weights / (share_weights.sum() or 1)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[
        order[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    ]


def _estimate_country_shares(past_sales: DataFrame) -> DataFrame:
    """Estimate each country's baseline ``share``: a weighted mean, adjusted for level shifts.

    Missing days count as zero sales. For a country with sparse sales, the variance is too high for
    a week without sales to be a significant shift, so its mean is used unchanged.
    """
    daily_share = zero_if_null(safe_divide("gmv", "course"))
    last_week = F.collect_list(F.when(F.col("day") > -7, daily_share))
    week_median = zero_if_null(F.get(F.sort_array(last_week, asc=False), 3))
    mean = F.sum(F.col("weight") * daily_share)
    variance = F.greatest(F.sum(F.col("weight") * daily_share**2) - mean**2, F.lit(0.0))
    shift = week_median - mean
    shrinkage = safe_divide(SHARE_SHIFT_THRESHOLD**2 * variance, shift**2)
    share = mean + F.when(
        (shrinkage < 1) & (F.min("day") <= -7), shift * (1 - shrinkage)
    ).otherwise(0)
    return past_sales.groupBy("country").agg(share.alias("share"))
