"""Retention, cohort revenue and repeat purchase metrics.

Facts are first aggregated to one row per user and day, week or month. This limits skew in later
per-user windows and joins, since even a bot has at most one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.columns import (
    days_between,
    month_start,
    zero_if_null,
    all_not_null,
    safe_divide,
    sum_or_zero,
    week_start,
)
from shopgauge.functions.joins import skew_safe_join
from shopgauge.operators.common import (
    ADD_TO_CART,
    COMPLETED,
    PRODUCT_VIEW,
    PURCHASE,
    SIGNUP,
    daily_buyer_totals,
    completed_orders,
    fully_observed_users,
)


def retention(
    events: DataFrame,
    start_event: str | None = SIGNUP,
    days: Sequence[int] = (1, 7, 14),
) -> DataFrame:
    """Compute day-N retention: the share of each daily cohort active at each offset in ``days``.

    A user's cohort is the date of their first ``start_event``, or first event if that is None.
    Offsets beyond the last date in the data are omitted, since their retention is unknown, not 0.
    """
    is_start_event = (
        F.lit(True) if start_event is None else F.col("event_type") == start_event
    )
    user_days = (
        events.filter(all_not_null("user_id", "event_date"))
        .groupBy("user_id", "event_date")
        .agg(F.bool_or(is_start_event).alias("starts"))
    )
    cohort_date = F.min(F.when(F.col("starts"), F.col("event_date")))
    day_offset = F.datediff("event_date", "cohort_date")
    retained_counts = (
        F.struct(
            F.lit(day).cast("long").alias("day_offset"),
            F.count_if(day_offset == day).alias("retained_users"),
        )
        for day in days
    )
    # Keep users with a null cohort until the last date in the data has been computed.
    cohorts = (
        user_days.withColumn(
            "cohort_date", cohort_date.over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date")
        .agg(
            F.count_if(day_offset == 0).alias("cohort_size"),
            F.array(*retained_counts).alias("offsets"),
            F.max("event_date").alias("last_day"),
        )
        .withColumn("last_day", F.max("last_day").over(Window.partitionBy()))
    )
    return (
        cohorts.select("*", F.inline("offsets"))
        .filter(F.col("day_offset") <= F.datediff("last_day", "cohort_date"))
        .select("cohort_date", "day_offset", "cohort_size", "retained_users")
        .withColumn("retention_rate", safe_divide("retained_users", "cohort_size"))
    )


def signup_cohort_retention(
    users: DataFrame, events: DataFrame, by: str = "device"
) -> DataFrame:
    """Build the weekly account retention triangle, by signup week and a profile attribute.

    Activity dated before an account's signup is ignored.
    """
    dated_users = users.filter(all_not_null("signup_date"))
    cohort_users = dated_users.withColumn("cohort_week", week_start("signup_date"))
    cohort_sizes = cohort_users.groupBy("cohort_week", by).agg(
        F.count("*").alias("cohort_size")
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("long")
    active_counts = (
        events.filter(all_not_null("user_id", "event_date"))
        .groupBy("user_id", week_start("event_date").alias("week"))
        .agg(F.max("event_date").alias("last_seen"))
        .join(cohort_users, "user_id")
        .filter(F.col("last_seen") >= F.col("signup_date"))
        .groupBy("cohort_week", by, week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    return (
        skew_safe_join(active_counts, cohort_sizes, ["cohort_week", by])
        .select("cohort_week", by, "week_offset", "cohort_size", "active_users")
        .withColumn("retention_rate", safe_divide("active_users", "cohort_size"))
    )


def signup_activation(users: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Count each week's new accounts that view, add to cart and buy in their first ``days`` days.

    Steps are counted independently. Only accounts whose full period falls within the date range of
    received events are included, so the oldest and newest do not appear inactive.
    """
    steps = {
        "view_users": PRODUCT_VIEW,
        "cart_users": ADD_TO_CART,
        "purchase_users": PURCHASE,
    }
    user_days = (
        events.filter(
            all_not_null("user_id", "event_date")
            & F.col("event_type").isin(*steps.values())
        )
        .groupBy("user_id", "event_date")
        .agg(
            *(
                F.bool_or(F.col("event_type") == event_type).alias(name)
                for name, event_type in steps.items()
            )
        )
    )
    in_period = F.datediff("event_date", "signup_date").between(0, days - 1)
    return (
        fully_observed_users(
            users, events.select(F.col("received_ts").cast("date")), days
        )
        .join(user_days, "user_id", "left")
        .groupBy("user_id", week_start("signup_date").alias("cohort_week"))
        .agg(*(F.bool_or(in_period & F.col(name)).alias(name) for name in steps))
        .groupBy("cohort_week")
        .agg(
            F.count("*").alias("cohort_size"),
            *(F.count_if(name).alias(name) for name in steps),
        )
        .withColumn("activation_rate", safe_divide("purchase_users", "cohort_size"))
    )


def _buyer_months(orders: DataFrame, completed: str) -> DataFrame:
    return (
        completed_orders(orders, completed)
        .filter(all_not_null("user_id", "order_date"))
        .groupBy("user_id", month_start("order_date").alias("month"))
        .agg(sum_or_zero("amount").alias("spend"))
    )


def cohort_revenue(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Compute monthly buyers, GMV and cumulative GMV per user for each first-purchase cohort."""
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    buyer_months = _buyer_months(orders, completed).withColumn(
        "cohort_month", first_month
    )
    month_offset = F.months_between("month", "cohort_month").cast("long")
    monthly_totals = buyer_months.groupBy(
        "cohort_month", month_offset.alias("month_offset")
    ).agg(F.count("*").alias("buyers"), sum_or_zero("spend").alias("gmv"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cohort_size = F.first("buyers").over(cohort_window)
    return monthly_totals.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "buyers",
        "gmv",
        safe_divide(F.sum("gmv").over(cohort_window), cohort_size).alias(
            "cumulative_gmv_per_user"
        ),
    )


def monthly_revenue_bridge(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Split each month's GMV change into new, resurrected, expansion, contraction and churned GMV.

    Only known buyers count. The components sum to ``gmv`` minus the previous calendar month's.
    """
    stack_sql = "stack(2, month, spend, NULL, add_months(month, 1), NULL, spend)"
    current_spend = F.col("now")
    previous_spend = F.col("before")
    is_first_month = (
        F.row_number().over(Window.partitionBy("user_id").orderBy("month_start")) == 1
    )
    components = {
        "new_gmv": F.col("is_first"),
        "resurrected_gmv": previous_spend.isNull() & ~F.col("is_first"),
        "expansion_gmv": current_spend > previous_spend,
        "contraction_gmv": current_spend < previous_spend,
        "churned_gmv": current_spend.isNull(),
    }
    change = zero_if_null(current_spend) - zero_if_null(previous_spend)
    bridge = (
        _buyer_months(orders, completed)
        .repartition("user_id")
        .selectExpr("user_id", f"{stack_sql} AS (month_start, now, before)")
        .groupBy("user_id", "month_start")
        .agg(F.max(current_spend).alias("now"), F.max(previous_spend).alias("before"))
        .withColumn("is_first", is_first_month)
        .groupBy("month_start")
        .agg(
            sum_or_zero(current_spend).alias("gmv"),
            *(
                sum_or_zero(F.when(condition, change)).alias(name)
                for name, condition in components.items()
            ),
        )
    )
    # Drop the last row: it is the month after the data ends, where every buyer appears churned.
    is_last_row = F.lead("month_start").over(Window.orderBy("month_start")).isNull()
    return (
        bridge.withColumn("has_ended", is_last_row)
        .filter(~F.col("has_ended"))
        .drop("has_ended")
    )


def new_customers(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Count new and returning buyers per day."""
    first_order_date = F.min("order_date").over(Window.partitionBy("user_id"))
    return (
        daily_buyer_totals(orders, completed)
        .withColumn("is_new", F.col("order_date") == first_order_date)
        .groupBy("order_date")
        .agg(
            F.count_if(F.col("is_new")).alias("new_buyers"),
            F.count_if(~F.col("is_new")).alias("returning_buyers"),
        )
    )


def order_progression(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Compute buyer count, mean days since the previous order and mean spend by nth order day.

    ``continuation_rate`` is the share who order again on a later day. It plateaus once buying is
    habitual, which indicates up to which order a retention offer is worthwhile.
    """
    user_window = Window.partitionBy("user_id").orderBy("order_date")
    order_days = daily_buyer_totals(orders, completed).select(
        F.row_number().over(user_window).cast("long").alias("order_day"),
        F.datediff("order_date", F.lag("order_date").over(user_window)).alias(
            "gap_days"
        ),
        F.lead("order_date").over(user_window).alias("next_day"),
        "spend",
    )
    return order_days.groupBy("order_day").agg(
        F.count("*").alias("buyers"),
        F.avg("gap_days").alias("mean_gap_days"),
        safe_divide(F.sum("spend"), F.count("*")).alias("spend_per_buyer"),
        safe_divide(F.count("next_day"), F.count("*")).alias("continuation_rate"),
    )


def _buyer_milestones(orders: DataFrame, completed: str) -> DataFrame:
    """Return each buyer's first, second and last date with a completed order."""
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("order_date")
    )
    return (
        daily_buyer_totals(orders, completed)
        .withColumn("number", row_number)
        .groupBy("user_id")
        .agg(
            F.min("order_date").alias("first_day"),
            F.min(F.when(F.col("number") == 2, F.col("order_date"))).alias(
                "second_day"
            ),
            F.max("order_date").alias("last_day"),
        )
    )


def repeat_purchase_by_cohort(
    orders: DataFrame, days: Sequence[int] = (30, 60, 90), completed: str = COMPLETED
) -> DataFrame:
    """Compute the share of each month's new buyers who order on a later day within ``days`` days.

    Only buyers observed for the full period are included, so unlike the overall repeat rate, this
    does not rise just because the history grows.
    """
    repeated_in_period = F.datediff("second_day", "first_day") <= F.col("within_days")
    daily_cohorts = (
        _buyer_milestones(orders, completed)
        .withColumn("within_days", F.explode(F.lit(list(days)).cast("array<long>")))
        .groupBy("first_day", "within_days")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if(repeated_in_period).alias("repeats"),
            F.max("last_day").alias("last_day"),
        )
    )
    return (
        daily_cohorts.withColumn(
            "last_day", F.max("last_day").over(Window.partitionBy("within_days"))
        )
        .filter(F.datediff("last_day", "first_day") >= F.col("within_days"))
        .groupBy(month_start("first_day").alias("cohort_month"), "within_days")
        .agg(F.sum("buyers").alias("buyers"), F.sum("repeats").alias("repeat_buyers"))
        .withColumn("repeat_rate", safe_divide("repeat_buyers", "buyers"))
    )


def second_order_survival(orders: DataFrame, completed: str = COMPLETED) -> DataFrame:
    """Compute the Kaplan-Meier curve of days between a buyer's first and second order dates.

    Buyers who have not returned are right-censored at the last date in the data. Excluding them or
    treating them as churned would bias the curve against recent buyers.
    """
    # One row per duration, or per first order date if censored: small enough for a global window.
    buyer_counts = (
        _buyer_milestones(orders, completed)
        .groupBy(
            days_between("first_day", "second_day").alias("waited"),
            F.when(F.col("second_day").isNull(), F.col("first_day")).alias(
                "waiting_since"
            ),
        )
        .agg(
            F.count("second_day").alias("repeat_buyers"),
            F.count_if(F.col("second_day").isNull()).alias("censored"),
            F.max("last_day").alias("last_day"),
        )
    )
    censored_duration = days_between(
        "waiting_since", F.max("last_day").over(Window.partitionBy())
    )
    durations = (
        buyer_counts.withColumn(
            "duration_days", F.coalesce("waited", censored_duration)
        )
        .groupBy("duration_days")
        .agg(
            F.sum("repeat_buyers").alias("repeat_buyers"),
            F.sum("censored").alias("censored"),
        )
    )
    risk_set_exits = F.col("repeat_buyers") + F.col("censored")
    at_risk = F.sum(risk_set_exits).over(Window.orderBy(F.desc("duration_days")))
    hazard = safe_divide("repeat_buyers", "at_risk")
    survival = F.product(1 - hazard).over(Window.orderBy("duration_days"))
    return durations.select(
        "duration_days", at_risk.alias("at_risk"), "repeat_buyers", "censored"
    ).withColumn("survival", survival)
