"""Ordered funnel analysis: step conversion rates and time to convert."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.columns import (
    all_not_null,
    safe_divide,
    seconds_between,
    time_window_start,
)
from shopgauge.functions.joins import skew_safe_join
from shopgauge.functions.ranks import first_rows, with_positions, value_at_position
from shopgauge.operators.common import (
    ADD_TO_CART,
    CHECKOUT,
    EVENT_ORDER,
    PRODUCT_VIEW,
    PURCHASE,
    SIGNUP,
    timeline_events,
    with_profile,
)
from shopgauge.session import checkpoint_dataframe

PURCHASE_STEPS = (PRODUCT_VIEW, ADD_TO_CART, CHECKOUT, PURCHASE)
PURCHASE_WINDOW = timedelta(hours=72)
SPAN_SCHEMA = "user_id bigint, cell timestamp_ntz, first_purchase timestamp_ntz, last_purchase timestamp_ntz"


def steps_reached(
    events: DataFrame,
    steps: Sequence[str] = PURCHASE_STEPS,
    within: timedelta | None = PURCHASE_WINDOW,
    entry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per user and ``step`` reached (1-based), with its ``reached_at`` timestamp.

    A user enters the funnel once, at their earliest event of the first type. Each later step is
    their earliest event of its type strictly after the previous step and, if ``within`` is set, at
    most that long after entry. ``entry`` lists the columns to carry over from the entry event.

    Events are scanned twice: once for entry events and once for all later steps, which are filtered
    to each user's conversion window together. Each later step joins the remaining events to one row
    per user and takes the minimum timestamp, so a user's events are never sorted or collected.
    """

    def filter_events(event_types: Sequence[str], *columns: str) -> DataFrame:
        is_eligible = F.col("event_type").isin(*event_types) & all_not_null(
            "user_id", "event_ts"
        )
        return events.filter(is_eligible).select("user_id", "event_ts", *columns)

    def checkpoint_if_needed(df: DataFrame) -> DataFrame:
        return checkpoint_dataframe(df) if len(steps) > 2 else df

    if entry:
        entry_events = first_rows(
            filter_events(steps[:1], "event_id", *entry), ["user_id"], EVENT_ORDER
        )
    else:
        entry_events = (
            filter_events(steps[:1])
            .groupBy("user_id")
            .agg(F.min("event_ts").alias("event_ts"))
        )
    step_dfs = [
        checkpoint_if_needed(
            entry_events.select(
                "user_id", *entry, F.col("event_ts").alias("reached_at")
            )
        )
    ]

    is_later = is_in_window = F.col("event_ts") > F.col("reached_at")
    if within is not None:
        is_in_window &= F.col("event_ts") <= F.col("reached_at") + F.lit(within)
    window_events = skew_safe_join(
        filter_events(steps[1:], "event_type"), step_dfs[0], ["user_id"], "inner"
    )
    window_events = checkpoint_if_needed(
        window_events.filter(is_in_window).drop("reached_at")
    )
    for event_type in steps[1:]:
        candidates = window_events.filter(F.col("event_type") == event_type)
        if len(step_dfs) > 1:
            previous_step = step_dfs[-1].drop(*entry)
            candidates = skew_safe_join(
                candidates, previous_step, ["user_id"], "inner"
            ).filter(is_later)
        earliest_ts = F.min("event_ts").alias("reached_at")
        step_dfs.append(candidates.groupBy("user_id", *entry).agg(earliest_ts))
    numbered_dfs = (
        df.withColumn("step", F.lit(step)) for step, df in enumerate(step_dfs, 1)
    )
    return reduce(DataFrame.unionByName, numbered_dfs)


def step_times(
    events: DataFrame,
    steps: Sequence[str],
    column_names: Sequence[str],
    within: timedelta | None,
) -> DataFrame:
    """Return ``steps_reached`` and a timestamp column per step for each user in the funnel."""
    timestamp_cols = (
        F.max(F.when(F.col("step") == step, F.col("reached_at"))).alias(name)
        for step, name in enumerate(column_names, 1)
    )
    user_steps = steps_reached(events, steps, within)
    return user_steps.groupBy("user_id").agg(
        F.count("*").alias("steps_reached"), *timestamp_cols
    )


def funnel(
    events: DataFrame,
    steps: Sequence[str] = PURCHASE_STEPS,
    within: timedelta | None = PURCHASE_WINDOW,
) -> DataFrame:
    """Count users per funnel step, with conversion rates from the previous and first steps."""
    step_numbers = range(1, len(steps) + 1)
    step_counts = [
        F.count(F.when(F.col("step") == step, F.col("reached_at")))
        for step in step_numbers
    ]
    rows = (
        F.struct(
            F.lit(step).cast("long").alias("step"),
            F.lit(event_type).alias("event_type"),
            count.alias("users"),
            safe_divide(count, previous_count).alias("rate_from_previous"),
            safe_divide(count, step_counts[0]).alias("rate_from_start"),
        )
        for step, event_type, count, previous_count in zip(
            step_numbers, steps, step_counts, [F.lit(None), *step_counts]
        )
    )
    totals = steps_reached(events, steps, within).agg(F.array(*rows).alias("rows"))
    return totals.select(F.inline("rows"))


def funnel_by_segment(
    events: DataFrame, users: DataFrame, within: timedelta | None = PURCHASE_WINDOW
) -> DataFrame:
    """Compute the purchase funnel by the entry view's traffic source and the user's device."""
    column_names = ("view_users", "cart_users", "checkout_users", "purchase_users")
    user_steps = steps_reached(events, PURCHASE_STEPS, within, entry=["traffic_source"])
    step_counts = (
        F.count(F.when(F.col("step") == step, F.col("reached_at"))).alias(name)
        for step, name in enumerate(column_names, 1)
    )
    return (
        with_profile(user_steps, users, "device")
        .groupBy("traffic_source", "device")
        .agg(*step_counts)
        .withColumn("completion_rate", safe_divide(column_names[-1], column_names[0]))
    )


def funnel_step_durations(
    events: DataFrame,
    steps: Sequence[str] = PURCHASE_STEPS,
    within: timedelta | None = PURCHASE_WINDOW,
) -> DataFrame:
    """Compute the exact p50 and p90 of the seconds taken to reach each step from the previous one."""
    previous_ts = F.lag("reached_at").over(
        Window.partitionBy("user_id").orderBy("step")
    )
    duration_counts = (
        steps_reached(events, steps, within)
        .withColumn("seconds", seconds_between(previous_ts, "reached_at"))
        .filter(F.col("step") > 1)
        .groupBy("step", "seconds")
        .agg(F.count("*").alias("ties"))
    )
    quantiles = (
        value_at_position("seconds", F.col("total") * p / 100)
        .cast("double")
        .alias(f"p{p}_seconds")
        for p in (50, 90)
    )
    event_type = F.element_at(F.lit(list(steps)), F.col("step"))
    return (
        with_positions(checkpoint_dataframe(duration_counts), "step", "seconds")
        .groupBy(
            F.col("step").cast("long").alias("step"), event_type.alias("event_type")
        )
        .agg(F.sum("ties").alias("users"), *quantiles)
    )


def time_to_conversion(
    events: DataFrame, start: str = SIGNUP, goal: str = PURCHASE
) -> DataFrame:
    """Compute seconds from each user's first ``start`` event to the next ``goal`` event, if any."""
    timestamp_cols = ("started_at", "converted_at")
    return step_times(events, (start, goal), timestamp_cols, within=None).select(
        "user_id",
        *timestamp_cols,
        seconds_between(*timestamp_cols).cast("double").alias("seconds_to_convert"),
    )


def viewer_eventual_conversion(
    events: DataFrame, days: int = 7, view: str = PRODUCT_VIEW, purchase: str = PURCHASE
) -> DataFrame:
    """Count each day's viewers who purchase after their first view, within ``days`` and overall.

    Events are pre-aggregated to the first view and the first and last purchase per user and day
    before any window function runs.
    """
    purchased_at = F.when(F.col("event_type") == purchase, F.col("event_ts"))
    user_days = (
        timeline_events(
            events.filter(F.col("event_type").isin(view, purchase)), "event_type"
        )
        .groupBy("user_id", F.col("event_ts").cast("date").alias("view_date"))
        .agg(
            F.min(F.when(F.col("event_type") == view, F.col("event_ts"))).alias(
                "viewed_at"
            ),
            F.min(purchased_at).alias("first_purchase"),
            F.max(purchased_at).alias("last_purchase"),
        )
    )
    descending_window = Window.partitionBy("user_id").orderBy(F.desc("view_date"))
    converted_at = F.coalesce(
        F.when(F.col("last_purchase") > F.col("viewed_at"), F.col("last_purchase")),
        F.min("first_purchase").over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    is_in_window = F.col("converted_at") <= F.col("viewed_at") + F.lit(
        timedelta(days=days)
    )
    return (
        user_days.withColumn("converted_at", converted_at)
        .filter(F.col("viewed_at").isNotNull())
        .groupBy("view_date")
        .agg(
            F.count("*").alias("view_users"),
            F.count_if(is_in_window).alias(f"converted_{days}d_users"),
            F.count("converted_at").alias("converted_users"),
        )
        .withColumn(
            "eventual_conversion_rate", safe_divide("converted_users", "view_users")
        )
    )


def purchase_spans(purchases: DataFrame, within: timedelta) -> DataFrame:
    """Return ``first_purchase`` and ``last_purchase`` per user and time bucket (``cell``).

    Buckets have length ``within``. This is all :func:`with_purchase_after` needs, and the number of
    rows per user is bounded by the time range.
    """
    return purchases.groupBy(
        "user_id", time_window_start("event_ts", within).alias("cell")
    ).agg(
        F.min("event_ts").alias("first_purchase"),
        F.max("event_ts").alias("last_purchase"),
    )


def with_purchase_after(
    df: DataFrame,
    timestamp_col: str,
    spans: DataFrame,
    within: timedelta,
    *,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``converted``: whether the user purchases at most ``within`` after ``timestamp_col``.

    A purchase at exactly that timestamp counts only if ``inclusive`` is set. ``spans`` is a result
    of :func:`purchase_spans`, or a union of several. If any purchase qualifies, so does the last in
    the row's time bucket or the first in the next, so an equi-join with at most one match per row
    replaces a range join.
    """
    stack_expr = "stack(2, cell, last_purchase, NULL, preceding, NULL, first_purchase)"
    candidates = (
        spans.withColumn("preceding", F.col("cell") - F.lit(within))
        .selectExpr("user_id", f"{stack_expr} AS (cell, last_purchase, next_purchase)")
        .groupBy("user_id", "cell")
        .agg(
            F.max("last_purchase").alias("_last"), F.min("next_purchase").alias("_next")
        )
    )
    start_ts = F.col(timestamp_col)
    is_later = F.col("_last") >= start_ts if inclusive else F.col("_last") > start_ts
    converted = F.coalesce(
        is_later | (F.col("_next") <= start_ts + F.lit(within)), F.lit(False)
    )
    bucketed_df = df.withColumn("cell", time_window_start(timestamp_col, within))
    return skew_safe_join(bucketed_df, candidates, ["user_id", "cell"]).select(
        *df.columns, converted.alias("converted")
    )
