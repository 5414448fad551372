"""Identify the early event types and frequencies that correlate with new user retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions import bitsets
from shopgauge.functions.columns import all_not_null, safe_divide
from shopgauge.functions.joins import skew_safe_join
from shopgauge.operators.common import SIGNUP
from shopgauge.session import materialized


def retention_drivers(
    events: DataFrame,
    start_event: str = SIGNUP,
    early_days: int = 7,
    retained_between: tuple[int, int] = (14, 27),
) -> DataFrame:
    """Compare retention of users with at least ``min_events`` early events of a type to the rest.

    Day 0 is the date of a user's first ``start_event``. Early events fall in the first
    ``early_days`` days. A user is retained if active on any day in ``retained_between``, and is
    excluded until the data covers the last day of that range. Duplicate events count once.

    Returns one row per event type and observed event count. ``correlation`` is the Pearson
    correlation between reaching that count and being retained, or null if either has zero variance.
    """
    if not 0 < early_days <= retained_between[0] <= retained_between[1]:
        raise ValueError("The days that count as retained must follow the early days.")
    valid_events = events.filter(all_not_null("user_id", "event_date"))
    max_date = valid_events.agg(F.max("event_date")).scalar()
    cohort = materialized(
        valid_events.filter(F.col("event_type") == start_event)
        .groupBy("user_id")
        .agg(F.min("event_date").alias("first_day"))
        .filter(F.datediff(max_date, "first_day") >= retained_between[1]),
        "cohort",
    )
    activity = materialized(
        _cohort_activity(valid_events, cohort, early_days, retained_between), "activity"
    )
    retained_users = activity.filter("NOT is_early").select(
        "user_id", F.lit(True).alias("stayed")
    )
    early_activity = activity.filter(F.col("is_early") & all_not_null("event_type"))

    # Window partitions stay small: the distinct per-user counts of a type with n events sum to at
    # most n, so there are fewer than sqrt(2n) of them.
    threshold_window = Window.partitionBy("event_type").orderBy(F.desc("min_events"))
    threshold_counts = (
        skew_safe_join(early_activity, retained_users, ["user_id"])
        .groupBy("event_type", F.col("events").alias("min_events"))
        .agg(F.count("*").alias("users"), F.count("stayed").alias("stayed"))
        .withColumns(
            {name: F.sum(name).over(threshold_window) for name in ("users", "stayed")}
        )
    )

    users, retained = F.col("users"), F.col("stayed")
    total_users, total_retained = (
        F.lit(float(df.count())) for df in (cohort, retained_users)
    )
    denominator = F.sqrt(
        users * (total_users - users) * total_retained * (total_users - total_retained)
    )
    return threshold_counts.select(
        "event_type",
        "min_events",
        "users",
        safe_divide(retained, users).alias("retention_rate"),
        safe_divide(total_retained - retained, total_users - users).alias(
            "other_retention_rate"
        ),
        safe_divide(total_users * retained - total_retained * users, denominator).alias(
            "correlation"
        ),
    )


def _cohort_activity(
    events: DataFrame,
    cohort: DataFrame,
    early_days: int,
    retained_between: tuple[int, int],
) -> DataFrame:
    """Count early ``events`` per user and type, plus one non-early row for each retained user."""
    days_since_start = F.datediff("event_date", "first_day")
    is_early = days_since_start.between(0, early_days - 1)
    keys = ("user_id", "is_early", "event_type")
    return (
        skew_safe_join(events, cohort, ["user_id"], "inner")
        .filter(is_early | days_since_start.between(*retained_between))
        .withColumns(
            {"is_early": is_early, "event_type": F.when(is_early, F.col("event_type"))}
        )
        .groupBy(*keys, bitsets.word("event_id"))
        .agg(bitsets.count("event_id").alias("events"))
        .groupBy(*keys)
        .agg(F.sum("events").alias("events"))
    )
