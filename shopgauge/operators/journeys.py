"""User journey analysis: event transitions, paths to purchase and Markov chains.

Events are ordered by timestamp, then event ID. Events with a null user or timestamp are excluded,
and duplicates count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.functions.columns import days_between, safe_divide, sum_or_zero
from shopgauge.functions.walks import with_expected_rewards, state_id
from shopgauge.functions.windows import with_lags, with_leads
from shopgauge.operators.common import EVENT_ORDER, PURCHASE, timeline_events
from shopgauge.operators.sessions import SESSION_GAP
from shopgauge.session import checkpoint_dataframe


def with_next_event_columns(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events and add ``next_<column>`` from the same user's next event."""
    leads = {f"next_{column}": (column, 1) for column in columns}
    return with_leads(events, "user_id", EVENT_ORDER, leads)


def next_event(events: DataFrame) -> DataFrame:
    """Return each event with the user's next event type and the calendar days until it."""
    days_to_next = days_between(
        F.col("event_ts").cast("date"), F.col("next_event_ts").cast("date")
    )
    return with_next_event_columns(
        timeline_events(events, "event_type"), "event_type", "event_ts"
    ).select(
        "user_id",
        "event_id",
        "event_type",
        "next_event_type",
        days_to_next.alias("days_to_next"),
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between event types, with each one's share of the source type's total."""
    transition_counts = (
        with_next_event_columns(
            timeline_events(events, "event_type"), "event_type", "event_id"
        )
        .filter(F.col("next_event_id").isNotNull())
        .groupBy(
            F.col("event_type").alias("previous_event_type"),
            F.col("next_event_type").alias("event_type"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("previous_event_type")
    )
    return transition_counts.withColumn(
        "share", safe_divide("transitions", total_outgoing)
    )


def top_paths_to_purchase(
    events: DataFrame, steps: int = 4, top: int = 50, purchase: str = PURCHASE
) -> DataFrame:
    """Return the ``top`` most common paths of up to ``steps`` events directly before a purchase.

    A path never extends back past the user's previous purchase. Ties are included.
    """
    typed_events = timeline_events(events, "event_type").filter(
        F.col("event_type").isNotNull()
    )
    lags = {f"back_{offset}": ("event_type", offset) for offset in range(1, steps + 1)}

    path_cols = [F.col("event_type")]
    is_in_path = F.lit(True)
    for lag_col in lags:
        is_in_path &= F.col(lag_col) != purchase
        path_cols.insert(0, F.when(is_in_path, F.col(lag_col)))

    path_counts = (
        with_lags(typed_events, "user_id", EVENT_ORDER, lags)
        .filter(F.col("event_type") == purchase)
        .groupBy(F.concat_ws(">", *path_cols).alias("path"))
        .agg(
            F.count("*").alias("purchases"), F.count_distinct("user_id").alias("users")
        )
    )
    # Spark applies the rank limit within each task first, so few paths reach the global ranking.
    ranked_paths = path_counts.withColumn(
        "path_rank", F.rank().over(Window.orderBy(F.desc("purchases")))
    )
    return ranked_paths.filter(F.col("path_rank") <= top).withColumn(
        "path_rank", F.col("path_rank").cast("long")
    )


def build_markov_chain(
    steps: DataFrame, state_cols: Sequence[str], succeeds: Column, goes_on: Column
) -> tuple[DataFrame, DataFrame]:
    """Build a Markov chain from events, with states defined by ``state_cols``.

    Each row of ``steps`` ends in success if ``succeeds`` is true. Otherwise it transitions to the
    state in its ``next_<column>`` values if ``goes_on`` is true, or ends in failure. Returns the
    states (``state_cols``, ``state``, ``event_count``, ``successes``) and their transitions.
    """
    next_state_cols = [f"next_{column}" for column in state_cols]
    outcome = F.when(succeeds, "success").when(goes_on, None).otherwise("failure")
    counts = steps.groupBy(
        *state_cols, *next_state_cols, outcome.alias("ending")
    ).count()
    counts = counts.withColumn("state", state_id(*state_cols))
    total_outgoing = F.sum("count").over(Window.partitionBy("state"))
    counts = checkpoint_dataframe(
        counts.withColumn("share", safe_divide("count", total_outgoing))
    )

    states = counts.groupBy(*state_cols, "state").agg(
        F.sum("count").alias("event_count"),
        sum_or_zero(F.when(F.col("ending") == "success", F.col("count"))).alias(
            "successes"
        ),
    )
    transitions = counts.filter(F.col("ending").isNull()).select(
        "state", state_id(*next_state_cols).alias("next_state"), "share"
    )
    return states, transitions


def journey_purchase_probability(
    events: DataFrame, gap: timedelta = SESSION_GAP, purchase: str = PURCHASE
) -> DataFrame:
    """Estimate the probability of a purchase later in the session, by traffic source and event type.

    Journeys are modelled as a Markov chain with the observed transition probabilities. The result
    also includes ``expected_moves``, the expected number of transitions until purchase or exit.
    """
    state_cols = ("traffic_source", "event_type")
    steps = with_next_event_columns(
        timeline_events(events, *state_cols), *state_cols, "event_ts"
    )
    steps = steps.filter(~F.col("event_type").eqNullSafe(purchase))
    is_same_session = F.col("next_event_ts") <= F.col("event_ts") + F.lit(gap)
    is_conversion = is_same_session & (F.col("next_event_type") == purchase)
    states, transitions = build_markov_chain(
        steps, state_cols, succeeds=is_conversion, goes_on=is_same_session
    )

    rewards = {
        "purchase_probability": safe_divide("successes", "event_count"),
        "expected_moves": F.lit(1.0),
    }
    # The bounds hold mathematically; clamping only removes floating-point error.
    probability = F.least(F.greatest("purchase_probability", F.lit(0.0)), F.lit(1.0))
    return with_expected_rewards(states, transitions, rewards).select(
        *state_cols,
        "event_count",
        probability.alias("purchase_probability"),
        F.greatest("expected_moves", F.lit(1.0)).alias("expected_moves"),
    )
