"""Test journey patterns, retention drivers and lookalikes against brute force and known results."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product, takewhile

import numpy as np
import pytest

from shopgauge.functions import neighbours
from shopgauge.models.lookalikes import lookalike_audience
from shopgauge.operators import patterns
from shopgauge.operators.early_habits import retention_drivers
from shopgauge.operators.patterns import frequent_journey_patterns
from shopgauge.plans import customers
from shopgauge.session import materialized, settings
from shopgauge.sources.tables import EVENTS, ORDERS
from tests.support import (
    assert_same_rows,
    data_folder,
    create_dataframe,
    collect_rows,
    run_sql,
    count_shuffled_rows,
    use_tiny_slices,
)

DAY = date(2024, 5, 1)

COORDINATES_SQL = """
SELECT user_id, feature, if(feature IS NULL, 0, ln(1 + count(DISTINCT event_id))) AS coordinate
FROM (SELECT *, unnest(['t' || event_type, 's' || traffic_source]) AS feature FROM shop_events)
WHERE user_id IS NOT NULL
GROUP BY user_id, feature
"""
SEEDS_SQL = """
SELECT user_id FROM shop_orders
WHERE status = 'completed' AND user_id IS NOT NULL
GROUP BY user_id HAVING sum(amount) >= 200
"""


def contains_subsequence(session: list, pattern: tuple) -> bool:
    pre_purchase_steps = takewhile(lambda event_type: event_type != "purchase", session)
    return all(step in pre_purchase_steps for step in pattern)


@pytest.mark.parametrize("sliced", [False, True])
def test_patterns_match_brute_force_for_short_and_long_sessions(
    spark, monkeypatch, sliced
):
    if sliced:
        use_tiny_slices(monkeypatch)
    rng = random.Random(4)
    sessions = [
        rng.choices([*"aabbcd", None, "purchase"], k=rng.randint(1, 7))
        for _ in range(94)
    ]
    # Long sessions with key steps at bitmask word boundaries, far apart or after the purchase.
    sessions += [[*"a" * 63, "e", "d", *"a" * 62, "c", *"a" * 200, "e"]] * 2
    sessions += [["e", *"b" * 150, "purchase", *"a" * 150, "f"]] * 2 + [["f"], [None]]
    events, event_ts = [], datetime(2024, 5, 1)
    for session_index, session in enumerate(sessions):
        event_ts += timedelta(microseconds=1)
        for event_type in session:
            event_ts += timedelta(minutes=30)
            events.append(
                (len(events), session_index // 30, DAY, event_type, None, event_ts)
            )

    baseline_conversion = sum("purchase" in session for session in sessions) / len(
        sessions
    )
    expected = []
    for pattern in (
        p for length in (1, 2, 3, 4) for p in product("abcdef", repeat=length)
    ):
        match_counts = Counter(
            "purchase" in session
            for session in sessions
            if contains_subsequence(session, pattern)
        )
        if match_counts.total() >= 2:
            steps = (*pattern, None, None, None)[:4]
            lift = match_counts[True] / match_counts.total() / baseline_conversion
            expected.append((*steps, match_counts.total(), match_counts[True], lift))
    assert ("e", "d", "c", "e", 2, 0, 0.0) in expected
    events_df = create_dataframe(spark, EVENTS, events + events[::5])
    assert_same_rows(
        frequent_journey_patterns(events_df, min_share=0.02, max_steps=4), expected
    )


def one_session_per_user(sessions: list[list]) -> list[tuple]:
    steps = (
        (user_id, event_type)
        for user_id, session in enumerate(sessions)
        for event_type in session
    )
    return [
        (
            event_id,
            user_id,
            DAY,
            event_type,
            None,
            datetime(2024, 5, 1) + timedelta(seconds=event_id),
        )
        for event_id, (user_id, event_type) in enumerate(steps)
    ]


def test_short_session_patterns_are_aggregated_before_shuffle(spark, monkeypatch):
    shuffled_row_counts = []

    def measure_and_materialize(rows, purpose):
        shuffled_row_counts.append(count_shuffled_rows(rows))
        return materialized(rows, purpose)

    monkeypatch.setattr(patterns, "materialized", measure_and_materialize)
    rng = random.Random(5)
    events = one_session_per_user([rng.choices("abcd", k=12) for _ in range(300)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            frequent_journey_patterns(
                create_dataframe(spark, EVENTS, events), max_steps=3
            ).count()
            == 84
        )
    assert len(events) <= sum(shuffled_row_counts) < 1.5 * len(events)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_patterns_handle_edge_case_rows_and_bitmask_word_boundaries(
    spark, broadcast_limit
):
    sessions = [["", *[None] * (length - 2), "z"] for length in (63, 64, 65)]
    sessions += [[*session, "purchase", "y"] for session in sessions]
    sessions += [[None] * 70, ["purchase", *"y" * 70]]
    events = one_session_per_user(sessions)
    sessionless_events = [
        (-1, None, DAY, "x", None, datetime(2024, 5, 1)),
        (-2, 0, DAY, "x", None, None),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_same_rows(
            frequent_journey_patterns(
                create_dataframe(spark, EVENTS, (events + sessionless_events) * 2),
                max_steps=2,
            ),
            [("", None, 6, 3, 1.0), ("z", None, 6, 3, 1.0), ("", "z", 6, 3, 1.0)],
        )
        assert frequent_journey_patterns(
            create_dataframe(spark, EVENTS, sessionless_events), max_steps=2
        ).isEmpty()


def test_excludes_infrequent_patterns_despite_bucket_collisions(spark, monkeypatch):
    monkeypatch.setattr(patterns, "_BUCKETS", 1)
    events = create_dataframe(
        spark, EVENTS, one_session_per_user([["x", "a", "b"], ["a", "y", "b"]])
    )
    actual = frequent_journey_patterns(events, min_share=1, max_steps=2)
    assert_same_rows(
        actual.select("step_1", "step_2"), [("a", None), ("b", None), ("a", "b")]
    )


def test_supports_long_patterns(spark):
    events = create_dataframe(
        spark, EVENTS, one_session_per_user([["a"] * 12, ["a"] * 9])
    )
    actual = frequent_journey_patterns(events, max_steps=10)
    assert_same_rows(actual.select("step_10", "sessions"), [(None, 2)] * 9 + [("a", 1)])


def test_correlates_early_event_counts_with_retention(spark):
    actions = [(user_id, 0, "signup") for user_id in (1, 2, 3, 4)] + [
        (5, 1, "signup"),
        (5, 1, "search"),
    ]
    actions += [(1, 0, "search"), (1, 6, "search"), (2, 6, "search"), (2, 7, "search")]
    actions += [
        (3, -1, "search"),
        (1, 27, None),
        (2, 14, "view"),
        (3, 13, "view"),
        (4, 0, None),
    ]
    events = [
        (n, user_id, DAY + timedelta(day_offset), event_type)
        for n, (user_id, day_offset, event_type) in enumerate(actions)
    ]
    assert_same_rows(
        retention_drivers(create_dataframe(spark, EVENTS, events * 2)),
        [
            ("signup", 1, 4, 0.5, None, None),
            ("search", 1, 2, 1.0, 0.0, 1.0),
            ("search", 2, 1, 1.0, 1 / 3, 1 / math.sqrt(3)),
        ],
    )


def test_lookalikes_return_all_candidates_when_fewer_than_k(spark):
    actions = [
        (1, "a", None),
        (2, "a", None),
        (3, None, None),
        (4, None, "a"),
        (None, "a", None),
    ]
    events = [
        (n, user_id, DAY, event_type, source)
        for n, (user_id, event_type, source) in enumerate(actions)
    ]
    spend = {1: "200", 2: "199.99", 9: "500", None: "500"}
    orders = [
        (n, user_id, DAY, Decimal(spend[user_id]), "completed")
        for n, user_id in enumerate(spend)
    ]
    orders = create_dataframe(spark, ORDERS, orders)
    assert_same_rows(
        lookalike_audience(
            create_dataframe(spark, EVENTS, events + events[:1]), orders
        ),
        [(1, 1, 2, 0.0), (1, 2, 3, math.log(2)), (1, 3, 4, math.sqrt(2) * math.log(2))],
    )
    assert lookalike_audience(
        create_dataframe(spark, EVENTS, events[:1]), orders
    ).isEmpty()


def test_lookalikes_approximate_exact_nearest_neighbours(spark):
    folder = data_folder("sf0.1")
    features = run_sql(COORDINATES_SQL, folder).to_pandas()
    features = features.pivot(
        index="user_id", columns="feature", values="coordinate"
    ).fillna(0)
    is_seed = features.index.isin(run_sql(SEEDS_SQL, folder)["user_id"].to_pylist())
    seeds = features[is_seed]
    candidates = features[~is_seed]
    squared_distances = -2 * seeds.to_numpy() @ candidates.to_numpy().T
    squared_distances += (seeds**2).sum(axis=1).to_numpy()[:, None] + (
        candidates**2
    ).sum(axis=1).to_numpy()
    nearest_distances = np.sqrt(
        np.partition(squared_distances, range(5), axis=1)[:, :5].clip(min=0)
    ).ravel()

    actual = customers.lookalike_audience(spark, folder).toPandas()
    actual = actual.sort_values(["seed_user_id", "match_rank"])
    assert [*zip(actual.seed_user_id, actual.match_rank)] == [
        *product(seeds.index, range(1, 6))
    ]
    assert not actual.duplicated(["seed_user_id", "user_id"]).any()
    differences = (
        seeds.loc[actual.seed_user_id].to_numpy()
        - candidates.loc[actual.user_id].to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(differences, axis=1), atol=1e-9
    )
    assert np.mean(actual.distance <= 1.1 * nearest_distances + 1e-6) >= 0.98


def test_lookalikes_do_not_depend_on_tiles_or_partitions(
    spark, sample_shop, monkeypatch
):
    baseline = collect_rows(customers.lookalike_audience(spark, sample_shop))
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_batch_conf):
        assert sorted(
            collect_rows(customers.lookalike_audience(spark, sample_shop))
        ) == sorted(baseline)
    monkeypatch.setattr(neighbours, "TILE_ROWS", 40)
    monkeypatch.setattr(neighbours, "STRIDE", 16)
    tiled = customers.lookalike_audience(spark, sample_shop).drop("user_id")
    assert_same_rows(
        tiled, [(seed, rank, distance) for seed, rank, _, distance in baseline]
    )
