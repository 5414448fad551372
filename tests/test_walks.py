"""Test random-walk metrics against reference Markov chains built and solved in Python."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise, zip_longest

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopgauge.functions import walks
from shopgauge.functions.walks import with_expected_rewards
from shopgauge.operators.attribution import markov_attribution
from shopgauge.operators.journeys import journey_purchase_probability
from shopgauge.sources.tables import EVENTS
from tests.support import assert_same_rows, data_folder, create_dataframe, table_rows


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_shop, tiny_slices):
    return awkward_shop if request.param == "awkward" else data_folder("sf0.01")


def load_user_timelines(data_dir) -> list[list[tuple]]:
    """Return each user's (timestamp, source, event type) tuples in chronological order."""
    events = {
        (user_id, event_ts, event_id): (source, event_type)
        for event_id, user_id, _, event_type, source, event_ts, *_ in table_rows(
            data_dir, EVENTS
        )
        if user_id is not None and event_ts is not None
    }
    keys_by_user = groupby(sorted(events), key=lambda key: key[0])
    return [
        [(key[1], *events[key]) for key in event_keys] for _, event_keys in keys_by_user
    ]


def solve_absorbing_chain(transitions: Counter, removed_states=()) -> dict:
    """Return each state's probability of absorption in True and expected steps to absorption."""
    state_index = {
        state: n for n, state in enumerate({state for state, _ in transitions})
    }
    outgoing_counts = Counter(state for state, _ in transitions.elements())
    coefficients = np.eye(len(state_index))
    rhs = np.array([[0.0, 1.0]] * len(state_index))
    for (state, next_state), count in transitions.items():
        if next_state is True:
            rhs[state_index[state], 0] += count / outgoing_counts[state]
        elif next_state is not False and next_state not in removed_states:
            coefficients[state_index[state], state_index[next_state]] -= (
                count / outgoing_counts[state]
            )
    return dict(zip(state_index, np.linalg.solve(coefficients, rhs).tolist()))


def test_purchase_probability(spark, folder):
    transitions = Counter()
    for timeline in load_user_timelines(folder):
        for (event_ts, *state), next_event in zip_longest(timeline, timeline[1:]):
            if state[1] == "purchase":
                continue
            if next_event is None or next_event[0] - event_ts > timedelta(minutes=30):
                transitions[tuple(state), False] += 1
            else:
                transitions[
                    tuple(state), next_event[2] == "purchase" or next_event[1:]
                ] += 1
    counts = Counter(state for state, _ in transitions.elements())
    expected = [
        (*state, counts[state], *solution)
        for state, solution in solve_absorbing_chain(transitions).items()
    ]
    assert_same_rows(journey_purchase_probability(EVENTS.read(spark, folder)), expected)


def test_removal_effects_match_leave_one_out_reference(spark, folder):
    transitions, start = Counter(), ("start",)
    for timeline in load_user_timelines(folder):
        path = [start]
        for _, source, event_type in timeline:
            path += [] if source is None else [source]
            if event_type == "purchase":
                transitions.update(pairwise([*path, True]))
                path = [start]
        if timeline[-1][2] != "purchase":
            transitions.update(pairwise([*path, False]))

    baseline_probability = solve_absorbing_chain(transitions)[start][0]
    sources = {state for state, _ in transitions} - {start}
    effects = {
        source: 1
        - solve_absorbing_chain(transitions, [source])[start][0] / baseline_probability
        for source in sources
    }
    purchase_count = sum(
        count for (_, next_state), count in transitions.items() if next_state is True
    )
    expected = [
        (source, effect, purchase_count * effect / sum(effects.values()))
        for source, effect in effects.items()
    ]
    assert_same_rows(markov_attribution(EVENTS.read(spark, folder)), expected)


def test_markov_attribution_returns_null_for_zero_denominators(spark):
    event_ts = datetime(2024, 1, 1)
    visit = (1, 1, None, "view", "ads", event_ts)
    unsourced_purchase = (2, 2, None, "purchase", None, event_ts)
    assert_same_rows(
        markov_attribution(create_dataframe(spark, EVENTS, [visit])),
        [("ads", None, None)],
    )
    events_df = create_dataframe(spark, EVENTS, [visit, unsourced_purchase])
    assert_same_rows(markov_attribution(events_df), [("ads", 0.0, None)])


def compute_state_visits(spark, states: list[str], transitions: list[tuple]):
    """Return, for each starting state, the expected visits to that state and to all states."""
    return with_expected_rewards(
        create_dataframe(spark, "state string", zip(states)),
        create_dataframe(
            spark, "state string, next_state string, share double", transitions
        ),
        {"visits": F.lit(1.0)},
    )


@pytest.mark.parametrize("block_states", [1, 1024])
def test_expected_visits_for_cycles_and_self_loops_across_block_sizes(
    spark, monkeypatch, block_states
):
    monkeypatch.setattr(walks, "BLOCK_STATES", block_states)
    transitions = [("a", "b", 0.5), ("b", "a", 0.01), ("b", "a", 0.01)]
    transitions += [("ping", "pong", 1.0), ("pong", "ping", 1 - 2**-14)]
    transitions += [("bot", "bot", 1 - 2**-20), ("bot", "exit", 2**-21)]
    expected = [("a", 1 / 0.99, 1.5 / 0.99), ("b", 1 / 0.99, 1.02 / 0.99)]
    expected += [("ping", 2.0**14, 2.0**15), ("pong", 2.0**14, 2.0**15 - 1)]
    expected += [("bot", 2.0**20, 2**20 + 0.5), ("exit", 1.0, 1.0)]
    assert_same_rows(
        compute_state_visits(spark, [row[0] for row in expected], transitions), expected
    )


def test_expected_visits_for_cycle_with_thousands_of_states(spark):
    states = [str(n) for n in range(4090)]
    transition_prob = 1 - 2**-12
    transitions = [
        (state, next_state, transition_prob)
        for state, next_state in pairwise([*states, states[0]])
    ]
    self_visits = 1 / (1 - transition_prob ** len(states))
    assert_same_rows(
        compute_state_visits(spark, states, transitions),
        [(state, self_visits, 2.0**12) for state in states],
    )
