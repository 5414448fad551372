"""Small synthetic shop datasets with many edge cases that are rare in real data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

from shopgauge.sources.tables import (
    EVENTS,
    EXPERIMENTS,
    EXPOSURES,
    ORDER_CHANGES,
    ORDERS,
    USERS,
    SourceTable,
)

HOT_USER = 7
# The dates cover a month boundary, a leap day, the start of US DST and two weeks of inactivity.
FIRST_DAY = date(2024, 2, 26)
DAYS = [FIRST_DAY + timedelta(n) for n in (*range(16), 35, 36, 43, 66, 125)]


def generate_edge_case_rows(seed: int = 0) -> dict[SourceTable, list[tuple]]:
    """Generate rows with nulls in every nullable column, duplicates, ties and a hot user key.

    Timestamps are coarse-grained so that many gaps and delays fall exactly on a threshold.
    """
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    def choose_or_null(*values):
        return maybe_null(rng.choice(values))

    def random_user_id():
        return HOT_USER if rng.random() < 1 / 3 else maybe_null(rng.randrange(-2, 45))

    def random_timestamp(user_id):
        preferred_days = DAYS[(user_id or 0) % len(DAYS) :][:4]
        day = rng.choice(preferred_days if rng.random() < 0.75 else DAYS)
        minutes = rng.choice([0, 30, 60, 120, 150, 180, 1410])
        return datetime(day.year, day.month, day.day) + timedelta(minutes=minutes)

    def random_order_values():
        amount = choose_or_null(
            *map(Decimal, ("0", "-20.50", "0.10", "50", "50", "100", "200", "33.33"))
        )
        status = choose_or_null(
            *["completed"] * 6, "Completed", "completed ", "refunded", ""
        )
        return random_user_id(), choose_or_null(*DAYS), amount, status

    def add_duplicates(rows):
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    countries = ("US", "US", "us", "NA", "")
    users = [
        (
            n,
            choose_or_null(*DAYS[:9], date(2023, 1, 1)),
            choose_or_null(*countries),
            choose_or_null("mobile", "tv", ""),
        )
        for n in range(-2, 50)
        if n % 9 != 4
    ]
    orders = [(n, *random_order_values()) for n in rng.sample(range(-50, 1000), 260)]
    day_without_events = FIRST_DAY + timedelta(42)
    orders.append((1000, 1, day_without_events, Decimal(1), "completed"))

    events = []
    for event_id in rng.sample(range(-100, 5000), 1300):
        user_id = random_user_id()
        event_ts = random_timestamp(user_id) + timedelta(
            microseconds=rng.choice([0, 0, 0, 1])
        )
        steps = ["view_product", "add_to_cart", "checkout", "purchase"] * 3
        events.append(
            (
                event_id,
                user_id,
                choose_or_null(*[event_ts.date()] * 9, rng.choice(DAYS)),
                choose_or_null(*steps, "signup", "view", "view", "Purchase", "", "a>b"),
                choose_or_null(
                    "organic",
                    "organic",
                    "email",
                    "Email",
                    "",
                    "caf\u00e9",
                    "cafe\u0301",
                ),
                maybe_null(event_ts),
                event_ts
                + timedelta(hours=rng.choice([0, 0, 0, 0, 0, 0, -1, -2, 72, 73, 5000])),
                choose_or_null(
                    *[f"own-{user_id}"] * 12, f"shared-{rng.randrange(150)}"
                ),
            )
        )

    experiments = [
        (1, "ended", "control", 0.5, DAYS[0], DAYS[10]),
        (2, None, "a", 0.2, None, None),
        (3, "no_control", "absent", 0.0, DAYS[0], DAYS[-1]),
        (4, "not_started", "control", None, DAYS[-1], None),
        (5, "two_users", "control", 1.0, DAYS[0], None),
    ]
    exposures = [
        (-1, 5, 1, "control", random_timestamp(1)),
        (-2, 5, 2, "b", random_timestamp(2)),
    ]
    for exposure_id in range(220):
        user_id, variant = random_user_id(), rng.choice(["control", "a", ""])
        experiment_id = rng.choice([1, 2, 3, 99])
        exposures.append(
            (exposure_id, experiment_id, user_id, variant, random_timestamp(user_id))
        )

    changes = []
    for change_id in rng.sample(range(1000), 240):
        order_id = rng.choice([rng.choice(orders[:90])[0], rng.randrange(2000, 2020)])
        operation = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        change_ts = datetime(2024, 10, 1) + timedelta(seconds=rng.randrange(4))
        changes.append(
            (change_id, order_id, operation, change_ts, *random_order_values())
        )

    return {
        USERS: users,
        ORDERS: orders,
        EVENTS: add_duplicates(events),
        EXPERIMENTS: experiments,
        EXPOSURES: add_duplicates(exposures),
        ORDER_CHANGES: add_duplicates(changes),
    }


def generate_boundary_rows() -> dict[SourceTable, list[tuple]]:
    """Extend the edge-case dataset with IDs, timestamps and amounts at their types' limits."""
    rows = generate_edge_case_rows(seed=2)
    min_id, max_id = -(2**63), 2**63 - 1
    max_amount = Decimal("9999999999999999.99")
    timestamps = [
        datetime(1, 1, 8),
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    timestamps += [datetime(2024, 3, 10, 2, 30), datetime(9999, 12, 20, 23, 50)]
    steps = [
        "signup",
        "view_product",
        "add_to_cart",
        "checkout",
        "purchase",
        "add_to_cart",
    ]
    rows[USERS] += [
        (min_id, timestamps[0].date(), "\0", "x" * 5000),
        (max_id, timestamps[-1].date(), "US", ""),
    ]

    for user_id, id_step, amount in (
        (min_id, 1, -max_amount / 3),
        (max_id, -1, max_amount),
    ):
        id_sequence = count(user_id, id_step)
        for timestamp in timestamps:
            for step_index, step in enumerate(steps):
                event_ts = timestamp + timedelta(minutes=20 * step_index)
                event = (
                    user_id,
                    event_ts.date(),
                    step,
                    "\U0001f6d2",
                    event_ts,
                    event_ts,
                    "kiosk",
                )
                rows[EVENTS].append((next(id_sequence), *event))
            # Clamp order dates to a few years, since one report emits a row per day in the range.
            order_date = min(
                max(timestamp.date(), date(2020, 2, 29)), date(2028, 2, 29)
            )
            order = (user_id, order_date, amount, "completed")
            order_id = next(id_sequence)
            rows[ORDERS].append((order_id, *order))
            rows[ORDER_CHANGES].append(
                (next(id_sequence), order_id, "update", timestamp, *order)
            )
            rows[EXPOSURES].append((next(id_sequence), 2, user_id, "a", timestamp))
    return rows
