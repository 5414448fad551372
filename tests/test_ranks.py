from __future__ import annotations

import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from shopgauge.functions.ranks import (
    first_rows,
    last_rows,
    value_at_position,
    value_positions,
)
from tests.support import assert_same_rows, create_dataframe

SCHEMA = "key string, value decimal(18,2)"


def test_value_positions_match_sorted_list(spark):
    rng = random.Random(1)
    edge_cases = [None, 0, 1, -1, 10**18 - 1, 10**18 - 2, 1 - 10**18]
    cents = edge_cases * 3 + [
        rng.randrange(-50, 50) * 10 ** rng.randrange(9) for _ in range(600)
    ]
    rows = [
        (rng.choice(["a", "", None]), None if n is None else Decimal(n) / 100)
        for n in cents
    ]

    expected = []
    for key, value in set(rows):
        group = sorted(
            (v for k, v in rows if k == key), key=lambda v: (v is not None, v or 0)
        )
        expected.append(
            (key, value, group.count(value), group.index(value), len(group))
        )
    actual = value_positions(
        create_dataframe(spark, SCHEMA, rows), "key", "value"
    ).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == set(expected)


def test_median_of_odd_and_even_sized_groups(spark):
    groups = {
        "one": [4],
        "even": [1, 2, 9, 9],
        "odd": [5, 5, 7, 8, 100],
        "tied": [3, 3, 3, 3],
    }
    rows = [(key, Decimal(value)) for key, values in groups.items() for value in values]
    midpoint = F.col("total") / 2
    medians_df = (
        value_positions(create_dataframe(spark, SCHEMA, rows), "key", "value")
        .groupBy("key")
        .agg(
            (
                value_at_position("value", midpoint)
                + value_at_position("value", midpoint + 0.5)
            ).cast("double")
            / 2
        )
    )
    assert_same_rows(
        medians_df, [(key, float(statistics.median(v))) for key, v in groups.items()]
    )


def test_nulls_sort_first(spark):
    schema = "key bigint, day bigint, id bigint"
    df = create_dataframe(spark, schema, [(1, 5, 1), (1, None, 3), (1, None, 2)])
    assert_same_rows(first_rows(df, ["key"], ["day", "id"]), [(1, None, 2)])
    assert_same_rows(last_rows(df, ["key"], ["day", "id"]), [(1, 5, 1)])
